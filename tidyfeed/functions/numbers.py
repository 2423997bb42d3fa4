"""Number parsing that gives null instead of guessing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyfeed.functions.text import strip_whitespace

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def to_number(c: Column | str, drop: str = "") -> Column:
    """Read a plain decimal number, or null.

    Characters in ``drop`` (for example ``$*,``) are deleted first. A regex guard keeps
    Spark's cast from reading ``1d`` or ``2f`` as numbers and keeps ``NaN`` and
    ``inf`` out, so ``UNCH``, ``45.2B``, ``-``, ``1,234`` (unless ``,`` is dropped)
    and ``''`` are all null.
    """
    c = F.col(c) if isinstance(c, str) else c
    if drop:
        c = F.translate(c, drop, "")
    c = strip_whitespace(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
