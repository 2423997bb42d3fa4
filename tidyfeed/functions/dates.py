"""Date parsing for report headers, labels and drop-down options."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyfeed.functions.text import strip_whitespace, text_between

# English month abbreviations, in calendar order, as report labels spell them.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MON = "(?:" + "|".join(MONTH_ABBREVIATIONS) + ")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: Sequence[str] = ("yyyy-MM-dd",), strict: bool = False) -> Column:
    """First format that parses; null when none does, or an error when ``strict``."""
    c = _col(c)
    parsed = F.coalesce(*[F.try_to_date(c, f) for f in formats]) if len(formats) > 1 else F.try_to_date(
        c, formats[0]
    )
    if strict:
        return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("bad date: "), c))).otherwise(
            parsed
        )
    return parsed


def iso_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` exactly (the date part of an ISO timestamp is cut off first by callers)."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def complete_date(header: Column | str, year: Column | str) -> Column:
    """A ``M/D`` heading in the report's year; impossible dates (``2/29`` in 2015) give null."""
    h = _col(header)
    return F.when(
        h.rlike(r"^[0-9]{1,2}/[0-9]{1,2}$"),
        F.try_to_date(F.concat(h, F.lit("/"), _col(year).cast("string")), "M/d/yyyy"),
    )


def month_start(header: Column | str, year: Column | str) -> Column:
    """Day 1 of the month before the first ``/`` of the heading, in the report's year."""
    h = _col(header)
    return F.when(
        h.rlike(r"^[0-9]{1,2}/"),
        F.try_to_date(
            F.concat(F.substring_index(h, "/", 1), F.lit("/1/"), _col(year).cast("string")), "M/d/yyyy"
        ),
    )


def us_date(c: Column | str) -> Column:
    """``M/D/YYYY``, month and day not padded."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy"))


def parse_trade_label(c: Column | str) -> Column:
    """The ``DD Mon YYYY`` part after the comma of ``Friday, 08 Mar 2019 (Final)``."""
    part = F.regexp_extract(_col(c), rf",\s*([0-9]{{1,2}} {_MON} [0-9]{{4}})", 1)
    return F.when(part != "", F.try_to_date(part, "d MMM yyyy"))


def trade_status(c: Column | str) -> Column:
    """The settlement status between the first ``(`` and ``)``, trimmed; ``''`` when absent."""
    return strip_whitespace(text_between(c, "(", ")"))


def period_label(c: Column | str) -> Column:
    """``Mon-YYYY`` (exact-case English abbreviation) to the first day of that month."""
    c = _col(c)
    return F.when(c.rlike(rf"^{_MON}-[0-9]{{4}}$"), F.try_to_date(c, "MMM-yyyy"))


def period_request_value(period: Column | str) -> Column:
    """The request value a period form expects: ``01/03/2019 12:00:00 AM``."""
    return F.concat(F.date_format(_col(period), "dd/MM/yyyy"), F.lit(" 12:00:00 AM"))
