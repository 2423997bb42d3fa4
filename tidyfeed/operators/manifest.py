"""Request manifests: parameter grids, url templates and link resolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def param_grid(df: DataFrame, params: Mapping[str, Sequence], rule: Column | None = None) -> DataFrame:
    """Every row of ``df`` times the product of literal parameter lists, kept where ``rule`` holds.

    The lists are literals, so the product is generated inside each row with
    ``explode`` instead of a join.
    """
    out = df
    for name, values in params.items():
        out = out.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return out.where(rule) if rule is not None else out


def fill_template(template: str, **parts: Column) -> Column:
    """Fill ``{name}`` slots of a template from columns in one ``concat``."""
    pieces: list[Column] = []
    rest = template
    while "{" in rest:
        before, _, after = rest.partition("{")
        name, _, rest = after.partition("}")
        if before:
            pieces.append(F.lit(before))
        pieces.append(parts[name].cast("string"))
    if rest:
        pieces.append(F.lit(rest))
    return F.concat(*pieces)


def last_path_segment(url: Column | str) -> Column:
    """The last non-empty ``/`` segment of a url's path (query string excluded)."""
    u = F.col(url) if isinstance(url, str) else url
    path = F.regexp_replace(F.regexp_replace(u, r"[?#].*$", ""), r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "")
    return F.try_element_at(F.array_remove(F.split(path, "/"), ""), F.lit(-1))


def resolve_links(base: str, listing_url: Column | str, href: Column | str) -> Column:
    """``base`` + last non-empty segment of the listing url + ``/`` + the href."""
    h = F.col(href) if isinstance(href, str) else href
    return F.concat(F.lit(base), last_path_segment(listing_url), F.lit("/"), h)
