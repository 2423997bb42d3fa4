"""Text helpers: trimming, entity decoding, substrings between markers, line splitting."""

from __future__ import annotations

from collections.abc import Mapping
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip understands it: tab, line feed, vertical tab, form
# feed, carriage return, the information separators U+001C to U+001F, space, next line,
# no-break space, ogham space mark, U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Named character references of HTML 5 that end in a semicolon, from the standard library.
NAMED_ENTITIES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Trim white space, Unicode spaces included, from both ends (a character-set trim,
    no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def decode_entities(c: Column | str) -> Column:
    """Decode character references (``&#233;``, ``&#xE9;``, ``&eacute;``) in one pass.

    The text is split at ``&``; each piece that starts with a reference and ``;`` is
    decoded through a literal map or a code point, so ``&amp;#39;`` becomes the text
    ``&#39;`` as a single decoding pass would leave it. Text without ``&`` is returned
    as it is, without any work.
    """
    c = _col(c)
    # One text that Spark folds into one constant map; thousands of single literals would slow planning down.
    names = F.str_to_map(F.lit("\x01".join(map("\x02".join, NAMED_ENTITIES.items()))), F.lit("\x01"), F.lit("\x02"))
    parts = F.split(c, "&")

    def piece(p: Column) -> Column:
        dec = F.regexp_extract(p, r"^#([0-9]{1,7});", 1)
        hexa = F.regexp_extract(p, r"^#[xX]([0-9a-fA-F]{1,6});", 1)
        name = F.regexp_extract(p, r"^([A-Za-z][A-Za-z0-9]{1,31});", 1)
        code = F.when(dec != "", F.conv(dec, 10, 16)).when(hexa != "", F.upper(hexa))
        valid = code.isNotNull() & (F.conv(code, 16, 10).cast("long") <= 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        named = F.when(name != "", F.try_element_at(names, name))
        rest = F.regexp_replace(p, r"^(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});", "")
        return (
            F.when(valid, F.concat(char, rest))
            .when(named.isNotNull(), F.concat(named, rest))
            .otherwise(F.concat(F.lit("&"), p))
        )

    tail = F.array_join(F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), piece), "")
    return F.when(F.instr(c, "&") > 0, F.concat(F.get(parts, 0), tail)).otherwise(c)


def text_between(c: Column | str, left: str, right: str) -> Column:
    """Text between the first ``left`` and the first ``right``.

    ``''`` when either is missing, when ``right`` comes first, or when the input is null.
    """
    c = _col(c)
    i = F.instr(c, left)
    j = F.instr(c, right)
    start = i + len(left)
    return F.when((i > 0) & (j >= start), F.substring(c, start, j - start)).otherwise(F.lit(""))


def split_label_unit(c: Column | str) -> tuple[Column, Column]:
    """``Coking (Mb/d)`` gives (``Coking``, ``Mb/d``); a heading without ``(`` gives its unit as ``''``."""
    c = _col(c)
    return strip_whitespace(F.substring_index(c, "(", 1)), strip_whitespace(text_between(c, "(", ")"))


def strip_symbols(c: Column | str, symbols: str = "$*") -> Column:
    """Delete every listed character."""
    return F.translate(_col(c), symbols, "")


def normalize_contract_month(c: Column | str) -> Column:
    """A leading ``JLY`` becomes ``JUL`` and spaces become ``_``: ``JLY 19`` gives ``JUL_19``."""
    return F.translate(F.regexp_replace(_col(c), "^JLY", "JUL"), " ", "_")


def map_with_default(c: Column | str, mapping: Mapping[str, int], default: int) -> Column:
    """Look a value up in a literal map; unknown values and null give ``default``."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), F.lit(default))


def add_suffix(c: Column | str, suffix: str) -> Column:
    return F.concat(_col(c), F.lit(suffix))


def url_basename(c: Column | str) -> Column:
    """Text after the last ``/``, query string included."""
    return F.substring_index(_col(c), "/", -1)


def split_lines(c: Column | str) -> Column:
    """Trim the text, split it at LF, CR LF or CR, and trim every line."""
    return F.transform(F.split(strip_whitespace(c), r"\r\n|\r|\n"), strip_whitespace)


def extract_sections(lines: Column | str, marker: str) -> Column:
    """For every line equal to ``marker``, the following lines up to the first empty one.

    The lines of a section are joined with single spaces. A marker with no empty line
    after it gives no section; an empty line right after it gives ``''``. A marker
    inside another section still starts its own, so sections may overlap. The result
    is an array in marker order, computed inside the row (no shuffle). Pass ``lines``
    as a column reference: the search reads it once per line.
    """
    lines = _col(lines)
    n = F.size(lines)
    positions = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.get(lines, i - 1) == marker)

    def section(i: Column) -> Column:
        tail = F.slice(lines, i + 1, F.greatest(n - i, F.lit(0)))
        gap = F.array_position(tail, "")
        return F.when(gap > 0, F.array_join(F.slice(tail, 1, gap - 1), " "))

    return F.filter(F.transform(positions, section), lambda s: s.isNotNull())
