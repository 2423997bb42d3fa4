"""CSV held as text in a column (a landed file per row), parsed with native expressions.

A file's text splits into records at LF, CR LF or CR outside double quotes; each record splits into fields
at commas outside double quotes, and ``""`` inside quotes is a literal quote. This
keeps a varying header per file (each file names its own columns) and counts fields
exactly, so over-long and short records can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every quantifier is possessive, so long fields need no stack.
_QUOTED = r'"(?:[^"]++|"")*+"?'
_FIELD = rf",((?:{_QUOTED})?[^,]*+)"
_RECORD = rf"(?:(?:{_QUOTED})?[^,\r\n]*+)(?:,(?:{_QUOTED})?[^,\r\n]*+)*+"


def text_lines(text: Column) -> Column:
    """Lines of a text at LF, CR LF or CR, without the line ends."""
    return F.split(text, r"\r\n|\r|\n")


def nonblank_lines(text: Column) -> Column:
    """Lines that hold something other than white space."""
    return F.filter(text_lines(text), lambda l: ~l.rlike(r"^(?U)\s*$"))


def csv_records(text: Column) -> Column:
    """Records of a CSV text that hold something other than white space; quoted fields may hold line breaks."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0)), lambda r: r.rlike(r"(?U)\S"))


def csv_fields(line: Column) -> Column:
    """The fields of one CSV record, unquoted; an empty field is ''."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        inside = F.replace(F.regexp_extract(f, r'(?s)^"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"'))
        after = F.regexp_extract(f, rf"(?s)^{_QUOTED}(.*)$", 1)
        return F.when(f.startswith('"'), F.concat(inside, after)).otherwise(f)

    return F.transform(raw, unquote)


def field(fields: Column, position: int | Column) -> Column:
    """The field at a 0-based position, empty as null, null past the end."""
    return F.nullif(F.get(fields, position), F.lit(""))


def field_named(header: Column, fields: Column, name: str) -> Column:
    """The field under heading ``name`` (first match), empty as null; null when absent."""
    i = F.array_position(header, name)
    return F.when(i > 0, field(fields, (i - 1).cast("int")))
