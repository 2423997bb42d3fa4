"""Scalar ``Column -> Column`` helpers, all built from native Spark expressions."""

from tidyfeed.functions.dates import (
    iso_date,
    us_date,
    complete_date,
    month_start,
    parse_date,
    parse_trade_label,
    period_label,
    period_request_value,
    trade_status,
)
from tidyfeed.functions.numbers import to_number
from tidyfeed.functions.text import (
    add_suffix,
    decode_entities,
    extract_sections,
    map_with_default,
    normalize_contract_month,
    split_label_unit,
    split_lines,
    strip_symbols,
    strip_whitespace,
    text_between,
    url_basename,
)

__all__ = [
    "add_suffix",
    "complete_date",
    "decode_entities",
    "extract_sections",
    "map_with_default",
    "month_start",
    "normalize_contract_month",
    "parse_date",
    "parse_trade_label",
    "period_label",
    "period_request_value",
    "split_label_unit",
    "split_lines",
    "strip_symbols",
    "strip_whitespace",
    "text_between",
    "to_number",
    "trade_status",
    "url_basename",
]
