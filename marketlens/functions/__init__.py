"""Column-level helpers shared by the operators."""

from marketlens.functions.numeric import (
    decimal_text_or_zero,
    parse_decimal,
    parse_decimal_or_zero,
    parse_positive_decimal,
    parse_whole_number,
)
from marketlens.functions.text import format_two_decimals, if_json_string, seeded_bucket

__all__ = [
    "decimal_text_or_zero",
    "format_two_decimals",
    "if_json_string",
    "parse_decimal",
    "parse_decimal_or_zero",
    "parse_positive_decimal",
    "parse_whole_number",
    "seeded_bucket",
]
