"""Column expressions shared by the operators: all built-in Spark functions."""

from linkledger.functions.dates import cutoff_date, day_form, to_day
from linkledger.functions.hashing import md5_prefix_int
from linkledger.functions.text import decode_utf8, encode_utf8, hex_lower, is_valid_utf8

__all__ = [
    "cutoff_date",
    "day_form",
    "to_day",
    "md5_prefix_int",
    "decode_utf8",
    "encode_utf8",
    "hex_lower",
    "is_valid_utf8",
]
