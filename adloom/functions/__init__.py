"""Column expressions shared by the parsers and operators.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from adloom.functions.dims import country_dim, dim
from adloom.functions.ipv4 import dotted_to_long, integer_to_long, ip_text_to_long, long_to_dotted
from adloom.functions.text import field_count, file_hour, query_param, trailing_trimmed

__all__ = [
    "country_dim",
    "dim",
    "dotted_to_long",
    "integer_to_long",
    "ip_text_to_long",
    "long_to_dotted",
    "field_count",
    "file_hour",
    "query_param",
    "trailing_trimmed",
]
