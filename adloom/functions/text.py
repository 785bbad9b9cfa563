"""Text helpers: field counting, file hours and query-string parameters."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hour a log file covers: ".yyyyMMddHH" at the very end of its name.
FILE_HOUR_PATTERN = r"\.([0-9]{10})$"


def trailing_trimmed(col: Column, sep: str) -> Column:
    """The text with trailing separators removed, so they form no fields."""
    return F.regexp_replace(col, f"(?:{re.escape(sep)})+$", "")


#: What may stand behind the separators that ``trailing_trimmed`` removes: the end of a text, or one last line break.
LINE_BREAKS = ("\n", "\r", "\u0085", "\u2028", "\u2029")


def field_count(col: Column, sep: str, fields: Column | None = None) -> Column:
    """Number of ``sep``-separated fields, trailing empty fields not counted.

    ``fields`` is the split text where the caller has it already.  Only texts that can
    end in separators are searched for them.
    """
    may_end_empty = reduce(lambda a, b: a | b, [col.endswith(end) for end in (sep, *LINE_BREAKS)])
    whole = fields if fields is not None else F.split(col, re.escape(sep))
    return F.when(may_end_empty, F.size(F.split(trailing_trimmed(col, sep), re.escape(sep)))).otherwise(F.size(whole))


def file_hour(file_name: Column) -> Column:
    """UTC hour named by a file's ``.yyyyMMddHH`` suffix, or null.

    The suffix must be a real calendar hour; the session time zone is UTC.
    """
    # Every log line passes here, and searching a pattern or reading a date by one takes far longer than this.
    # Ten characters that make a number of ten places are digits, all of them.
    all_digits = F.substring(file_name, -10, 10).try_cast("long") >= 1_000_000_000
    year, month, day, hour = [F.substring(file_name, at, size).try_cast("int") for at, size in ((-10, 4), (-6, 2), (-4, 2), (-2, 2))]
    zero = F.lit(0)
    return F.when((F.substring(file_name, -11, 1) == ".") & all_digits, F.try_make_timestamp(year, month, day, hour, zero, zero))


def query_params(col: Column, name: str) -> Column:
    """The values of every parameter called exactly ``name`` in a request text, in order.

    A name counts only at the start of the text or after ``?``, ``&``, ``/`` or
    white space, so ``paid=`` is never ``aid=``.  A value runs to ``&``,
    white space or the end.
    """
    pattern = r"(?:^|[?&/\s])" + re.escape(name) + r"=([^&\s]*)"
    return F.regexp_extract_all(col, F.lit(pattern), 1)


def query_param(col: Column, name: str) -> Column:
    """The last value of ``query_params``: null when the parameter is absent, empty when it has no value."""
    return F.try_element_at(query_params(col, name), F.lit(-1))


# An access-log time in brackets: [dd/Mon/yyyy:HH:mm:ss +hhmm].
BRACKET_TIME = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"


def bracket_time(text: Column) -> Column:
    """The first bracketed access-log time in ``text``, or null."""
    inner = F.regexp_extract(text, BRACKET_TIME, 1)
    return F.when(inner != "", F.try_to_timestamp(inner, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def access_field_time(field: Column) -> Column:
    """The time in a field that holds nothing but a bracketed access-log time, or null."""
    return F.when(field.rlike(r"^\[[^\]]*\]$"), bracket_time(field))
