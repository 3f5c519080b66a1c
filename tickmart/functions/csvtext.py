"""Split one CSV line into fields with built-in expressions.

Patterns end with ``\\z`` (the very end of the text): in Java regular
expressions ``$`` also matches before a final line terminator, which would
let a trailing carriage return pass as part of a number.

Bronze files reach the jobs as text lines (a header, then bars).  A line is
split on commas, a field may be wrapped in double quotes (which then protect
commas) and a doubled quote inside such a field stands for one quote.  The
split runs in the JVM as a regular expression, so the field count is exact
and a malformed line never fails a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each introduced by a comma (the line gets a leading
# one): a quoted field, or a run of characters up to the next comma.  Every
# match consumes its comma, so an empty field never becomes an empty match
# that the scan would step over.  The quantifiers are possessive: they never
# give characters back, so a quoted field of any length needs no stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """Drop one trailing carriage return (files written with CRLF line ends)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fields(line) -> Column:
    """Array of raw fields, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def field(fields: Column, position: int) -> Column:
    """Unquoted field at 1-based ``position``; NULL when the line is shorter."""
    return unquote(F.try_element_at(fields, F.lit(position)))


def is_integer_text(text: Column) -> Column:
    """True when text is an optional minus sign followed by digits only."""
    return F.coalesce(text.rlike(r"^-?[0-9]+\z"), F.lit(False))


def is_unsigned_integer_text(text: Column) -> Column:
    """True when text is digits only."""
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))
