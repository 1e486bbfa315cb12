"""Safe string-to-number casts that never fail the job, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_like, regexp_replace, when

_FLOAT_PATTERN = (
    r"\A\s*+(?:[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?[fFdD]?"
    r"|(?i:nan|[+-]?inf(?:inity)?))\s*+\z"
)
_INTEGER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)\s*+\z"
_SIGN_AND_INTEGER_PART_PATTERN = r"\A\s*([+-]?)(\d*)(?s:.*)"


def read_float(text: Column | str) -> Column:
    """Parse a string as a 32-bit float, returning null if it is malformed.

    ``' 90 '``, ``'1e2'``, ``'NaN'`` and ``'inf'`` are valid; ``'n/a'`` and ``'1,200'`` are not.
    Validating the format first avoids the cost of an exception for each malformed value.
    """
    return when(
        regexp_like(text, lit(_FLOAT_PATTERN)), as_string(text).try_cast("float")
    )


def read_int(text: Column | str) -> Column:
    """Parse a string as a 32-bit integer, truncating any fraction. Return null if malformed."""
    integer_part = regexp_replace(text, _SIGN_AND_INTEGER_PART_PATTERN, r"$1\0$2")
    return when(regexp_like(text, lit(_INTEGER_PATTERN)), integer_part.try_cast("int"))


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN (which Spark orders above infinity)."""
    return F.abs(number) < float("inf")


def as_string(column: Column | str) -> Column:
    """Cast a column, given as a ``Column`` or by name, to string."""
    return (col(column) if isinstance(column, str) else column).cast("string")
