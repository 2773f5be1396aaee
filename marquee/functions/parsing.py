"""Column expressions that read catalogue fields.

All fields arrive as text. A field is *missing* when it is null (the source
line ended early), empty, or the two characters ``\\N``. The expressions here
are plain Spark SQL functions, so they run inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schemas import RATING_TYPE

# The file's null marker.
NULL_MARKER = "\\N"

# An integer field: an optional minus sign and 1 to 9 ASCII digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]{1,9}\z"

# A strictly valid rating: 1 or 2 ASCII digits, optionally a point and one digit.
RATING_PATTERN = r"^[0-9]{1,2}(\.[0-9])?\z"

# A rating that lenient reading rounds: digits, optionally a point and digits.
LOOSE_RATING_PATTERN = r"^([0-9]+)(\.([0-9]+))?\z"

LIST_SEPARATOR = ","


def is_missing(c: Column) -> Column:
    """True when the field is null, empty or the null marker."""
    return c.isNull() | (c == "") | (c == NULL_MARKER)


def is_present(c: Column) -> Column:
    """Negation of :func:`is_missing` that is never null."""
    return c.isNotNull() & (c != "") & (c != NULL_MARKER)


def text_field(c: Column) -> Column:
    """The field verbatim, or null when it is missing."""
    return F.when(is_present(c), c)


def is_valid_integer(c: Column) -> Column:
    """True when the text is a valid integer field; null for a null field."""
    return c.rlike(INTEGER_PATTERN)


def integer_field(c: Column) -> Column:
    """Lenient integer: the value when valid, otherwise null."""
    return F.when(is_valid_integer(c), c.cast("int"))


def is_valid_rating(c: Column) -> Column:
    """True when the text is a strictly valid rating; null for a null field."""
    return c.rlike(RATING_PATTERN)


def strict_rating(c: Column) -> Column:
    """Rating of a strictly valid field as decimal(3,1), otherwise null."""
    return F.when(is_valid_rating(c), c.cast(RATING_TYPE))


def lenient_rating(c: Column) -> Column:
    """Lenient rating: digits[.digits] rounded half up to one decimal.

    The rounding is done on the digits themselves, so no binary floating point
    or intermediate decimal scale is involved: the tenths digit is raised by
    one when the hundredths digit is 5 or more. A value of 100 or more after
    rounding, or text of any other form, gives null.
    """
    whole = F.regexp_replace(F.regexp_extract(c, LOOSE_RATING_PATTERN, 1), "^0+", "")
    fraction = F.regexp_extract(c, LOOSE_RATING_PATTERN, 3)
    tenths = (
        F.concat(F.lit("0"), whole).cast("int") * 10
        + F.concat(F.lit("0"), F.substring(fraction, 1, 1)).cast("int")
        + F.when(F.substring(fraction, 2, 1) >= "5", 1).otherwise(0)
    )
    in_range = c.rlike(LOOSE_RATING_PATTERN) & (F.length(whole) <= 2)
    return F.when(in_range & (tenths < 1000), (tenths.cast("decimal(4,0)") / 10).cast(RATING_TYPE))


def list_field(c: Column) -> Column:
    """Comma-separated list: tokens in order, empty tokens dropped, repeats kept.

    A missing field gives null; a field of separators only gives an empty list.
    """
    return F.when(is_present(c), F.array_remove(F.split(c, LIST_SEPARATOR), ""))


def is_header(first_column: Column, name: str) -> Column:
    """True for a copy of the header line, recognised by its first column."""
    return first_column.eqNullSafe(name)
