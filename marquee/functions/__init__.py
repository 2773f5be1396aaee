"""Column expressions used throughout the library."""

from marquee.functions.lists import empty_if_null, is_non_empty, union_lists
from marquee.functions.parsing import (
    NULL_MARKER,
    integer_field,
    is_header,
    is_missing,
    is_present,
    is_valid_integer,
    is_valid_rating,
    lenient_rating,
    list_field,
    strict_rating,
    text_field,
)
from marquee.functions.ratios import exact_ratio, tenths, weighted_sum
from marquee.functions.years import decade, in_any_period, in_period, period_label, period_labels

__all__ = [
    "NULL_MARKER",
    "decade",
    "empty_if_null",
    "exact_ratio",
    "in_any_period",
    "in_period",
    "integer_field",
    "is_header",
    "is_missing",
    "is_non_empty",
    "is_present",
    "is_valid_integer",
    "is_valid_rating",
    "lenient_rating",
    "list_field",
    "period_label",
    "period_labels",
    "strict_rating",
    "tenths",
    "text_field",
    "union_lists",
    "weighted_sum",
]
