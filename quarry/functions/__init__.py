"""Column -> Column helpers.  Every function returns a built-in Spark expression."""

from quarry.functions.categories import level_rank, ordered_label
from quarry.functions.numeric import half_precision, threshold_flag
from quarry.functions.text import (
    keep_digits,
    last_char_int,
    map_values,
    parse_money,
    path_part,
    split_pair,
    strip_space,
)

__all__ = [
    "half_precision", "keep_digits", "last_char_int", "level_rank", "map_values",
    "ordered_label", "parse_money", "path_part", "split_pair", "strip_space", "threshold_flag",
]
