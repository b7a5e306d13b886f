"""Text parsing helpers built from Spark's own string functions."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pair(c: str | Column, sep: str = ",") -> tuple[Column, Column]:
    """Split ``"<a><sep><b>"`` into two doubles; missing or unparsable parts give null.

    Used for ``"lat,lon"`` text.  ``try_cast`` keeps a malformed row from failing the job.
    """
    parts = F.split(_col(c), re.escape(sep))
    return F.get(parts, 0).try_cast("double"), F.get(parts, 1).try_cast("double")


def path_part(c: str | Column, index: int, sep: str = "|") -> Column:
    """Zero-based part ``index`` of a separated path; null past the end.

    A leading separator makes part 0 the empty string, as in ``|Brasil|<state>|``.
    ``split`` takes a regex, so the separator is escaped.
    """
    return F.get(F.split(_col(c), re.escape(sep)), index)


def parse_money(c: str | Column) -> Column:
    """``"$163,491.26"`` -> 163491.26; text that is not a number gives null."""
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast("double")


def keep_digits(c: str | Column) -> Column:
    """Remove every non-digit character; the result stays text (``city_21`` -> ``21``)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def last_char_int(c: str | Column) -> Column:
    """The last character read as an integer; null when it is not a digit."""
    return F.right(_col(c), F.lit(1)).try_cast("int")


def map_values(c: str | Column, mapping: Mapping[str, object]) -> Column:
    """Look a value up in ``mapping``; a value without an entry becomes null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))
