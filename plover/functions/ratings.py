"""Column functions over rating values, epoch seconds and printed labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The allowed star ratings: 0.5 to 5.0 in steps of 0.5.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_valid_rating(rating: Column) -> Column:
    """True when the rating is one of the allowed star values (false for null)."""
    return F.coalesce(rating.isin(VALID_RATINGS), F.lit(False))


def epoch_date(ts: Column) -> Column:
    """UTC calendar date of epoch seconds (the session time zone is UTC)."""
    return F.to_date(F.timestamp_seconds(ts))


def epoch_year(ts: Column) -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(F.timestamp_seconds(ts)).cast("int")


def count_share_label(n: Column, share: Column) -> Column:
    """``1,234 (5.6%)``: the count with thousands separators and the share in percent.

    The percentage is rounded half to even to one decimal.
    """
    pct = F.format_string("%.1f", F.bround(share * 100.0, 1))
    return F.concat(F.format_number(n, 0), F.lit(" ("), pct, F.lit("%)"))


def md5_key(*parts: Column | str) -> Column:
    """Lower-case hex md5 of the parts joined by ``:``; a repeatable sort key."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))
