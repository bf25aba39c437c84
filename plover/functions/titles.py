"""Column functions over catalog titles and genre strings.

Titles look like ``Name (1995)``.  The release year is read from fixed
positions at the end of the title and the bare name is the title without
its last seven characters, so a title without a year yields a null year
rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENRE_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: Column | str) -> Column:
    """The four characters ending one before the last, as an int when all are ASCII digits."""
    t = _col(title)
    four = F.when(F.length(t) >= 5, F.substring(t, -5, 4))
    return F.when(four.rlike("^[0-9]{4}$"), four.cast("int")).cast("int")


def bare_name(title: Column | str) -> Column:
    """The title without its last seven characters; empty when it is shorter."""
    t = _col(title)
    return F.when(F.length(t) > 7, t.substr(F.lit(1), F.length(t) - 7)).otherwise(F.lit(""))


def has_year_suffix(title: Column | str, year: Column) -> Column:
    """True when the year is known and the title ends in `` (year)``."""
    t = _col(title)
    return year.isNotNull() & F.coalesce(t.endswith(F.concat(F.lit(" ("), year.cast("string"), F.lit(")"))), F.lit(False))


def genre_tokens(genres: Column | str) -> Column:
    """Genres split on ``|`` in order; empty tokens are kept, null gives null."""
    return F.split(_col(genres), r"\|", -1)


def genre_list(genres: Column | str) -> Column:
    """Genres split on ``|`` in order, an empty list when genres is null."""
    g = _col(genres)
    return F.when(g.isNull(), F.array().cast("array<string>")).otherwise(genre_tokens(g))
