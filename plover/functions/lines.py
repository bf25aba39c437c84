"""Parsing of delivered rating records ``user_id::item_id::rating::ts``.

A record is cleaned of surrounding white space, carriage returns and byte
order marks, split on the two-character separator ``::``, and each field is
trimmed the same way.  Typed fields are filled whenever their text parses,
even when the record as a whole is rejected, so that a quarantine listing
shows what could be read.  Everything is a built-in expression, so parsing
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plover.functions.ratings import is_valid_rating

# Characters stripped from both ends of a record and of each field:
# tab, line feed, vertical tab, form feed, carriage return, blank, byte order mark.
BLANKS = "\t\n\x0b\f\r \ufeff"
FIELD_SEPARATOR = "::"
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

REASON_FIELDS = "fields"
REASON_NUMBER = "number"
REASON_RANGE = "range"

PARSED_FIELDS = ["user_id", "item_id", "rating", "ts"]


def strip_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS))


def _integer(text: Column) -> Column:
    """bigint when the text is a decimal integer that fits 64 bits, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def record_texts(line: Column) -> Column:
    """The texts between the separators of a record."""
    return F.split(strip_blanks(line), FIELD_SEPARATOR, -1)


def rating_fields(texts: Column) -> dict[str, Column]:
    """The typed fields of a record's texts, null where a text does not parse."""
    user_id, item_id, rating, ts = (strip_blanks(F.try_element_at(texts, F.lit(i))) for i in range(1, 5))
    return {"user_id": _integer(user_id), "item_id": _integer(item_id), "rating": _decimal(rating), "ts": _integer(ts)}


def reject_reason(texts: Column, fields: dict[str, Column]) -> Column:
    """Why a record is rejected; null for a good one."""
    numbers_ok = fields["user_id"].isNotNull() & fields["item_id"].isNotNull() & fields["rating"].isNotNull() & fields["ts"].isNotNull()
    return (
        F.when(F.size(texts) != 4, F.lit(REASON_FIELDS))
        .when(~numbers_ok, F.lit(REASON_NUMBER))
        .when(~is_valid_rating(fields["rating"]), F.lit(REASON_RANGE))
    )


def parse_rating_line(line: Column) -> Column:
    """Struct (user_id, item_id, rating, ts, reason); reason is null for a good record."""
    texts = record_texts(line)
    fields = rating_fields(texts)
    return F.struct(*[c.alias(name) for name, c in fields.items()], reject_reason(texts, fields).alias("reason"))
