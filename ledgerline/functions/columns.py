"""Column expressions: strict text parsing, the transaction key, time buckets and
reproducible uniform draws.

Every function returns a ``Column`` made of built-in Spark expressions, so plans stay inside
whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import HOURS_PER_DAY, KEY_PARTS, KEY_SEPARATOR

# An integer literal: optional sign, then digits only.
INT_TEXT = r"^[+-]?[0-9]+$"
# A decimal or scientific double literal, such as 12.5, -5.00, .5, 1.0E7 or 1.0E-4.
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The only spelling of not-a-number a double field accepts.
NAN_TEXT = "NaN"

_UNIT = float(2**53)
_MASK53 = (1 << 53) - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: str | Column) -> Column:
    """Text to int: spaces around the value are ignored; anything but a valid in-range
    integer literal (``'12.5'``, ``'true'``, ``''``) gives NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def parse_double_text(c: str | Column) -> Column:
    """Text to double: decimal or scientific notation, or ``NaN``; spaces around the value
    are ignored and anything else (``'n/a'``, ``''``, ``'1.5d'``) gives NULL."""
    text = F.trim(_col(c))
    return (
        F.when(text == F.lit(NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))
    )


def transaction_key(
    parts: list[str] | None = None, separator: str = KEY_SEPARATOR
) -> Column:
    """Lower-case hex SHA-256 of the key parts joined by ``separator``.

    A NULL part is skipped together with its separator, integers are written as decimal
    text and doubles by Spark's double-to-string cast (``100.0``, ``1.0E7``, ``1.0E-4``).
    """
    parts = parts or KEY_PARTS
    return F.sha2(F.concat_ws(separator, *[F.col(p).cast("string") for p in parts]), 256)


def day_bucket(step: str | Column = "step") -> Column:
    """The day of an hour counter: ``step / 24`` truncated toward zero (-1 to 23 give 0).

    Integer division is exact here: a quotient that is not whole lies at least 1/24 away
    from the next integer, far beyond double rounding, so the cast truncates correctly.
    """
    return (_col(step) / F.lit(HOURS_PER_DAY)).cast("int")


def hour_of_day(step: str | Column = "step") -> Column:
    """Hour within the day, taken non-negative: step -1 gives 23 and step 24 gives 0."""
    return F.pmod(_col(step), F.lit(HOURS_PER_DAY)).cast("int")


def uniform(seed: int, salt: str, row_id: str | Column) -> Column:
    """A reproducible draw, uniform in [0, 1), from a hash of (seed, salt, row id).

    Unlike ``rand(seed)`` it does not depend on how rows are partitioned, so the same seed
    and row ids give the same values on any cluster.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), _col(row_id))
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(_UNIT)


def packed_text(column: str) -> Column:
    """A text column for a shuffle: lower-case hexadecimal text as bytes, any other text as it is."""
    found = F.unhex(column)
    packs = F.coalesce(F.lower(F.hex(found)) == F.col(column), F.lit(False))
    return F.struct(F.when(packs, found).alias("bytes"), F.when(~packs, F.col(column)).alias("text"))


def unpacked_text(column: str) -> Column:
    """The text that ``packed_text`` was given."""
    return F.coalesce(F.lower(F.hex(F.col(column)["bytes"])), F.col(column)["text"])
