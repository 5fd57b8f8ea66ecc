"""Column builders shared by every job (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sha256_hex(*parts, sep: str = KEY_SEPARATOR) -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``sep`` (null if any part is null)."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col(p))
    return F.sha2(F.concat(*pieces) if len(pieces) > 1 else pieces[0], 256)


def hour_boundaries(start, end) -> Column:
    """Number of hour boundaries crossed from ``start`` to ``end``.

    06:59 -> 07:01 counts 1; negative when ``end`` precedes ``start``.
    """
    return F.timestamp_diff("HOUR", F.date_trunc("HOUR", col(start)),
                           F.date_trunc("HOUR", col(end)))


def duration_hours(start, end, default: int) -> Column:
    """Hour boundaries from start to end, ``default`` when either is null."""
    return F.when(col(start).isNull() | col(end).isNull(), F.lit(default).cast("bigint")) \
        .otherwise(hour_boundaries(start, end))


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero, as double.

    The value is first fixed to 10 decimal places, so a double that is a tie
    up to binary representation error (12145.904999999999 for 12145.905)
    rounds as the tie it stands for.
    """
    return F.round(col(c).cast("decimal(38,10)"), digits).cast("double")


def safe_div(num, den) -> Column:
    """num / den as double, null when den is null or 0."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def text_is_true(c) -> Column:
    """True exactly when the upper-cased text equals TRUE (null is false)."""
    return F.coalesce(F.upper(col(c)) == F.lit("TRUE"), F.lit(False))


def flag(condition: Column) -> Column:
    """1/0 integer flag from a boolean condition (null counts as 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def count_where(condition) -> Column:
    """Count of rows where ``condition`` is true, as bigint."""
    return F.count(F.when(col(condition), F.lit(1)))


def sum_where(condition: Column, value) -> Column:
    return F.sum(F.when(condition, col(value)).otherwise(F.lit(0)))


def number_text(c) -> Column:
    """Number as text without a trailing ``.0`` (12.0 -> '12', 12.5 -> '12.5')."""
    return F.regexp_replace(col(c).cast("string"), r"\.0$", "")


def clip(c, low, high) -> Column:
    """The value, or the nearer bound where it lies outside; null stays null."""
    return F.when(col(c).isNotNull(), F.least(F.greatest(col(c), F.lit(low)), F.lit(high)))
