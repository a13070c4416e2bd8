"""Money, dates and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
MEAN_4 = "decimal(22,4)"

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_money(col: Column) -> Column:
    """Double to decimal(18,2), rounding its shortest decimal form half up; null when it does not fit."""
    return col.try_cast(MONEY)


def valid_date(col: Column) -> Column:
    """A yyyy-MM-dd calendar date, else null (e.g. '2024-02-30', '14/03/2024')."""
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def money_sum(col: Column) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def mean_4(col: Column) -> Column:
    """Mean rounded half up to four decimals."""
    return F.avg(col).cast(MEAN_4)


def blank_count(cond: Column | None = None) -> Column:
    """Row count (or count of rows meeting ``cond``) that is null instead of 0."""
    c = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return F.nullif(c, F.lit(0)).cast("bigint")
