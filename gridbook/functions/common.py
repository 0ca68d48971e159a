"""Shared Column helpers: run dates, keys, blanks, business-day counts, error lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default run time of every job: the day after the data ends, at noon.
DEFAULT_AS_OF = dt.datetime(2025, 1, 9, 12, 0)

MONEY = T.DecimalType(18, 2)

# Order statuses that are still open for validation.
OPEN_ORDER_STATUSES = ("NEW", "SEND_CUST", "UPDATE_ESCO")
# Account statuses of the cancellation family.
CANCEL_TYPE_STATUSES = ("CANCEL_PENDING", "CANCEL_SENT", "CANCELLED", "CANCELLED_NO_INVOICE", "CANCEL_REJECTED")
# Statuses that a drop or a reinstatement may act on besides the cancel family.
LIVE_OR_PENDING_STATUSES = ("ACTIVE", "ENROLL_SENT", "SENT_ESCO", "RESENT_ESCO", "HOLD")


def as_of_ts(as_of: dt.datetime) -> Column:
    """The run time as a timestamp without zone."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast(T.TimestampNTZType())


def as_of_date(as_of: dt.datetime) -> Column:
    """The calendar day of the run."""
    return F.lit(as_of.date())


def blank_to_null(col: Column | str) -> Column:
    """NULL when the text is empty or only white space, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c) == "", F.lit(None).cast(T.StringType())).otherwise(c)


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL, empty or white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.trim(c) == "")


def rtrim(col: Column | str) -> Column:
    """Trailing spaces removed (the comparison rule of the order tables)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c)


def weekdays_between(start: Column, end: Column) -> Column:
    """Number of Monday-to-Friday days in ``[start, end)``; 0 when ``end <= start``.

    Closed form, so it stays a codegen expression: whole weeks give five days
    each, and the partial week is counted from the weekday of ``start``.
    """
    n = F.datediff(end, start)
    weeks = F.floor(n / 7).cast("int")
    rem = (n - weeks * 7).cast("int")
    dow = F.weekday(start)  # Monday = 0 .. Sunday = 6
    first = F.greatest(F.lit(0), F.least(dow + rem, F.lit(5)) - dow)
    wrap = F.greatest(F.lit(0), dow + rem - 7)
    return F.when(n <= 0, F.lit(0)).otherwise(weeks * 5 + first + wrap)


def error_list(*checks: tuple[Column, str]) -> Column:
    """Array of the codes whose condition is true (unknown counts as false)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in checks]))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a dimension only after checking its row count.

    Settings and lookup tables are small by nature, but the bound is checked
    instead of assumed; beyond it the frame is returned unhinted and the planner
    picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def active_settings(market_settings: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Active market settings keyed by (esco_code, utility_code, commodity), size-checked for broadcast."""
    cols = ["esco_code", "utility_code", "commodity", *[c for c in columns if c not in ("esco_code", "utility_code", "commodity")]]
    s = market_settings.where(F.col("active_flag")).select(*cols)
    return bounded_broadcast(s, 10_000)


def with_settings(df: DataFrame, market_settings: DataFrame, columns: Iterable[str], active_only: bool = True) -> DataFrame:
    """Left join each row to its market settings (the active ones unless told otherwise); no row means every flag is off."""
    s = active_settings(market_settings if active_only else market_settings.withColumn("active_flag", F.lit(True)), columns)
    return df.join(s, ["esco_code", "utility_code", "commodity"], "left")


def spare_prefix(df: DataFrame) -> str:
    """Underscores that start no column of ``df``, for helper columns beside columns of any name."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))


def flag(col: str) -> Column:
    """A nullable boolean read as false when NULL."""
    return F.coalesce(F.col(col), F.lit(False))
