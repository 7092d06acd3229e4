"""Column expressions shared by every job: text normalisation, periods, safe ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order statuses that mean the purchase did not go through.
FAILED_STATUSES = ("canceled", "unavailable")
# Payment product types that buy a premium subscription.
PREMIUM_PRODUCTS = ("premium_no_trial", "trial_premium")


def norm(col: str | Column) -> Column:
    """Trimmed, lower-cased text, so ' iOS' and 'ios' are one value."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def norm_or_unknown(col: str | Column) -> Column:
    return F.coalesce(norm(col), F.lit("unknown"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def day_of(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp (the session zone is UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_of(ts: str | Column) -> Column:
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def week_of(ts: str | Column) -> Column:
    """Monday of the week."""
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "week")


def period_of(ts: str | Column, grain: str) -> Column:
    if grain == "day":
        return day_of(ts)
    if grain == "week":
        return week_of(ts)
    if grain == "month":
        return month_of(ts)
    raise ValueError(f"unknown grain {grain!r}")


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Start of the fixed-width UTC bucket holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_timestamp(F.lit(str(value)))


def is_buying(status: str | Column = "status") -> Column:
    """An order that went through: its status is not canceled or unavailable."""
    return ~norm(status).isin(*FAILED_STATUSES)


def is_completed(status: str | Column = "status", approved_at: str | Column = "approved_at") -> Column:
    """A paid order: approved and not canceled or unavailable."""
    a = F.col(approved_at) if isinstance(approved_at, str) else approved_at
    return a.isNotNull() & is_buying(status)


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL as a group like any other; the keys are those of ``left``."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(other, same, how).drop(*[f"_{k}" for k in keys])
