"""Column expressions shared by several jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def lit_ts(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is applied."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def day_bounds(as_of: dt.datetime | str) -> tuple[dt.datetime, dt.datetime]:
    """Midnight of ``as_of``'s date and the following midnight (half-open day)."""
    start = dt.datetime.combine(as_datetime(as_of).date(), dt.time())
    return start, start + dt.timedelta(days=1)


#: The partition column of a table stored by day, by the time column that it follows.
DAY_COLUMNS = {"created_at": "created_date", "invoice_date": "invoice_day"}


def between_times(rows: DataFrame, column: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Rows from ``start`` on and before ``end``; of a table stored by day, only those days are read."""
    day = DAY_COLUMNS[column]
    if start is not None:
        rows = rows.filter(F.col(column) >= lit_ts(start))
        rows = rows.filter(F.col(day) >= F.lit(start.date())) if day in rows.columns else rows
    if end is not None:
        rows = rows.filter(F.col(column) < lit_ts(end))
        rows = rows.filter(F.col(day) <= F.lit(end.date())) if day in rows.columns else rows
    return rows


def report_status(q0: Column, r: Column) -> Column:
    """Four-level status of the inventory report; first match wins.

    ``q0 = 0`` is out of stock, ``q0 <= r/2`` (exact halves, so ``2*q0 <= r``)
    critical, ``q0 <= r`` low, anything else OK. Negative stock is Critical.
    """
    return (F.when(q0 == 0, F.lit("Out of Stock"))
            .when(q0.cast("long") * 2 <= r, F.lit("Critical"))
            .when(q0 <= r, F.lit("Low"))
            .otherwise(F.lit("OK")))


def reorder_status(q0: Column, r: Column) -> Column:
    """Three-level status of the stock-level screens; first match wins.

    ``q0 <= r`` is Critical, ``q0 <= 1.5*r`` (exact, so ``2*q0 <= 3*r``) Low,
    otherwise OK. On hand equal to the reorder level is Critical here but Low
    in the inventory report.
    """
    return (F.when(q0 <= r, F.lit("Critical"))
            .when(q0.cast("long") * 2 <= r.cast("long") * 3, F.lit("Low"))
            .otherwise(F.lit("OK")))


def report_status_filter(status: str | None, q0: Column, r: Column) -> Column | None:
    """Predicate of the report's status filter; ``None`` when it filters nothing.

    Low keeps ``0 < q0 <= r`` (so Critical rows too), Critical ``0 < q0 <= r/2``,
    OK ``q0 > r`` and OutOfStock ``q0 = 0``. Negative stock matches none.
    """
    if status == "Low":
        return (q0 > 0) & (q0 <= r)
    if status == "Critical":
        return (q0 > 0) & (q0.cast("long") * 2 <= r)
    if status == "OK":
        return q0 > r
    if status == "OutOfStock":
        return q0 == 0
    return None


def money(col: Column) -> Column:
    """Round half up to cents as ``decimal(18,2)``."""
    return F.round(col, 2).cast(MONEY)


def is_blank(col: Column) -> Column:
    """Null, empty or only white space, blanks of any script included."""
    return col.isNull() | (F.regexp_replace(col, r"[\s\p{Z}\x1C-\x1F\x85]", "") == "")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 (never null) when none."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("long")


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)
