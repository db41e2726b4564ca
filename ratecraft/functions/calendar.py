"""Calendar and payday columns of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.functions.columns import col_of

PAYDAY_OF_MONTH = 15  # paydays are the 15th and the last day of each month


def calendar_columns(d: str | Column = "date") -> list[Column]:
    """day_of_week (Monday 0), day_of_month, ISO week_of_year, month, year, day_of_year and 0/1 flags."""
    d = col_of(d)
    dow = F.weekday(d)
    return [
        dow.cast("int").alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.dayofyear(d).alias("day_of_year"),
        (dow >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"),
    ]


def payday_columns(d: str | Column = "date") -> list[Column]:
    """is_payday and days_to_nearest_payday (0 on a payday)."""
    d = col_of(d)
    mid = F.make_date(F.year(d), F.month(d), F.lit(PAYDAY_OF_MONTH))
    month_end = F.last_day(d)
    prev_end = F.date_sub(F.trunc(d, "month"), 1)
    nearest = F.least(
        F.abs(F.datediff(d, prev_end)), F.abs(F.datediff(d, mid)), F.abs(F.datediff(d, month_end))
    )
    return [
        ((F.dayofmonth(d) == PAYDAY_OF_MONTH) | (d == month_end)).cast("int").alias("is_payday"),
        nearest.cast("int").alias("days_to_nearest_payday"),
    ]
