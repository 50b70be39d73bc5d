"""Calendar attributes of a date, as built-in Spark expressions.

Names are full English names right-padded with blanks to 9 characters, the
length of the longest (Wednesday, September).  Day numbers run from 0 for
Sunday to 6 for Saturday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """0 for Sunday to 6 for Saturday (Spark's dayofweek gives Sunday 1)."""
    return (F.dayofweek(d) - 1).cast("smallint")


def day_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ")


def month_name(d: Column) -> Column:
    return F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ")


def is_weekend(d: Column) -> Column:
    return day_of_week(d).isin(0, 6)


def calendar_columns(d: Column) -> list[Column]:
    """The nine columns of the calendar dimension for date ``d``."""
    return [
        date_key(d).alias("time_id"),
        d.alias("full_date"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.month(d).cast("smallint").alias("month_num"),
        month_name(d).alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.year(d).cast("smallint").alias("year"),
        is_weekend(d).alias("is_weekend"),
    ]
