"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans.rules import CALENDAR_START

CALENDAR_DAYS = 10_000


def date_dimension_sql(
    start: date = CALENDAR_START, num_days: int = CALENDAR_DAYS
) -> str:
    """Return SQL for one row per day with calendar attributes, using ISO weeks (Monday start)."""
    return f"""
        SELECT date, trunc(date, 'week') AS week_date, trunc(date, 'month') AS month_date,
            trunc(date, 'quarter') AS quarter_date, trunc(date, 'year') AS year_date,
            day(date) AS day_of_month, dayname(date) AS day_of_week,
            weekofyear(date) AS week_of_year, month(date) AS month, monthname(date) AS month_name,
            quarter(date) AS quarter, year(date) AS year
        FROM (SELECT date_add(DATE '{start}', int(id)) AS date FROM range(0, {num_days:d}, 1, 1))"""


def date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, num_days: int = CALENDAR_DAYS
) -> DataFrame:
    return spark.sql(date_dimension_sql(start, num_days))
