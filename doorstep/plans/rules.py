"""Business definitions that several jobs share."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from doorstep.functions.aggregates import is_true
from doorstep.functions.payloads import json_text

# Jobs never read the system clock. By default, they run as of the time of the source extract.
EXTRACT_TIME = datetime(2022, 5, 1)
LAST_FULL_DAY = date(2022, 4, 30)

# The first day of the reporting calendar.
CALENDAR_START = date(2010, 1, 1)

COMPLETED_STATES = ("completed", "reviewed")

# The transportation question that helpers answer when they rate a visit.
_RIDE_QUESTION = "Ride or errand given: "

# Maps each record kind to its source column in visit_records and its output alias.
_RECORD_VALUES = {
    "path": ("visit_distance", "path_meters"),
    "map_distance": ("commute_miles_one_way", "commute_miles"),
    "rating": ("additional_tasks_completed", "answers"),
}


def is_completed() -> Column:
    return col("state").isin(*COMPLETED_STATES)


def filter_completed_in_person(visits: DataFrame) -> DataFrame:
    """Return completed, non-virtual visits, with ``id`` renamed to ``visit_id``."""
    return visits.filter(is_completed() & ~col("is_virtual")).withColumnRenamed(
        "id", "visit_id"
    )


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Filter ``lookups`` or ``visit_records`` by the ``kind`` discriminator column."""
    return df.filter(col("kind").isin(*kinds))


def get_latest_records(records: DataFrame, *kinds: str) -> DataFrame:
    """Return the value of each visit's latest record of each kind, even if that value is null.

    The output columns are ``path_meters``, ``commute_miles`` and, for ratings, ``answers``.
    """

    def latest_value(kind: str) -> Column:
        source_col, output_col = _RECORD_VALUES[kind]
        sort_key = when(col("kind") == kind, struct("inserted_at", "id"))
        return max_by(source_col, sort_key).alias(output_col)

    return (
        filter_by_kind(records, *kinds)
        .groupBy("visit_id")
        .agg(*map(latest_value, kinds))
    )


def get_bonus_offers(records: DataFrame) -> DataFrame:
    return filter_by_kind(records, "bonus").select(
        "visit_id",
        col("id").alias("bonus_id"),
        col("inserted_at").alias("offered_from"),
        col("valid_until").alias("offered_until"),
        "amount_in_cents",
    )


def has_reported_ride(answers_col: str) -> Column:
    """Return whether any rating answer reports a ride or errand; false if there is no rating."""
    return is_true(col(answers_col).contains(_RIDE_QUESTION + "Y"))


def parse_ride_answer(answers_col: str) -> Column:
    """Parse a rating's ride answer as a boolean, or null if missing. "No" takes precedence."""
    answered_no = col(answers_col).contains(_RIDE_QUESTION + "NO")
    return when(answered_no, False).when(has_reported_ride(answers_col), True)


def get_account_roles(accounts: DataFrame) -> DataFrame:
    """Return the ``is_admin`` flag and owner (``account_helper_id``) for each ``account_id``."""
    return accounts.select(
        col("id").alias("account_id"),
        is_true(json_text("permissions", "admin") == "true").alias("is_admin"),
        col("helper_id").alias("account_helper_id"),
    )
