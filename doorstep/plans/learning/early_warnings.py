"""Early warning models for staff: helper withdrawal risk and commute duration."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnotnull, isnull, lit, log, when

from doorstep.functions.times import hours_between, minutes_between, timestamp
from doorstep.operators.timeline import Timeline, last_known, running_count
from doorstep.plans.history.changes import read_deduplicated_changes
from doorstep.plans.history.staffing import ACCEPTED, WITHDREW, with_outcomes
from doorstep.plans.learning.fitting import (
    TRAINING_CUTOFF,
    features,
    log_amount,
    with_probability,
)
from doorstep.plans.rules import get_latest_records
from doorstep.scratch import materialize, materialize_if_needed
from doorstep.sources.tables import read_table, read_tables

# Smoothing prior for the withdrawal rate: new helpers start at one withdrawal in five acceptances.
_PRIOR_WITHDRAWALS, _PRIOR_ACCEPTANCES = 1, 5

# Commute times outside this range (in minutes) are time-tracking errors.
_SHORTEST_COMMUTE, _LONGEST_COMMUTE = 1.0, 180.0


def helper_cancel_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a helper withdraws from an accepted visit.

    Features are the visit's lead time and the helper's withdrawal rate, both as of acceptance.
    """
    events = read_table(spark, data_dir, "visit_events")
    timeline, events = read_deduplicated_changes(
        events, "helper_id", "action", "scheduled_for_after"
    )
    events = timeline.scan(events, scheduled_for=last_known("scheduled_for_after"))
    events = with_outcomes(timeline, events)
    events = materialize_if_needed(
        events.filter(col("action").isin(ACCEPTED, WITHDREW))
    )

    is_acceptance = col("action") == ACCEPTED
    has_helper = isnotnull("helper_id")
    helper_history = Timeline(events, ["helper_id"], ["inserted_at", "event_id"]).scan(
        events,
        acceptances=running_count(has_helper & is_acceptance),
        withdrawals=running_count(has_helper & ~is_acceptance),
    )
    withdrawal_rate = (col("withdrawals") + _PRIOR_WITHDRAWALS) / (
        col("acceptances") + _PRIOR_ACCEPTANCES
    )
    log_lead_hours = log_amount(hours_between("inserted_at", "scheduled_for"))
    examples = materialize(helper_history.filter(is_acceptance)).withColumns(
        {
            "features": features(
                log_lead_hours,
                log_lead_hours**2,
                isnull("scheduled_for"),
                log(withdrawal_rate),
            ),
            "withdrew": col("outcome") == WITHDREW,
        }
    )
    training_df = examples.filter(col("ended_at") < timestamp(cutoff))
    scoring_df = examples.filter(col("inserted_at") >= timestamp(cutoff))
    return with_probability(training_df, scoring_df, "withdrew", "risk").select(
        "event_id", "visit_id", "withdrew", "risk"
    )


def commute_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each commute's duration in minutes from its distance and the visit's scheduled hour.

    The target is log-transformed, so rush hour effects are multiplicative and the prediction is a
    typical duration that is not skewed by a few very long commutes.
    """
    visits, records = read_tables(spark, data_dir, "visits", "visit_records")
    minutes = minutes_between("commute_started_at", "started_at")
    valid_minutes = when(minutes.between(_SHORTEST_COMMUTE, _LONGEST_COMMUTE), minutes)
    log_miles = log_amount(col("commute_miles"))
    hour = F.hour("scheduled_for")
    commutes = materialize(
        visits.withColumnRenamed("id", "visit_id")
        .select("visit_id", "scheduled_for", valid_minutes.alias("actual_minutes"))
        .join(get_latest_records(records, "map_distance"), "visit_id")
        .dropna(subset=["scheduled_for", "commute_miles"])
    ).withColumns(
        {
            "features": features(
                log_miles, log_miles**2, *[hour == h for h in range(24)]
            ),
            "label": log("actual_minutes"),
        }
    )

    before_cutoff = col("scheduled_for") < timestamp(cutoff)
    training_df = commutes.filter(before_cutoff & isnotnull("label"))
    scoring_df = commutes.filter(~before_cutoff)
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scoring_df = scoring_df.withColumn("prediction", lit(min_label).cast("double"))
    else:
        scoring_df = (
            LinearRegression(regParam=0.005, solver="normal")
            .fit(training_df)
            .transform(scoring_df)
        )
    predicted_minutes = exp("prediction")
    clamped_minutes = (
        when(predicted_minutes < _SHORTEST_COMMUTE, _SHORTEST_COMMUTE)
        .when(predicted_minutes > _LONGEST_COMMUTE, _LONGEST_COMMUTE)
        .otherwise(predicted_minutes)
    )
    return scoring_df.select(
        "visit_id", "actual_minutes", clamped_minutes.alias("predicted_minutes")
    )
