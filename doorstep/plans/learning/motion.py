"""Activity classification and ride detection from phone motion data."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    floor,
    get,
    isnotnull,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from doorstep.functions.aggregates import share
from doorstep.functions.geo import great_circle_meters
from doorstep.functions.times import seconds_between, timestamp
from doorstep.plans.learning.fitting import (
    TRAINING_CUTOFF,
    features,
    log_amount,
    with_probability,
)
from doorstep.plans.rules import (
    filter_completed_in_person,
    get_latest_records,
    parse_ride_answer,
)
from doorstep.plans.tracking.tracks import previous_node_scans, build_tracks
from doorstep.scratch import materialize
from doorstep.sources.tables import read_table, read_tables

# Activity types that phones report when detection succeeds.
ACTIVITIES = ("still", "walking", "running", "on_bicycle", "in_vehicle")

_SPEED_CLASSES = 30
# Speeds above this threshold (m/s) are considered too fast for travel on foot.
_DRIVING_SPEED = 5.0


def _speed_bucket(speed: Column) -> Column:
    """Map a speed in m/s to a log-scale bucket, or -1 if the speed is unknown."""
    bucket = least(floor(8 * log1p(speed)), lit(_SPEED_CLASSES - 1))
    return when(speed >= 0, bucket).otherwise(-1)


def activity_type_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent node's activity from motion alone, for use when the phone reports none.

    Motion features are bucketed into a few thousand combinations. A decision tree is trained on one
    row per combination and label, weighted by node count. This uses every training node and keeps
    the fit deterministic.
    """
    nodes = read_table(spark, data_dir, "visit_path_nodes")
    measured_speed = try_divide(
        great_circle_meters("previous_lon", "previous_lat", "lon", "lat"),
        seconds_between("previous_at", "inserted_at"),
    )
    moving_flag = coalesce(col("is_moving").cast("int"), lit(-1))
    motion = materialize(
        build_tracks(nodes)
        .scan(nodes, **previous_node_scans())
        .select(
            col("id").alias("node_id"),
            "visit_id",
            (col("inserted_at") < timestamp(cutoff)).alias("is_past"),
            (array_position(lit(list(ACTIVITIES)), col("activity_type")) - 1).alias(
                "label"
            ),
            _speed_bucket(col("speed")).alias("reported"),
            _speed_bucket(measured_speed).alias("measured"),
            moving_flag.alias("moving"),
        )
    )
    feature_cols = [col(name) for name in ("reported", "measured", "moving")]
    training_df = (
        motion.filter("is_past and label >= 0").groupBy("label", *feature_cols).count()
    )
    training_df = materialize(
        training_df.repartition(1).sortWithinPartitions("label", *feature_cols)
    )

    scoring_df = motion.filter("not is_past").withColumn(
        "features", features(*feature_cols)
    )
    if training_df.isEmpty():
        scoring_df = scoring_df.withColumn("prediction", lit(None))
    else:
        tree = DecisionTreeClassifier(weightCol="count", maxDepth=6, seed=1)
        scoring_df = tree.fit(
            training_df.withColumn("features", features(*feature_cols))
        ).transform(scoring_df)
    activity = get(lit(list(ACTIVITIES)), col("prediction").cast("int"))
    return scoring_df.select(
        "node_id", "visit_id", activity.alias("predicted_activity")
    )


def transport_answer_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the probability that each visit included a ride or errand, with the helper's answer."""
    visits, nodes, records = read_tables(
        spark, data_dir, "visits", "visit_path_nodes", "visit_records"
    )
    visits = filter_completed_in_person(visits).filter(isnotnull("scheduled_for"))
    in_vehicle = col("activity_type") == "in_vehicle"
    is_fast = col("speed") > _DRIVING_SPEED
    feature_exprs = {
        "tracked": lit(1),
        "driving_share": sqrt(share(in_vehicle)),
        "fast_nodes": log_amount(count_if(is_fast)),
        "top_speed": log_amount(F.max("speed")),
        "odometer_range": log_amount(F.max("odometer") - F.min("odometer")),
    }
    visit_features = (
        build_tracks(nodes)
        .join(nodes, visits.select("visit_id", "started_at", "completed_at"))
        .filter(col("inserted_at").between(col("started_at"), col("completed_at")))
        .groupBy("visit_id")
        .agg(*[expr.alias(name) for name, expr in feature_exprs.items()])
    )
    examples = materialize(
        visits.join(visit_features, "visit_id", "left")
        .join(get_latest_records(records, "rating"), "visit_id", "left")
        .withColumn("transpo_response", parse_ride_answer("answers"))
        .select("visit_id", "scheduled_for", "transpo_response", *feature_exprs)
    ).withColumn("features", features(*map(col, feature_exprs)))
    before_cutoff = col("scheduled_for") < timestamp(cutoff)
    return with_probability(
        examples.filter(before_cutoff),
        examples.filter(~before_cutoff),
        "transpo_response",
        "ride_probability",
    ).select("visit_id", "transpo_response", "ride_probability")
