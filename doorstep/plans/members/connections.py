"""Connection metrics for members and their preferred helpers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    substr,
    when,
)

from doorstep.functions.text import count_label
from doorstep.functions.times import month_start
from doorstep.operators.components import connected_components
from doorstep.operators.slices import KeySlices
from doorstep.plans.rules import (
    COMPLETED_STATES,
    filter_completed_in_person,
    is_completed,
)
from doorstep.scratch import materialize_if_needed
from doorstep.sinks.publishing import publish_view
from doorstep.sources.tables import read_tables, table_relation

PAIR_KEYS = ["member_id", "helper_id"]

# A published view is static SQL, so it cannot sample for hot keys. To limit skew, its windows are
# partitioned by day, and daily aggregates supply the values needed from other days. All of a pair's
# connections come from a single member row.
_CONNECTION_METRICS_SQL = """
    WITH done AS (
        SELECT id, member_id, helper_id, completed_at, date(completed_at) AS day FROM {visits}
        WHERE state IN {done_states} AND NOT is_virtual AND member_id IS NOT NULL
    ), pair_days AS (
        SELECT member_id, helper_id, day, count(*) AS visits,
            min(completed_at) AS first_at, max(completed_at) AS last_at
        FROM done GROUP BY ALL
    ), carries AS (
        SELECT member_id, helper_id, day, member_resumes_at,
            (sum(visits) OVER of_pair) - visits AS earlier_visits,
            lead(first_at) OVER of_pair AS pair_resumes_at
        FROM (
            SELECT *, min(first_at) OVER (PARTITION BY member_id ORDER BY day DESC
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS member_resumes_at
            FROM pair_days WHERE day IS NOT NULL
        )
        WINDOW of_pair AS (PARTITION BY member_id, helper_id ORDER BY day)
    ), within_days AS (
        SELECT *, row_number() OVER of_pair AS place,
            lead(completed_at) OVER of_pair AS pair_next_at
        FROM (
            SELECT *, lead(completed_at) OVER (
                PARTITION BY member_id, day ORDER BY completed_at, id) AS member_next_at
            FROM done WHERE day IS NOT NULL
        )
        WINDOW of_pair AS (PARTITION BY member_id, day, helper_id ORDER BY completed_at, id)
    ), connections AS (
        SELECT id AS member_id, inline(array_compact(favorite_helpers)) FROM {members}
    ), at_connecting AS (
        SELECT member_id, helper_id, valid_from,
            earlier_visits + place AS visits_completed_at_connect,
            coalesce(pair_next_at, pair_resumes_at) AS first_completed_at_after_connection
        FROM within_days
        JOIN (SELECT DISTINCT member_id, helper_id, valid_from FROM connections)
            USING (member_id, helper_id)
        JOIN carries USING (member_id, helper_id, day)
        WHERE valid_from BETWEEN completed_at
            AND coalesce(member_next_at, member_resumes_at, TIMESTAMP_NTZ '9999-09-09')
    ), totals AS (
        SELECT member_id, helper_id, sum(visits) AS visits,
            max(last_at) AS latest_visit_completed_at
        FROM pair_days GROUP BY ALL
    )
    SELECT member_id, helper_id, valid_from, valid_to, zeroifnull(visits) AS completed_visits,
        if(visits >= 3, '≥3', string(zeroifnull(visits))) AS completed_visits_grouping,
        latest_visit_completed_at, first_completed_at_after_connection, visits_completed_at_connect,
        connection_rank
    FROM (
        SELECT *, bigint(dense_rank() OVER (
            PARTITION BY member_id, helper_id ORDER BY valid_from NULLS LAST)) AS connection_rank
        FROM connections
    )
    LEFT JOIN totals USING (member_id, helper_id)
    LEFT JOIN at_connecting USING (member_id, helper_id, valid_from)"""


def explode_connections(members: DataFrame) -> DataFrame:
    """Return one row per entry in each member's list of preferred helpers."""
    entries = inline(array_compact("favorite_helpers"))
    return members.select(col("id").alias("member_id"), entries)


def connection_metrics_sql(members: str, visits: str) -> str:
    """Build the SQL for each connection's completed visit metrics, overall and at connection time.

    Connection-time metrics are null unless the member's latest visit at that time was with the
    connected helper.
    """
    return _CONNECTION_METRICS_SQL.format(
        members=members, visits=visits, done_states=COMPLETED_STATES
    )


def pair_connection_metrics(
    spark: SparkSession, data_dir: str, view: str = "pair_connection_metrics"
) -> DataFrame:
    """Publish a view of completed visit metrics for each preferred helper connection.

    A qualified ``view`` name (``schema.name``) persists beyond the session.
    """
    sources = [table_relation(spark, data_dir, name) for name in ("members", "visits")]
    publish_view(spark, view, connection_metrics_sql(*sources))
    return spark.table(view)


def favorite_connection_effect(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compare visit counts in the ``days`` before and after each preferred pair first connected."""
    members, visits = read_tables(spark, data_dir, "members", "visits")
    pairs = materialize_if_needed(
        explode_connections(members)
        .groupBy(*PAIR_KEYS)
        .agg(F.min("valid_from").alias("connected"))
        .dropna()
    )
    visits = (
        filter_completed_in_person(visits)
        .select(*PAIR_KEYS, "visit_id", "completed_at")
        .dropna()
    )
    offset = col("completed_at") - col("connected")
    max_offset = timedelta(days=days)
    is_prior = col("completed_at") <= col("connected")
    visit_counts = (
        KeySlices(visits, PAIR_KEYS, ["visit_id"])
        .join(visits, pairs)
        .groupBy(*PAIR_KEYS)
        .agg(
            count_if(is_prior).alias("prior"),
            count_if(is_prior & (offset > -max_offset)).alias("before"),
            count_if(~is_prior & (offset <= max_offset)).alias("after"),
        )
    )
    return (
        pairs.join(visit_counts, PAIR_KEYS, "left")
        .fillna(0)
        .groupBy(
            month_start("connected").alias("connect_month"),
            count_label("prior").alias("prior_visits"),
        )
        .agg(
            count("*").alias("pair_count"),
            F.sum("before").alias("visits_before"),
            F.sum("after").alias("visits_after"),
            count_if(col("after") > 0).alias("returning_pairs"),
        )
    )


def care_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the member-helper graph of completed visits and preferences."""
    members, visits = read_tables(spark, data_dir, "members", "visits")
    pairs = (
        visits.filter(is_completed())
        .select(*PAIR_KEYS)
        .union(explode_connections(members).select(*PAIR_KEYS))
    )
    # Member and helper IDs can collide, so prefix each node ID with a letter for its role.
    edges = pairs.selectExpr("'m' || member_id as a", "'h' || helper_id as b")
    is_member = col("node").startswith("m")
    person_id = substr("node", lit(2))
    node_components = connected_components(edges)
    networks = node_components.groupBy("component").agg(
        F.min(when(is_member, person_id)).alias("network_id"),
        count_if(is_member).alias("network_members"),
        count_if(~is_member).alias("network_helpers"),
    )
    return node_components.join(materialize_if_needed(networks), "component").select(
        when(is_member, "member").otherwise("helper").alias("role"),
        person_id.alias("person_id"),
        *networks.columns[1:],
    )
