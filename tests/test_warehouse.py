import json
import shutil
from collections import Counter
from datetime import date, datetime
from functools import partial

import pandas as pd
import pytest
from pyspark.sql.functions import isnull, raise_error

from doorstep.plans.members.connections import pair_connection_metrics
from doorstep.plans.warehouse import models
from doorstep.plans.warehouse.audit import source_quality_audit
from doorstep.plans.warehouse.dates import date_dimension
from doorstep.plans.warehouse.exports import export_report
from doorstep.plans.warehouse.models import Model, warehouse_models_build
from doorstep.plans.warehouse.profiles import profile_coordinate_tables
from doorstep.plans.warehouse.staging import stage_source
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources.csv_files import read_csv_folder
from doorstep.sources.tables import SchemaError
from tests.support import assert_same_rows, write_tables


def test_date_dimension_matches_calendar(spark):
    rows = date_dimension(spark).collect()
    assert (len(rows), rows[0].date, rows[-1].date) == (
        10_000,
        date(2010, 1, 1),
        date(2037, 5, 18),
    )
    for day, *attributes in rows:
        quarter = (day.month + 2) // 3
        monday = date.fromordinal(day.toordinal() - day.weekday())
        starts = [
            monday,
            *[date(day.year, month, 1) for month in (day.month, 3 * quarter - 2, 1)],
        ]
        date_parts = [
            day.day,
            f"{day:%a}",
            day.isocalendar().week,
            day.month,
            f"{day:%b}",
        ]
        assert attributes == [*starts, *date_parts, quarter, day.year]


def test_selected_model_is_built_after_its_dependencies(spark, awkward_dir, tmp_path):
    selected_models = ["member_status_daily"]
    report = warehouse_models_build(
        spark, awkward_dir, str(tmp_path), models=selected_models
    )
    date_row, status_row = report.collect()
    assert (date_row.model, status_row.model) == (
        "date_dimension",
        "member_status_daily",
    )
    assert [path.name for path in tmp_path.iterdir()] == ["member_status_daily"]
    assert spark.table("member_status_daily").count() == status_row.control_count
    with pytest.raises(ValueError, match="choose models"):
        warehouse_models_build(spark, awkward_dir, models=["unheard_of"])


def test_failed_build_preserves_previous_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def build():
        report = warehouse_models_build(
            spark, awkward_dir, str(tmp_path), models=["tickets_wide"]
        )
        return report.first()

    expected_count = build().control_count
    failing = Model(
        lambda run: run.table("members").where(isnull(raise_error("id"))), "table"
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="USER_RAISED_EXCEPTION"
    ):
        patch.setitem(models.MODELS, "tickets_wide", failing)
        build()
    assert (
        StoredTable(spark, str(tmp_path / "tickets_wide")).read().count()
        == expected_count
    )
    assert build().control_count == expected_count


def test_new_session_reads_latest_build_from_catalog(
    spark, awkward_dir, tmp_path, schema
):
    empty_dir = write_tables(tmp_path / "empty")
    warehouse_models_build(
        spark, empty_dir, str(tmp_path), models=["tickets_wide"], schema=schema
    )
    report = warehouse_models_build(
        spark, awkward_dir, str(tmp_path), schema=schema
    ).collect()
    reader = spark.newSession()
    table_types = {"table": "EXTERNAL", "view": "VIEW"}
    for name, materialization, control_count in report:
        assert (
            reader.catalog.getTable(f"{schema}.{name}").tableType
            == table_types[materialization]
        )
        control_df = reader.table(f"{schema}.{name}").selectExpr(
            models.MODELS[name].control
        )
        assert control_df.first()[0] == control_count > 0


def test_view_reflects_source_growth(spark, awkward_dir, tmp_path, schema, tiny_slices):
    pair_connection_metrics(spark, write_tables(tmp_path), f"{schema}.pairs")
    for name in ("members", "visits"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path)
    view_df = spark.newSession().table(f"{schema}.pairs")
    assert_same_rows(view_df, pair_connection_metrics(spark, awkward_dir))


def test_daily_statuses_extend_beyond_date_dimension(spark, tmp_path):
    status_change = {
        "id": 1,
        "member_id": "m",
        "new_status": "active",
        "inserted_at": datetime(2037, 5, 17),
    }
    data_dir = write_tables(tmp_path, member_status_log=[status_change])
    warehouse_models_build(
        spark, data_dir, None, datetime(2037, 5, 21), ["member_status_daily"]
    )
    days = [row.date.day for row in spark.table("member_status_daily").collect()]
    assert sorted(days) == [17, 18, 19, 20]


def test_staged_source_is_queryable_by_name(spark, tmp_path, schema):
    source_df = spark.createDataFrame([(1, "x")] * 2, ["ID", "PHONE"])
    source_df.write.parquet(str(tmp_path / "calls.parquet"))
    stage_source(spark, str(tmp_path), "calls", ["phone"])
    assert [row.asDict() for row in spark.sql("from src_calls").collect()] == [
        {"id": 1}
    ] * 2
    stage_source(spark, str(tmp_path), "calls", schema=schema)
    assert spark.newSession().table(f"{schema}.src_calls").columns == ["id", "phone"]


def test_export_binds_parameters_and_replaces_previous_output(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "report.sql").write_text(
        "SELECT :label AS label, count(*) AS n FROM members;\n"
    )
    export = partial(
        export_report,
        spark,
        awkward_dir,
        str(tmp_path / "report.sql"),
        str(tmp_path / "csv"),
    )
    export({"label": "first"})
    label = ' it\'s, "the"\nsecond '
    assert export({"label": label}).collect() == [(label, 15)]
    with pytest.raises(ValueError, match="placeholder :label has no value"):
        export()
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 1


def test_audit_failure_counts_match_quarantined_rows(spark, awkward_dir, tmp_path):
    report = source_quality_audit(spark, awkward_dir, str(tmp_path)).collect()
    rejected = StoredTable(spark, str(tmp_path)).read().collect()
    assert Counter(row[:2] for row in rejected) == Counter(
        {r[:2]: r.failed_rows for r in report}
    )
    nodes = [
        json.loads(r.row)
        for r in rejected
        if r[:2] == ("visit_path_nodes", "bad_value")
    ]
    assert nodes and all(not node.get("lon") or not node.get("lat") for node in nodes)


def test_audit_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    invalid_pdf = pd.DataFrame({"id": [1], "visit_id": ["v"], "lon": ["east"]})
    invalid_pdf.to_parquet(tmp_path / "visit_path_nodes.parquet")
    with pytest.raises(
        SchemaError, match="lon should be double but is string; lat .* missing"
    ):
        source_quality_audit(spark, data_dir)


@pytest.mark.parametrize("kept_in", ["folder", "catalog"])
def test_coordinate_tables_are_discovered_by_column_name(spark, tmp_path, kept_in):
    sent_at = datetime(2022, 3, 13, 2, 30)
    gps_fixes = [
        (1.0, 10.0, sent_at),
        (3.0, 20.0, None),
        (None, 90.0, datetime(2030, 1, 1)),
    ]
    tables = {
        "fixes": (
            gps_fixes,
            "LATITUDE double, Longitude double, sent_at timestamp_ntz",
        ),
        "pings": ([(5,)], "latency_ms int"),
        "plain": ([(5,)], "flat int"),
    }
    location = str(tmp_path / "tables") if kept_in == "folder" else "app_tables"
    if kept_in == "catalog":
        spark.sql(f"create database {location} location '{tmp_path / 'tables'}'")
    for name, rows_and_schema in tables.items():
        writer = spark.createDataFrame(*rows_and_schema).write
        if kept_in == "folder":
            writer.parquet(f"{location}/{name}.parquet")
        else:
            writer.saveAsTable(f"{location}.{name}")

    report = profile_coordinate_tables(spark, location, str(tmp_path / "report"))
    assert sorted(report.collect()) == [
        ("fixes", 2, sent_at, sent_at, None, None, 2.0, 15.0),
        ("pings", 0, None, None, None, None, None, None),
    ]
    exported_df = read_csv_folder(spark, str(tmp_path / "report"))
    assert (exported_df.columns, exported_df.count()) == (report.columns, 2)
