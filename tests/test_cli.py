from datetime import date, datetime, time

import pytest

from doorstep import cli
from doorstep.jobs import JOBS
from doorstep.plans.tracking.load_audit import LoadSchedule
from doorstep.sinks.loads import DayRange


def parse(command):
    return cli.build_parser().parse_args(command.split())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_options_are_parsed_to_parameter_types():
    paths = "--data-dir d --target t"
    load = parse(f"load_tracking_report {paths} --run-time 2022-04-30T23:00 --days 2:5")
    assert (load.run_time, load.days) == (datetime(2022, 4, 30, 23), DayRange(2, 5))
    backfill = f"load_visit_nodes {paths} --run-date 2022-04-30 --days "
    assert parse(backfill + "7").days == DayRange(0, 7)
    assert parse(backfill + "2022-01-01").days == date(2022, 1, 1)
    with pytest.raises(SystemExit):
        parse(backfill + "5:2")


def test_parses_schedule_and_placeholder_value_lists():
    audit = parse(
        "load_window_audit --data-dir d --run-time 2022-05-01 --loads nightly,2,04:21"
    )
    assert audit.loads == [LoadSchedule("nightly", 2, time(4, 21))]
    export = parse(
        "export_report --data-dir d --sql-file f --output o --values a=1 b=x=y"
    )
    assert dict(export.values) == {"a": "1", "b": "x=y"}


@pytest.mark.parametrize("given", ["--target t", "--run-time 2022-05-01"])
def test_build_requires_target_and_run_time(given):
    with pytest.raises(SystemExit):
        parse(f"visit_flow_events --data-dir d {given}")


def test_writes_result_to_requested_parquet_path(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output = str(tmp_path / "out")
    sql = "select count(*) as members from members"
    cli.main(
        [
            "query_sources",
            "--data-dir",
            awkward_dir,
            "--sql",
            sql,
            "--to-parquet",
            output,
        ]
    )
    assert spark.read.parquet(output).collect() == [(15,)]
