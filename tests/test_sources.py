import json
import tracemalloc
from datetime import datetime

import pytest

from doorstep import files
from doorstep.sinks.stored_table import StoredTable
from doorstep.sources import file_scanners
from doorstep.sources.csv_files import combine_csv_files, read_csv_folder, write_csv
from doorstep.sources.json_extracts import ingest_json_extract
from tests.support import assert_same_rows

RUN_TIME = datetime(2022, 5, 1)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    input_dir = tmp_path / "in put"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("id,name\n1,Ann\n1,Ann\n")
    (input_dir / "b [copy].csv").write_text(
        '\N{BYTE ORDER MARK}"note, long",id\r\n"x\ny",2\r\n'
    )
    (input_dir / "c.csv").write_text("name,id,unit.price\n,3,007\n")
    (input_dir / "empty.csv").write_text("")
    (input_dir / "notes.txt").write_text("id\n99\n")

    combined_df = combine_csv_files(spark, str(input_dir), str(tmp_path / "all"))
    rows = [row.asDict() for row in combined_df.orderBy("id").collect()]
    rows = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    ann = {"id": "1", "name": "Ann"}
    assert rows == [
        ann,
        ann,
        {"id": "2", "note, long": "x\ny"},
        {"id": "3", "unit.price": "007"},
    ]
    deduped_df = combine_csv_files(
        spark, str(input_dir), str(tmp_path / "once"), drop_repeats=True
    )
    assert deduped_df.count() == 3


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        '"',
        '""',
        'a "b", c',
        "\\",
        '\\"',
        " x ",
        " ",
        "\t",
        "a\nb",
        "\n",
        "a\r\nb",
        "a\rb",
    ]
    values += ["#1", "null", "NaN", "é😀", "x" * 100_000, None]
    df = spark.createDataFrame(
        [(value, "id", value) for value in values], ["a", "b", "c"]
    )
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(read_csv_folder(spark, str(tmp_path / "csv")), df)


def test_blank_and_duplicate_csv_headers_are_renamed(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",name,name\n0,Ann,Lee\n1,Bo\n")
    df = read_csv_folder(spark, str(tmp_path))
    assert df.columns == ["unnamed_0", "name", "name.1"]
    assert df.collect() == [("0", "Ann", "Lee"), ("1", "Bo", None)]


def test_csv_headers_support_case_collisions_and_newlines(spark, tmp_path):
    (tmp_path / "export.csv").write_text('id,ID,id.1,"two\nlines"\n1,2,3,4\n')
    df = read_csv_folder(spark, str(tmp_path))
    assert df.first().asDict() == {
        "id": "1",
        "ID.1": "2",
        "id.1.1": "3",
        "two\nlines": "4",
    }


def test_single_column_csv_preserves_rows_with_empty_values(spark, tmp_path):
    (tmp_path / "export.csv").write_text('name\na\n""\n" "\nb\n')
    combined_df = combine_csv_files(spark, str(tmp_path), str(tmp_path / "_all"))
    assert combined_df.collect() == [("a",), (None,), (" ",), ("b",)]


@pytest.mark.parametrize(
    "row", ["1,a,EXTRA", '1,"a,b",,EXTRA', f'1,"{"x" * 50_000}",EXTRA'], ids=len
)
def test_csv_row_with_extra_fields_raises(spark, tmp_path, row):
    (tmp_path / "export.csv").write_text('id,n\n"short, but ""with"", commas"\n')
    assert read_csv_folder(spark, str(tmp_path)).count() == 1
    (tmp_path / "export.csv").write_text(f"id,n\n0,fine\n{row}\n")
    with pytest.raises(
        Exception, match="export.csv that begins with '1' has more fields"
    ):
        read_csv_folder(spark, str(tmp_path)).count()


def test_csv_overwrite_is_opt_in_and_deletes_no_files(spark, tmp_path):
    source = tmp_path / "export.csv"
    output = tmp_path / "_all"
    source.write_text("id\n1\n")
    combine_csv_files(spark, str(tmp_path), str(output))
    (output / "notes.csv").write_text("someone else's")
    source.write_text("name\nAnn\n")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        combine_csv_files(spark, str(tmp_path), str(output))
    replaced_df = combine_csv_files(spark, str(tmp_path), str(output), replace=True)
    assert replaced_df.collect() == [("Ann",)]
    assert {path.read_text() for path in output.glob("*.csv")} == {
        "name\nAnn\n",
        "someone else's",
    }
    assert [path.read_text() for path in output.glob("_replaced/*/*.csv")] == [
        "id\n1\n"
    ]


def test_folder_without_csv_files_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("id\n")
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, str(tmp_path))


def test_json_ingest_loads_valid_and_quarantines_invalid_records(
    spark, tmp_path, monkeypatch
):
    good = [
        {
            "id": " é ",
            "at": "2022-03-13T02:30:00.000001Z",
            "miles": 0.1,
            "done": True,
            "extra": 1,
        },
        {"id": "", "at": None, "miles": 3, "stops": 2},
        {"miles": 1e-300},
    ]
    # Synthetic invalid input: type mismatches and a truncated file.
    bad = [
        {"id": 5},
        {"at": "unknown"},
        {"miles": "3"},
        {"done": "true"},
        {"stops": 1.5},
        7,
        None,
    ]
    source, target, quarantine = (
        str(tmp_path / name) for name in ("in", "target", "quarantine")
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "mixed.json").write_text(
        json.dumps(bad[:3] + good + bad[3:], indent=1)
    )
    (tmp_path / "in" / "none.json").write_text("[]")
    (tmp_path / "in" / "cut.json").write_text('[{"id": "a"}, {"id"')
    schema = "id string, at timestamp_ntz, miles double, done boolean, stops int"

    def ingest(**options):
        return ingest_json_extract(
            spark, source, schema, target, quarantine, RUN_TIME, **options
        )

    loaded_df = ingest()
    assert loaded_df.columns == ["ID", "AT", "MILES", "DONE", "STOPS", "UPDATED_AT"]
    assert loaded_df.collect() == [
        (" é ", datetime(2022, 3, 13, 2, 30, 0, 1), 0.1, True, None, RUN_TIME),
        ("", None, 3.0, None, 2, RUN_TIME),
        (None, None, 1e-300, None, None, RUN_TIME),
    ]
    quarantine_table = StoredTable(spark, quarantine)
    errors = sorted(row.problems[0] for row in quarantine_table.read().collect())
    structural_errors = ["not a JSON array", "not a JSON object", "not a JSON object"]
    assert errors == ["at", "done", "id", "miles", *structural_errors, "stops"]

    def fail_target_commit(spark, path, text, publish=files.publish_text):
        if path.startswith(target):
            raise OSError("stopped by the test")
        publish(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(files, "publish_text", fail_target_commit)
        ingest()
    assert (ingest().count(), quarantine_table.read().count()) == (6, 16)
    assert (ingest(replace=True).count(), quarantine_table.read().count()) == (3, 8)


@pytest.mark.parametrize("characters", [1, 7, 1000])
def test_json_array_parsing_is_independent_of_chunk_size(
    tmp_path, monkeypatch, characters
):
    def split_array(text):
        (tmp_path / "array.json").write_text(text)
        return list(
            file_scanners.iter_json_array_elements(f"file:{tmp_path}/array.json")
        )

    monkeypatch.setattr(file_scanners, "_READ_CHARACTERS", characters)
    elements = [
        "1" * 40 + ".5e-3",
        "null",
        '"é\\"], ' + "x" * 50 + '\\u00e9"',
        '{"a": [{}, []]}',
    ]
    assert split_array(f" [\n{' , '.join(elements)}]\n") == elements
    assert split_array("[ ]") == []
    # Synthetic malformed arrays.
    for text in ["{}", "[1", "[1,]", "[,1]", "[1 2]", "[1] 2", '["open]', " "]:
        assert split_array(text) == [None]


def test_large_json_array_is_parsed_with_bounded_memory(tmp_path):
    (tmp_path / "large.json").write_text(json.dumps([{"note": "x" * 1000}] * 20_000))
    tracemalloc.start()
    count = sum(
        1 for _ in file_scanners.iter_json_array_elements(f"file:{tmp_path}/large.json")
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 20_000 and peak_bytes < 1_000_000
