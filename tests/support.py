"""Helpers for writing test tables, running SQL statements and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.sources.tables import SCHEMAS, table_path

# Step distances may differ by one millimetre due to rounding. Other floats use a tight tolerance.
_METER_TOLERANCE = 0.0011


def sample_dir(name: str) -> str:
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{base_dir}/{name}"


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write source table rows to a single Parquet file, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to `data_dir`. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(Path(table_path(str(data_dir), name)), name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_key, [
            (v is None, round(v or 0, 6))
            for v, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    columns = actual.schema.names
    assert (
        columns == expected.schema.names
    ), f"columns {columns} != {expected.schema.names}"
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_match(name, a, b)
        }
        assert (
            not mismatches
        ), f"row {actual_row[:2]} differs as (actual, expected): {mismatches}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"


def _values_match(column: str, a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        tolerance = _METER_TOLERANCE if "meters" in column else 1e-9
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return type(a) is type(b) and a == b


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of an edge list by merging sets of nodes."""
    component_by_node: dict = {}
    for a, b in edges:
        component_a = component_by_node.setdefault(a, {a})
        component_b = component_by_node.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            component_by_node.update(dict.fromkeys(component_b, component_a))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
