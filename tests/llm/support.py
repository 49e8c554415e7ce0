"""Test helpers for building small synthetic corpora and comparing results."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from importlib import resources

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep.llm.tables import SCHEMAS
from doorstep.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    " Leading and  double   spaces \n",
    "It's 12.5%, isn't it?... Yes,no.\r\nNEXT line",
    "ÉCOLE école école ΟΔΟΣ. İstanbul ﬁn ́x",
    "日本語のテキスト😀👩‍👩‍👧 \U0010ffff",
    "nul\x00byte no break line\x1f\x85",
    "a▁literal ▁ mark <s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|>.",
]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *[f"'clash' AS `{name}`" for name in column_names.split()]
    )


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(generate_words(word_count, seed)) + "."


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    query = (resources.files("doorstep.llm") / "sql" / f"{query_name}.sql").read_text()
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(query).to_arrow_table()
