"""Register results in the Spark catalog so that sessions without this library can query them.

A qualified name (``schema.name``) has the lifetime of the catalog: it persists with a metastore and
otherwise lasts until the application ends. The schema is created if missing. An unqualified name
is registered as a session-scoped temporary view.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from doorstep import files
from doorstep.functions import quoted


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a schema if it does not exist, by default in Spark's warehouse directory."""
    location_clause = (
        f"LOCATION {_quote_literal(files.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Register a query as a view, replacing any view or external table with that name."""
    if "." not in name:
        spark.sql(query).createOrReplaceTempView(name)
        return
    if _ensure_schema_and_get_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS {query}")


def publish_folder(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> None:
    """Register a Parquet folder as an external table, replacing anything published as ``name``."""
    df = spark.read.schema(schema).parquet(files.escape_glob(folder))
    if "." not in name:
        df.createOrReplaceTempView(name)
        return
    table = _quote_identifier(name)
    location = _quote_literal(folder)
    table_type = _ensure_schema_and_get_type(spark, name)
    columns = spark.catalog.listColumns(table) if table_type == "EXTERNAL" else []
    if [(column.name, column.dataType) for column in columns] == df.dtypes:
        # Switch readers to the new location atomically.
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        return
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}")
    spark.sql(
        f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet LOCATION {location}"
    )


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ensure_schema_and_get_type(spark: SparkSession, name: str) -> str | None:
    """Create the schema for ``name`` if needed and return the existing table's type, if any."""
    create_schema(spark, name.rpartition(".")[0])
    if not spark.catalog.tableExists(_quote_identifier(name)):
        return None
    table_type = spark.catalog.getTable(_quote_identifier(name)).tableType
    if table_type not in ("EXTERNAL", "VIEW"):
        raise FileExistsError(
            f"{name} is a managed table, and replacing it would delete its data"
        )
    return table_type
