"""Null-safe semi and anti joins, and a salted join for skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from doorstep.session import get_shuffle_partitions

_SALTS_PER_TASK = 8


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match on all columns of ``keys_df``."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have no null-safe match on all columns of ``keys_df``."""
    return _filter_by_keys(df, keys_df, "left_anti")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join on ``key``, salted with a hash of ``spread_by`` to spread hot keys across tasks.

    Lookup rows are replicated once per salt in use, so only hot keys are heavily replicated.
    """
    salt = pmod(
        F.hash(spread_by), _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    salted = df.withColumn("_salt", salt)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"]).drop("_salt")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliases = {name: f"_key_{name}" for name in keys_df.columns}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(keys_df.withColumnsRenamed(aliases), conditions, how)
