"""Exact token counts from a histogram of encoded lengths.

The corpus is tokenized once and aggregated to one row per distinct length, at most sqrt(2T) + 1
rows for T tokens. All statistics come from suffix sums over those rows, with no corpus rescan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from doorstep.llm.arrays import split_batches
from doorstep.llm.encoding import BATCH_BYTES, broadcast_encoder
from doorstep.llm.frames import with_prefix_sums
from doorstep.scratch import materialize


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct token ``length`` of the ``text`` column.

    - ``n_docs``: number of documents of this length.
    - ``docs_at_least``, ``tokens_at_least``: documents of this length or more, and their tokens.
    - ``truncated_tokens``: total tokens if every document is truncated to this length.
    - ``quantile``: fraction of documents of this length or less.
    - ``total_docs``, ``total_tokens``: corpus totals.

    Null and empty texts have length 0, and long texts are encoded in full. Duplicate rows are all
    counted. Other columns are ignored. Empty input returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for chunk in split_batches(batches, "text", BATCH_BYTES):
            _, offsets = encoder.encode(chunk["text"])
            yield pa.record_batch({"length": np.diff(offsets)})

    lengths_df = docs.select(col("text").alias("text")).mapInArrow(
        count_tokens, "length long"
    )
    counts_df = materialize(
        lengths_df.groupBy("length").agg(count("*").alias("n_docs"))
    )
    length, n_docs = col("length"), col("n_docs")
    totals = counts_df.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    total_docs, total_tokens = (lit(value).cast("long") for value in totals)

    suffix_sums_df = with_prefix_sums(
        counts_df,
        [],
        -floor(sqrt(length)),
        [-length],
        docs=n_docs,
        tokens=length * n_docs,
    )
    longer_docs = col("docs")
    longer_tokens = col("tokens")
    return suffix_sums_df.select(
        "length",
        "n_docs",
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + length * n_docs).alias("tokens_at_least"),
        (total_tokens - longer_tokens + length * longer_docs).alias("truncated_tokens"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the ``kept_tokens`` and ``truncated_docs`` counts for each ``context_limit``."""
    limit = col("context_limit")
    longer_docs, longer_tokens = (
        zeroifnull(F.max(when(col("length") > limit, col(suffix_sum))))
        for suffix_sum in ("docs_at_least", "tokens_at_least")
    )
    distinct_limits = lit(sorted(set(limits))).cast("array<long>")
    return (
        histogram.withColumn("context_limit", explode(distinct_limits))
        .groupBy(limit)
        .agg(
            (F.max("total_tokens") - longer_tokens + limit * longer_docs).alias(
                "kept_tokens"
            ),
            longer_docs.alias("truncated_docs"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` that covers each ``share`` (0 to 1) of the documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares must lie between 0 and 1")
    # Use decimals to avoid floating-point error: 0.07 of 100 documents must be exactly 7.
    decimal_probs = lit([Decimal(str(p)) for p in set(probabilities)]).cast(
        "array<decimal(13, 12)>"
    )
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    return (
        histogram.withColumn("share", explode(decimal_probs))
        .filter(cumulative_docs >= col("share") * col("total_docs"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )
