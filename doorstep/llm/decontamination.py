"""Benchmark contamination detection using n-gram matching against a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.functions import let
from doorstep.llm.frames import unique_column_name
from doorstep.llm.positional_index import (
    PositionalIndex,
    count_words,
    doc_key,
    tokenize_words,
)
from doorstep.scratch import materialize, materialize_steps, new_scratch_path


def mark_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Measure the overlap of each document's ``text`` with a benchmark (``item_id``, ``text``).

    Searches for every ``ngram_size``-word n-gram of each item, or the whole item if it is shorter.
    Words may be up to ``slop`` positions from their expected position. If no document ``index`` is
    given, a temporary one is built and released. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    - ``item_ids``: the distinct ids of the matched items, in ascending order.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` of all words.

    Null and empty texts have no words, and long texts are not truncated. Each input row produces
    one output row, scored on its own text even if its id is null or duplicated. Duplicate items
    count once. Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    Existing columns with the same names as the added ones are replaced.
    """
    spark = docs.sparkSession

    def find_hits() -> DataFrame:
        search_index = index or PositionalIndex.build(
            docs, new_scratch_path(spark, "postings")
        )
        return _find_ngram_hits(
            search_index,
            materialize(_build_benchmark_ngrams(benchmark_df, ngram_size)),
            slop,
        )

    join_key = unique_column_name(docs, "hit_key")
    hits_col = unique_column_name(docs, "hits")
    hits_df = materialize_steps(spark, find_hits).select(
        col("doc_key").alias(join_key), struct("n_hit", "item_ids").alias(hits_col)
    )
    n_hit = zeroifnull(col(hits_col)["n_hit"])
    contamination_cols = {
        "n_hit": n_hit,
        "item_ids": coalesce(col(hits_col)["item_ids"], array()),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
    }
    # Count words before the join so that the text is only shuffled if the caller selects it.
    keyed_df = docs.withColumns({join_key: doc_key(), "n_words": count_words("text")})
    return (
        keyed_df.join(hits_df, join_key, "left")
        .withColumns(contamination_cols)
        .drop(join_key, hits_col)
    )


def _build_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        length = least(size(words), lit(ngram_size))

        def get_ngram(start: Column) -> Column:
            return transform(sequence(start, start + length - 1), lambda i: words[i])

        return when(
            length > 0, transform(sequence(lit(0), size(words) - length), get_ngram)
        )

    ngrams_df = benchmark_df.select(
        "item_id", explode(let(tokenize_words("text"), build_ngrams)).alias("words")
    )
    return ngrams_df.withColumn("phrase_id", xxhash64("words"))


def _find_ngram_hits(
    index: PositionalIndex, ngrams_df: DataFrame, slop: int
) -> DataFrame:
    matches_df = materialize(
        index.search(ngrams_df.select("phrase_id", "words").distinct(), slop)
    )
    matched_positions = sequence("start", col("start") + col("length") - 1)
    hit_counts_df = (
        matches_df.select("doc_key", explode(matched_positions).alias("position"))
        .groupBy("doc_key")
        .agg(count_distinct("position").alias("n_hit"))
    )
    matched_items_df = (
        matches_df.select("doc_key", "phrase_id")
        .distinct()
        .join(ngrams_df.select("phrase_id", "item_id").distinct(), "phrase_id")
        .groupBy("doc_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return hit_counts_df.join(matched_items_df, "doc_key")
