"""A persistent positional inverted index with exact phrase and proximity search.

As in search engines, the index is partitioned by document: each task writes its documents' postings
as one segment, so a frequent term's posting list is spread across all segments. Searches fetch
posting lists by joining on the term, which does not require sorted storage. Building therefore
needs no shuffle or sort, and a task buffers one row group of postings regardless of input size.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collate,
    concat,
    count_distinct,
    explode,
    first,
    get,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from doorstep.functions import let
from doorstep.llm.frames import broadcast_if_small, coalesce_to_empty
from doorstep.scratch import materialize

# Words are delimited by non-alphanumeric ASCII characters. They are listed individually because
# Java uses a lookup table for single characters in a class, but tests ranges sequentially.
_WORD_DELIMITER_PATTERN = "[{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)
_WORDS_PER_CHUNK = 32
_POSTINGS_SCHEMA = "term int, doc_key bigint, position int"
# Positions are ascending, so delta encoding is smaller than dictionary encoding. Terms do need a
# dictionary; small row groups keep it under the 1 MB limit at which Parquet stops using it.
_SEGMENT_WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#position": "false",
    "parquet.block.size": str(8 * 2**20),
}


def tokenize_words(column: str) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text returns an empty array."""
    lowercased = translate(
        coalesce_to_empty(column), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowercased, _WORD_DELIMITER_PATTERN), "")


def count_words(column: str) -> Column:
    return size(_padded_words(column)).cast("long") - 2


def _padded_words(column: str) -> Column:
    """Split text into words, preserving case, with an empty string at each end of the array."""
    return split(
        concat(lit(" "), coalesce_to_empty(column), lit(" ")), _WORD_DELIMITER_PATTERN
    )


def _term(word: Column) -> Column:
    """Hash a word to its term id. Collisions only add candidates, which are verified later.

    The collation lowercases character by character, independent of locale.
    """
    lowercased = lower(collate(word, "UTF8_LCASE")).cast("binary")
    return F.hash(lowercased).bitwiseAND(0x7FFFFFFF)


def doc_key() -> Column:
    """Return a document's surrogate key. Unlike ``doc_id``, it is never null or ambiguous."""
    return xxhash64("doc_id", "text")


@dataclass(frozen=True)
class PositionalIndex:
    """Documents (``doc_id``, ``text``) and their word postings. Terms are stored as hashes."""

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word of every document and write the postings to a new directory."""
        words = docs.select(doc_key().alias("doc_key"), "text").select(
            "doc_key", posexplode(_padded_words("text")).alias("place", "word")
        )
        postings = words.filter(col("word") != "").select(
            _term(col("word")).alias("term"),
            "doc_key",
            (col("place") - 1).alias("position"),
        )
        postings.write.options(**_SEGMENT_WRITE_OPTIONS).parquet(path)
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Load an index previously built from the same documents."""
        return cls(docs, docs.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def search(
        self, phrases: DataFrame, slop: int = 0, max_probes: int = 2
    ) -> DataFrame:
        """Find all occurrences of the phrases, each given as a unique ``phrase_id`` and ``words``.

        A phrase matches at ``start`` if its first word is at that position and every other word is
        within ``slop`` positions of where an exact match would put it. The posting lists of its
        ``max_probes`` rarest terms are shifted by their offsets and intersected. The resulting
        candidates are verified against the text, so the long posting lists of common words are
        never shuffled. ``max_probes`` does not affect the result.

        Returns ``phrase_id``, ``doc_key``, ``doc_id``, ``start`` (zero-based word position) and
        ``length``. Overlapping matches are all returned, and duplicate document rows count once.
        An empty phrase has no matches.
        """
        probes = materialize(self._rarest_terms(phrases, max_probes))
        candidates = materialize(self._intersect(probes, slop))
        return self._verify(candidates, phrases, slop)

    def _rarest_terms(self, phrases: DataFrame, max_probes: int) -> DataFrame:
        terms = phrases.select(
            "phrase_id",
            least(size("words"), lit(max_probes)).alias("n_probes"),
            posexplode(transform("words", _term)).alias("offset", "term"),
        )
        vocabulary = broadcast_if_small(materialize(terms.select("term").distinct()))
        frequencies = (
            self.postings.join(vocabulary, "term", "left_semi").groupBy("term").count()
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            zeroifnull("count"), "offset"
        )
        return (
            terms.join(materialize(frequencies), "term", "left")
            .withColumn("rank", row_number().over(frequency_window))
            .withColumn("all_occur", isnotnull(first("count").over(frequency_window)))
            .filter(col("all_occur") & (col("rank") <= max_probes))
            .select("term", "phrase_id", "offset", "n_probes")
        )

    def _intersect(self, probes: DataFrame, slop: int) -> DataFrame:
        """Return candidate start positions with at least ``n_probes`` postings within ``slop``."""
        exact_start = col("position") - col("offset")
        max_shift = when(col("offset") == 0, 0).otherwise(slop)
        return (
            self.postings.join(broadcast_if_small(probes), "term")
            .withColumn(
                "start",
                explode(sequence(exact_start - max_shift, exact_start + max_shift)),
            )
            .filter(col("start") >= 0)
            .groupBy("phrase_id", "doc_key", "start", "n_probes")
            .count()
            .filter(col("count") >= col("n_probes"))
            .select("phrase_id", "doc_key", "start")
        )

    def _verify(
        self, candidates: DataFrame, phrases: DataFrame, slop: int
    ) -> DataFrame:
        """Verify candidates by looking up each word in the text chunk expected to contain it."""
        exact_pos = col("start") + col("offset")
        max_shift = when(col("offset") == 0, 0).otherwise(slop)
        expected_words = (
            candidates.join(phrases.select("phrase_id", "words"), "phrase_id")
            .withColumn("length", size("words"))
            .select("*", posexplode("words").alias("offset", "word"))
            .withColumn(
                "place", explode(sequence(exact_pos - max_shift, exact_pos + max_shift))
            )
            .withColumn("first", col("place") - pmod("place", _WORDS_PER_CHUNK))
        )
        match_columns = ["phrase_id", "doc_key", "doc_id", "start", "length"]
        return (
            expected_words.join(self._stretches(candidates), ["doc_key", "first"])
            .filter(get("stretch", col("place") - col("first")) == col("word"))
            .groupBy(*match_columns)
            .agg(count_distinct("offset").alias("n_found"))
            .filter(col("n_found") == col("length"))
            .select(*match_columns)
        )

    def _stretches(self, candidates: DataFrame) -> DataFrame:
        """Split candidate documents into short chunks, so no joined row carries a long text."""

        def build_chunk(words: Column, start: Column) -> Column:
            positions = sequence(start, start + _WORDS_PER_CHUNK - 1)
            chunk_words = transform(positions, lambda position: get(words, position))
            return struct(start.alias("first"), chunk_words.alias("stretch"))

        def split_into_chunks(words: Column) -> Column:
            starts = sequence(lit(0), size(words), lit(_WORDS_PER_CHUNK))
            return transform(starts, lambda start: build_chunk(words, start))

        candidate_keys = broadcast_if_small(
            materialize(candidates.select("doc_key").distinct())
        )
        return (
            self.docs.select(doc_key().alias("doc_key"), "doc_id", "text")
            .join(candidate_keys, "doc_key", "left_semi")
            .dropDuplicates(["doc_key"])
            .select(
                "doc_key",
                "doc_id",
                inline(let(tokenize_words("text"), split_into_chunks)),
            )
        )
