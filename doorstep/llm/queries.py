"""Audit reports that apply each operator to a directory of corpus tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from doorstep.llm.decontamination import mark_contamination
from doorstep.llm.encoding import vocabulary_path
from doorstep.llm.frames import coalesce_to_empty
from doorstep.llm.jaccard_join import find_near_duplicate_groups
from doorstep.llm.piece_lattice import PieceModel
from doorstep.llm.pieces import decode_pieces, sample_pieces
from doorstep.llm.quality import assess_quality
from doorstep.llm.secret_samples import generate_labelled_samples
from doorstep.llm.secret_scan import find_secrets, train_model
from doorstep.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from doorstep.llm.tables import read_corpus_table
from doorstep.llm.token_counts import length_histogram
from doorstep.llm.token_files import read_token_files, write_token_files
from doorstep.llm.warc import read_archives, write_archives
from doorstep.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Placeholder, since the pages table has no fetch timestamp.
_UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document count per token length and the tokens kept by truncating to it."""
    return length_histogram(
        _read_document_texts(spark, data_dir),
        vocabulary_path(BYTE_VOCABULARY, tokenizer_dir),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (four-word shingles, Jaccard threshold 0.85)."""
    return find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), width=4, threshold=0.85
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics and whether it passes line-first cleaning."""
    return assess_quality(_read_document_texts(spark, data_dir)).drop(
        "text", "clean_text"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return mark_contamination(_read_document_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    target = target or new_scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), target, _UNKNOWN_CAPTURE_TIME
    )
    return read_archives(spark, target).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids, then read them back and return offsets and checksums."""
    target = target or new_scratch_path(spark, "tokens")
    tokenizer_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    write_token_files(
        _read_document_texts(spark, data_dir), target, tokenizer_path, end_id=1
    )
    tokens_df = read_token_files(spark, target)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, and report their shards with a ninth in a new region."""
    text_bytes = coalesce_to_empty("text").cast("binary")
    doc_stats_df = _read_document_texts(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(
        doc_stats_df,
        "doc_id",
        build_uniform_tree(8),
        tie_breakers=["size", "text_crc32"],
    )
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), build_uniform_tree(9))
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    model = PieceModel(vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    return decode_pieces(
        sample_pieces(_read_document_texts(spark, data_dir), model), model
    ).select(
        "doc_id",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        col("decoded").eqNullSafe(col("text")).alias("round_trips"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document. The digest covers only known credential patterns.

    An assignment's span runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = _read_document_texts(spark, data_dir)
    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(
        docs, train_model(generate_labelled_samples(docs)), whole_assignments=True
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


JOBS = (
    token_length_histogram,
    near_duplicate_report,
    quality_report,
    contamination_report,
    archived_pages,
    stored_tokens,
    shard_placement,
    sampled_segmentations,
    secret_report,
)
