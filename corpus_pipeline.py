"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, struct, when

from doorstep.functions import quoted
from doorstep.llm.decontamination import mark_contamination
from doorstep.llm.encoding import vocabulary_path
from doorstep.llm.jaccard_join import drop_near_duplicates
from doorstep.llm.piece_lattice import PieceModel
from doorstep.llm.pieces import sample_pieces
from doorstep.llm.quality import assess_quality
from doorstep.llm.queries import PIECE_VOCABULARY
from doorstep.llm.secret_samples import generate_labelled_samples
from doorstep.llm.secret_scan import find_secrets, redact, train_model
from doorstep.llm.tables import read_corpus_table
from doorstep.scratch import materialize, release


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop null, short, repetitive or heavily filtered documents."""
    return _unpack_metadata(
        assess_quality(_pack_metadata(docs)).filter("kept"), docs, col("clean_text")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the smallest id) per near-duplicate group, and all texts without words."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap the benchmark. Null texts are kept."""
    flagged_df = mark_contamination(
        _pack_metadata(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged_df.filter(~col("contaminated")), docs, col("text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets, keeping all rows. Null and secret-free texts are unchanged."""
    scanned_df = find_secrets(
        _pack_metadata(docs), train_model(generate_labelled_samples(docs))
    )
    return _unpack_metadata(scanned_df, docs, redact(col("text"), col("secrets")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled ``piece_ids`` (null for null text), keeping all rows."""
    encoded_df = sample_pieces(docs, PieceModel(vocabulary_path(PIECE_VOCABULARY)))
    return encoded_df.drop("text").withColumn(
        "n_pieces", array_size("piece_ids").cast("long")
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = source_df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_df = materialize(stage(spark, docs, sf_dir)), docs
        if previous_df is not source_df:
            release(previous_df)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack the non-text columns into a struct so that operators cannot overwrite them."""
    metadata_cols = [quoted(name) for name in docs.columns if name.lower() != "text"]
    return docs.select("doc_id", "text", struct(*metadata_cols).alias("others"))


def _unpack_metadata(
    packed_df: DataFrame, original_df: DataFrame, text: Column
) -> DataFrame:
    """Restore the original columns with new text, recomputing ``n_chars`` for changed rows."""
    columns = {name.lower(): col("others")[name] for name in original_df.columns}
    columns["text"] = new_text = col("new_text")
    if "n_chars" in columns:
        text_changed = new_text != col("text")
        columns["n_chars"] = when(text_changed, length(new_text)).otherwise(
            columns["n_chars"]
        )
    output_cols = [columns[name.lower()].alias(name) for name in original_df.columns]
    return packed_df.withColumn("new_text", text).select(*output_cols)
