"""Reproducible SentencePiece sampling for subword regularisation, and the matching decoder.

Encoding and decoding are both row-wise, so neither requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    substr,
    when,
    xxhash64,
)

from doorstep.functions import quoted
from doorstep.llm.arrays import (
    to_binary_array,
    chunk_ranges,
    flatten_bytes,
    lists,
    lengths_to_offsets,
)
from doorstep.llm.piece_lattice import PieceModel


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    key: str = "doc_id",
    seed: int = 0,
    alpha: float = 0.5,
) -> DataFrame:
    """Add ``piece_ids``, sampled from all segmentations of ``text`` that the vocabulary allows.

    An ``alpha`` of 0 samples uniformly; larger values converge on the best segmentation. The result
    depends only on the text, the row's ``key`` and ``seed``, never on partitioning or retries, so
    pass the epoch as the seed. Rows with the same key and text get the same pieces, and a null key
    is treated like any other value.

    Null text returns null, and empty text returns an empty array. Any other text is prefixed with
    SentencePiece's leading space and encoded without truncation. An existing ``piece_ids`` column
    is overwritten.
    """

    @arrow_udf("array<int>")
    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            for start, end in chunk_ranges(texts):
                ids, offsets = model.sample(
                    texts[start:end], seeds[start:end].to_numpy(), alpha
                )
                yield lists(ids, offsets, texts[start:end].is_null())

    text = col("text")
    prefixed_text = when(text == "", text).otherwise(concat(lit(" "), text))
    return docs.withColumn(
        "piece_ids", sample(prefixed_text, xxhash64(lit(seed), quoted(key)))
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the exact text that ``piece_ids`` was sampled from.

    Null ids decode to null, and control pieces produce no text. An out-of-vocabulary id raises an
    error. Invalid UTF-8 is replaced with U+FFFD. An existing ``decoded`` column is overwritten.
    """
    piece_bytes = model.spellings

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in chunk_ranges(batch):
                ids = batch[start:end]
                data, piece_offsets = flatten_bytes(piece_bytes.take(ids.flatten()))
                row_offsets = lengths_to_offsets(
                    pc.list_value_length(ids).fill_null(0).to_numpy()
                )
                yield pc.if_else(
                    ids.is_valid(),
                    to_binary_array(data, piece_offsets[row_offsets]),
                    None,
                )

    decoded = make_valid_utf8(decode("piece_ids").cast("string"))
    return df.withColumn(
        "decoded", substr(decoded, 1 + decoded.startswith(" ").cast("int"))
    )
