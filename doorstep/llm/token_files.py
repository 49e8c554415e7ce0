"""Entropy-coded binary storage for token ids that supports parallel decoding.

Folder layout:

- ``frequencies/``: Parquet table of corpus-wide token frequencies, shared by all blocks.
- ``part-NNNNN.tokens``: blocks of whole documents. Files and blocks are sorted by ``doc_id``.
- ``index/``: Parquet table with one row per block: its location, document range and starting token
  offset. It is written last, so it also serves as the completion marker.

Block layout (little-endian): a ``_HEADER_FORMAT`` header, one ``_DOCUMENT_DTYPE`` entry per
document, the 64-bit state of each coder lane, the 32-bit encoded words, and a CRC-32 of all
preceding bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from doorstep import files
from doorstep.llm.arrays import (
    to_binary_array,
    split_batches,
    flatten_bytes,
    lengths_to_offsets,
)
from doorstep.llm.encoding import BATCH_BYTES, broadcast_encoder
from doorstep.llm.frames import with_prefix_sums
from doorstep.llm.rans import CorruptDataError, FrequencyTable, quantize
from doorstep.scratch import materialize, short_lived_scratch
from doorstep.session import get_shuffle_partitions
from doorstep.task_files import create_file, open_file

_MAGIC = b"TOK1"
# Magic bytes, CRC-32 of the frequency table, CRC-32 of the ids, document count, lane count.
_HEADER_FORMAT = "<4sIIII"
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "<u4"), ("n_tokens", "<u4")]
)
_FREQUENCIES_SCHEMA = "token_id long, frequency long"
_BLOCKS_SCHEMA = (
    "part long, file string, offset long, n_bytes long, n_docs long, n_tokens long, "
    "first_doc_id long, last_doc_id long"
)
_BLOCKS_PER_TASK = 64


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write to a new folder in ``doc_id`` order.

    Null and empty texts produce only ``end_id``. Documents are never split, so one longer than
    ``block_tokens`` produces an oversized block. Null document ids sort first. Rows with duplicate
    ids are all kept, ordered by a hash of their tokens. Other columns are ignored. Empty input
    produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    folder = files.require_empty_folder(spark, path)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    vocab_size = max(get_encoder().n_ids, end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for chunk in split_batches(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            packed = to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": packed})

    with short_lived_scratch():
        texts = docs.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
        encoded = materialize(
            texts.mapInArrow(tokenize, "doc_id long, ids binary"), compression="zstd"
        )
        frequencies = quantize(_count_ids(encoded, id_dtype, vocab_size))
        table = pa.table({"token_id": np.arange(vocab_size), "frequency": frequencies})
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/frequencies")
        blocks = materialize(
            _write_blocks(encoded, id_dtype, frequencies, folder, block_tokens)
        )
        index = with_prefix_sums(
            blocks, [], col("part"), [col("offset")], start=col("n_tokens")
        )
        index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A block that fails any of its checksums raises ``CorruptDataError``.
    """
    folder = files.qualify_path(spark, path)
    escaped_folder = files.escape_glob(folder)
    frequency_rows = (
        spark.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(f"{escaped_folder}/frequencies")
        .toArrow()
    )
    frequencies = frequency_rows.sort_by("token_id")["frequency"].to_numpy()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(frequencies)
        index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, blocks in groupby(index_entries, itemgetter("file")):
            with open_file(f"{folder}/{file_name}") as stream:
                for block in blocks:
                    content = stream.read_at(block["n_bytes"], block["offset"])
                    yield unpack_block(content, table, block["start"])

    index = spark.read.schema(f"{_BLOCKS_SCHEMA}, start long").parquet(
        f"{escaped_folder}/index"
    )
    n_blocks = index.count()
    n_partitions = max(
        min(n_blocks, get_shuffle_partitions(spark)), n_blocks // _BLOCKS_PER_TASK, 1
    )
    partitioned = index.repartitionByRange(n_partitions, "start").sortWithinPartitions(
        "start"
    )
    return partitioned.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_block(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, table: FrequencyTable
) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["id_is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = np.diff(offsets)
    states, words = table.encode(ids)
    checksums = table.checksum, zlib.crc32(ids.astype("<u4"))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, *checksums, len(documents), len(states)
    )
    body = b"".join(
        [header, documents.tobytes(), states.astype("<u8").tobytes(), words.tobytes()]
    )
    return body + struct.pack("<I", zlib.crc32(body))


def unpack_block(block: bytes, table: FrequencyTable, start: int) -> pa.RecordBatch:
    body = block[:-4]
    if not body.startswith(_MAGIC) or block[-4:] != struct.pack("<I", zlib.crc32(body)):
        raise CorruptDataError(
            f"the block at token {start} does not match its checksum"
        )
    _, table_checksum, ids_checksum, n_docs, n_lanes = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    if table_checksum != table.checksum:
        raise CorruptDataError(
            f"the block at token {start} was coded with other frequencies"
        )

    header_size = struct.calcsize(_HEADER_FORMAT)
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs, header_size)
    states = np.frombuffer(body, "<u8", n_lanes, header_size + documents.nbytes)
    words = np.frombuffer(
        body, "<u4", offset=header_size + documents.nbytes + states.nbytes
    )
    offsets = lengths_to_offsets(documents["n_tokens"])
    ids = table.decode(states, words, int(offsets[-1]))
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptDataError(f"the block at token {start} decodes to other ids")
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["id_is_null"] > 0
            ),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
    )


def _count_ids(encoded: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count each token id across all documents. Only one row per id is collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in split_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(chunk["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "token_id long, n long"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_blocks(
    encoded: DataFrame,
    id_dtype: np.dtype,
    frequencies: np.ndarray,
    folder: str,
    block_tokens: int,
) -> DataFrame:
    """Write one file per range partition of documents and return one metadata row per block."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = split_batches(batches, "ids", block_tokens * id_dtype.itemsize)
        if (first_block := next(blocks, None)) is None:
            return
        table = FrequencyTable(frequencies)
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:05}.tokens"
        with create_file(f"{folder}/{file_name}") as stream:
            for rows in chain([first_block], blocks):
                data, offsets = flatten_bytes(rows["ids"])
                ids, offset = data.view(id_dtype), stream.tell()
                stream.write(
                    pack_block(rows["doc_id"], ids, offsets // id_dtype.itemsize, table)
                )
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "file": [file_name],
                        "offset": [offset],
                        "n_bytes": [stream.tell() - offset],
                        "n_docs": [len(rows)],
                        "n_tokens": [len(ids)],
                        "first_doc_id": rows["doc_id"][:1],
                        "last_doc_id": rows["doc_id"][-1:],
                    }
                )

    # The hash breaks ties on doc_id and lets range partitioning split a heavily skewed id.
    sort_keys = ["doc_id", "tie_breaker"]
    partitioned = encoded.withColumn("tie_breaker", xxhash64("ids")).repartitionByRange(
        *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _BLOCKS_SCHEMA
    )
