"""Build shingle sets ordered by document frequency, for prefix filtering.

Texts are processed in blocks. Each block pre-aggregates its shingle counts, which are packed and
shuffled to hash buckets. Each bucket sums the counts and returns the totals of shared shingles to
each block. A shingle therefore costs one entry per block, however many documents contain it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from doorstep.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lists,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
)
from doorstep.scratch import materialize
from doorstep.session import setting

BLOCK_BYTES = 2 << 20
_SHINGLE_COUNTS_SCHEMA = "block long, bucket long, slots binary, counts binary"
_SHINGLE_SETS_SCHEMA = (
    "set_id long, size long, n_unshared long, scan_cost long, "
    "prefix array<long>, shingles array<long>"
)


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Materialize shingle sets from already materialized texts (``set_id``, ``text``, ``n_bytes``).

    Shingles are ordered rarest first. Two sets of Jaccard similarity ``threshold`` have their first
    two common shingles among the first ``size - ceil(threshold * size) + 2`` of each. Of those,
    ``n_unshared`` occur in no other set, and the rest form the ``prefix``. ``scan_cost`` is the sum
    of the prefix frequencies, and ``shingles`` is the full set. Both arrays are empty for a set
    that cannot match any other. Set ids should be consecutive across the stored files.
    """
    n_texts, n_bytes = texts.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    # A task holds either one block or an entry from every block. Both grow as sqrt(n_bytes).
    block_bytes = max(block_bytes, math.isqrt(n_bytes))
    n_blocks = n_bytes // block_bytes + 1
    # Frequencies are keyed by the 32 hash bits that follow the bucket bits. A collision inflates
    # the frequency of both shingles, which changes their order but does not affect the final
    # result.
    dropped_bits = 32 - (n_blocks // 2).bit_length()
    block = expr(f"set_id div {math.ceil(max(n_texts, 1) / n_blocks)}").alias("block")

    totals = (
        texts.select(block, "text")
        .mapInArrow(
            lambda batches: _count_shingles(batches, width, dropped_bits),
            _SHINGLE_COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_sum_shared_counts, _SHINGLE_COUNTS_SCHEMA)
    )

    def build_block_sets(block_texts: pa.Table, block_totals: pa.Table) -> pa.Table:
        shingles, offsets = hash_shingle_sets(
            block_texts["text"].combine_chunks(), width
        )
        counts = _frequencies(shingles >> dropped_bits, block_totals)
        columns = _compute_prefixes(shingles.view(np.int64), counts, offsets, threshold)
        return pa.table({"set_id": block_texts["set_id"], **columns})

    blocks = texts.select(block, "set_id", "text").groupBy("block")
    # Cap the Arrow batch size: default batches hold many blocks, each copied in the JVM and Python.
    with setting(
        texts.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        2 * block_bytes,
    ):
        return materialize(
            blocks.cogroup(totals.groupBy("block")).applyInArrow(
                build_block_sets, _SHINGLE_SETS_SCHEMA
            )
        )


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. A shingle is ``width``
    consecutive words, or all the words of a shorter text.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    text_indices = split.value_parent_indices().to_numpy()[is_word]
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that shingles never cross text boundaries and short texts fill one.
    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(text_indices)) + width * text_indices] = word_hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    hashes = padded[: starts[-1]]
    for step in range(1, width):
        hashes = splitmix64(hashes) + padded[step : step + starts[-1]]

    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    spans = zip(starts.tolist(), n_windows.tolist())
    sorted_hashes = np.concatenate(
        [np.sort(hashes[start : start + n]) for start, n in spans]
    )
    offsets = lengths_to_offsets(n_windows)
    is_first = np.ones(len(sorted_hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[offsets] = True
    return sorted_hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _count_shingles(
    batches: Iterator[pa.RecordBatch], width: int, dropped_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for start, end in pairwise(run_offsets(blocks)):
            keys = np.sort(
                hash_shingle_sets(batch["text"][start:end], width)[0] >> dropped_bits
            )
            key_offsets = run_offsets(keys)
            keys = keys[key_offsets[:-1]]
            bucket_offsets = run_offsets(keys >> 32)
            yield pa.record_batch(
                {
                    "block": np.full(len(bucket_offsets) - 1, blocks[start]),
                    "bucket": (keys[bucket_offsets[:-1]] >> 32).astype(np.int64),
                    "slots": to_binary_array(keys.astype("<u4"), bucket_offsets),
                    "counts": to_binary_array(
                        np.diff(key_offsets).astype("<u4"), bucket_offsets
                    ),
                }
            )


def _unpack_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slots, offsets = flatten_bytes(tallies["slots"].combine_chunks())
    counts, _ = flatten_bytes(tallies["counts"].combine_chunks())
    return slots.view("<u4"), counts.view("<u4"), offsets // 4


def _sum_shared_counts(tallies: pa.Table) -> pa.Table:
    slots, counts, offsets = _unpack_counts(tallies)
    _, slot_indices = np.unique(slots, return_inverse=True)
    totals = (
        np.bincount(slot_indices, counts)
        .clip(max=2**32 - 1)
        .astype("<u4")[slot_indices]
    )
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    shared_counts = (
        tallies.select(["block", "bucket"])
        .append_column("slots", to_binary_array(slots[is_shared], offsets))
        .append_column("counts", to_binary_array(totals[is_shared], offsets))
    )
    return shared_counts.filter(np.diff(offsets) > 0)


def _frequencies(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    slots, counts, offsets = _unpack_counts(totals)
    buckets = np.repeat(totals["bucket"].to_numpy().astype(np.uint64), np.diff(offsets))
    match_indices = pc.index_in(keys, pa.array((buckets << 32) | slots))
    return pa.array(counts).take(match_indices).fill_null(1).to_numpy()


def _compute_prefixes(
    shingles: np.ndarray, counts: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray | pa.Array]:
    sizes = np.diff(offsets)
    n_unshared = np.diff(lengths_to_offsets(counts == 1)[offsets])
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    can_match = (sizes > 0) & (sizes - n_unshared >= min_overlap)
    prefix_ends = np.where(
        can_match, np.minimum(sizes - min_overlap + 2, sizes), n_unshared
    )

    index_chunks = [np.zeros(0, np.int64)]
    for row in np.flatnonzero(can_match):
        frequency_order = np.argsort(
            counts[offsets[row] : offsets[row + 1]], kind="stable"
        )
        index_chunks.append(
            offsets[row] + frequency_order[n_unshared[row] : prefix_ends[row]]
        )
    prefix_indices = np.concatenate(index_chunks)
    prefix_offsets = lengths_to_offsets(prefix_ends - n_unshared)
    return {
        "size": sizes,
        "n_unshared": n_unshared,
        "scan_cost": np.diff(
            lengths_to_offsets(counts[prefix_indices])[prefix_offsets]
        ),
        "prefix": lists(shingles[prefix_indices], prefix_offsets),
        "shingles": lists(
            shingles[np.repeat(can_match, sizes)], lengths_to_offsets(sizes * can_match)
        ),
    }
