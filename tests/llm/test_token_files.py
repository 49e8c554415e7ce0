import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from doorstep.llm.encoding import vocabulary_path
from doorstep.llm.queries import WORD_VOCABULARY, stored_tokens
from doorstep.llm.rans import CorruptDataError, FrequencyTable, quantize
from doorstep.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from doorstep.session import setting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, sample_dir


def pack_token_ids(texts, end_id):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def build_frequency_table(symbols):
    return FrequencyTable(quantize(np.bincount(symbols, minlength=1)))


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 10_007])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_symbols_round_trip(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.3, count) % alphabet
    table = build_frequency_table(symbols)
    assert table.decode(*table.encode(symbols), count).tolist() == symbols.tolist()


def test_encoded_size_is_within_three_percent_of_entropy():
    symbols = np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_000
    states, words = build_frequency_table(symbols).encode(symbols)
    entropy_bytes = -np.log2(np.bincount(symbols)[symbols] / len(symbols)).sum() / 8
    assert states.nbytes + words.nbytes < 1.03 * entropy_bytes


def test_unpack_block_detects_corruption():
    ids = np.arange(40) % 7
    table = build_frequency_table(ids)
    block = pack_block(pa.array([5, None]), ids, np.array([0, 10, 40]), table)
    assert unpack_block(block, table, 100).select([0, 1, 2]).to_pydict() == {
        "doc_id": [5, None],
        "start": [100, 110],
        "n_tokens": [10, 30],
    }
    for i in range(len(block)):
        for corrupt_block in (
            block[:i],
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
        ):
            with pytest.raises(CorruptDataError):
                unpack_block(corrupt_block, table, 0)
    with pytest.raises(CorruptDataError, match="other frequencies"):
        unpack_block(block, build_frequency_table(np.arange(7)), 0)


@pytest.mark.parametrize("end_id", [1, 100_000])
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 0),
        *[generate_text(n, n) for n in range(60)],
    ]
    doc_ids = [(37 * n) % len(texts) - 5 for n in range(len(texts))] + [
        None,
        None,
        3,
        3,
        2**62,
    ]
    texts += ["no id", "none either", "twice", "twice", "last"]
    docs = with_conflicting_columns(
        documents(spark, zip(doc_ids, texts)), "ids start tie_breaker"
    )
    output_dir = tmp_path / "odd [name] 100%"
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_files(
            docs, str(output_dir), vocabulary_path(WORD_VOCABULARY), end_id, 200
        )

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        zip(doc_ids, pack_token_ids(texts, end_id))
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in rows[:-1]]),
    ]

    first_file, *other_files = sorted(output_dir.glob("*.tokens"))
    assert other_files
    first_file.write_bytes(first_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path(WORD_VOCABULARY), 1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_report_matches_reference_tokenizer_on_sample_data(spark):
    docs = sorted(
        read_rows(sample_dir("sf0.001"), "documents"), key=lambda row: row["doc_id"]
    )
    expected_rows, start = [], 0
    for row, packed_ids in zip(docs, pack_token_ids([row["text"] for row in docs], 1)):
        expected_rows.append(
            (row["doc_id"], start, len(packed_ids) // 4, zlib.crc32(packed_ids))
        )
        start += len(packed_ids) // 4
    assert to_multiset(stored_tokens(spark, sample_dir("sf0.001"))) == to_multiset(
        expected_rows
    )
