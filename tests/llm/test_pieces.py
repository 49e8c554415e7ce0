import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from doorstep.llm.encoding import vocabulary_path
from doorstep.llm.piece_lattice import PieceModel
from doorstep.llm.pieces import decode_pieces, sample_pieces
from doorstep.llm.queries import PIECE_VOCABULARY, sampled_segmentations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, sample_dir


@pytest.fixture(scope="module")
def model():
    return PieceModel(vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))


def all_segmentations(text, processor):
    if not text:
        yield ()
    for size in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:size])) != processor.unk_id():
            yield from (
                (piece_id, *rest) for rest in all_segmentations(text[size:], processor)
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
@pytest.mark.parametrize("text", [" there", " a  été."])
def test_sampled_segmentations_match_exact_distribution(model, library, text, alpha):
    num_samples = 100_000
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, num_samples)
    ids, offsets = model.sample(pa.array([text] * num_samples), seeds, alpha)
    observed = Counter(
        tuple(ids[start:end].tolist()) for start, end in pairwise(offsets)
    )

    paths = list(all_segmentations(text.replace(" ", "▁"), library))
    weights = [math.exp(alpha * model.log_weights[list(path)].sum()) for path in paths]
    assert set(observed) <= set(paths)
    for path, weight in zip(paths, weights):
        expected = num_samples * weight / sum(weights)
        assert abs(observed[path] - expected) <= 4.5 * math.sqrt(expected) + 2


@given(st.lists(st.text(min_size=1), min_size=1))
@settings(deadline=None, database=None)
def test_sentencepiece_decodes_samples_to_original_text(model, library, texts):
    ids, offsets = model.sample(
        pa.array([f" {text}" for text in texts]), np.arange(len(texts)), 0.1
    )
    assert [
        library.decode(ids[start:end].tolist()) for start, end in pairwise(offsets)
    ] == texts


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(500_000, 0),
        "a" * 50_000,
        " " * 50_000,
        "語" * 200_000,
        "end",
    ]
    rows = [*enumerate(texts), (None, "no key"), (1, "twice"), (1, "twice")]
    docs = with_conflicting_columns(
        documents(spark, rows).coalesce(1), "piece_ids decoded a.b"
    )
    decoded_df = decode_pieces(sample_pieces(docs, model), model)
    assert to_multiset(decoded_df.select("doc_id", "decoded")) == to_multiset(rows)
    assert decoded_df.select("piece_ids").take(2) == [(None,), ([],)]


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model):
    def collect_samples(docs, seed=0):
        return {
            (row.doc_id, *row.piece_ids)
            for row in sample_pieces(docs, model, seed=seed).collect()
        }

    docs = documents(spark, [(n % 20, generate_text(100, 0)) for n in range(40)])
    baseline = collect_samples(docs.coalesce(1))
    assert len(baseline) == len({row[1:] for row in baseline}) == 20
    assert collect_samples(docs.repartition(3)) == baseline
    assert not collect_samples(docs, seed=1) & baseline


def test_decode_handles_control_tokens_and_invalid_utf8(spark, model, library):
    ids = [[1, *library.encode("Hi there"), 2], [library.piece_to_id("<0xFF>")]]
    rows = decode_pieces(
        create_df(spark, zip(ids), "piece_ids array<int>"), model
    ).collect()
    assert [row.decoded for row in rows] == ["Hi there", "�"]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(sample_pieces(documents(spark, []), model), model).collect() == []
    )


def test_report_encodes_all_sample_documents(spark, library):
    rows = sampled_segmentations(spark, sample_dir("sf0.001")).collect()
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(sample_dir("sf0.001"), "documents")
    }
    assert {row.doc_id: library.decode(row.piece_ids) for row in rows} == texts
    assert all(row.round_trips for row in rows)
