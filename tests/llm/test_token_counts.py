import json
import math
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm.encoding import TextEncoder, vocabulary_path
from doorstep.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    token_length_histogram,
)
from doorstep.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, sample_dir

FRAGMENTS = [*" \n\t.,'!-#aZ1é́Σ ", "'s", "  ", "word", "<|endoftext|>"]


def get_token_counts(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    return sorted(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )


def expected_histogram(lengths):
    for length in set(lengths):
        tail_lengths = [n for n in lengths if n >= length]
        truncated_total = sum(min(n, length) for n in lengths)
        cdf = sum(n <= length for n in lengths) / len(lengths)
        totals = len(lengths), sum(lengths)
        yield length, lengths.count(length), len(tail_lengths), sum(
            tail_lengths
        ), truncated_total, cdf, *totals


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        (BYTE_VOCABULARY, {}),
        (WORD_VOCABULARY, {}),
        (BYTE_VOCABULARY, {"normalizer": {"type": "Prepend", "prepend": "x"}}),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, changes):
    tokenizer_json = json.dumps(
        json.loads(Path(vocabulary_path(name)).read_text()) | changes
    )
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def get_reference_ids(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
    @settings(max_examples=200, deadline=None, database=None)
    def assert_encodings_match(texts):
        texts = [*texts, *EDGE_CASE_TEXTS]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [get_reference_ids(text or "") for text in texts]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_encodings_match()
    for code_point in range(0x500):
        text = "_ a_B _  _.._,\n_\n".replace("_", chr(code_point))
        assert encoder.encode(pa.array([text]))[0].tolist() == get_reference_ids(text)


def test_histogram_statistics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(200_000, 0),
        *[generate_text(n % 30, n % 30) for n in range(88)],
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "length n_docs stretch"
    )
    histogram_df = length_histogram(docs, vocabulary_path(BYTE_VOCABULARY))
    lengths = get_token_counts(texts)
    assert to_multiset(histogram_df) == to_multiset(expected_histogram(lengths))

    limits = [0, 1, lengths[50], lengths[50] + 1, 2048, 10**7]
    expected_totals = [
        (n, sum(min(x, n) for x in lengths), sum(x > n for x in lengths))
        for n in limits
    ]
    assert to_multiset(truncated_totals(histogram_df, limits + limits)) == to_multiset(
        expected_totals
    )
    percentiles = [0, 7, 50, 99.5, 100]
    expected_quantiles = [
        (p / 100, lengths[max(math.ceil(p), 1) - 1]) for p in percentiles
    ]
    assert to_multiset(
        length_quantiles(histogram_df, [p / 100 for p in percentiles])
    ) == to_multiset(expected_quantiles)


def test_empty_input_returns_empty_histogram(spark):
    histogram_df = length_histogram(
        documents(spark, []), vocabulary_path(BYTE_VOCABULARY)
    )
    assert histogram_df.isEmpty() and truncated_totals(histogram_df, [8]).isEmpty()


def test_report_covers_all_sample_documents(spark):
    texts = [row["text"] for row in read_rows(sample_dir("sf0.001"), "documents")]
    actual_df = token_length_histogram(spark, sample_dir("sf0.001"))
    assert to_multiset(actual_df) == to_multiset(
        expected_histogram(get_token_counts(texts))
    )
