import random
from fractions import Fraction
from itertools import combinations

import pytest

from doorstep.llm.jaccard_join import (
    SizeAwareJoin,
    deduplicate_texts,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from doorstep.llm.queries import near_duplicate_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import find_connected_components, read_rows, sample_dir


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def links_by_brute_force(rows, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    min_jaccard = Fraction(str(threshold))
    pairs = combinations(shingle_sets, 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y and len(x & y) >= min_jaccard * len(x | y)
    ]


def groups_by_brute_force(rows, width, threshold):
    components = find_connected_components(links_by_brute_force(rows, width, threshold))
    component_ids = {
        doc_id: min(component) for component in components for doc_id in component
    }
    return [
        (doc_id, len(shingles(text, width)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]


def generate_near_duplicates(seed):
    """Generate texts by chaining small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    vocabulary = generate_words(60, seed)
    texts = [
        rng.choices(vocabulary, k=size)
        for size in (1, 2, 3, 5, 8, 15, 30, 60, 120, 250)
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        texts.append(words)
    rng.shuffle(texts)
    return list(enumerate(dict.fromkeys([*map(" ".join, texts), *EDGE_CASE_TEXTS])))


@pytest.mark.parametrize(
    ("width", "threshold", "tuning"),
    [
        (4, 0.85, {"block_bytes": 5000}),
        (5, 0.8, {"boundary": 0}),
        (1, 0.5, {"boundary": 1000}),
        (2, 0.7, {"boundary": 6}),
    ],
)
def test_pairs_and_groups_match_brute_force(spark, width, threshold, tuning):
    rows = generate_near_duplicates(width)
    docs = documents(spark, rows)
    pairs = find_similar_pairs(docs, width, threshold, **tuning).collect()
    assert to_multiset(sorted(pair[:2]) for pair in pairs) == to_multiset(
        links_by_brute_force(rows, width, threshold)
    )
    actual = find_near_duplicate_groups(docs, width, threshold, **tuning)
    assert to_multiset(actual) == to_multiset(
        groups_by_brute_force(rows, width, threshold)
    )


def test_report_matches_brute_force_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(sample_dir("sf0.001"), "documents")
    ]
    actual = near_duplicate_report(spark, sample_dir("sf0.001"))
    assert to_multiset(actual) == to_multiset(groups_by_brute_force(rows, 4, 0.85))


def test_groups_and_deduplicates_edge_case_rows(spark):
    words = generate_words(24, 1)
    long_text = generate_text(300_000, 2)
    cases = [
        (9, " ".join(words), 20, 3),
        (3, " ".join(words[:20]).upper(), 16, 3),
        (3, " ".join(words[:20]).upper(), 16, 3),
        (None, "\t".join(words), 20, 3),
        (1, " ".join(words[5:]), 15, 1),
        (9, "same id", 1, 9),
        (None, "no id", 1, None),
        (20, long_text, 299_996, 20),
        (21, f"preface {long_text}", 299_997, 20),
        (22, long_text[: len(long_text) // 2] + generate_text(150_000, 3), 299_996, 22),
        (30, None, 0, 30),
        (31, None, 0, 31),
        (32, " ", 0, 32),
    ]
    docs = with_conflicting_columns(
        documents(spark, cases), "digest size component_id identity copy a.b"
    )
    groups = find_near_duplicate_groups(docs)
    assert to_multiset(groups) == to_multiset(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [3, 1, 9, None, 20, 22, 30, 31, 32]
    assert to_multiset(deduplicated.select("doc_id", "copy")) == to_multiset(
        (doc_id, "clash") for doc_id in expected_ids
    )


def test_connects_large_group_without_comparing_all_pairs(spark, monkeypatch):
    base = generate_words(100, 4)
    candidate_counts = []
    variants = [
        " ".join([*base[: n % 100], f"edit{n}", *base[n % 100 + 1 :]])
        for n in range(2000)
    ]
    original_verify = SizeAwareJoin._verify

    def count_and_verify(join, candidates):
        candidate_counts.append(
            candidates.select("set_id", "other_set_id").distinct().count()
        )
        return original_verify(join, candidates)

    monkeypatch.setattr(SizeAwareJoin, "_verify", count_and_verify)
    groups = find_near_duplicate_groups(
        documents(spark, enumerate(variants + [" ".join(base)] * 1000))
    )
    assert to_multiset(groups.select("component_id")) == {(0,): 3000}
    assert sum(candidate_counts) < 10 * len(variants)


def test_size_boundary_depends_on_scan_cost(spark):
    def get_boundary(texts):
        return SizeAwareJoin(
            deduplicate_texts(documents(spark, enumerate(texts))), 5, 0.8
        ).boundary

    assert get_boundary(f"{generate_text(50, n // 2)} {n}" for n in range(1000)) == 0
    assert get_boundary(f"{generate_text(50, 0)} {n}" for n in range(1000)) == 10


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
