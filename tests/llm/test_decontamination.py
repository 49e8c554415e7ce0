import random
import re

import pytest
from pyspark.sql.functions import length

from doorstep.llm import frames, positional_index
from doorstep.llm.decontamination import mark_contamination
from doorstep.llm.positional_index import PositionalIndex
from doorstep.llm.queries import contamination_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    create_df,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def contamination_by_brute_force(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in items
    ):
        width = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        }
        for pos in range(len(words) if item_words else 0):
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_edge_case_rows_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    passage = generate_text(30, 1)
    snippet = generate_text(13, 2)
    items = [
        (10, passage),
        (10, passage),
        (9, passage[70:]),
        (3, snippet),
        (None, generate_text(5, 3)),
    ]
    items += [(4, "One"), (5, "ha " * 20), (6, None), (7, "?!"), (8, "école ÉCOLE")]
    texts = [
        *EDGE_CASE_TEXTS,
        passage.upper().replace(" ", "_, "),
        passage[:83],
        passage[:90],
    ]
    texts += [f"{generate_text(size, 4)} {snippet}" for size in (247, 248, 100_000)]
    texts += [
        generate_text(5, 3),
        "ha " * 12,
        "ha " * 100_000,
        f"{snippet} {snippet}",
        snippet[:40] + "x" + snippet[40:],
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, "clean"),
        (1, snippet),
        (1, snippet),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_hit hits hit_key doc_key term a.b"
    )

    marked = mark_contamination(
        docs,
        with_conflicting_columns(
            create_df(spark, items, ITEMS_SCHEMA), "words phrase_id"
        ),
    )
    actual = [
        (
            row.doc_id,
            row.hits,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in marked.drop("text").collect()
    ]
    expected = [
        (doc_id, "clash", *contamination_by_brute_force(text, items))
        for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("lists", ["by hash", "by length"])
def test_distinguishes_words_sharing_a_posting_list(spark, monkeypatch, lists):
    if lists == "by length":
        monkeypatch.setattr(positional_index, "_term", lambda word: length(word))
    items = list(enumerate(["École kilo", "ΟΔΟΣ Α", "İz it", "a b"]))
    texts = [
        "école kilo",
        "ÉCOLE KILO",
        "École \N{KELVIN SIGN}ilo",
        "ΟΔΟΣ.Α",
        "οδος α",
        "İZ IT",
    ]
    texts += [f"a{chr(code)}b" for code in range(256)]
    marked = mark_contamination(
        documents(spark, enumerate(texts)), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert {
        row.text: (row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in marked.collect()
    } == {text: contamination_by_brute_force(text, items) for text in texts}


@pytest.mark.parametrize(("slop", "rarest"), [(0, 1), (0, 9), (2, 2)])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop, rarest):
    rng = random.Random(5)
    texts = [
        rng.choices("abcde", weights=[9, 5, 3, 1, 1], k=size) for size in range(40)
    ]
    phrases = [rng.choices("abcde", k=n % 6) for n in range(30)] + [["a", "absent"]]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    PositionalIndex.build(docs, str(tmp_path / "index"))
    queries = create_df(
        spark, enumerate(phrases), "phrase_id long, words array<string>"
    )
    matches = PositionalIndex.open(docs, str(tmp_path / "index")).search(
        queries, slop, rarest
    )

    def matches_at(phrase, words, pos):
        windows = (
            words[max(pos + k - slop, 0) : pos + k + slop + 1]
            for k in range(len(phrase))
        )
        return phrase[:1] == [words[pos]] and all(
            map(list.__contains__, windows, phrase)
        )

    assert to_multiset(matches.select("phrase_id", "doc_id", "start")) == to_multiset(
        (phrase_id, doc_id, pos)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for pos in range(len(words))
        if matches_at(phrase, words, pos)
    )


def test_postings_are_written_without_buffering_or_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    docs = documents(spark, [(1, generate_text(50, 1))])
    get_writer = type(docs).write.fget
    monkeypatch.setattr(
        type(docs), "write", property(lambda df: df.explain() or get_writer(df))
    )
    PositionalIndex.build(docs, str(tmp_path / "index"))
    plan = capsys.readouterr().out
    assert "Generate" in plan and not re.findall("Sort|Exchange|Aggregate|Window", plan)


def test_edge_case_rows_are_fully_indexed_and_searchable_in_any_posting_order(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b a b"),
        (1, "b a b"),
        (1, "b a b"),
        (1, "a b"),
    ]
    docs = documents(spark, rows)
    built_index = PositionalIndex.build(docs, str(tmp_path / "index"))
    positions = ((pos,) for _, text in rows for pos in range(len(split_words(text))))
    assert to_multiset(built_index.postings.select("position")) == to_multiset(
        positions
    )

    built_index.postings.sortWithinPartitions("term").write.parquet(
        str(tmp_path / "sorted")
    )
    queries = create_df(spark, [(0, ["a", "b"])], "phrase_id long, words array<string>")
    for index in (built_index, PositionalIndex.open(docs, str(tmp_path / "sorted"))):
        matches = index.search(queries).select("doc_id", "start")
        assert to_multiset(matches) == to_multiset(
            [(None, 0), (None, 2), (1, 1), (1, 0)]
        )


def test_report_matches_reference_sql(spark):
    expected = run_reference_sql("contamination_report", sample_dir("sf0.001"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(contamination_report(spark, sample_dir("sf0.001")), expected)


def test_handles_empty_documents_or_items(spark):
    assert mark_contamination(
        documents(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    marked = mark_contamination(
        documents(spark, [(1, "a")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert marked.collect() == [(1, "a", 1, 0, [], False)]
