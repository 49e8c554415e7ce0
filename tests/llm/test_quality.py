import random
import re
from collections import Counter

from doorstep.llm.quality import QualityRules, assess_quality
from doorstep.llm.queries import quality_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, sample_dir

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def metrics_by_brute_force(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def assess_texts(spark, texts, rules=QualityRules()):
    return (
        assess_quality(documents(spark, enumerate(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "A ", "é😀", "\n", "\r", "|", "#\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    half_repeated = (
        f"{generate_text(15, 1)} {generate_text(15, 1)} {generate_text(30, 2)}"
    )
    texts += [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated[:-8],
        generate_text(49, 3),
        generate_text(50, 3),
    ]
    texts += [generate_text(300_000, 4), "a b\n" * 50_000, "x" * 1_000_000]
    rows = [(None, text) for text in texts + texts[:20]]
    docs = with_conflicting_columns(documents(spark, rows), "N_WORDS kept words a.b")
    actual_df = assess_quality(docs).select(*METRIC_COLUMNS, "words")
    assert to_multiset(actual_df) == to_multiset(
        (*metrics_by_brute_force(text or ""), "clash") for _, text in rows
    )


def test_each_rule_removes_only_matching_lines(spark):
    removed_lines = {
        "Home | News | Sport": "navigation",
        "Shop > Garden > Tools": "navigation",
        "  Sign   IN ": "navigation",
        "This site uses cookies.": "boilerplate",
        "Copyright 2020, all rights reserved.": "boilerplate",
        "a caption that never ends": "punctuation",
        "BUY!! NOW!! AND!! SAVE!!": "punctuation",
        "junk### with*** symbols%%% everywhere.": "punctuation",
    }
    retained_lines = [
        "",
        'She said: "Go home."\r',
        "これは文です。",
        "Really?!",
        "The ingredients are:          ",
        "A whole sentence, and then a stray end. See 12",
        "Either a | b or c holds, as the table shows.",
        f"The privacy policy was debated at length: {generate_text(30, 0)}",
    ]
    body = generate_text(200, 1)
    rows = assess_texts(
        spark, [f"{body}\n{line}\nEnd." for line in [*removed_lines, *retained_lines]]
    )
    for row, line in zip(rows, [*removed_lines, *retained_lines]):
        triggered_rules = [
            rule for rule in set(removed_lines.values()) if row[f"n_{rule}_lines"]
        ]
        expected = (
            ([removed_lines[line]], f"{body}\nEnd.")
            if line in removed_lines
            else ([], row.text)
        )
        assert (triggered_rules, row.clean_text) == expected and row.kept, line


def test_rejects_document_when_removed_chars_exceed_threshold(spark):
    texts = ["x" * 69 + ".\n" + "y" * 30, "x" * 69 + ".\n" + "y" * 31]
    rows = assess_texts(spark, texts, QualityRules(min_words=1))
    assert [(row.lost_chars, row.base_failed, row.kept) for row in rows] == [
        (30, False, True),
        (31, False, False),
    ]


def test_report_matches_reference_sql_and_labels(spark):
    data_dir = sample_dir("sf0.1")
    report = quality_report(spark, data_dir).toArrow()
    assert_same_rows(
        report.select(["doc_id", *METRIC_COLUMNS]),
        run_reference_sql("text_figures", data_dir),
    )
    predictions = {
        row["doc_id"]: row["kept"]
        for row in report.to_pylist()
        if not row["base_failed"]
    }
    confusion_matrix = Counter(
        (row["quality"], predictions.get(row["doc_id"]))
        for row in read_rows(data_dir, "labels")
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.005 * confusion_matrix[0, False]


def test_plan_has_no_shuffle_python_udf_or_recomputation(spark, capsys):
    quality_report(spark, sample_dir("sf0.001")).filter("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python", plan) and plan.count("rights reserved") == 1


def test_empty_input_returns_no_rows(spark):
    assert assess_texts(spark, []) == []
