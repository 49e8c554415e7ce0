import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from doorstep.llm.encoding import vocabulary_path
from doorstep.llm.queries import PIECE_VOCABULARY
from doorstep.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(20, 99)


def write_corpus(spark, data_dir, texts):
    docs = [(n, text, "en", "made up", len(text or "")) for n, text in enumerate(texts)]
    for table, rows in {"documents": docs, "benchmark": [(1, PASSAGE)]}.items():
        create_df(spark, rows, SCHEMAS[table]).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_text = generate_text(100, 0)
    duplicated_text = generate_text(100, 1)
    texts = [
        clean_text,
        None,
        "Too short.",
        f"{duplicated_text}\n{generate_text(60, 5)[:-1]}",
        f"Home | News | Sport\n{duplicated_text}",
        f"{duplicated_text} One more sentence.",
        clean_text,
        f"{generate_text(100, 2)} {PASSAGE}",
        # Fake password, for testing only.
        f"{generate_text(100, 3)} Use password: correct-horse now.",
    ]
    rows = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts)).collect()
    processor = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))
    assert {row.doc_id: processor.decode(row.piece_ids) for row in rows} == {
        0: clean_text,
        4: duplicated_text,
        8: f"{generate_text(100, 3)} Use password: [SECRET] now.",
    }
    assert all(row.n_chars == len(processor.decode(row.piece_ids)) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_other_columns(
    spark, tmp_path, name, stage
):
    long_row = (None, generate_text(100_000, 4), None, None, None)
    rows = [
        *[(n, text, "en", None, -1) for n, text in enumerate(EDGE_CASE_TEXTS)],
        long_row,
        long_row,
    ]
    conflicting_names = "kept clean_text contaminated secrets others new_text a.b"
    docs = with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["documents"]), conflicting_names
    )
    actual_df = stage(spark, docs, write_corpus(spark, tmp_path, []))

    expected_rows = {"quality_rules": rows[-2:], "near_duplicates": rows[:-1]}.get(
        name, rows
    )
    expected_df = with_conflicting_columns(
        create_df(spark, expected_rows, SCHEMAS["documents"]), conflicting_names
    )
    if name == "sentencepiece":
        actual_df = actual_df.drop("piece_ids", "n_pieces")
        expected_df = expected_df.drop("text")
    assert actual_df.dtypes == expected_df.dtypes and to_multiset(
        actual_df
    ) == to_multiset(expected_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
