"""Tests for the pipeline on a synthetic corpus with injected defects. The password is fake."""

import pytest

import corpus_pipeline
from tallymill.llm import byte_bpe
from tallymill.llm.queries import BYTE_RANKS_FILE
from tallymill.llm.token_ids import resolve_vocabulary_path
from tests.llm.by_hand import generate_random_text
from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT, toxicity STRING"
)
BENCHMARK_QUESTION = "How many moons does the fourth planet of the nearest star have"


def write_tables(spark, tables_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, text and len(text) or 0, "own") for doc_id, text in texts
    ]
    tables = {
        "documents": table(spark, DOCUMENT_SCHEMA, rows),
        "labels": table(spark, "doc_id BIGINT, toxic INT", labels),
        "benchmark": table(
            spark,
            "item_id BIGINT, text STRING",
            [(1, BENCHMARK_QUESTION)][: len(texts)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_random_text(n, 80) for n in range(100, 400)} | {
        10: None,
        11: "",
        None: "no id",
    }
    clean_texts[12] = "calm " * 100_000
    toxic_texts = {
        n: f"{generate_random_text(n, 80)} grumbo" for n in [1, *range(400, 480)]
    }
    dirty_texts = {
        2: generate_random_text(1, 80),
        3: generate_random_text(1, 80).upper(),
        4: generate_random_text(1, 80) + " and more",
        5: f"{generate_random_text(5, 80)}: {BENCHMARK_QUESTION}?",
        6: f"{generate_random_text(6, 80)} password=made-up-for-tests",
        7: BENCHMARK_QUESTION,
    }
    texts = [
        *(clean_texts | toxic_texts | dirty_texts).items(),
        (100, clean_texts[100]),
    ]
    tables_dir = write_tables(
        spark, tmp_path, texts, [(n, int(n >= 400)) for n in range(100, 480)]
    )

    encoded_df = corpus_pipeline.run(spark, tables_dir)
    actual = byte_bpe.decode(
        encoded_df, resolve_vocabulary_path(BYTE_RANKS_FILE)
    ).collect()
    sanitized_texts = {
        2: generate_random_text(1, 80),
        5: f"{generate_random_text(5, 80)}: ?",
        6: f"{generate_random_text(6, 80)} password=[REDACTED]",
    }
    expected = {
        doc_id: text or "" for doc_id, text in (clean_texts | sanitized_texts).items()
    }
    assert {row.doc_id: row.decoded.decode() for row in actual} == expected
    assert len(actual) == len(expected)
    assert all(
        (row.n_chars, row.toxicity) == (len(expected[row.doc_id]), "own")
        for row in actual
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_accepts_empty_tables_and_preserves_schema(spark, tmp_path, name, stage):
    docs_df = table(spark, DOCUMENT_SCHEMA, [])
    result_df = stage(spark, docs_df, write_tables(spark, tmp_path, [], []))
    assert result_df.count() == 0 and (
        name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
    )
