"""Tests for the corpus queries on the sample tables."""

import hashlib
import html
import re
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.__main__ import main
from tallymill.llm.prefix_bpe import read_ranks
from tallymill.llm.token_ids import resolve_vocabulary_path
from tests.llm import by_hand
from tests.support import assert_matches_sql, to_multiset, collect_rows, table


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.01"


def column(tables_dir, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed by the table's first column, in ascending key order."""
    arrow_table = pq.read_table(tables_dir / f"{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))
    )


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_stored_tokens_match_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.WORD_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in column(tables, "documents", "text").items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(packed(ids))))
        offset += len(ids)
    assert sorted(collect_rows(queries.stored_tokens(spark, str(tables)))) == expected


def test_benchmark_leaks_match_reference_sql(spark, tables):
    assert_matches_sql(
        queries.benchmark_leaks(spark, str(tables)), queries.BENCHMARK_LEAKS_SQL, tables
    )


def test_embedding_duplicates_match_brute_force(spark, tables):
    vectors, labels = (
        column(tables, "embeddings", name).values() for name in ("embedding", "label")
    )
    actual = sorted(
        row[:3] for row in queries.embedding_duplicates(spark, str(tables)).collect()
    )
    assert actual == by_hand.compute_cosine_clusters(
        np.array(list(vectors)), np.array(list(labels))
    )


def test_secret_findings_match_separate_scan_per_secret_type(spark, tables):
    texts = column(tables, "documents", "text")
    result_df = queries.secret_findings(spark, str(tables))
    for row, text in zip(sorted(result_df.collect()), texts.values(), strict=True):
        secrets = by_hand.find_base_secrets(text, whole_matches=True)
        spans = [":".join(map(str, secret)) for secret in secrets]
        secret_types = [secret_type for secret_type, _, _ in secrets]
        assert row[1:4] == tuple(map(secret_types.count, ["assign", "access", "hex"]))
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert set(spans) <= set(row.spans.split(","))


def test_secret_assignment_spans_start_at_key_name(spark, tmp_path):
    # All credentials below are fake test values.
    cases = [
        ("token=abcdefghijkl", "assign:0:18", ""),
        ("password = abcdefghijk", "", ""),
        ("token=secret = abcdefghijklmnop", "", ""),
        ('é🙂 "API_Key": "0123456789abcdef"', "assign:4:31,hex:15:31", ""),
        ("passwd:AKIAMADEUPMADEUP00", "assign:0:25,access:7:25", ""),
        ("0123456789abcdeapikey=xxxxxxxxxxxx", "hex:0:16,assign:15:34", ""),
        (
            "secret=abcdefghijkl db://ann:made-up@host",
            "assign:0:19",
            ",url_password:29:36",
        ),
        (None, "", ""),
    ]
    docs_df = by_hand.documents(spark, [text for text, _, _ in cases])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(collect_rows(queries.secret_findings(spark, str(tmp_path)))) == [
        (
            doc_id,
            *map(base_spans.count, ["assign", "access", "hex"]),
            sha256(base_spans.encode()),
            base_spans + extra_spans,
        )
        for doc_id, (_, base_spans, extra_spans) in enumerate(cases)
    ]


def test_identifies_languages_of_held_out_documents(spark, tables):
    labels = column(tables, "documents", "lang")
    predictions = queries.document_languages(spark, str(tables)).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert len(predictions) == len(labels)
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in held_out.items()]) >= 0.98
    )


def test_byte_tokens_match_tiktoken_and_round_trip(spark, tables):
    encode = by_hand.build_tiktoken_encoder(
        read_ranks(resolve_vocabulary_path(queries.BYTE_RANKS_FILE))
    )
    assert sorted(collect_rows(queries.byte_token_round_trip(spark, str(tables)))) == [
        (doc_id, len(ids := encode(text)), sha256(packed(ids)), sha256(text.encode()))
        for doc_id, text in column(tables, "documents", "text").items()
    ]


def test_held_out_toxicity_meets_recall_and_false_positive_targets(spark, data_dir):
    tables_dir = data_dir / "sf0.1"
    labels = column(tables_dir, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, str(tables_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in predictions
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.01 and recall >= 0.8


def test_url_verdicts_use_site_list_then_fall_back_to_mined_rules(spark, data_dir):
    tables_dir = data_dir / "sf0.1"
    urls = column(tables_dir, "pages", "url")
    actual = queries.url_verdicts(spark, str(tables_dir)).collect()
    for row, url in zip(sorted(actual), urls.values(), strict=True):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(domain + path_prefix), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in queries.LISTED_SITES
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        fallback = (0, None, "block" if row.mined_rule else "allow")
        assert row[1:5] == (host, path, *max(matching_rules, default=fallback)[1:])
    assert (
        np.mean([row.verdict == "block" for row in actual if row.rule is None]) <= 0.02
    )


def test_mined_rules_block_unlisted_spam_site(spark, tmp_path):
    hosts = 40 * ["news.example.org", "casino-luck.example.org"] + ["luck.example.org"]
    pages = [
        (page_id, f"http://{host}/de/{page_id}") for page_id, host in enumerate(hosts)
    ]
    table(spark, "page_id BIGINT, url STRING", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert to_multiset(
        queries.url_verdicts(spark, str(tmp_path)).select("host", "verdict")
    ) == {
        ("news.example.org", "allow"): 40,
        ("casino-luck.example.org", "block"): 40,
        ("luck.example.org", "block"): 1,
    }


def test_cli_writes_extracted_article_text(spark, tables, output):
    main(["page_texts", "--tables", str(tables), "--output", output])
    pages = column(tables, "pages", "html")
    result_df = spark.read.parquet(f"{output}/page_texts")
    for row, page in zip(sorted(result_df.collect()), pages.values(), strict=True):
        blocks = re.split("<.*?>", re.search("(?s)<article>(.*)</article>", page)[1])
        expected_text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (row.text, row.n_chars) == (expected_text, len(expected_text))


def test_near_duplicates_match_reference_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicates(spark, str(tables)), queries.NEAR_DUPLICATES_SQL, tables
    )
