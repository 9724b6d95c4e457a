"""Tests for prefix-table BPE encoding, using tiktoken's merge-based encoder as the reference."""

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import byte_bpe
from tallymill.llm.pieces import pretokenize
from tallymill.llm.prefix_bpe import ByteVocabulary, EditableText, read_ranks
from tallymill.llm.token_ids import resolve_vocabulary_path
from tests.llm.by_hand import (
    EDGE_CASE_TEXTS,
    documents,
    build_tiktoken_encoder,
    generate_random_text,
)
from tests.support import get_physical_plan, collect_rows, table

EDGE_CASE_TEXT_STRATEGY = st.text("the'lsrv  \n1.é日", max_size=30)
UNSUPPORTED_CODE_POINT_PATTERN = regex.compile(r"[\p{Cn}\p{Co}\p{Cs}]")


@pytest.fixture(scope="module")
def rank_file():
    return resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return ByteVocabulary(read_ranks(rank_file))


@pytest.fixture(scope="module")
def by_merging(vocabulary):
    return build_tiktoken_encoder(vocabulary.ranks)


def encode_token_ids(vocabulary, text: str) -> list[int]:
    return memoryview(vocabulary.encode(text)).cast("I").tolist()


@pytest.mark.parametrize("first", [0, 0x10000, 0x20000, 0x30000, 0xE0000])
def test_encoding_matches_tiktoken_across_unicode_planes(vocabulary, by_merging, first):
    plane = map(chr, range(first, first + 0x10000))
    text = "".join(
        f"a{char}'s {char}1 "
        for char in plane
        if not UNSUPPORTED_CODE_POINT_PATTERN.match(char)
    )
    assert encode_token_ids(vocabulary, text) == by_merging(text)


def test_non_bmp_character_does_not_affect_other_pretokens():
    text = (
        "".join(
            f"a{chr(code_point)}'s {chr(code_point)}1 " for code_point in range(0xD800)
        )
        + "end"
    )
    assert pretokenize(text + "\N{GRINNING FACE}") == [
        *pretokenize(text),
        "\N{GRINNING FACE}",
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab", max_size=25),
)
def test_prefix_encodings_match_tiktoken_for_arbitrary_ranks(tokens, pretoken):
    all_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(all_tokens)}
    vocabulary = ByteVocabulary(ranks)
    tiktoken_encode = build_tiktoken_encoder(ranks)
    last_tokens = vocabulary.last_tokens(pretoken.encode())
    for end in range(len(pretoken) + 1):
        assert vocabulary.ids_from(
            pretoken[:end].encode(), last_tokens
        ) == tiktoken_encode(pretoken[:end])


@settings(deadline=None, max_examples=400)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.lists(
        st.tuples(
            st.integers(0, 40),
            st.integers(0, 4),
            EDGE_CASE_TEXT_STRATEGY.map(lambda t: t[:3]),
        )
    ),
)
def test_incremental_edits_match_full_reencoding(vocabulary, by_merging, text, edits):
    editable = EditableText(vocabulary, text)
    for start, length, replacement in edits:
        editable.replace(start, start + length, replacement)
        text = text[:start] + replacement + text[start + length :]
        assert editable.text == text and editable.ids() == by_merging(text)


def test_replace_and_append_reencode_only_nearby_bytes(vocabulary, monkeypatch):
    editable = EditableText(
        vocabulary, generate_random_text(0, 2_000) + " " + "x" * 900
    )
    reencoded_byte_counts = []
    original_last_tokens = vocabulary.last_tokens
    monkeypatch.setattr(
        vocabulary,
        "last_tokens",
        lambda pretoken, cached: reencoded_byte_counts.append(
            len(pretoken) - len(cached)
        )
        or original_last_tokens(pretoken, cached),
    )
    editable.replace(5_000, 5_002, "new")
    editable.append("yz")
    assert 0 < sum(reencoded_byte_counts) < 30


def test_round_trips_edge_case_and_long_texts(spark, rank_file, by_merging):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_random_text(0, 300_000)]
    docs_df = documents(spark, texts).selectExpr("*", "0 AS n_tokens", "0 AS decoded")
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(docs_df, rank_file).selectExpr("*", "token_ids AS ids"),
        rank_file,
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    for row, text in zip(sorted(decoded_df.collect()), texts, strict=True):
        assert row.ids == by_merging(text or "") and row.n_tokens == len(row.ids)
        assert row.decoded.decode() == (text or "")
    assert byte_bpe.encode(docs_df.limit(0), rank_file).count() == 0


def test_out_of_vocabulary_ids_decode_to_null(spark, rank_file):
    token_ids_df = table(
        spark, "token_ids ARRAY<INT>", zip([[64], [], None, [64, None], [-1], [60_000]])
    )
    assert collect_rows(byte_bpe.decode(token_ids_df, rank_file)) == [
        (b"a",),
        (b"",),
        *[(None,)] * 4,
    ]


def test_encode_revisions_returns_token_ids_after_each_edit(
    spark, rank_file, by_merging
):
    edits = [(None, None, "ing"), (0, 2, "They"), (4, None, "'re"), (7, 99, None), None]
    schema = (
        "text STRING, edits ARRAY<STRUCT<start: INT, end: INT, replacement: STRING>>"
    )
    result_df = byte_bpe.encode_revisions(
        table(spark, schema, [("We walk", edits), (None, None)]), rank_file
    )
    expected_texts = [
        "We walking",
        "They walking",
        "They're walking",
        "They're",
        "They're",
    ]
    assert collect_rows(result_df) == [(list(map(by_merging, expected_texts)),), ([],)]
