"""Tests for the token store, checked against the reference tokenizer, and for its perfect hash."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm.perfect_hash import PerfectHash
from tallymill.llm.raw_files import created
from tallymill.llm.text_encoder import TextEncoder
from tallymill.llm.token_ids import resolve_vocabulary_path
from tallymill.llm.token_store import TokenStore, write_token_store
from tests.llm.by_hand import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import collect_rows, table

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        resolve_vocabulary_path("word_bpe_49k.json"), EOS_TOKEN_ID, by_word=True
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("count", [0, 1, 65, 20_000])
def test_perfect_hash_is_minimal_collision_free_and_compact(count):
    digests = np.random.default_rng(0).integers(
        2**64, size=(count + 50, 2), dtype=np.uint64
    )
    serialized = PerfectHash.build(digests[:count]).to_bytes()
    slots = PerfectHash.from_bytes(serialized).slots(digests)
    assert sorted(slots[:count]) == list(range(count)) and slots.max() < count
    assert 8 * len(serialized) <= 3.6 * count + 1_024


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aJ's1.\u030c\u0301İΣ\u00a0\x85\x0b \n"),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    payloads = encoder.payloads(pa.array(texts, pa.string()))
    assert [np.frombuffer(payload, "<u2").tolist() for payload in payloads] == list(
        map(ids_of, texts)
    )


def test_store_writes_shards_in_key_order_and_supports_key_lookup(
    spark, tmp_path, encoder, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(0, 60_000),
        *(generate_random_text(seed, seed) for seed in range(200)),
    ]
    texts_by_key = {(37 * i) % 211 - 100: text for i, text in enumerate(texts)}
    docs_df = table(
        spark, "doc_id BIGINT, text STRING", texts_by_key.items()
    ).selectExpr("*", "0 AS key")
    store_dir = tmp_path / "a store, 100%"
    write_token_store(docs_df, str(store_dir), encoder, shards=5)

    shards = [
        np.fromfile(path, "<u2").tolist()
        for path in sorted(store_dir.glob("payload/*.bin"))
    ]
    assert len(shards) == 5 and sum(shards, []) == sum(
        map(ids_of, map(texts_by_key.get, sorted(texts_by_key))), []
    )
    store = TokenStore.open(str(store_dir))
    assert all(
        store.get(key).tolist() == ids_of(text) for key, text in texts_by_key.items()
    )
    assert all(store.get(key) is None for key in [*range(500, 700), None, "0"])

    fetched_df = store.fetch(
        table(spark, "key BIGINT", zip([*texts_by_key, *range(500, 700), 0]))
    )
    offset = 0
    for row, key in zip(
        sorted(fetched_df.collect()), sorted(texts_by_key), strict=True
    ):
        assert row == (
            key,
            0,
            offset,
            len(ids_of(texts_by_key[key])),
            ids_of(texts_by_key[key]),
        )
        offset += row.n_tokens


def test_null_and_duplicate_keys_are_stored_and_distributed_across_shards(
    spark, output, encoder, ids_of
):
    rows = [("hot", f"text {i}") for i in range(60)] + [
        (None, "x"),
        (None, "x"),
        ("z", None),
    ]
    store = write_token_store(
        table(spark, "doc_id STRING, text STRING", rows), output, encoder
    )
    actual = store.fetch(store.keys(spark)).orderBy("start").collect()
    assert [row[:2] for row in actual] == [
        (None, 0),
        (None, 1),
        *zip(["hot"] * 60, range(60)),
        ("z", 0),
    ]
    assert sorted(row.token_ids for row in actual) == sorted(
        ids_of(text) for _, text in rows
    )
    assert len(set(store.shard_starts)) == 8


def test_supports_other_tokenizers_and_ids_wider_than_16_bits(spark, output):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    store = write_token_store(
        documents(spark, ["two  words\n"]), output, TextEncoder(path, 70_000)
    )
    assert store.get(0).tolist() == [
        *Tokenizer.from_file(path).encode("two  words\n").ids,
        70_000,
    ]
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(path, EOS_TOKEN_ID, by_word=True)


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, output, encoder
):
    store = write_token_store(documents(spark, []), output, encoder)
    assert store.get(0) is None and collect_rows(store.fetch(store.keys(spark))) == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["a"]), output, encoder)


def test_interrupted_write_leaves_no_partial_file_at_target_path(tmp_path):
    path = str(tmp_path / "payload" / "0.bin")
    with pytest.raises(KeyError), created(path) as stream:
        stream.write(b"half")
        raise KeyError
    assert not Path(path).exists()
    for _ in range(2):
        with created(path) as stream:
            stream.write(b"whole")
    assert Path(path).read_bytes() == b"whole"
