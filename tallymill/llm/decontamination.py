"""Detect and remove benchmark contamination in training documents.

Tasks compile the benchmark items into suffix automata of bounded size. The automata are broadcast
and documents are scanned within their partitions, so the corpus is never shuffled. If the automata
exceed the broadcast size limit, the scan runs in multiple passes and finds the same spans.

Matching is word-based: A-Z is lowercased, and non-alphanumeric ASCII characters are delimiters.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallymill.llm.spans import to_code_point_offsets, replace_spans
from tallymill.llm.suffix_automaton import SuffixAutomaton
from tallymill.llm.tasks import annotate, prepare_tasks, to_utf8_bytes
from tallymill.llm.words import SPLIT_ON_ASCII_SYMBOLS, Words
from tallymill.operators.columns import named, unique_column_name
from tallymill.storage import materialize

_FINDINGS_FIELDS = {
    "n_words": "BIGINT",
    "n_hit": "BIGINT",
    "longest_match": "BIGINT",
    "item_ids": "ARRAY<STRING>",
    "spans": "ARRAY<STRUCT<start: BIGINT, end: BIGINT, first_word: BIGINT, words: BIGINT>>",
    "clean_text": "STRING",
}
_FINDINGS_TYPE = "STRUCT<{}>".format(
    ", ".join(map(": ".join, _FINDINGS_FIELDS.items()))
)


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, with columns ``item_id`` and ``text``, and their matching settings.

    An item without words matches nothing. Rows that share an ``item_id`` count as one item. Items
    with a null id are still matched, but are omitted from ``item_ids``.

    Attributes:
        window: minimum match length in words for a leak. Shorter items must match in full.
        automaton_text_bytes: target size of the item text that a task compiles into one automaton.
        broadcast_bytes: size limit for the automata broadcast in one pass over the documents.
    """

    items: DataFrame
    window: int = 10
    automaton_text_bytes: int = 4 << 20
    broadcast_bytes: int = 128 << 20


def find_leaks(
    docs_df: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Annotate each row with the overlap between its text and the benchmark.

    Adds or overwrites ``n_words``, ``n_hit`` (number of leaked words), ``longest_match`` (most
    consecutive words shared with one item, even if too short to be a leak), ``item_ids`` (sorted
    lexicographically), ``spans`` (each run of leaked words, in code points and in words) and
    ``clean_text`` (the text without those spans). Null text has no words and stays null.
    Duplicate rows are preserved.
    """
    findings_column = unique_column_name("leaks", docs_df)
    findings_df = _with_findings(docs_df, benchmark, text_column, findings_column)
    output_columns = {name: F.col(findings_column)[name] for name in _FINDINGS_FIELDS}
    output_columns["clean_text"] = F.coalesce(
        output_columns["clean_text"], named(text_column)
    )
    return findings_df.withColumns(output_columns).drop(findings_column)


def remove_leaks(
    docs_df: DataFrame,
    benchmark: Benchmark,
    max_coverage: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Remove leaked spans and drop documents whose leaked word fraction exceeds ``max_coverage``.

    Rows without leaks, including those with null or empty text, and all other columns are unchanged.
    """
    findings_column = unique_column_name("leaks", docs_df)
    leaks = F.col(findings_column)
    return (
        _with_findings(docs_df, benchmark, text_column, findings_column)
        .filter(leaks.n_hit <= max_coverage * leaks.n_words)
        .withColumn(text_column, F.coalesce(leaks.clean_text, named(text_column)))
        .drop(findings_column)
    )


@dataclass(frozen=True)
class _ItemGroup:
    item_ids: list[str | None]
    automaton: SuffixAutomaton


def _with_findings(
    docs_df: DataFrame, benchmark: Benchmark, text_column: str, findings_column: str
) -> DataFrame:
    if benchmark.window < 1:
        raise ValueError("A window has at least one word.")
    df = docs_df.withColumn(findings_column, F.lit(None))
    for pass_index, groups in enumerate(_compile_scan_passes(benchmark)):
        groups_broadcast = docs_df.sparkSession.sparkContext.broadcast(groups)
        df = _run_scan_pass(
            materialize(df) if pass_index else df,
            groups_broadcast,
            text_column,
            findings_column,
        )
    return df


def _run_scan_pass(
    df: DataFrame, groups_broadcast: Broadcast, text_column: str, findings_column: str
) -> DataFrame:
    def scan_batch(texts: pa.Array, previous_findings: pa.Array) -> list[list[dict]]:
        findings = _scan_texts(
            groups_broadcast.value, texts, previous_findings.to_pylist()
        )
        _remove_residual_leaks(
            groups_broadcast.value,
            [finding for finding in findings if finding["n_hit"]],
        )
        return [findings]

    input_types = {text_column: "STRING", findings_column: _FINDINGS_TYPE}
    return annotate(df, input_types, scan_batch, f"{findings_column} {_FINDINGS_TYPE}")


def _compile_scan_passes(benchmark: Benchmark) -> Iterator[list[_ItemGroup]]:
    """Yield compiled item groups for each pass (at least one), split by the broadcast limit."""
    prepare_tasks(benchmark.items.sparkSession)
    window = benchmark.window
    items_df = benchmark.items.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    group_id = F.pmod(
        F.xxhash64("item_id", "text"),
        math.ceil(total_bytes / benchmark.automaton_text_bytes),
    )

    def compile_group(table: pa.Table) -> pa.Table:
        words = Words.of(table["text"].combine_chunks(), SPLIT_ON_ASCII_SYMBOLS)
        group = _ItemGroup(table["item_id"].to_pylist(), SuffixAutomaton(words, window))
        return pa.table({"compiled": [pickle.dumps(group)]})

    bucketed_df = (
        items_df.filter(F.col("text") != "").distinct().withColumn("group", group_id)
    )
    automata_df = materialize(
        bucketed_df.groupBy("group").applyInArrow(compile_group, "compiled BINARY")
    )
    groups, buffered_bytes = [], 0
    for (pickled_group,) in automata_df.toLocalIterator():
        if groups and buffered_bytes + len(pickled_group) > benchmark.broadcast_bytes:
            yield groups
            groups, buffered_bytes = [], 0
        groups.append(pickle.loads(pickled_group))
        buffered_bytes += len(pickled_group)
    yield groups


def _scan_texts(
    groups: Sequence[_ItemGroup],
    texts: pa.Array,
    previous_findings: Sequence[dict | None],
) -> list[dict]:
    """Scan each text and merge its findings with those from previous passes."""
    words = Words.of(texts, SPLIT_ON_ASCII_SYMBOLS)
    parent_indices = offsets_to_parent_indices(words.offsets)
    hit_mask = np.zeros(len(parent_indices), bool)
    longest_matches = np.zeros(len(texts), np.int64)
    item_ids = [set() for _ in previous_findings]
    for row, previous in enumerate(previous_findings):
        if previous:
            longest_matches[row], item_ids[row] = previous["longest_match"], set(
                previous["item_ids"]
            )
            for span in previous["spans"]:
                hit_mask[words.offsets[row] + span["first_word"] :][
                    : span["words"]
                ] = True

    for group in groups:
        match_lengths, windows = group.automaton.scan(words)
        np.maximum.at(longest_matches, parent_indices, match_lengths)
        hit_mask[
            concat_ranges(windows.last_words - windows.lengths + 1, windows.lengths)
        ] = True
        matched_rows = parent_indices[windows.last_words]
        for row in np.unique(matched_rows):
            item_indices = group.automaton.items_with(
                windows.states[matched_rows == row]
            )
            item_ids[row].update(group.item_ids[index] for index in item_indices)

    hit_counts = np.diff(lengths_to_offsets(hit_mask)[words.offsets])
    findings = [
        {
            "n_words": n_words,
            "n_hit": n_hit,
            "longest_match": longest,
            "item_ids": sorted(ids - {None}),
            "spans": [],
        }
        for n_words, n_hit, longest, ids in zip(
            words.counts.tolist(),
            hit_counts.tolist(),
            longest_matches.tolist(),
            item_ids,
        )
    ]
    contaminated_rows = np.flatnonzero(hit_counts)
    for row, content in zip(
        contaminated_rows, to_utf8_bytes(texts.take(contaminated_rows))
    ):
        findings[row] |= _remove_matched_spans(content, words, row, hit_mask)
    return findings


def _remove_residual_leaks(
    groups: Sequence[_ItemGroup], findings: Sequence[dict]
) -> None:
    """Rescan and clean until no leaks remain, since removing a span can create a new match."""
    while findings:
        texts = pa.array([finding["clean_text"] for finding in findings])
        rescan_pairs = zip(findings, _scan_texts(groups, texts, [None] * len(texts)))
        findings = []
        for finding, rescanned in rescan_pairs:
            if rescanned["n_hit"]:
                finding["clean_text"] = rescanned["clean_text"]
                findings.append(finding)


def _remove_matched_spans(
    content: bytes, words: Words, row: int, hit_mask: np.ndarray
) -> dict:
    """Return the spans of matched words in one text, and the text with those spans removed."""
    word_slice = slice(words.offsets[row], words.offsets[row + 1])
    run_starts, run_ends = (
        np.flatnonzero(np.diff(hit_mask[word_slice], prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    byte_spans = np.column_stack(
        [words.starts[word_slice][run_starts], words.ends[word_slice][run_ends - 1]]
    )
    byte_spans -= words.byte_offsets[row]
    runs = zip(
        to_code_point_offsets(content, byte_spans),
        run_starts.tolist(),
        (run_ends - run_starts).tolist(),
    )
    return {
        "spans": [
            (start, end, first_word, n_words)
            for (start, end), first_word, n_words in runs
        ],
        "clean_text": replace_spans(content, byte_spans.tolist(), b"").decode(
            errors="replace"
        ),
    }
