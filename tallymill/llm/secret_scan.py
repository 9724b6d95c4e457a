"""Detect and mask credentials in text.

All rules are compiled into a single broadcast DFA that reads each byte once, regardless of the
number of rules. The DFA identifies short candidate regions and the rules that match in them. Each
rule's regex then runs only on those regions to find the exact spans. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.regex_automaton import IDLE, TEXT_END, compile_patterns
from tallymill.llm.spans import to_code_point_offsets, replace_spans
from tallymill.llm.tasks import annotate, to_utf8_bytes
from tallymill.llm.words import concat_texts
from tallymill.operators.columns import named, unique_column_name


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    Patterns match UTF-8 bytes, so case folding and character classes are ASCII-only.

    Attributes:
        pattern: regex to match. The secret is the group named ``secret``, or else the full match.
        extent: optional variant of ``pattern`` without minimum lengths. Use it to consume matches
            that are too short, so that another match cannot start inside them.
    """

    kind: str
    pattern: str
    extent: str | None = None


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]{12,}"

BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT + f"(?P<secret>{_VALUE})",
        extent=_ASSIGNMENT + r"[A-Za-z0-9+/_.=-]+",
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\r\n]+[A-Za-z0-9+/=]+)*"
        r"(?:\s*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule(
        "service_token",
        r"(?:gh[pousr]_|[sr]k_live_|xox[abprs]-(?:[0-9]+-)+)[A-Za-z0-9]+",
    ),
    Rule("url_password", r"://[a-z0-9]+:(?P<secret>[^\s/@]+)@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# In reports, an assignment's span includes the key name. The default rules capture only the value,
# so that masking leaves the name readable.
REPORT_RULES = tuple(
    replace(rule, pattern=_ASSIGNMENT + _VALUE) if rule.kind == "assign" else rule
    for rule in DEFAULT_RULES
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the kind, start and end of every finding.

    Offsets are in code points, end exclusive. Findings are leftmost matches, do not overlap within
    a kind, and are sorted by start offset, then rule order. Null or empty text has no findings.
    Duplicate rows are preserved, and an existing ``secrets`` column is replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(_get_scanner(tuple(rules)))
    kinds = [rule.kind for rule in rules]

    def build_findings(
        content: bytes, matches: list[tuple[int, int, int]]
    ) -> list[tuple]:
        spans = (
            to_code_point_offsets(content, [(start, end) for start, _, end in matches])
            if matches
            else []
        )
        return [
            (kinds[rule_idx], *span) for (_, rule_idx, _), span in zip(matches, spans)
        ]

    return annotate(
        docs,
        {text_col: "STRING"},
        lambda texts: [
            list(map(build_findings, to_utf8_bytes(texts), scanner.value.scan(texts)))
        ],
        "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>",
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each detected secret with ``mask``, merging overlapping spans.

    All rows and other columns are preserved, and null text stays null.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(_get_scanner(tuple(rules)))

    def mask_matches(
        content: bytes, matches: list[tuple[int, int, int]]
    ) -> bytes | None:
        spans = [(start, end) for start, _, end in matches]
        return replace_spans(content, spans, mask.encode()) if spans else None

    def mask_batch(texts: pa.Array) -> list[list]:
        return [
            list(map(mask_matches, to_utf8_bytes(texts), scanner.value.scan(texts)))
        ]

    masked_col = unique_column_name("masked", docs)
    scanned_df = annotate(
        docs, {text_col: "STRING"}, mask_batch, f"{masked_col} BINARY"
    )
    masked_text = F.coalesce(F.col(masked_col).cast("string"), named(text_col))
    return scanned_df.withColumn(text_col, masked_text).drop(masked_col)


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.automaton = compile_patterns([rule.pattern.encode() for rule in rules])
        self.patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        self.extents = [
            re.compile((rule.extent or rule.pattern).encode()) for rule in rules
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Return each text's sorted matches as (start, rule index, end), using byte offsets."""
        content, offsets = concat_texts(texts, TEXT_END)
        matches = [[] for _ in range(len(texts))]
        for region_start, region_end, rule_mask in self._stretches(content):
            row = np.searchsorted(offsets, region_start, "right") - 1
            row_offset = int(offsets[row])
            matches[row] += sorted(
                (start - row_offset, rule_idx, end - row_offset)
                for rule_idx in range(rule_mask.bit_length())
                if rule_mask >> rule_idx & 1
                for start, end in self._bounds(
                    rule_idx, content, region_start, region_end
                )
            )
        return matches

    def _stretches(self, content: bytes) -> Iterator[tuple[int, int, int]]:
        """Return (start, end, rule bitmask) for each matching region between two idle states."""
        states = self.automaton.states(content)
        accepting = np.flatnonzero((self.automaton.accepted != 0).take(states))
        idle = np.concatenate([[-1], np.flatnonzero(states == IDLE)])
        end_idx, group_starts = np.unique(
            np.searchsorted(idle, accepting), return_index=True
        )
        masks = np.bitwise_or.reduceat(
            self.automaton.accepted[states[accepting]], group_starts
        )
        return zip(
            (idle[end_idx - 1] + 1).tolist(), idle[end_idx].tolist(), masks.tolist()
        )

    def _bounds(
        self, rule_idx: int, content: bytes, start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        pattern = self.patterns[rule_idx]
        for candidate in self.extents[rule_idx].finditer(content, start, end):
            if match := pattern.fullmatch(content, *candidate.span()):
                yield match.span(pattern.groupindex.get("secret", 0))


_get_scanner = lru_cache(maxsize=4)(_Scanner)
