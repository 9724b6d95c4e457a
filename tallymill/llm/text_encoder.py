"""Batch-encode texts to raw token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.arrays import to_binary_array, to_list_array
from tallymill.llm.tasks import to_strings
from tallymill.llm.token_ids import TokenCache
from tallymill.llm.words import SPLIT_ON_WHITESPACE_CASED, Words

_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 512

_IS_CAPITAL, _IS_LETTER, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.ascii_uppercase, string.ascii_letters, ",.;:!?")
)
_PROBE_TEXT = "One word,  Two words.\nIt's 1,5 Öl!"


class TextEncoder:
    """Tokenizer wrapper that appends an end-of-sequence (EOS) id to every document.

    Args:
        by_word: encode each distinct word once and cache the result, which is many times faster.
            Requires a tokenizer that lowercases, drops whitespace, splits letters from punctuation
            and marks the last token of each word.
    """

    def __init__(self, tokenizer_file: str, eos_id: int, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        max_id = max(eos_id, *vocabulary.values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array([eos_id], self.id_type).tobytes()
        self._words = TokenCache(_WORD_CACHE_SIZE) if by_word else None
        if by_word:
            suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or " "
            self._ends_word = np.zeros(max_id + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            if self._by_word(pa.array([_PROBE_TEXT])) != self._whole([_PROBE_TEXT]):
                raise ValueError(f"{tokenizer_file} cannot encode a text word by word.")

    def payloads(self, texts: pa.Array) -> list[bytes]:
        """Return each text's raw token ids followed by EOS. A null text encodes to EOS only."""
        encoded_texts = (
            self._whole(to_strings(texts))
            if self._words is None
            else self._by_word(texts)
        )
        return [ids + self._end for ids in encoded_texts]

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        # Spark allocates one core per task, but tokenizers uses all available cores by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = _normalize_words(texts)
        dictionary_array = words.spellings().dictionary_encode()
        distinct_words = dictionary_array.dictionary.to_pylist()
        token_ids = list(map(self._words.get, distinct_words))
        cache_misses = {
            i: distinct_words[i].decode(errors="replace")
            for i, ids in enumerate(token_ids)
            if ids is None
        }
        alpha_indices = [i for i, word in cache_misses.items() if word.isalpha()]
        non_alpha_indices = list(cache_misses.keys() - alpha_indices)
        for indices, encode in (
            (alpha_indices, self._plain_words),
            (non_alpha_indices, self._whole),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                for i, ids in zip(
                    batch_indices, encode([cache_misses[i] for i in batch_indices])
                ):
                    token_ids[i] = self._words.keep(distinct_words[i], ids)
        ids_per_word = pa.array(token_ids, pa.binary()).take(dictionary_array.indices)
        return pc.binary_join(
            to_list_array(ids_per_word, words.offsets), b""
        ).to_pylist()

    def _plain_words(self, words: Sequence[str]) -> list[bytes]:
        """Encode alphabetic words as a single text and split the ids at end-of-word tokens.

        Falls back to encoding each word separately if the split count differs from the word count.
        """
        ids = np.frombuffer(self._whole([" ".join(words)])[0], self.id_type)
        offsets = np.flatnonzero(np.append(True, self._ends_word[ids]))
        if len(offsets) != len(words) + 1:
            return self._whole(words)
        return to_binary_array(ids, offsets).to_pylist()


def _normalize_words(texts: pa.Array) -> Words:
    """Split into words, lowercase initial capitals, and split off a trailing punctuation mark."""
    words = Words.of(texts, SPLIT_ON_WHITESPACE_CASED)
    data = words.data.copy()
    starts = words.starts
    ends = words.ends
    data[starts[_IS_CAPITAL[data[starts]] & _IS_LETTER[data[starts + 1]]]] += ord(
        "a"
    ) - ord("A")
    punctuated_indices = np.flatnonzero(
        _IS_PUNCTUATION[data[ends - 1]] & _IS_LETTER[data[ends - 2]]
    )
    splits = ends[punctuated_indices] - 1
    starts = np.insert(starts, punctuated_indices + 1, splits)
    ends = np.insert(ends, punctuated_indices, splits)
    return Words(
        data,
        words.byte_offsets,
        starts,
        ends,
        np.searchsorted(starts, words.byte_offsets),
    )
