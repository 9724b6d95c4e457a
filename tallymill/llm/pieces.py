"""Pre-tokenize text into the pieces that a byte-level tokenizer encodes independently.

The letter and number categories vary between Unicode versions, which would change the token ids.
The character classes of the split pattern are therefore pinned to Unicode 16.0.
"""

import re
import sys
from functools import cache

import numpy as np
import regex

# The pre-tokenization pattern used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of characters after a piece that can affect where the pattern ends it.
LOOKAHEAD = 2

# The letters and numbers that Unicode assigned after version 16.0.
_NEWER_UNICODE_RANGES = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f"
    "\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    "\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    "\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_MAX_BMP_CODE_POINT = 0xFFFF


def pretokenize(text: str) -> list[str]:
    """Split a text into its pieces, in order."""
    # BMP-only character classes compile to bitmaps, which are much faster than lists of ranges.
    is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
    return splitter(_MAX_BMP_CODE_POINT if is_bmp_only else sys.maxunicode).findall(
        text
    )


@cache
def splitter(highest: int = sys.maxunicode) -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` for texts with no code point above ``highest``."""
    characters = (
        np.arange(highest + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    characters = re.sub(f"[{_NEWER_UNICODE_RANGES}]", "\0", characters)
    letters, numbers, spaces = (
        "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(pattern, characters))
        for pattern in (r"\p{L}+", r"\p{N}+", r"\s+")
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )
