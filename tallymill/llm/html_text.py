"""Extract the main text of web pages using the line-block distribution method (Chen, 2010).

After stripping the markup, line lengths are summed over a sliding window. The sum rises sharply
where an article begins and drops to zero where it ends, and the lines in between are kept. Pages
are processed within their partitions, without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.html_lines import Line, strip_markup
from tallymill.llm.tasks import annotate, to_strings

# A window with about one sentence counts as content, however long the page's other blocks are.
_SURGE_CHARS = 80


def extract_main_text(
    pages: DataFrame, window: int = 2, surge: float = 0.5, html: str = "html"
) -> DataFrame:
    """Convert each row's full ``html`` into ``text`` and its code point count ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A page that is null or has no text yields ''. Duplicate rows are preserved, and
    existing ``text`` and ``n_chars`` columns are overwritten.

    Args:
        window: sliding window size in lines; this many consecutive blank lines form a gap.
        surge: content threshold as a fraction of the page's largest window sum. It is capped at
            80 characters, so it only matters on pages with short blocks.
    """

    def extract_batch(sources: pa.Array) -> list[list]:
        texts = [main_text(source, window, surge) for source in to_strings(sources)]
        return [texts, list(map(len, texts))]

    return annotate(
        pages,
        {html: "STRING"},
        extract_batch,
        "text STRING, n_chars BIGINT",
        consume=True,
    )


def main_text(html: str, window: int = 2, surge: float = 0.5) -> str:
    """Extract the main text of a single page."""
    lines = _layout_lines(strip_markup(html))
    if not lines:
        return ""
    # Entry i covers lines i - window + 1 to i, so zero means the window ending at line i is blank.
    window_sums = np.convolve(list(map(len, lines)), np.ones(window, np.int64))
    content_indices = np.flatnonzero(
        window_sums >= min(_SURGE_CHARS, surge * window_sums.max())
    )
    gap_indices = np.flatnonzero(window_sums == 0)
    start = gap_indices[gap_indices < content_indices[0]].max(initial=0)
    end = gap_indices[gap_indices > content_indices[-1]].min(initial=len(lines))
    return "\n".join(filter(None, lines[start:end]))


def _layout_lines(lines: Sequence[Line]) -> list[str]:
    """Expand into text and blank lines. If the page marks its content, blank out all the rest."""
    has_marked_content = any(line.in_content for line in lines)
    expanded = []
    for line in lines:
        expanded += [""] * line.blanks_before
        expanded.append(line.text if line.in_content or not has_marked_content else "")
    return expanded
