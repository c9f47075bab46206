"""Extract the main text of web pages using the line-block distribution algorithm (Chen Xin, 2009).

After markup is stripped, the text length summed over a sliding window of lines rises sharply where an article begins
and drops to zero where it ends. Pages are processed independently, so no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.markup import Line, strip_markup


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    window: int = 2,
    surge: int = 80,
) -> DataFrame:
    """Add each page's main text, one block per line in page order, with whitespace collapsed and HTML entities decoded.

    All rows and other columns are preserved; an existing ``text_column`` is overwritten. Null, empty and
    boilerplate-only pages produce an empty string. Long pages are not truncated.
    """

    def extract_from_html(html: str | None) -> str:
        lines = strip_markup(html or "")
        lengths = line_lengths(lines)
        spans = filter_spans_near_headline(
            lines, lengths, find_dense_spans(lengths, window, surge)
        )
        return "\n".join(
            line.text for start, end in spans for line in lines[start:end] if line.text
        )

    @F.arrow_udf("string")
    def main_text(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_from_html(page.as_py()) for page in batch), pa.string()
        )

    return pages.withColumn(text_column, main_text.asNondeterministic()(html_column))


def line_lengths(lines: list[Line]) -> np.ndarray:
    """Return the number of characters each line contributes to the distribution.

    If the page has article or main-content elements, lines outside them count as zero. Multiple such elements with
    little combined text are treated as teasers and ignored. Outside an article, lines that are mostly links count as
    zero.
    """
    line_stats = [
        (len(line.text), line.linked, line.article, line.content) for line in lines
    ]
    lengths, link_lengths, article_ids, content_ids = (
        np.array(line_stats, int).reshape(-1, 4).T
    )
    prose_lengths = lengths * (2 * link_lengths <= lengths)
    for element_ids, base_lengths in (
        (article_ids, lengths),
        (content_ids, prose_lengths),
    ):
        masked_lengths = base_lengths * (element_ids > 0)
        if masked_lengths.any() and (
            np.ptp(element_ids[element_ids > 0]) == 0
            or 3 * masked_lengths.sum() >= prose_lengths.sum()
        ):
            return masked_lengths
    return prose_lengths


def find_dense_spans(
    lengths: np.ndarray, window: int, surge: int
) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` line ranges with high text density.

    Lengths are summed over a sliding window of ``window`` lines. A span is a run of non-empty windows in which at least
    one reaches ``surge`` characters, or the page's maximum if that is lower.
    """
    window_sums = np.convolve(np.append(lengths, 0), np.ones(window, int))
    starts, ends = (
        np.flatnonzero(np.diff(window_sums > 0, prepend=False))
        .reshape(-1, 2)
        .T.tolist()
    )
    threshold = min(surge, window_sums.max())
    return [
        (start, end - window + 1)
        for start, end in zip(starts, ends)
        if window_sums[start:end].max() >= threshold
    ]


def filter_spans_near_headline(
    lines: list[Line], lengths: np.ndarray, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Keep the article's spans, dropping dense boilerplate such as unlabelled comments, notices and sidebars.

    A span is kept if it lies in the smallest container holding both the headline and the span with the most text, or
    has the same container path as that span. All spans are kept if there is no headline or that span is inside an
    article element.
    """
    if len(spans) < 2:
        return spans
    peaks = [start + lengths[start:end].argmax() for start, end in spans]
    main_peak = peaks[np.argmax([lengths[start:end].sum() for start, end in spans])]
    headline_index = next(
        (index for index in range(main_peak, -1, -1) if lines[index].is_headline), None
    )
    if headline_index is None or lines[main_peak].article:
        return spans
    depths = np.array([line.depth for line in lines])
    outside = np.flatnonzero(depths < depths[headline_index : main_peak + 1].min())
    lower_bound = outside[outside < main_peak].max(initial=-1)
    upper_bound = outside[outside > main_peak].min(initial=len(lines))
    return [
        span
        for span, peak in zip(spans, peaks)
        if lower_bound < peak < upper_bound or lines[peak].path == lines[main_peak].path
    ]
