"""Extract a page's main text as its maximum-scoring contiguous subsequence of words and tags."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from farelake.llm.html_tokens import TokenKind, Page, parse_page
from farelake.llm.texts import Texts, as_bytes, with_text_metrics

Weights = Mapping[TokenKind, float]

# Candidate weights for the grid search, relative to the weight of a word. Ties go to the earlier candidate.
WEIGHT_CANDIDATES = {
    TokenKind.WORD: (1.0,),
    TokenKind.LINK_WORD: (1 / 4, 1.0, 1 / 32),
    TokenKind.TEXT_TAG: (-1 / 16, -1 / 128, -1.0),
    TokenKind.LAYOUT_TAG: (-4.0, -1.0, -16.0, -1 / 16, -64.0),
    TokenKind.FURNITURE: (-4.0, -1 / 16, -64.0),
    TokenKind.ARTICLE_TAG: (-4096.0, -4.0),
    TokenKind.INSET: (-1 / 16, -4.0),
}
DEFAULT_WEIGHTS: Weights = {
    kind: candidates[0] for kind, candidates in WEIGHT_CANDIDATES.items()
}

_WORD_KINDS = [TokenKind.WORD, TokenKind.LINK_WORD]
_MAX_SCORES_PER_BATCH = 2**20


def find_best_regions(
    counts: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last text run index of the highest-scoring region for each row of `weights`.

    Uses a single scan: the best region ending at a run starts at the minimum prefix sum so far. Ties are broken by
    earliest end, then earliest start.
    """
    score_after = np.cumsum(counts @ weights.T, axis=0)
    score_before = score_after - counts[:, _WORD_KINDS] @ weights[:, _WORD_KINDS].T
    running_min = np.minimum.accumulate(score_before, axis=0)
    last_runs = (score_after - running_min).argmax(axis=0)
    return (running_min == running_min[last_runs, np.arange(len(weights))]).argmax(
        axis=0
    ), last_runs


def fit_weights(
    pages: DataFrame,
    html: str = "html",
    main_text: str | None = None,
    max_pages: int = 20_000,
) -> dict[TokenKind, float]:
    """Grid-search `WEIGHT_CANDIDATES` for the weights that misclassify the fewest words in the labelled pages.

    Labels come from the `main_text` column, one block per line. If it is not given, they are inferred from article or
    main elements; those pages are also scored with these elements treated as plain layout, so the weights generalize
    to pages without them. About `max_pages` pages are sampled by hash. Returns the default weights if no page has a
    label.
    """
    grid = np.array(list(product(*(WEIGHT_CANDIDATES[kind] for kind in TokenKind))))
    layout_grid = grid.copy()
    layout_grid[:, [TokenKind.ARTICLE_TAG, TokenKind.INSET]] = grid[
        :, [TokenKind.LAYOUT_TAG]
    ]
    layout_grid, inverse_indices = np.unique(layout_grid, axis=0, return_inverse=True)

    def count_errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = np.zeros(len(grid), np.int64)
        for batch in batches:
            for source, label in zip(Texts.of(batch["html"]), Texts.of(batch["label"])):
                page = parse_page(_decode(source))
                is_content = (
                    _content_by_label(page, _decode(label))
                    if main_text
                    else _content_by_markup(page)
                )
                if is_content.any():
                    errors += _count_misclassified_words(page, is_content, grid)
                    if not main_text:
                        errors += _count_misclassified_words(
                            page, is_content, layout_grid
                        )[inverse_indices]
        yield pa.record_batch({"choice": np.arange(len(grid)), "errors": errors})

    if main_text:
        pages = pages.filter(col(main_text).isNotNull())
    label = as_bytes(main_text) if main_text else lit(b"")
    examples = pages.select(as_bytes(html).alias("html"), label.alias("label"))
    sampled = examples.filter(
        pmod(xxhash64("html"), lit(max(pages.count(), 1))) < max_pages
    )
    totals = (
        sampled.mapInArrow(count_errors, "choice long, errors long")
        .groupBy("choice")
        .sum("errors")
        .collect()
    )
    _, best_index = min(
        ((errors, grid_index) for grid_index, errors in totals), default=(0, 0)
    )
    return dict(zip(TokenKind, grid[best_index].tolist()))


def extract_main_text(
    pages: DataFrame, weights: Weights = DEFAULT_WEIGHTS, html: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks that overlap each page's highest-scoring region, one per line.

    Pages are processed in full, without a shuffle. Character references are decoded and whitespace within a block is
    collapsed. Boilerplate such as menus, ads, forms and comments contributes no words, so it is excluded even in the
    middle of an article.

    Pages that are null, empty or have no main text produce an empty string. Unclosed and unmatched tags are tolerated,
    and ties go to the earlier region. All rows, including duplicates, are preserved with their other columns; an
    existing `text` column is replaced. Empty input produces an empty result.
    """
    weight_row = np.array([[weights[kind] for kind in TokenKind]])

    def extract_page_text(source: bytes) -> str:
        page = parse_page(_decode(source))
        if not page.runs:
            return ""
        first, last = (
            page.runs[run_indices[0]].block
            for run_indices in find_best_regions(page.counts, weight_row)
        )
        return "\n".join(
            text for block, text in page.blocks().items() if first <= block <= last
        )

    def extract_batches(batches: Iterable[Texts]) -> Iterator[dict]:
        for sources in batches:
            yield {"text": [extract_page_text(source) for source in sources]}

    return with_text_metrics(pages, html, extract_batches, "text string")


def _decode(content: bytes) -> str:
    return content.decode("utf-8", "replace").removeprefix("\ufeff")


def _content_by_label(page: Page, label: str) -> np.ndarray:
    label_lines = {" ".join(line.split()) for line in label.split("\n")}
    blocks = page.blocks()
    return np.array([blocks[run.block] in label_lines for run in page.runs], bool)


def _content_by_markup(page: Page) -> np.ndarray:
    """Return a mask of the text runs in the article or main element with the most words."""
    article_ids = np.array([run.article for run in page.runs], np.int64)
    word_counts = np.bincount(article_ids, page.counts[:, TokenKind.WORD], minlength=2)
    return article_ids == word_counts[1:].argmax() + 1


def _count_misclassified_words(
    page: Page, is_content: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Count the words that the best region wrongly includes or excludes, for each row of weights."""
    n_words = page.counts[:, _WORD_KINDS].sum(axis=1).astype(np.int64)
    gains = np.cumsum(np.append(0, np.where(is_content, n_words, -n_words)))
    step = max(1, _MAX_SCORES_PER_BATCH // len(n_words))
    regions = (
        find_best_regions(page.counts, grid[start : start + step])
        for start in range(0, len(grid), step)
    )
    return n_words[is_content].sum() - np.concatenate(
        [gains[ends + 1] - gains[starts] for starts, ends in regions]
    )
