"""Main text extraction from web pages, using a graphical model over their DOM trees.

A node's features, such as its tag, keywords, links and position on the page, propagate to its
neighbours through parent-child potentials. A one-word paragraph is therefore kept with its
article, and a long comment is dropped with its comment section.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.columns import sanitize_text
from termloom.llm.dom import CONTENT, Forest
from termloom.llm.dom_features import (
    marked_labels,
    extract_node_features,
    semantic_labels,
)
from termloom.llm.layouts import generate_synthetic_pages
from termloom.llm.runtime import Columns, map_chunks
from termloom.llm.tree_model import TrainingBatch, TreeModel, Trees, fit

BATCH_PAGES = 50
# Larger pages are excluded from the training sample to bound its size in bytes.
MAX_SAMPLE_PAGE_BYTES = 200_000


def train_content_model(
    labelled: DataFrame | None = None,
    unlabelled: DataFrame | None = None,
    sample_pages: int = 200,
    composed: int = 1500,
) -> TreeModel:
    """Train the content model on any combination of annotated, weakly labelled and synthetic pages.

    Args:
        labelled: Pages (``page_id``, ``html``) annotated with ``data-label="content"`` on the article and
            ``data-label="boilerplate"`` on any boilerplate inside it.
        unlabelled: Raw crawled pages. Labels for some nodes are inferred from semantic tags.
        sample_pages: The maximum number of pages to sample from each DataFrame, by hash of their id.
            Null, empty and oversized pages are skipped, and identical pages are deduplicated.
        composed: The number of synthetic pages with common layouts to add.
    """
    sources = [(generate_synthetic_pages(composed), marked_labels)]
    for pages, label_fn in ((labelled, marked_labels), (unlabelled, semantic_labels)):
        if pages is not None:
            sources.append((_sample_pages(pages, sample_pages), label_fn))
    batches = [
        batch
        for pages, label_fn in sources
        for batch in _iter_training_batches(pages, label_fn)
    ]
    if not batches:
        raise ValueError("there are no pages to train on")
    order = np.random.default_rng(0).permutation(len(batches))
    return fit(
        [batches[index] for index in order], extract_node_features(Forest([""]))[1]
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text consists of the blocks whose content probability exceeds ``threshold``, in document
    order, with character references decoded and whitespace collapsed. A null or empty page, or one
    without an article, yields an empty string. Malformed HTML is repaired, never rejected.
    Ids and URLs pass through, including nulls and duplicates. Other columns are ignored, pages are
    never truncated by length or depth, and empty input yields empty output. No shuffle is required.
    """
    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return map_chunks(
        input_df,
        partial(_extract_chunk, model, threshold),
        "page_id long, url string, text string, n_chars long",
    )


def extract_page_texts(
    pages: Sequence[str], model: TreeModel, threshold: float = 0.5
) -> list[str]:
    """Extract the main text from each HTML string."""
    forest = Forest(pages)
    marginals = model.marginals(
        Trees(forest.parent, forest.depth), extract_node_features(forest)[0]
    )
    return forest.texts(marginals[:, CONTENT] > threshold)


def _extract_chunk(
    model: TreeModel, threshold: float, chunk: pa.RecordBatch
) -> Columns:
    texts = extract_page_texts(chunk["html"].to_pylist(), model, threshold)
    return chunk["page_id"], chunk["url"], texts, list(map(len, texts))


def _sample_pages(pages: DataFrame, size: int) -> list[str]:
    """Sample the pages with the lowest id hashes. Ids are selected first so the HTML scan can skip other pages."""
    id_rows = pages.select("page_id").dropna().orderBy(F.xxhash64("page_id")).take(size)
    html_df = pages.filter(
        F.col("page_id").isin([row.page_id for row in id_rows])
    ).select(sanitize_text("html").alias("html"))
    valid_df = html_df.filter(F.octet_length("html").between(1, MAX_SAMPLE_PAGE_BYTES))
    return [row.html for row in valid_df.distinct().orderBy("html").take(size)]


def _iter_training_batches(
    pages: list[str], label_fn: Callable[[Forest], np.ndarray]
) -> Iterator[TrainingBatch]:
    for start in range(0, len(pages), BATCH_PAGES):
        forest = Forest(pages[start : start + BATCH_PAGES])
        yield TrainingBatch(
            Trees(forest.parent, forest.depth),
            extract_node_features(forest)[0],
            label_fn(forest),
        )
