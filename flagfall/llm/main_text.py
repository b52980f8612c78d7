"""Extract the main text of web pages.

Each page is parsed into a sequence of leaf blocks. A linear-chain conditional random field (CRF)
labels each block as article or boilerplate based on its ancestors, its text and the neighbouring
labels. Viterbi decoding finds the most likely label sequence.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from flagfall.llm.arrays import Batches, RaggedArray
from flagfall.llm.block_features import PRIOR_WEIGHTS, PageLayout
from flagfall.llm.crf import LinearChainCrf, fit_crf
from flagfall.llm.dom import Page, parse_page
from flagfall.llm.frames import deterministic_sample, settled

# Initial model: heuristic prior weights, with transition scores that penalise label changes.
UNTRAINED_MODEL = LinearChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0, -0.5], [-0.5, 0]])
)

# One (use semantic tags, use class names) pair per augmented view of a training page.
_AUGMENTATION_VIEWS = ((True, True), (False, True), (False, False))

_L2_PENALTY = 5.0


def _join_block_text(page: Page, mask: list[bool]) -> str:
    return "\n".join(block.text for block in compress(page.blocks, mask))


def _label_blocks(page: Page, main_text: str) -> list[int]:
    """Match blocks to the lines of ``main_text`` in order, labelling matches 1 and the rest 0."""
    block_texts = {block.text for block in page.blocks}
    lines = (" ".join(line.split()) for line in reversed(main_text.split("\n")))
    pending_lines = [line for line in lines if line in block_texts]
    labels = []
    for block in page.blocks:
        labels.append(int(pending_lines[-1:] == [block.text]))
        if labels[-1]:
            pending_lines.pop()
    return labels


def _build_training_chains(max_page_blocks: int, batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            if 0 < len(page.blocks) <= max_page_blocks:
                yield pa.record_batch(
                    {
                        "page_hash": [row["page_hash"]] * len(_AUGMENTATION_VIEWS),
                        "features": [
                            PageLayout(page, *view).features().ravel()
                            for view in _AUGMENTATION_VIEWS
                        ],
                        "labels": [_label_blocks(page, row["main_text"])]
                        * len(_AUGMENTATION_VIEWS),
                    }
                )


def _sample_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows and add ``page_hash``. Only the hashes are sorted."""
    hashed = pages.dropna().withColumn("page_hash", xxhash64(*pages.columns))
    sampled_hashes = deterministic_sample(
        hashed.select("page_hash").distinct(), "page_hash", limit
    )
    return hashed.join(broadcast(sampled_hashes), "page_hash", "semi").distinct()


def label_by_markup(pages: DataFrame, max_training_rows: int = 1000) -> DataFrame:
    """Derive training data (``html``, ``main_text``) from the markup of an unlabelled crawl.

    Samples up to ``max_training_rows`` pages and keeps those that mark their article with an
    ``article`` or ``main`` element.
    """

    @arrow_udf("string")
    def extract_marked_text(htmls: pa.Array) -> pa.Array:
        parsed = map(parse_page, htmls.to_pylist())
        page_masks = ((page, PageLayout(page).marked_article()) for page in parsed)
        return pa.array(
            [
                _join_block_text(page, mask) if mask else None
                for page, mask in page_masks
            ],
            pa.string(),
        )

    sample = _sample_pages(pages.select("html"), max_training_rows)
    return settled(
        sample.select("html", extract_marked_text("html").alias("main_text")), "pages"
    ).dropna()


def fit_extractor(
    labelled_pages: DataFrame, max_training_rows: int = 1000, max_page_blocks: int = 500
) -> LinearChainCrf:
    """Train the CRF on up to ``max_training_rows`` rows of ``html`` and line-delimited ``main_text``.

    Each page is augmented with views that hide its semantic tags and class names, so the model
    does not depend on them. Pages with more than ``max_page_blocks`` blocks are skipped, so the two
    limits bound the features collected to the driver. Rows with nulls and duplicate rows are
    dropped. Returns ``UNTRAINED_MODEL`` if there are no training pages.
    """
    sample = _sample_pages(
        labelled_pages.select("html", "main_text"), max_training_rows
    )
    schema = "page_hash long, features array<double>, labels array<long>"
    views = sample.mapInArrow(partial(_build_training_chains, max_page_blocks), schema)
    table = views.toArrow().sort_by("page_hash")
    features, labels = (
        RaggedArray.from_arrow(table[name]) for name in ("features", "labels")
    )
    chains = [
        (features[i].reshape(len(labels[i]), -1), labels[i]) for i in range(len(table))
    ]
    return fit_crf(chains, UNTRAINED_MODEL, _L2_PENALTY)


def extract_main_text(pages: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add a ``text`` column with the article blocks of ``html``, one per line, in page order.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and markup are
    removed. Pages are parsed in full, even if long, deeply nested or malformed. The text is empty
    if the page is null or has no article. All rows are preserved, including duplicates, and no
    shuffle is needed. An existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_article(htmls: pa.Array) -> pa.Array:
        parsed = (parse_page(html.as_py()) for html in htmls)
        texts = [
            _join_block_text(page, model.decode(PageLayout(page).features()))
            for page in parsed
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_article("html"))
