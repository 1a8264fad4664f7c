"""Main content extraction from web pages, using a conditional random field over each page's DOM tree.

Each node has one of three states: boilerplate (``FURNITURE``), a container around the article (``FRAME``), or
article content (``ARTICLE``). Node features determine the unary potentials, and pairwise potentials couple each
parent to its children. This lets the model keep a two-word paragraph inside the article while dropping a long,
well-written comment below it.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id, xxhash64

from termloom.llm.columns import byte_count, whole_text
from termloom.llm.dom import parse
from termloom.llm.dom_features import PageForest, build_node_features
from termloom.llm.page_layouts import compose_page
from termloom.llm.sampling import hash_sample
from termloom.llm.tasks import slabs
from termloom.llm.tree_crf import TreeModel, fit_tree_model
from termloom.workspace import materialize

MAX_TRAINING_PAGES = 1200
MAX_TRAINING_PAGE_BYTES = 128 * 1024

STATES = FURNITURE, FRAME, ARTICLE = range(3)


def _sample_training_pages(
    pages: DataFrame, n_pages: int, max_page_bytes: int
) -> DataFrame:
    pages = pages.filter(byte_count("html").between(1, max_page_bytes))
    return hash_sample(pages, xxhash64(*pages.columns), n_pages).withColumn(
        "html", whole_text("html")
    )


def bootstrap_labels(
    pages: DataFrame,
    n_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> DataFrame:
    """Generate ``n_pages`` synthetic labelled pages (``html, main_blocks``) from an unlabelled crawl.

    Samples up to ``n_pages`` pages of at most ``max_page_bytes`` each and inserts their words into random layouts
    with menus, adverts, comments and other boilerplate. If the crawl has too few pages, a placeholder word is used.
    """

    @arrow_udf("html string, main_blocks array<string>")
    def generate_pages(htmls: pa.Array, seeds: pa.Array) -> pa.Array:
        words = (
            " ".join(node.text for node in parse(html)).split()
            for html in htmls.to_pylist()
        )
        page_type = pa.struct(
            [("html", pa.string()), ("main_blocks", pa.list_(pa.string()))]
        )
        return pa.array(map(compose_page, words, seeds.to_pylist()), page_type)

    sample = (
        _sample_training_pages(pages.select("html"), n_pages, max_page_bytes)
        .coalesce(1)
        .sortWithinPartitions("html")
    )
    sample = sample.withColumn("id", monotonically_increasing_id())
    seeded = pages.sparkSession.range(n_pages).join(sample, "id", "left")
    return materialize(
        seeded.select(generate_pages(whole_text("html"), "id").alias("page")).select(
            "page.*"
        )
    )


def train_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> TreeModel:
    """Train a model on ``html, main_blocks`` rows, where ``main_blocks`` lists the text of each article block.

    The model is fitted to a hash-based sample of up to ``max_pages`` distinct pages of at most ``max_page_bytes``
    each. Null ``main_blocks`` means the page has no article. Raises ``ValueError`` if there are no usable pages.
    """
    examples = _sample_training_pages(
        labelled_pages.select("html", "main_blocks"), max_pages, max_page_bytes
    ).collect()
    if not examples:
        raise ValueError("There are no labelled pages to learn from")
    return fit_content_model(examples)


def fit_content_model(examples: Sequence[tuple[str, list[str] | None]]) -> TreeModel:
    """Fit a model to ``(html, main_blocks)`` pairs. The article's root is the lowest element containing all its blocks."""
    forest = PageForest([parse(html) for html, _ in examples])
    article_blocks = [set(blocks or ()) - {""} for _, blocks in examples]
    coverage = forest.share_below(
        np.array(
            [
                node.text in article_blocks[page]
                for node, page in zip(forest.nodes, forest.page)
            ]
        )
    )
    contains_all_blocks = (coverage == 1) & ~forest.is_text
    states = np.select(
        [coverage == 0, forest.below(contains_all_blocks) > 1],
        [FURNITURE, FRAME],
        ARTICLE,
    )
    return fit_tree_model(forest, build_node_features(forest), states, len(STATES))


def predict_main_texts(model: TreeModel, htmls: Iterable[str]) -> list[str]:
    """Return each page's text blocks with an article probability above 0.5, joined by spaces."""
    forest = PageForest([parse(html) for html in htmls])
    marginals, _, _ = model.infer(forest, build_node_features(forest))
    blocks_by_page = [[] for _ in forest.roots]
    for index in np.flatnonzero((marginals[:, ARTICLE] > 0.5) & forest.is_text):
        blocks_by_page[forest.page[index]].append(forest.nodes[index].text)
    return [" ".join(blocks) for blocks in blocks_by_page]


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``text`` column with the article and its headline, extracted from the full ``html`` in document order.

    Character references are decoded, and Unicode whitespace is collapsed to single spaces. A null or empty page,
    or one with no article, gives an empty string; malformed markup is parsed on a best-effort basis. Rows are
    processed independently with no shuffle, so duplicates are kept and empty input gives empty output. Other
    columns are preserved, and an existing ``text`` column is overwritten. A block with a marginal of exactly 0.5
    is excluded. A very long page needs about fifteen times its size in memory, and more if it is mostly tags.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for chunk in slabs(htmls)
                for text in predict_main_texts(model, chunk.to_pylist())
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text(whole_text("html")))
