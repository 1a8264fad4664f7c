"""Node features for the content extraction model: tag, hints, subtree text statistics and position in the page."""

from operator import attrgetter
from typing import NamedTuple

import numpy as np

from termloom.llm.dom import NON_ARTICLE_HINTS, Hint, Node, extract_phrase_hints
from termloom.llm.tasks import lengths_to_offsets, owners
from termloom.llm.tree_crf import Forest

# Tags with the same role share a one-hot feature. All other tags are treated as generic containers.
_TAG_FAMILIES = {
    "text": "#text",
    "root": "#root",
    "article": "article",
    "main": "main",
    "furniture": "aside dialog footer menu nav",
    "section": "section",
    "header": "header",
    "form": "form",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "quotation": "blockquote figcaption figure pre",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "caption table tbody tfoot thead tr",
    "cell": "td th",
}
_FAMILY_BY_TAG = {
    tag: index
    for index, tags in enumerate(_TAG_FAMILIES.values())
    for tag in tags.split()
}

# Maximum length of a text block that can be a caption for the content after it, such as "3 comments".
_MAX_CAPTION_CHARS = 25


class PageForest(Forest):
    """The nodes of multiple parsed pages, flattened into shared arrays in document order."""

    def __init__(self, pages: list[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        sizes = np.array([len(page) for page in pages])
        self.page = owners(sizes)
        self._index = np.arange(len(self.nodes))
        self._root = lengths_to_offsets(sizes)[self.page]
        self._end = self.column("end") + self._root
        self.is_text = self.column("tag") == "#text"
        super().__init__(
            np.maximum(self.column("parent"), 0) + self._root,
            self.column("depth"),
            self.is_text,
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self._end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in ``mask``."""
        return (
            np.cumsum(mask - np.bincount(self._end[mask], minlength=len(mask) + 1)[:-1])
            > 0
        )

    def share_below(self, values: np.ndarray) -> np.ndarray:
        """Return each node's subtree sum of ``values`` as a fraction of its page's total."""
        sums = self.below(values)
        return sums / np.maximum(sums[self._root], 1)

    def column(self, name: str) -> np.ndarray:
        return np.array(list(map(attrgetter(name), self.nodes)))

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's highest-scoring node, if its score is positive. Ties go to the first node."""
        best_indices = np.lexsort((-scores, self.page))[self._root]
        return (best_indices == self._index) & (scores > 0)

    def follows(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any earlier node on the same page is set in ``mask``."""
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[1:] > prefix_sums[self._root]


class _MarkupSignals(NamedTuple):
    """Per-node signals derived from the markup. ``prose`` counts a node's own characters that may be article text."""

    is_a: dict[str, np.ndarray]
    says: dict[Hint, np.ndarray]
    link_density: np.ndarray
    is_declared: np.ndarray
    is_suspect: np.ndarray
    is_cleared: np.ndarray
    prose: np.ndarray


def build_node_features(forest: PageForest) -> np.ndarray:
    """Build the feature matrix, with one row per node.

    The base features mean different things for text blocks and elements, so they are crossed with the node type.
    """
    char_counts = np.array([len(node.text) for node in forest.nodes])
    signals = _extract_markup_signals(forest, char_counts)
    title, body, title_section = _find_landmarks(forest, signals)
    contains_title, contains_body, contains_declared = (
        forest.below(mask) > 0 for mask in (title, body, signals.is_declared)
    )
    is_boilerplate = signals.is_suspect & ~contains_title
    prose_share = forest.share_below(signals.prose)
    subtree_chars = forest.below(char_counts)
    # An element with the same text as its parent adds no information and almost always has the same state.
    is_redundant = (
        ~forest.is_text
        & ~signals.is_a["root"]
        & (subtree_chars == subtree_chars[forest.parent])
    )
    type_masks = forest.is_text, is_redundant, ~forest.is_text & ~is_redundant
    base_features = [
        np.log1p(subtree_chars) / 4,
        subtree_chars == 0,
        signals.link_density,
        signals.link_density > 0.5,
        prose_share,
        prose_share > 0.5,
        forest.within(is_boilerplate),
        forest.within(_has_boilerplate_caption(forest) & ~contains_title),
        forest.within(body),
        forest.within(title_section & ~signals.is_a["root"]),
        forest.within(signals.is_a["article"] & signals.is_declared),
        forest.within(contains_title) & ~forest.follows(title) & ~contains_title,
        forest.follows(body) & ~forest.within(body),
        forest.within(contains_declared)
        & ~contains_declared
        & ~forest.within(signals.is_declared),
    ]
    columns = [
        *signals.is_a.values(),
        *(feature * type_mask for feature in base_features for type_mask in type_masks),
        *(has_hint & ~signals.is_cleared for has_hint in signals.says.values()),
        signals.says[Hint.DOUBTFUL]
        & (signals.is_a["section"] | signals.is_a["heading"]),
        signals.is_suspect & forest.is_text,
        is_redundant,
        signals.is_a["paragraph"] & (signals.link_density > 0.5),
        is_boilerplate,
        signals.is_cleared,
        contains_title,
        contains_body,
        contains_title & contains_body,
        body,
        title_section,
        contains_body & ~forest.within(title_section) & ~body,
        (forest.below(forest.column("n_controls")) > 0) & ~contains_body,
        (forest.below(is_boilerplate) > 0) & ~is_boilerplate,
        contains_declared & ~signals.is_declared,
        (forest.below(forest.is_text) > 1) & signals.is_a["container"] & ~contains_body,
    ]
    return np.column_stack(columns).astype(np.float64)


def _extract_markup_signals(
    forest: PageForest, char_counts: np.ndarray
) -> _MarkupSignals:
    family_ids = np.array(
        [_FAMILY_BY_TAG.get(node.tag, len(_TAG_FAMILIES)) for node in forest.nodes]
    )
    in_family = {
        name: family_ids == index
        for index, name in enumerate([*_TAG_FAMILIES, "container"])
    }
    hints = forest.column("hints")
    link_chars = forest.column("link_chars")
    has_hint = {hint: hints & hint > 0 for hint in Hint}
    link_density = forest.below(link_chars) / np.maximum(forest.below(char_counts), 1)

    is_suspect = (
        in_family["furniture"]
        | in_family["header"]
        | in_family["form"]
        | has_hint[Hint.FURNITURE]
        | has_hint[Hint.COMMENTS]
    )
    is_declared = (
        in_family["article"] | in_family["main"] | has_hint[Hint.ARTICLE]
    ) & ~is_suspect
    # Exempt page-level wrappers: a class like "with-sidebar" or an enclosing form doesn't make the page boilerplate.
    contains_headline = forest.below(in_family["headline"] & (link_density < 0.5)) > 0
    may_be_wrapper = in_family["form"] | (
        has_hint[Hint.FURNITURE] & (forest.below(is_declared) > 0)
    )
    is_exempt = (
        is_suspect
        & ~in_family["header"]
        & (contains_headline | may_be_wrapper)
        & (forest.share_below(char_counts - link_chars) > 0.5)
    )
    is_suspect &= ~is_exempt
    in_suspect = forest.within(is_suspect)
    prose_chars = np.where(
        in_suspect | (link_density > 0.5), 0, char_counts - link_chars
    )
    return _MarkupSignals(
        in_family,
        has_hint,
        link_density,
        is_declared & ~in_suspect,
        is_suspect,
        is_exempt,
        prose_chars,
    )


def _find_landmarks(
    forest: PageForest, signals: _MarkupSignals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of each page's most likely title, body and title section.

    The body is the element with the most prose in its own paragraphs, weighted towards prose after the title. The
    title section is the deepest element that contains both the title and other prose.
    """
    in_declared = forest.within(signals.is_declared)
    is_excluded = signals.is_suspect & ~(signals.is_a["header"] & in_declared)
    is_title_candidate = (signals.link_density < 0.5) & ~forest.within(is_excluded)
    title = forest.best(
        (4 * signals.is_a["headline"] + signals.is_a["heading"])
        * is_title_candidate
        * (1 + in_declared)
    )

    is_paragraph = signals.is_a["paragraph"] | (
        (forest.below(forest.is_text) == 1) & ~signals.is_declared
    )
    containers = np.arange(len(is_paragraph))
    for level in forest.levels:
        containers[level] = np.where(
            is_paragraph[level], containers[forest.parent[level]], level
        )
    body = forest.best(
        np.bincount(
            containers, signals.prose * (1 + 3 * forest.follows(title)), len(containers)
        )
    )
    has_title_and_prose = (forest.below(title) > 0) & (
        forest.below(signals.prose * ~forest.within(title)) > 0
    )
    return title, body, forest.best(has_title_and_prose * (forest.column("depth") + 1))


def _has_boilerplate_caption(forest: PageForest) -> np.ndarray:
    """Return a mask of elements with multiple text blocks whose first block is a boilerplate or comments caption."""
    short_texts = (
        node.text if len(node.text) <= _MAX_CAPTION_CHARS else ""
        for node in forest.nodes
    )
    is_caption = [
        extract_phrase_hints(text) & NON_ARTICLE_HINTS > 0 for text in short_texts
    ]
    caption_mask = np.append(np.compress(forest.is_text, is_caption), False)
    return caption_mask[lengths_to_offsets(forest.is_text)[:-1]] & (
        forest.below(forest.is_text) > 1
    )
