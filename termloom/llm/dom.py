"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import enum
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, pairwise
from typing import NamedTuple


class Hint(enum.IntFlag):
    """Content type suggested by an element's class, id or role. ``FURNITURE`` denotes boilerplate."""

    ARTICLE = 1
    FURNITURE = 2
    COMMENTS = 4
    # An ambiguous boilerplate or comment keyword that may be part of a topic name, as in id="social-impact".
    DOUBTFUL = 8


NON_ARTICLE_HINTS = int(Hint.FURNITURE | Hint.COMMENTS)

# Keywords commonly found in class names, ids and roles.
_HINT_KEYWORDS = {
    Hint.ARTICLE: "article body content entry headline main post story text",
    Hint.FURNITURE: """
        ad ads adsbygoogle adslot advert adverts advertisement advertising alert aside banner breadcrumb
        breadcrumbs complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer foot
        footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination
        popup promo promotion recommended related search share sharing side sidebar signup social sponsor
        sponsored subscribe tags teaser toolbar topbar widget widgets
        anuncio anzeige compartir partager publicidad publicite teilen werbung
    """,
    Hint.COMMENTS: """
        comment comments discussion disqus feedback replies reply respond responses
        comentario comentarios commentaire commentaires commenti kommentar kommentare komentarze reacties
    """,
    # Neutral words that describe layout or structure rather than a topic.
    Hint(0): """
        a all area articles bar block bottom box button buttons col column container form global header inner item
        items leave left link links list media more outer page panel posts reader right row section site slot stories
        this thread title top user wrap wrapper your
    """,
}
_HINT_BY_KEYWORD = {
    word: int(hint) for hint, words in _HINT_KEYWORDS.items() for word in words.split()
}

# HTML tag categories: inline elements, void elements (no end tag), and elements whose content isn't page text.
_INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt
    ruby s samp small source span strike strong sub sup time tt u var wbr
""".split())
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_SKIPPED_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noframes noscript object select svg template video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_DOCUMENT_TAGS = frozenset("body head html".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("p", *_HEADING_TAGS), {"p", *_HEADING_TAGS}),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}
_LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element or a ``#text`` block. Its descendants follow it in the node list, up to index ``end`` (exclusive)."""

    tag: str
    parent: int
    depth: int
    end: int
    hints: int = 0
    is_hidden: bool = False
    n_controls: int = 0
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the root. Accepts any string.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments, form controls and
    hidden elements produce no text.
    """
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if slash:
            builder.close(tag)
            continue
        builder.open(tag, attributes)
        if (
            tag in _SKIPPED_TAGS
            and tag not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_tag := _END_TAG_PATTERNS[tag].search(html, pos):
                pos = end_tag.end()
            elif tag in _RAW_TEXT_TAGS:
                pos = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[pos:])
    return _collapse_repeated_wrappers(builder.finish())


def _collapse_repeated_wrappers(nodes: list[Node]) -> list[Node]:
    """Merge an only child into a parent with the same tag and hints, since nesting alone carries no signal."""
    keep_mask = [True] + [
        (inner.tag, inner.hints, inner.end, inner.n_controls)
        != (outer.tag, outer.hints, outer.end, 0)
        for outer, inner in pairwise(nodes)
    ]
    collapsed = [node for node, keep in zip(nodes, keep_mask) if keep]
    cumulative_counts = list(accumulate(keep_mask))
    collapsed[0].end = len(collapsed)
    for node in collapsed[1:]:
        node.parent, node.end = (
            cumulative_counts[node.parent] - 1,
            cumulative_counts[node.end - 1],
        )
        node.depth = collapsed[node.parent].depth + 1
    return collapsed


def extract_name_hints(name: str) -> int:
    """Return the hint flags for the keywords in ``name``, splitting camel case into separate words."""
    hints = 0
    for word in _NAME_WORD_PATTERN.findall(name):
        hints |= _HINT_BY_KEYWORD.get(word.lower(), 0)
    return hints


def extract_phrase_hints(phrase: str) -> int:
    """Like :func:`extract_name_hints`, but for an id or caption, which may name a topic.

    Returns ``Hint.DOUBTFUL`` if a boilerplate or comment keyword appears alongside an unrecognised word.
    """
    hints = extract_name_hints(phrase)
    if hints > Hint.ARTICLE and any(
        word.lower() not in _HINT_BY_KEYWORD
        for word in _NAME_WORD_PATTERN.findall(phrase)
    ):
        return int(Hint.DOUBTFUL)
    return hints


def _collapse_whitespace(text: str) -> str:
    if "&" in text:
        # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects very long input.
        text = unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
    return " ".join(text.split())


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint flags and whether it is hidden."""
    hints, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "role", "itemprop"):
            hints |= extract_name_hints(value)
        elif name == "id":
            hints |= extract_phrase_hints(value)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return hints, is_hidden


class _InlineElement(NamedTuple):
    """An open inline element with its block depth. Its hints and visibility include those of its inline ancestors."""

    tag: str
    depth: int
    hints: int
    is_hidden: bool


class _TreeBuilder:
    """Builds the node tree from tag events, inferring omitted end tags and ignoring unmatched ones.

    An inline element never splits a text block. Its hints apply only if it wraps an entire block outside a paragraph.
    """

    def __init__(self):
        self._nodes = [Node("#root", -1, 0, 1)]
        self._path = [0]
        self._inlines = [_InlineElement("#root", 0, 0, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._shared_hints = ~0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._inlines[-1].is_hidden:
            self._pieces.append(text)
            if n_chars := len(text.strip()):
                self._link_chars += n_chars * self._in_link
                self._shared_hints &= self._inlines[-1].hints

    def open(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        self._nodes[self._path[-1]].n_controls += tag in _FORM_CONTROL_TAGS
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS or tag in _DOCUMENT_TAGS:
            return
        hints, is_hidden = _parse_attributes(attributes)
        if tag in _INLINE_TAGS:
            outer = self._inlines[-1]
            hints = outer.hints | hints & NON_ARTICLE_HINTS
            is_hidden = outer.is_hidden or is_hidden
            self._inlines.append(_InlineElement(tag, len(self._path), hints, is_hidden))
        else:
            while self._nodes[self._path[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._leave()
            self._end_text()
            is_hidden |= self._nodes[self._path[-1]].is_hidden
            self._nodes.append(
                Node(tag, self._path[-1], len(self._path), 0, hints, is_hidden)
            )
            self._path.append(len(self._nodes) - 1)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag in _INLINE_TAGS
        if self._open_tags[tag]:
            pop_element = self._leave_inline if tag in _INLINE_TAGS else self._leave
            while pop_element() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def finish(self) -> list[Node]:
        while self._path:
            self._leave()
        return self._nodes

    def _leave(self) -> str:
        self._end_text()
        node = self._nodes[self._path.pop()]
        node.end = len(self._nodes)
        self._open_tags[node.tag] -= 1
        while self._inlines[-1].depth > len(self._path):
            self._leave_inline()
        return node.tag

    def _leave_inline(self) -> str:
        tag = self._inlines.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if not self._pieces:
            return
        text = _collapse_whitespace("".join(self._pieces))
        parent = self._path[-1]
        if text and not self._nodes[parent].is_hidden:
            end = len(self._nodes) + 1
            link_chars = min(self._link_chars, len(text))
            hints = 0 if self._nodes[parent].tag in _PROSE_TAGS else self._shared_hints
            self._nodes.append(
                Node(
                    "#text",
                    parent,
                    len(self._path),
                    end,
                    hints,
                    text=text,
                    link_chars=link_chars,
                )
            )
        self._pieces, self._link_chars, self._shared_hints = [], 0, ~0
