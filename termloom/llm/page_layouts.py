"""Generate synthetic labelled pages by placing text in random HTML layouts where the main content is known."""

import random
from collections.abc import Callable, Sequence
from html import escape

# For each page section: its semantic HTML tag and the class names that sites commonly use for it.
_SECTION_MARKUP = {
    "article": (
        "article",
        ["post", "entry-content", "article-body", "story", "content", "main-text"],
    ),
    "main": ("main", ["main", "content", "page", "container", "layout with-sidebar"]),
    "header": ("header", ["masthead", "site-header", "header", "topbar"]),
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "form": ("form", ["newsletter", "search", "signup"]),
    "notice": (None, ["cookie-notice", "consent", "alert"]),
    "advert": (None, ["ad", "advert", "sponsored", "promo", "text-ad"]),
    "share": (None, ["share", "tags", "related"]),
    "comments": (None, ["comments", "discussion", "post-comments"]),
    "comment": (None, ["comment", "reply", "comment-body", "item"]),
}

# Captions shown above some sections, and the sections that may lack a class name even on well-structured pages.
_CAPTIONS = {
    "advert": "Advertisement",
    "comments": "Comments",
    "share": "Share this",
    "sidebar": "Related stories",
}
_UNAMBIGUOUS_SECTIONS = ("article", "comment", "main", "menu")

# Element IDs that look like boilerplate: anchors derived from article headings, and IDs of third-party widgets.
_TOPIC_IDS = (
    "search-for-water",
    "share-of-income",
    "side-effects",
    "discussion-of-results",
)
_VENDOR_IDS = ("acme-ad-unit", "zed-promo-tile", "cookie-law-info")


def compose_page(words: Sequence[str], seed: int) -> tuple[str, list[str]]:
    """Generate a page from spans of ``words``, and return its HTML and the text blocks of its main content."""
    generator = _PageGenerator(words or ["text"], random.Random(seed))
    return generator.page(), generator.main_blocks


class _PageGenerator:
    """Generates a page using semantic tags, descriptive class names, neither, or a mix of both."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._manner = rng.choices(
            ["semantic", "named", "bare", "mixed"], [3, 2, 3, 2]
        )[0]
        self._n_blocks = 0
        self.main_blocks: list[str] = []

    def page(self) -> str:
        if self._maybe(0.08):
            return self._plain_page()
        # Without markup hints, a page's only prose is indistinguishable from an article, so bare pages always have one.
        has_article = self._manner == "bare" or self._maybe(0.95)
        is_wrapped = has_article and self._maybe(0.93)
        use_table_layout = self._manner == "bare" and self._maybe(0.25)
        article = (
            self._article(is_wrapped and not use_table_layout) if has_article else ""
        )
        column = article + self._some(
            0.3, self._share, self._advert, self._comments, self._form
        )
        if self._maybe(0.3):
            column = f"<div>{column}</div>"
        noise_builders = [
            lambda: f"<p>{self._other(4, 30)}</p>",
            lambda: f"<div>{self._prose()}</div>",
        ] * is_wrapped
        top = self._some(
            0.55, self._notice, self._header, self._menu, self._advert
        ) + self._some(0.1, *noise_builders)
        bottom = self._some(
            0.15, self._advert, self._notice, *noise_builders
        ) + self._some(0.85, self._footer)
        left, right = (
            self._some(prob, self._prose if use_table_layout else self._sidebar)
            for prob in (0.25, 0.4)
        )
        if use_table_layout:
            return f"<table><tr><td>{top}<tr><td>{left}<td>{column}<td>{right}<tr><td>{self._prose(20)}</table>"
        middle = left + column + right
        page = (
            top + (self._part("main", middle) if self._maybe(0.5) else middle) + bottom
        )
        return self._chance.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [12, 6, 1]
        )[0].format(page)

    def _plain_page(self) -> str:
        """Generate a page of one to three text blocks with minimal markup."""
        template = self._chance.choice(
            ["{}<p>", "<p>{}</p>", "<div>{}</div>", "<h1>{}</h1>", "<pre>{}</pre>"]
        )
        max_words = self._chance.choice([3, 100])
        text = "".join(
            template.format(self._main(1, max_words))
            for _ in range(self._chance.choice([1, 1, 2, 3]))
        )
        if self._manner == "bare" or self._maybe(0.4):
            return text
        return (
            self._some(0.5, self._menu, self._advert)
            + self._part("article", text)
            + self._some(0.5, self._footer)
        )

    def _article(self, is_wrapped: bool) -> str:
        level = self._chance.choices([1, 2], [6, 1])[0]
        title = f"<h{level}>{self._main(1, 12)}</h{level}>" if self._maybe(0.9) else ""
        if self._manner == "semantic" and self._maybe(0.2):
            title = f"<header>{title}</header>"
        template = self._chance.choices(
            ["<p>{}</p>", "<div>{}</div>", "<div><div><p>{}</div></div>"], [16, 2, 1]
        )[0]
        blocks = [template.format(self._main(1, 120))]
        blocks += [
            self._block(template)
            for _ in range(self._chance.choice([0, 1, 2, 4, 8, 16]))
        ]
        if self._maybe(0.15):
            blocks = [
                self._anchored("section", "".join(blocks[i : i + 3]))
                for i in range(0, len(blocks), 3)
            ]
        body = "".join(blocks)
        if self._maybe(0.25):
            body = f"<div>{body}</div>"
        if self._manner != "bare":
            body += self._some(
                0.12,
                self._advert,
                self._share,
                self._footer,
                self._comments,
                self._form,
            )
        if not is_wrapped:
            return title + body
        return (
            title + self._part("article", body)
            if self._maybe(0.1)
            else self._part("article", title + body)
        )

    def _block(self, paragraph_template: str) -> str:
        def build_items(tag: str) -> str:
            return "".join(
                f"<{tag}>{self._main(1, 25)}</{tag}>"
                for _ in range(self._chance.randint(2, 4))
            )

        boilerplate_builders = (
            [self._share]
            if self._manner == "bare"
            else [self._advert, self._sidebar, self._notice, self._menu]
        )
        builder_weights = {
            lambda: paragraph_template.format(self._main(1, 150)): 24,
            self._heading: 2,
            lambda: self._anchored(
                "section",
                self._heading() + paragraph_template.format(self._main(5, 150)),
            ): 1,
            lambda: f"<ul>{build_items('li')}</ul>": 1,
            lambda: f"<table><tr>{build_items('td')}<tr>{build_items('td')}</table>": 1,
            lambda: f"<blockquote><p>{self._main(3, 60)}</p></blockquote>": 1,
            lambda: f"<p><a href=/>{self._main(1, 10)}</a></p>": 0.5,
            lambda: f"<pre>{self._main(3, 60)}</pre>": 1,
            lambda: f"{self._main(3, 90)}<p>{self._main(3, 60)}</p>": 1,
            self._chance.choice(boilerplate_builders): 2,
        }
        return self._chance.choices(list(builder_weights), builder_weights.values())[
            0
        ]()

    def _heading(self) -> str:
        return self._anchored("h2", self._main(1, 8))

    def _anchored(self, tag: str, inner_html: str) -> str:
        id_attr = self._some(0.4, lambda: f' id="{self._chance.choice(_TOPIC_IDS)}"')
        return f"<{tag}{id_attr}>{inner_html}</{tag}>"

    def _header(self) -> str:
        title_template = self._chance.choice(
            ["<div>{}</div>", "<h1><a href=/>{}</a></h1>", "<p>{}</p>", "{}"]
        )
        if self._manner == "semantic" and self._maybe(0.3):
            title_template = "<h1>{}</h1>"
        return self._part(
            "header",
            title_template.format(self._other(1, 12))
            + self._some(0.4, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _share(self) -> str:
        return self._part("share", self._links(5))

    def _sidebar(self) -> str:
        heading = f"<h3>{self._other(1, 3)}</h3>" if self._maybe(0.5) else ""
        return self._part(
            "sidebar",
            heading
            + (self._some(0.5, self._prose, lambda: self._links(9)) or self._links(4)),
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._prose(25) + self._some(0.4, lambda: self._links(2))
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._prose(40) + self._some(0.6, lambda: "<button>OK</button>")
        )

    def _advert(self) -> str:
        if self._manner != "bare" and self._maybe(0.4):
            vendor_template = f'<div id="{self._chance.choice(_VENDOR_IDS)}">{{}}</div>'
            inline_template = self._chance.choice(
                ["<div>{}</div>", "<p></p>{}<p></p>"]
            ).format("<span class=promo>{}</span>")
            return self._chance.choice([vendor_template, inline_template]).format(
                self._other(3, 40)
            )
        return self._part(
            "advert",
            (
                f"<a href=/>{self._other(3, 15)}</a>"
                if self._maybe(0.4)
                else self._prose(30)
            ),
        )

    def _form(self) -> str:
        return self._part("form", f"{self._prose(20)}<input><button>OK</button>")

    def _comments(self) -> str:
        author_template = self._chance.choice(
            ["", "<div>{}</div>", "<div><a href=/>{}</a></div>"]
        )
        bodies = [
            author_template.format(self._other(1, 2)) + self._prose(150)
            for _ in range(self._chance.randint(1, 6))
        ]
        use_article_tags = self._manner == "semantic" and self._maybe(0.3)
        items = [
            (
                f"<article>{body}</article>"
                if use_article_tags
                else self._part("comment", body)
            )
            for body in bodies
        ]
        return self._part(
            "comments",
            self._some(0.5, lambda: f"<h3>{self._other(1, 2)}</h3>") + "".join(items),
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self._other(1, max_words)}</a>"
            for _ in range(self._chance.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.6)
            else " | ".join(links)
        )

    def _prose(self, max_words: int = 70) -> str:
        return self._chance.choice(["<p>{}</p>", "{}"]).format(
            self._other(4, max_words)
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _SECTION_MARKUP[section]
        markup_style = (
            self._chance.choice(["semantic", "named"])
            if self._manner == "mixed"
            else self._manner
        )
        if section in _CAPTIONS and self._maybe(0.3):
            inner_html = (
                self._chance.choice(["<h3>{}</h3>", "<div>{}</div>"]).format(
                    _CAPTIONS[section]
                )
                + inner_html
            )
        if tag and (markup_style == "semantic" or section == "form"):
            return f"<{tag}>{inner_html}</{tag}>"
        omit_class = markup_style == "bare" or (
            self._manner == "mixed"
            and self._maybe(0.3 * (section in _UNAMBIGUOUS_SECTIONS))
        )
        tag = "section" if self._maybe(0.15) else "div"
        return f'<{tag} class="{"" if omit_class else self._chance.choice(class_names)}">{inner_html}</{tag}>'

    def _main(self, min_words: int, max_words: int) -> str:
        words = self._run(min_words, max_words)
        self.main_blocks.append(" ".join(words))
        n_linked = self._chance.randint(0, len(words) // 2) if self._maybe(0.15) else 0
        return f"<a href=/>{escape(' '.join(words[:n_linked]))}</a> {escape(' '.join(words[n_linked:]))}"

    def _other(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self._run(min_words, max_words)))

    def _run(self, min_words: int, max_words: int) -> list[str]:
        """Sample consecutive words, favouring short spans, and append a counter that makes each block unique."""
        length = min_words + int(
            (max_words - min_words + 1) * self._chance.random() ** 2
        )
        start = self._chance.randrange(len(self._words))
        self._n_blocks += 1
        return [
            self._words[i % len(self._words)] for i in range(start, start + length - 1)
        ] + [str(self._n_blocks)]

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._maybe(probability))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
