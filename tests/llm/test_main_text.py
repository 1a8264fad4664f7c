"""Main text extraction tests. The pages, including their notices and reader comments, are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from termloom.llm.dom import parse
from termloom.llm.main_text import (
    MAX_TRAINING_PAGES,
    extract_main_text,
    fit_content_model,
    predict_main_texts,
    train_content_model,
)
from termloom.llm.page_layouts import compose_page
from termloom.llm.tree_crf import Forest, TreeModel
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows, table

RNG = random.Random(0)
FIRST, SECOND, ASIDE, COMMENT = (prose(RNG, n_words) for n_words in (60, 45, 30, 160))
MENU = '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/about">About us</a>'
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"

HAND_WRITTEN_PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>Title</h1></header>
        <p>{FIRST}<aside>{ASIDE}</aside><p>Yes.<div class="ad-slot">{ASIDE}</div><p>{SECOND}
        <footer>Filed under things</footer></article><section id="comments"><h2>2 comments</h2>
        <article><p>{COMMENT}</article></section></main><footer>{ASIDE}</footer>""",
    "named": f"""<div id="cookieBanner"><p>{ASIDE}</p><button>Accept</button></div><div class="menu">{MENU}</div>
        <div class="wrap has-sidebar"><div class="entry"><h1>Title</h1>{BODY}<div class="share">{MENU}</div></div>
        <div class="sidebar"><p>{ASIDE}</p></div></div><ol class="comment-list"><li><p>{ASIDE}</ol>""",
    "meaningless names": f"""<div class="x1">{MENU}</div><div class="x2"><div class="x3"><h1>Title</h1>{BODY}</div>
        <div class="x4"><h3>Replies</h3><div><div><a href="/u">kim</a></div><p>{COMMENT}</p></div></div></div>
        <div class="x5">All rights reserved.</div>""",
    "table": f"""<table><tr><td colspan=2>{MENU}<tr><td><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>
        <td><h2>Title</h2>{FIRST}<br><br>Yes.<br>{SECOND}<tr><td>Copyright 2001</table>""",
    "no container": f"<nav>{MENU}</nav><h1>Title</h1>{BODY}<form>Your address <input></form><footer>{ASIDE}</footer>",
    "form around all": f"<form><div>{MENU}</div><div id=content><h1>Title</h1>{BODY}</div><input type=hidden></form>",
    "main only": f"<div>{MENU}</div><main><h1>Title</h1>{BODY}<div class=comments><p>{COMMENT}</div></main>",
}

# Maps markup inserted between two paragraphs of an article to the text that should be extracted from it.
HTML_SNIPPETS = {
    '<p>See <a class="related-link" href=/r>the earlier report</a>, too.': "See the earlier report, too.",
    '<p>It is un<mark class="search-hit">believ</mark>able.': "It is unbelievable.",
    '<p>The writ (<span class="legal-term">habeas corpus</span>) held.': "The writ (habeas corpus) held.",
    '<pre><code>x = 1 <span class="hljs-comment"># the start</span></code></pre>': "x = 1 # the start",
    '<h2 id="legal-background">Legal background</h2>': "Legal background",
    f'<section id="social-impact"><h2>Social impact</h2><p>{ASIDE}</p></section>': f"Social impact {ASIDE}",
    f'<div class="kommentare"><p>{COMMENT}</p></div>': "",
    "<p>Sp<span hidden>a<b>m</b></span>lit": "Split",
    f'<span class="advert">{ASIDE}</span>': "",
    '<div id="div-gpt-ad-12">Buy one and get another free</div>': "",
}


def generate_pages(seeds: range) -> list[tuple[str, list[str]]]:
    return [
        compose_page(prose(random.Random(seed), 300).split(), seed) for seed in seeds
    ]


@pytest.fixture(scope="module")
def model() -> TreeModel:
    return fit_content_model(generate_pages(range(MAX_TRAINING_PAGES)))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d&amp;e&nbsp;&#x41;&lt;p&gt;\n\t f<P>g",
            ["a bc d&e A<p> f", "g"],
        ),
        (
            '<script>if (a<b) x="</p>"</SCRIPT ><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            '<div hidden><p>no</div><p style="display: none">no<p>yes</b></div><select><option>no</select>',
            ["yes"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e<script>never closed", list("abcde")),
        ("a&#" + "9" * 5000 + "; <svg>b<!-- open", ["a� b"]),
    ],
)
def test_parse_extracts_text_blocks(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


def test_message_passing_matches_brute_force_enumeration():
    parents, depths, is_leaf = np.array(
        [[0, 0, 1, 1, 0, 5], [0, 1, 2, 2, 1, 0], [0, 0, 1, 1, 1, 0]]
    )
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6, 4))
    crf = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)))
    unnormalized = np.zeros((6, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        edge_scores = crf.edge_weights[is_leaf, states[parents], states][depths > 0]
        unnormalized[range(6), states] += np.exp(
            (features @ crf.node_weights)[range(6), states].sum() + edge_scores.sum()
        )
    marginals, _, log_partition = crf.infer(Forest(parents, depths, is_leaf), features)
    assert marginals == pytest.approx(unnormalized / unnormalized[0].sum())
    assert log_partition == pytest.approx(np.log(unnormalized[0].sum()))


def test_word_precision_and_recall_on_held_out_pages(model):
    htmls, blocks = zip(*generate_pages(range(5000, 5300)))
    n_correct = n_predicted = n_expected = 0
    for html, text, page_blocks in zip(htmls, predict_main_texts(model, htmls), blocks):
        n_correct += sum(len(block.split()) for block in page_blocks if block in text)
        n_predicted = n_predicted + len(text.split())
        n_expected = n_expected + len(" ".join(page_blocks).split())
    assert min(n_correct / n_predicted, n_correct / n_expected) > 0.96


@pytest.mark.parametrize("layout", HAND_WRITTEN_PAGES)
def test_extracts_main_text_from_hand_written_layouts(model, layout):
    assert predict_main_texts(model, [HAND_WRITTEN_PAGES[layout]]) == [
        f"Title {FIRST} Yes. {SECOND}"
    ]


@pytest.mark.parametrize(
    "markup, text", HTML_SNIPPETS.items(), ids=range(len(HTML_SNIPPETS))
)
def test_misleading_classes_and_ids_do_not_drop_article_text(model, markup, text):
    template = f"<nav>{MENU}</nav><article><h1>Title</h1><p>{FIRST}</p>{{}}</article><footer>{ASIDE}</footer>"
    pages = [
        template.format(f"{markup}<p>{SECOND}</p>"),
        template.format(f"<p>{SECOND}</p>{markup}"),
    ]
    expected_blocks = [("Title", FIRST, text, SECOND), ("Title", FIRST, SECOND, text)]
    assert predict_main_texts(model, pages) == [
        " ".join(filter(None, blocks)) for blocks in expected_blocks
    ]


def test_extracts_main_text_from_edge_case_pages(spark, model):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{ASIDE}</footer>": "",
        FIRST: FIRST,
        "<p>Short.": "Short.",
        f"<nav>{MENU}</nav><article>Short.</article><footer>{ASIDE}</footer>": "Short.",
        f"<article>{BODY}<p><a href=/>A source</a></article>": f"{FIRST} Yes. {SECOND} A source",
        BODY: f"{FIRST} Yes. {SECOND}",
        f"<article>{BODY * 2000}": " ".join([FIRST, "Yes.", SECOND] * 2000),
        f"{'<div>' * 3000}{FIRST}": FIRST,
        f"{'<div><section>' * 1500}<article>{BODY}": f"{FIRST} Yes. {SECOND}",
    }
    pages = table(spark, "html string", zip([*expected, BODY]))
    extracted = extract_main_text(add_conflicting_columns(pages, "text"), model)
    assert [text for (text,) in rows(extracted.select("text"))] == [
        *expected.values(),
        expected[BODY],
    ]
    assert "Exchange" not in get_physical_plan(extracted)
    assert_conflicting_columns_preserved(extracted)


def test_model_learns_from_training_labels(spark):
    page = f"<article>{BODY}</article><footer>{ASIDE}</footer>"
    schema = "html string, main_blocks array<string>"
    labelled_pages = [(f"{page}<!-- {i} -->", [ASIDE]) for i in range(20)]
    inverted_model = train_content_model(
        table(spark, schema, [*labelled_pages, (None, None), ("<p>", None)])
    )
    assert predict_main_texts(inverted_model, [page]) == [ASIDE]
    with pytest.raises(ValueError, match="no labelled pages"):
        train_content_model(table(spark, schema, []))
