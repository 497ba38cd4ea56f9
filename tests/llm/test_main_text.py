"""All pages and reader comments in this module are synthetic test data."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mendline.llm.html_tree import extract_node_features, parse_page
from mendline.llm.main_text import (
    extract_main_text,
    build_bootstrap_labels,
    train_content_model,
)
from mendline.llm.page_layouts import generate_synthetic_pages
from mendline.llm.queries import page_texts
from mendline.llm.tree_model import CONTENT, STATES, ContentModel
from mendline.operators.frames import create_local_df
from tests.llm.corpora import sorted_rows, with_conflicting_columns

LONG_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town was under water. "
    * 4
    + "Nobody was hurt."
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
SEMANTIC_PAGE = f"""<!DOCTYPE html><html><head><title>Flood</title><style>p {{}}</style>
<script>x = "</p><p>no"</script></head>
<body class="has-sidebar"><header><h1>The Gazette</h1><nav>{MENU}</nav></header>
<div id="cookieConsent">We use cookies. {LONG_PARAGRAPH}</div>
<main><article><header><h1>Flood &amp; fire</h1></header><p>{LONG_PARAGRAPH}<p>It was   <b>very</b>
wet,<br>said <a href="/mayor">the mayor</a>.<div class="ad-slot">Buy our boots today.</div><!-- note -->
<h2>Damage</h2><ul><li>Two bridges<li>One caf&eacute;</ul><p>End.</p><footer>Filed under weather</footer></article>
<section id="comments">{f"<article><p>I saw it too. {LONG_PARAGRAPH}</p></article>" * 40}</section></main>
<aside><p>{LONG_PARAGRAPH} More below.</p></aside><form><label>Email</label><input><button>Send</button></form>
<footer>&copy; The Gazette</footer></body></html>"""
NON_SEMANTIC_PAGE = f"""<div>{MENU}</div>
<div><div><h1>Flood</h1><div>{LONG_PARAGRAPH}</div><p>Short.</p><p>{LONG_PARAGRAPH}</p></div></div><div>{MENU}</div>"""
FORM_WRAPPED_PAGE = f'<form id="page"><div class="menu">{MENU}</div><div class="post"><h1>Flood</h1><p>{LONG_PARAGRAPH}</div></form>'
UNNAMED_COMMENTS = (
    "<div><h3>Comments</h3>"
    + f"<div><b>Sam</b><p>{LONG_PARAGRAPH[:200]}</p></div>" * 3
    + "</div>"
)
TEASERS = (
    '<article><h3><a href="/fire">Fire</a></h3><p>The mill burned down.</p></article>'
    * 4
)
CASES = {
    f"<main><article><h1>Flood</h1><p>{LONG_PARAGRAPH}</article><section><h2>More</h2>{TEASERS}": [
        "Flood",
        LONG_PARAGRAPH,
    ],
    NON_SEMANTIC_PAGE
    + UNNAMED_COMMENTS: ["Flood", LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
    f"<main><article><p>{LONG_PARAGRAPH}</p></article>{UNNAMED_COMMENTS}</main>": [
        LONG_PARAGRAPH
    ],
    "<p>Just this.</p>": ["Just this."],
    f"<nav><button>Never closed</nav><div><noscript><div>No</div>script</noscript><p>{LONG_PARAGRAPH}</div>": [
        LONG_PARAGRAPH
    ],
    SEMANTIC_PAGE: [
        "Flood & fire",
        LONG_PARAGRAPH,
        "It was very wet, said the mayor.",
        "Damage",
        "Two bridges",
        "One café",
        "End.",
    ],
    NON_SEMANTIC_PAGE: ["Flood", LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
    FORM_WRAPPED_PAGE: ["Flood", LONG_PARAGRAPH],
    f"<article><p>a < b &#x1F600;</i></span><p>{LONG_PARAGRAPH}<div hidden>Secret</div><p>cut <a hre": [
        "a < b 😀",
        LONG_PARAGRAPH,
        "cut",
    ],
    f"<nav>{MENU}</nav><footer>All rights reserved</footer>": [],
    "<div>" * 5000 + f"<article><p>{LONG_PARAGRAPH}": [LONG_PARAGRAPH],
    "<article>" + f"<p>{LONG_PARAGRAPH}</p>" * 10_000: [LONG_PARAGRAPH] * 10_000,
    f"<![odd]><![]><article><p>{LONG_PARAGRAPH}&#{'9' * 5000};<!-- never closed": [
        LONG_PARAGRAPH + "\N{REPLACEMENT CHARACTER}"
    ],
    LONG_PARAGRAPH: [LONG_PARAGRAPH],
    "": [],
    None: [],
}

STORY = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p>"
STORY_BLOCKS = ["Flood", LONG_PARAGRAPH, LONG_PARAGRAPH]
REPLIES = f"<p>I saw it too. {LONG_PARAGRAPH}</p>" * 8
# Markup that wraps the story, then markup that follows it inside the article, mapped to the expected main-text blocks.
MISLEADING_WRAPPERS = [
    '<article class="post has-comments tag-social category-legal">{}</article>',
    '<div class="content with-sidebar no-ads"><div class="post">{}</div></div>',
    '<div class="content-sidebar-wrap"><article>{}</article></div>',
]
TRAILING_SECTION_CASES = {
    f'<h2 id="side-effects">Side effects</h2><p>{LONG_PARAGRAPH}</p>': [
        "Side effects",
        LONG_PARAGRAPH,
    ],
    f'<section id="search-and-rescue"><h2>Search and rescue</h2><p>{LONG_PARAGRAPH}</p></section>': [
        "Search and rescue",
        LONG_PARAGRAPH,
    ],
    f'<div class="commentary"><h2>Discussion</h2><p>{LONG_PARAGRAPH}</p></div>': [
        "Discussion",
        LONG_PARAGRAPH,
    ],
    '<p>It was <span style="display:none">never </span><x-term>very</x-term> wet.</p>': [
        "It was very wet."
    ],
    '<pre><code>x <span class="token comment"># note</span></code></pre>': ["x # note"],
    '<span class="ad">Buy boots.</span><a class="sponsored" href="/x">Buy <b>hats</b>.</a><p>End.</p>': [
        "End."
    ],
    '<p class="advertising">Buy our boots today.</p><ins class="adslot">Ad</ins><p>End.</p>': [
        "End."
    ],
    f'<ol class="commentlist"><li>{REPLIES}</ol>': [],
    f"<section><h2>Comments</h2><article>{REPLIES}</article></section>": [],
    f"<h3>8 Kommentare</h3><h4>Sam</h4>{REPLIES}<h3>Update</h3><p>{LONG_PARAGRAPH}</p>": [
        "Update",
        LONG_PARAGRAPH,
    ],
}


def pages(spark, rows):
    rows = [{"page_id": page_id, "html": page} for page_id, page in rows]
    return create_local_df(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(
        build_bootstrap_labels(
            with_conflicting_columns(
                pages(spark, [(1, None), (None, NON_SEMANTIC_PAGE)]), "main_text"
            )
        )
    )


def test_extracts_only_article_text(spark, model):
    rows = [*enumerate(CASES), (None, NON_SEMANTIC_PAGE), (1, NON_SEMANTIC_PAGE)]
    extracted_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "text"), model
    )
    expected = [
        (page_id, text := "\n\n".join(CASES[page]), len(text), "extra")
        for page_id, page in rows
    ]
    assert sorted_rows(
        extracted_df.select("page_id", "text", "n_chars", "node").collect()
    ) == sorted_rows(expected)


def extract_text_blocks(spark, model, html_pages):
    extracted_df = extract_main_text(pages(spark, enumerate(html_pages)), model)
    return [
        row.text.split("\n\n")
        for row in sorted(extracted_df.select("page_id", "text").collect())
    ]


def test_extracts_article_despite_longer_comments_and_misleading_class_names(
    spark, model
):
    template = f'<nav>{MENU}</nav>{{}}<div class="comments">{REPLIES}</div>'
    html_pages = [
        template.format(wrapper.format(STORY)) for wrapper in MISLEADING_WRAPPERS
    ]
    html_pages.append(
        f"<div>{MENU}</div><div><div>{STORY}</div><div><h3>8 Comments</h3>{REPLIES}</div></div>"
    )
    assert extract_text_blocks(spark, model, html_pages) == [STORY_BLOCKS] * len(
        html_pages
    )


def test_keeps_sections_and_removes_ads_and_comments_inside_article(spark, model):
    html_pages = [
        f"<nav>{MENU}</nav><article>{STORY}{section}</article>"
        for section in TRAILING_SECTION_CASES
    ]
    assert extract_text_blocks(spark, model, html_pages) == [
        STORY_BLOCKS + blocks for blocks in TRAILING_SECTION_CASES.values()
    ]


TAGS = [
    "<p>",
    "<td>",
    "</div>",
    "<div ",
    "<style>",
    "<svg>",
    "<section id>",
    "<h2 id=ad>",
    "</h2>",
    "<i hidden>",
]


@given(st.lists(st.sampled_from([*"<>/&#;![-]=\"' x9\0", *TAGS, "<h2>Comments</h2>"])))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    tree = parse_page("".join(fragments))
    assert len(extract_node_features(tree)) == len(tree) and all(
        node.parent < i for i, node in enumerate(tree) if i
    )


def test_classifies_blocks_accurately_on_unseen_layouts(model):
    unseen_pages = list(generate_synthetic_pages(200, seed=99))
    trees = [parse_page(page) for page, _ in unseen_pages]
    is_correct = [
        (marginal > 0.5) == (node.text in main_text.split("\n\n"))
        for tree, marginals, (_, main_text) in zip(
            trees, model.content_marginals(trees), unseen_pages
        )
        for node, marginal in zip(tree, marginals)
        if node.text
    ]
    assert np.mean(is_correct) > 0.97


def test_message_passing_marginals_match_exhaustive_enumeration():
    tree = parse_page("<div>a<p>b</p></div><nav>c</nav>")
    feature_names = sorted(
        {
            name
            for node_features in extract_node_features(tree)
            for name in node_features
        }
    )
    rng = np.random.default_rng(1)
    node_weights = rng.normal(0, 0.3, (len(feature_names) + 1, 3))
    edge_weights = rng.normal(size=(3, 3))
    model = ContentModel(
        {name: i for i, name in enumerate(feature_names)},
        node_weights,
        np.stack([edge_weights] * 4),
    )

    unary_scores = [
        sum(node_weights[feature_names.index(name)] for name in node_features)
        for node_features in extract_node_features(tree)
    ]
    states = np.array(list(itertools.product(STATES, repeat=len(tree)))).T
    scores = sum(
        unary_scores[i][states[i]]
        + (i > 0) * edge_weights[states[node.parent], states[i]]
        for i, node in enumerate(tree)
    )
    expected = (states == CONTENT) @ np.exp(scores) / np.exp(scores).sum()
    assert model.content_marginals([tree])[0] == pytest.approx(expected)


def test_model_learns_content_from_labelled_pages(spark):
    rows = [
        {"html": f"<p>a{i}</p><aside><p>b{i}</p></aside>", "main_text": f"b{i}"}
        for i in range(20)
    ]
    trained_model = train_content_model(
        create_local_df(spark, [*rows, {}], "html string, main_text string")
    )
    assert (
        extract_main_text(
            pages(spark, [(1, "<p>xx</p><aside><p>yy</p></aside>")]), trained_model
        )
        .first()
        .text
        == "yy"
    )


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    untrained_model = train_content_model(
        create_local_df(spark, [], "html string, main_text string")
    )
    assert (
        extract_main_text(pages(spark, [(1, NON_SEMANTIC_PAGE)]), untrained_model)
        .first()
        .text
        == ""
    )
    assert extract_main_text(pages(spark, []), untrained_model).collect() == []


def test_query_extracts_articles_from_sample_pages(spark, sample):
    expected = {}
    for page_id, page in (
        spark.read.parquet(f"{sample}/pages.parquet")
        .select("page_id", "html")
        .collect()
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        expected[page_id] = "\n\n".join(filter(None, blocks))
    assert (
        dict(page_texts(spark, sample).select("page_id", "text").collect()) == expected
    )
