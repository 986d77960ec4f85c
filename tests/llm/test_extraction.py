import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import corpus
from shoptrail.llm.extraction import (
    Scorer,
    TokenWeights,
    best_region,
    extract_text,
    learn_weights,
    main_text,
    specimen_weights,
)
from shoptrail.sources.scratch import create_local_df
from tests.llm.support import collect_by_id, prose

# All pages in this module are synthetic.
BOILERPLATE_HTML = """<!DOCTYPE html><head><title>Site</title><style>p{}</style></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookieBanner">We use cookies
<p>Accept them all</div><nav><ul><li><a href="/?a>b">Home</a><li><a href=/x>More</a></ul></nav>
<main><article><header><h1>Title</h1></header><p>First &amp; <b>bo</b>ld&nbsp;&#233;,
  with <a href="#">a link</a>. 1 < 2<div class="ad slot">Buy this thing now</div>
<script>document.write("</p>no")</script><!-- <p>gone</p> --><p hidden>Secret<p>Second
<ul><li>one<li>two</ul><form><input name=q><label>Search</label></form><footer>Tags</footer>
</article><section class="comments"><article><p>A long reader comment that says much more than the
article does, on and on.</p></article></section></main><aside><p>Popular</p></aside><footer>Us"""


@given(st.lists(st.integers(-5, 5), max_size=12))
@settings(deadline=None, database=None)
def test_best_region_returns_first_shortest_maximum_subarray(scores):
    regions = [slice(i, j) for j in range(len(scores) + 1) for i in range(j, -1, -1)]
    assert best_region(scores) == max(regions, key=lambda region: sum(scores[region]))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            BOILERPLATE_HTML,
            "Title\nFirst & bold é, with a link. 1 < 2\nSecond\none\ntwo",
        ),
        ("plain  text", "plain text"),
        (
            f"<main><article><p>a b c d e</article><div><p>{'chat ' * 40}</div></main>",
            "a b c d e",
        ),
        ("<nav>only a menu</nav><script>unclosed", ""),
        (
            "</div></p><P>Odd <i>nesting</P></i><p>goes on<a href='",
            "Odd nesting\ngoes on",
        ),
        ("<div>" * 20_000 + "deep" + "<" * 20_000, "deep" + "<" * 20_000),
    ],
    ids=["cluttered", "no markup", "unnamed comments", "no article", "broken", "deep"],
)
def test_main_text(html, text):
    assert main_text(html, Scorer(specimen_weights())) == text


HTML_TEMPLATES = [
    '{top}<div class="content-sidebar-wrap"><{tag}>{title}{a}{b}{c}</{tag}>{side}</div>{foot}',
    '<form id="aspnetForm" method="post">{top}<{tag}>{title}{a}{b}{c}</{tag}>{side}{foot}</form>',
    '{top}<{tag} class="post comments-open">{title}{a}{b}{c}</{tag}>{comments}{foot}',
    '{top}<{tag}>{title}{a}<section id="social-history">{b}</section>{c}</{tag}>{foot}',
    "<main>{top}<{tag}>{title}{a}{b}{c}</{tag}></main>{foot}",
    "{top}<{tag}>{title}{share}{a}{advert}{b}{side}{c}{comments}</{tag}>{foot}",
]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("layout", HTML_TEMPLATES, ids=range(len(HTML_TEMPLATES)))
def test_learned_weights_separate_content_from_boilerplate_despite_misleading_markup(
    layout, tag
):
    rng = random.Random(0)
    blocks = [prose(rng, num_words) for num_words in (5, 60, 45, 30)]
    links = "".join(f'<li><a href="/{n}">Link {n}</a></li>' for n in range(5))
    parts = {
        name: f"<p>{block}</p>" for name, block in zip("abc", blocks[1:], strict=True)
    } | {
        "title": f"<h1>{blocks[0]}</h1>",
        "top": f"<header><h1>The site</h1><p>All the news</p><nav><ul>{links}</ul></nav></header>",
        "side": f'<div class="sidebar"><h3>About</h3><p>{prose(rng, 25)}</p></div>',
        "foot": f"<footer><p>{prose(rng, 12)}</p></footer>",
        "comments": f'<div id="comments"><h2>Replies</h2><div><p>{prose(rng, 200)}</p></div></div>',
        "share": f'<ul class="share-buttons">{links}</ul>',
        "advert": f'<div class="advert"><p>{prose(rng, 20)}</p></div>',
    }
    html = layout.format(tag=tag, **parts)
    assert main_text(html, Scorer(specimen_weights())) == "\n".join(blocks)
    assert main_text(html, Scorer(TokenWeights())) != "\n".join(blocks)


def test_excludes_high_scoring_words_separated_from_article_by_many_tags():
    article = prose(random.Random(0), 80)
    html = f"<div><h1>Title</h1><p>{article}</p></div>{'<div></div>' * 30}<p>A stray remark</p>"
    high_word_weights = TokenWeights(
        specimen_weights().tags, {"(always)": 9.0}, {"(always)": 9.0}
    )
    assert main_text(html, Scorer(high_word_weights)) == f"Title\n{article}"


def test_training_sample_deduplicates_pages(spark):
    htmls = [
        f"<article><p>{'word ' * n}</article><center>Other</center>"
        for n in (3, 30, 90)
    ]
    pages = create_local_df(
        spark, [(1, html) for html in htmls], "page_id long, html string"
    )
    assert learn_weights(pages.union(pages), max_pages=2) == learn_weights(
        pages, max_pages=2
    )


def test_weights_generalise_to_pages_without_article_tags(spark):
    rng = random.Random(0)
    rows, expected = [], {}
    for n in range(40):
        paragraphs = [prose(rng, rng.randint(3, 30)) for _ in range(4)]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        body = f"<article>{body}</article>" if n % 2 else f"<div>{body}</div>"
        rows.append(
            (
                n,
                f"<table><td>{prose(rng, 40)}</table>{body}<center>{prose(rng, 25)}</center>",
            )
        )
        expected[n] = "\n".join(paragraphs)
    pages = create_local_df(spark, rows, "page_id long, html string")
    assert (
        collect_by_id(extract_text(pages, learn_weights(pages)), "text", key="page_id")
        == expected
    )


def test_extracts_held_out_articles_with_and_without_semantic_markup(
    spark, medium_snapshot
):
    pages = corpus.pages(spark, medium_snapshot)
    weights = learn_weights(pages.filter("page_id % 2 = 0"))
    non_semantic_matches = []
    for page in extract_text(pages.filter("page_id % 2 = 1"), weights).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks))
        assert page.n_chars == len(page.text)
        non_semantic_html = re.sub(
            r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page.html
        )
        non_semantic_matches.append(
            main_text(non_semantic_html, Scorer(weights)) == page.text
        )
    assert sum(non_semantic_matches) >= 0.95 * len(non_semantic_matches)
