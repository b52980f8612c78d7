"""Tests for main text extraction. All pages in this file are synthetic."""

import html
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import queries
from flagfall.llm.block_features import PageLayout
from flagfall.llm.crf import LinearChainCrf, compute_expected_counts
from flagfall.llm.dom import parse_page
from flagfall.llm.main_text import (
    UNTRAINED_MODEL,
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from tests.llm.corpus import random_prose, make_df, random_words
from tests.support import assert_same_rows, to_tuples

LABELLED_SCHEMA = "html string, main_text string, text string"

# Opening tags for the header, menu, article, sidebar, comments and footer in each page style.
STYLES = {
    "semantic": [
        "header",
        "nav",
        "article",
        "aside",
        'section id="comments"',
        "footer",
    ],
    "named": [
        f'div class="{name}"'
        for name in (
            "site-header",
            "mainMenu",
            "post-body",
            "sidebar",
            "comment_list",
            "footer",
        )
    ],
    "bare": ["div"] * 6,
}


def page(rng: random.Random, style: str) -> tuple[str, str]:
    def make_text(num_sentences: int) -> str:
        return " ".join(random_prose(rng, num_sentences).split())

    def make_links() -> str:
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{word}</a>' for word in random_words(rng, 5))
            + "</ul>"
        )

    def make_line(tag: str) -> str:
        return (
            " ".join(random_words(rng, 5))
            if tag in ("h1", "h2")
            else make_text(rng.randint(1, 6))
        )

    middle_tags = rng.choices(["p", "p", "p", "h2", "blockquote"], k=rng.randint(2, 7))
    article_tags = ["h1", "p", *middle_tags, "p"]
    lines = list(map(make_line, article_tags))
    sections = [
        " ".join(random_words(rng, 3)),
        make_links(),
        "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(article_tags, lines)),
        f"<h3>More</h3><p>{make_text(1)}</p>{make_links()}",
        "".join(
            f"<div><b>{name}</b><p>{make_text(2)}</p></div>"
            for name in random_words(rng, 3)
        ),
        f"<p>&copy; {make_text(1)}</p>",
    ]
    body = "".join(
        f"<{tag}>{section}</{tag.split()[0]}>"
        for tag, section in zip(STYLES[style], sections)
    )
    return f"<html><head><title>T</title></head><body>{body}</body></html>", "\n".join(
        lines
    )


def accuracy(spark, model: LinearChainCrf, pages: list[tuple]) -> float:
    extracted_df = extract_main_text(make_df(spark, pages, LABELLED_SCHEMA), model)
    return extracted_df.where("text = main_text").count() / len(pages)


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> LinearChainCrf:
    return fit_extractor(
        label_by_markup(queries.read_table(spark, sample_dir, "pages"))
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [1, 2, 3, 4, 5, 6] * 5:
        scores, transitions = rng.normal(size=(6, 1)), rng.normal(size=(2, 2))
        paths = np.array(list(product([0, 1], repeat=length)))
        transition_scores = [
            sum(transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        weights = np.exp(paths @ scores[:length, 0] + transition_scores)
        best_path = LinearChainCrf(np.ones(1), transitions).decode(scores[:length])
        assert best_path == paths[weights.argmax()].tolist()
        marginals, counts = compute_expected_counts(
            scores, np.arange(6)[:, None] < length, transitions
        )
        assert np.allclose(marginals[:length, 0], weights @ paths / weights.sum())
        assert np.isclose(
            counts[0, 1], weights @ (np.diff(paths) > 0).sum(axis=1) / weights.sum()
        )


def test_query_returns_every_article(spark, sample_dir):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n".join(filter(None, lines))

    pages = to_tuples(
        queries.read_table(spark, sample_dir, "pages")["page_id", "url", "html"]
    )
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(queries.page_articles(spark, sample_dir), expected)


@pytest.mark.parametrize("style", STYLES)
def test_model_generalizes_to_unseen_layouts(spark, dice, model, style):
    assert accuracy(spark, model, [page(dice, style) for _ in range(100)]) >= 0.95


def test_removes_boilerplate_without_css_class_hints(spark, dice, model):
    lines = [
        "Title",
        *[" ".join(random_prose(dice, 4).split()) for _ in range(2)],
        "Comments",
        "Use #.",
    ]
    content = "<h1>{}</h1><p>{}<p>{}<h2>{}</h2><p>{}</p>".format(*lines)
    filler = f"<p>{random_prose(dice, 2)}</p>"
    links = "<a href=/>Elsewhere</a> " * 3
    pages = [
        f"<article>{content}<section><h3>3 Comments</h3>{filler * 3}</section></article>",
        f"<article>{content}<article>{filler}</article><article>{filler}</article></article>",
        f"<article>{content}<div>Advertisement</div><div data-ad-slot=1>{filler}</div></article>",
        f"<main>{content}<div aria-label=Sponsored>{filler}</div><div><h3>See</h3>{links}</div>",
        f"<div>{content}</div><div><h3>Comments (9)</h3>{filler * 9}</div>",
        f"<div>{content}</div><div><article><h3>A teaser</h3>{filler}</article></div>",
        content.replace("</h1>", "</h1><div><div>Advertisement</div>")
        + f"</div><aside>{filler}",
        content.replace("</h1>", "</h1><div><nav><h3>More posts</h3></nav>")
        + f"</div><nav>{filler}",
        f"<article><article>{content}</article></article>",
        f"<div>{links}</div>{content}<div>Nobody, all rights reserved</div>",
    ]
    assert accuracy(spark, model, [(markup, "\n".join(lines)) for markup in pages]) == 1


def test_training_learns_custom_labelling_convention(spark, dice):
    pages = [page(dice, "bare") for _ in range(300)]
    body_only = [(markup, text.partition("\n")[2]) for markup, text in pages]
    trained_model = fit_extractor(
        make_df(spark, [*body_only[:200], (None, "a"), ("a", None)], LABELLED_SCHEMA)
    )
    assert accuracy(spark, UNTRAINED_MODEL, body_only[200:]) == 0
    assert accuracy(spark, trained_model, body_only[200:]) >= 0.95


def test_training_skips_pages_over_block_limit(spark):
    labelled_df = make_df(spark, [("<p>Line." * 11, "Line.")], LABELLED_SCHEMA)
    assert fit_extractor(labelled_df, max_page_blocks=10) is UNTRAINED_MODEL
    assert fit_extractor(labelled_df, max_page_blocks=11) is not UNTRAINED_MODEL


def test_handles_edge_case_pages(spark, model):
    pages = [
        (None, ""),
        ("", ""),
        ("", ""),
        ("<nav>Home</nav><article></article><p>Elsewhere.</p>", ""),
        (
            "<article><p>a &amp;&#x20;&nbsp;<i>b</i>c\n&lt;p&gt;<!-- no --><p>d<br>e",
            "a & bc <p>\nd\ne",
        ),
        (f"<main>&#{'9' * 5000};<![odd]><script>'<p>x'</script><p hidden>y</p>", "�"),
        (
            "<body class='has-sidebar'><form><article><header><h1>T</h1><p>By me</p></header>"
            "<p>The only paragraph here.<div class='ad'>Buy</div><ul><li>a<li><a href=/>b</a></ul>"
            "<table><tr><td>c<td>d</table><form>Name</form><div id=comments><article>Hi</article>",
            "T\nThe only paragraph here.\na\nb\nc\nd",
        ),
        (
            "<form><nav>Home</nav><main><h2>T</h2><p>Some text.</p></main></form>",
            "T\nSome text.",
        ),
        ("<article><div class=ad>Nothing but an advert.</div></article>", ""),
        (
            "<nav>Home</nav><h1>T</h1><article><p>© is a sign.</p></article>",
            "T\n© is a sign.",
        ),
        ("<h1>T</h1><p>A flat page.</p><div>&copy; Nobody</div>", "T\nA flat page."),
        ("<article>" + "<div>" * 20_000 + "deep", "deep"),
        ("<article>" + "<p>Long page." * 20_000, "\n".join(["Long page."] * 20_000)),
    ]
    extracted_df = extract_main_text(make_df(spark, pages, LABELLED_SCHEMA), model)
    assert_same_rows(extracted_df.select("html", "text"), pages)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&#![ '=-?x", "<p>", "</p>", "<h1>", "<li>", "<article>"])
    )
)
def test_decodes_arbitrary_markup(fragments):
    parsed = parse_page("".join(fragments))
    assert len(UNTRAINED_MODEL.decode(PageLayout(parsed).features())) == len(
        parsed.blocks
    )


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    pages_df = make_df(spark, [], LABELLED_SCHEMA)
    assert fit_extractor(label_by_markup(pages_df)) is UNTRAINED_MODEL
    assert extract_main_text(pages_df, UNTRAINED_MODEL).count() == 0
