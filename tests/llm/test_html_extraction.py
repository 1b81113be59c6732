"""Tests for HTML block parsing, LSTM gradients and main-text extraction on held-out pages.

All inline HTML pages are synthetic.
"""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formulint.llm import queries
from formulint.llm.html_blocks import extract_leaf_blocks
from formulint.llm.html_extraction import extract_main_text, fit_block_labeller
from formulint.llm.lstm import BiLstm, DirectionWeights
from tests.llm import corpus
from tests.llm.corpus import table, collect_sorted_tuples
from tests.llm.page_layouts import PAGE_TEMPLATES, generate_page

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST_PARAGRAPH = (
    "The harbour opened again on Monday after the storm had kept all boats in for a week. "
    * 3
)
LAST_PARAGRAPH = (
    "Prices at the fish market are expected to fall back to their usual level by Friday. "
    * 3
)
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{LAST_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Harbour reopens\n\n{FIRST_PARAGRAPH.strip()}\n\nShort.\n\n{LAST_PARAGRAPH.strip()}"

UNSEEN_LAYOUTS = {
    "furniture inside the article": f"""
        <header><h1>Daily</h1></header><div id=cookieNotice><p>We use cookies.</div><main><article>
        <header><h1>Harbour reopens</h1>By a reporter</header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot"><p>{LAST_PARAGRAPH}</p></div><p>Sh<span class=share>Share</span>ort.</p>
        <blockquote>{LAST_PARAGRAPH}</blockquote><form><p>Subscribe now</form>
        <section class=comments><article><p>{FIRST_PARAGRAPH}</article></section></article>
        <aside><h2>Most read</h2><p>{FIRST_PARAGRAPH}</aside></main><footer>All rights reserved.</footer>""",
    "named containers": f"""
        <body class="has-sidebar"><div id=header>Daily</div><div class=menu>{MENU_HTML}</div>
        <div class="post-content">{ARTICLE_HTML}</div><div class=sidebar><p>{LAST_PARAGRAPH}</div>
        <div id=comments><p>{FIRST_PARAGRAPH}</div><div>Imprint</div>""",
    "no telling markup": f"<div>{MENU_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>© Daily</div>",
}


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(fragment).split())
        for fragment in re.split("<[^>]*>", article_html)
    )
    return "\n\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def labeller(spark, small_data):
    return fit_block_labeller(queries.read(spark, small_data, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P>a &amp;\n b<br>c<b>d</B><p>&#x1F600; &lt;p&gt;", ["a & b cd", "😀 <p>"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><title>t</title>a',
            ["a"],
        ),
        (
            '<div title="a > b">1 < 2<div>in</div>on</div><![ x>end',
            ["1 < 2", "in", "on", "end"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless codes"
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p>d<a href='cut",
            ["a", "b", "c", "d"],
        ),
        ("<svg/>a<svg><text>b</text></svg><script>never closed", ["a"]),
    ],
)
def test_extracts_leaf_block_text(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@given(
    st.lists(
        st.sampled_from(
            '< > / p li a h1 header span class=ad " = <!-- x &'.split() + [" "]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text.strip() == block.text != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = BiLstm.untrained(3, 2, rng)
    lstm = BiLstm(
        *(
            DirectionWeights(*(rng.normal(size=w.shape) for w in direction))
            for direction in untrained
        )
    )
    features = rng.normal(size=(8, 3))
    labels = rng.integers(2, size=8)
    lengths = np.array([2, 0, 5, 1])

    def compute_loss():
        logits = lstm.logits(features, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for direction, gradients in zip(lstm, lstm.gradients(features, lengths, labels)):
        for weights, gradient in zip(direction, gradients):
            for index in np.ndindex(weights.shape):
                loss_before = compute_loss()
                weights[index] += 1e-7
                assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                    gradient[index], abs=1e-5
                )


def test_query_extracts_article_from_every_sample_page(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = corpus.read_sample_rows(data_dir, "pages", "page_id", "url", "html")
    articles = (
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    )
    expected = corpus.sort_rows((*row, len(row[2])) for row in articles)
    assert collect_sorted_tuples(queries.main_texts(spark, data_dir)) == expected


@pytest.mark.parametrize("layout", UNSEEN_LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, labeller, layout):
    pages_df = table(spark, PAGE_SCHEMA, [(1, None, UNSEEN_LAYOUTS[layout])])
    assert extract_main_text(pages_df, labeller).first().text == ARTICLE_TEXT


def test_held_out_accuracy_across_layouts(spark):
    rng = random.Random(0)
    examples = [generate_page(rng, layout) for layout in PAGE_TEMPLATES * 200]
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(page_id, None, page) for page_id, (page, _) in enumerate(examples)],
    )
    labeller = fit_block_labeller(pages_df.filter("page_id < 600"))
    predictions = extract_main_text(
        pages_df.filter("page_id >= 600"), labeller
    ).collect()
    assert (
        np.mean([row.text == examples[row.page_id][1] for row in predictions]) >= 0.98
    )


def test_handles_null_duplicate_and_very_long_pages(spark, labeller):
    long_page = f"<nav>{MENU_HTML}</nav><article>{'<div>' * 5000}{ARTICLE_HTML * 5000}</article><footer>End</footer>"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", long_page),
        (3, "u", f"<nav>{MENU_HTML}"),
    ]
    result_df = extract_main_text(
        corpus.with_conflicting_columns(table(spark, PAGE_SCHEMA, rows)), labeller
    )
    expected_texts = ["", "", "", "\n\n".join([ARTICLE_TEXT] * 5000), ""]
    assert collect_sorted_tuples(result_df) == corpus.sort_rows(
        (*r[:2], text, len(text)) for r, text in zip(rows, expected_texts)
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, PAGE_SCHEMA, [])
    assert extract_main_text(pages_df, fit_block_labeller(pages_df)).collect() == []
