"""Tests for HTML main content extraction. The inline pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import prose
from tests.support import collect_sorted
from tripmill.llm.extraction import Extractor, labelled_layouts
from tripmill.llm.extraction.extractor import decode
from tripmill.llm.extraction.features import DomForest
from tripmill.llm.extraction.layouts import Layout
from tripmill.runtime import create_small_dataframe
from tripmill.sources.tables import read_table


@pytest.fixture(scope="module")
def extractor(spark) -> Extractor:
    return Extractor.fit(labelled_layouts(spark))


@pytest.fixture(scope="module")
def extract(spark, extractor):
    def extract_texts(html_pages: list) -> list[str]:
        pages = create_small_dataframe(
            spark, enumerate(html_pages), "page_id long, html string"
        )
        extracted = extractor.extract(pages.withColumn("text", F.lit(1)))
        return [text for _, text in collect_sorted(extracted, "page_id", "text")]

    return extract_texts


BLOCKS = [prose(n_words, n_words) for n_words in (6, 50, 3, 80, 30)]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINK_LIST_HTML = "<ul>" + "<li><a href=/a>Some page</a>" * 5 + "</ul>"
UNRELATED_PARAGRAPH = f"<p>{prose(40, 'other')}</p>"
HTML_BY_LAYOUT = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINK_LIST_HTML}</nav></header><main><article>{HEADLINE}{BODY}
        <aside>{UNRELATED_PARAGRAPH}</aside><footer>Tags</footer></article><section id=comments><h2>Comments</h2>
        {f"<article class=comment>{UNRELATED_PARAGRAPH}</article>" * 9}</section></main>
        <footer>{UNRELATED_PARAGRAPH}</footer>""",
    "named": f"""<div class=cookieNotice>{UNRELATED_PARAGRAPH}<button>OK</button></div><div id=menu>{LINK_LIST_HTML}</div>
        <div class="wrap has-sidebar"><div class=post>{HEADLINE}<div class=entry-content>{BODY}
        <div class=ad-slot>{UNRELATED_PARAGRAPH}</div></div><div class=comments>{UNRELATED_PARAGRAPH * 4}</div></div>
        <div class=sidebar>{UNRELATED_PARAGRAPH}</div></div><form>{UNRELATED_PARAGRAPH}<input></form><div id=footer>Us</div>""",
    "anonymous": f"""<div class=q1>{LINK_LIST_HTML}</div><div class=q2><div class=q3>{HEADLINE}{BODY}</div>
        <div class=q4>{f"<div><b>Ann</b>{UNRELATED_PARAGRAPH}</div>" * 6}</div></div>
        <div class=q5>{UNRELATED_PARAGRAPH}</div>""",
    "table": f"""<table><tr><td colspan=3>Site<tr><td>{LINK_LIST_HTML}<td>{HEADLINE}
        {"<br><br>".join(BLOCKS[1:])}
        <td>{UNRELATED_PARAGRAPH}</table><center>All rights reserved</center>""",
}


def test_extracts_articles_from_handwritten_pages(extract):
    pages = [
        f"<title>{BLOCKS[0]} - Site</title>{page}" for page in HTML_BY_LAYOUT.values()
    ]
    assert dict(zip(HTML_BY_LAYOUT, extract(pages))) == dict.fromkeys(
        HTML_BY_LAYOUT, "\n".join(BLOCKS)
    )


def test_generalizes_to_held_out_layouts(extract):
    pages = [Layout(f"held out {i}").page() for i in range(300)]
    unlabelled = [re.sub(' data-main="."', "", page) for page in pages]
    scores = []
    for page, text in zip(pages, extract(unlabelled)):
        expected = {node.text for node in DomForest([page]).nodes if node.is_main}
        actual = {*text.split("\n")}
        scores.append(len("".join(expected & actual)) / len("".join(expected | actual)))
    assert np.mean(scores) > 0.97


def test_extracts_article_element_text_from_sample_pages(spark, extractor, medium_data):
    for page in extractor.extract(read_table(spark, medium_data, "pages")).collect():
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        cleaned = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, cleaned))


def test_handles_edge_case_pages(extract):
    mixed_markup = """<article><h1> A&nbsp;&lt;b&gt; </h1><script>"</p>x"</script><!-- <p>y -->
        <p>one<b>two</b>\n <a href=/>three</a> &#x1F600; and some more words
        <style>p{}</style><p>z"""
    long_page = f"<article>{HEADLINE}{BODY * 2000}</article>"
    deep_page = "<div>" * 3000 + f"<article>{HEADLINE}{BODY}"
    extracted = extract(
        [None, "", "<p> </p>", mixed_markup, mixed_markup, long_page, deep_page]
    )
    assert extracted[:5] == [
        "",
        "",
        "",
        *["A <b>\nonetwo three 😀 and some more words\nz"] * 2,
    ]
    assert extracted[5:] == [
        "\n".join(BLOCKS[:1] + BLOCKS[1:] * 2000),
        "\n".join(BLOCKS),
    ]
    assert extract([]) == []


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a> </a> <br> <svg> </svg> <![ <! <? < > & &#x110000; a b"


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=14).map("".join),
    st.integers(0, 99),
)
def test_decode_finds_optimal_consistent_labelling_for_any_markup(page, seed):
    forest = DomForest([page])
    assert np.isfinite(forest.features()).all()
    log_odds = np.random.default_rng(seed).normal(size=len(forest.nodes))
    labellings = np.arange(1 << len(log_odds))[:, None] >> np.arange(len(log_odds)) & 1
    allowed = labellings[:, forest.parent] & (forest.upward(forest.chars) > 0)
    consistent = labellings[(labellings <= allowed).all(axis=1)]
    best = consistent[(consistent @ log_odds).argmax()]
    assert decode(forest, log_odds).tolist() == best.tolist()
