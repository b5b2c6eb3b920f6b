"""The pages in this file, including their notices and reader comments, are synthetic test data."""

import html
import re

import numpy as np
import pytest

from changefold.llm.html_blocks import parse_blocks
from changefold.llm.html_extract import (
    extract_main_text,
    fit_block_labeller,
    predict_main_texts,
)
from changefold.llm.lstm import BiLstm, init_bilstm
from changefold.llm.tables import SCHEMAS, read_text_table
from tests.llm.corpus import (
    assert_map_only,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import bag, read_rows

A = generate_text(1, 40)
B = generate_text(2, 25)
C = generate_text(3, 60)
OTHER = generate_text(4, 30)
NAV_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"
BODY_HTML = f"<h1>A title</h1><p>{A}</p><h2>Next</h2><p>{B}</p><ul><li>one<li>two</ul><p>{C}</p>"
MAIN_TEXT = f"A title\n{A}\nNext\n{B}\none\ntwo\n{C}"
BODY_WITH_AD_HTML = BODY_HTML.replace("<h2>", f"<div class='ad-slot'>{OTHER}</div><h2>")
UNSEEN_LAYOUTS = {
    "semantic": f"""<body>
        <div id="cookieBanner"><p>We use cookies. {OTHER}</p><button>OK</button></div>
        <header><h1>The Site</h1><nav>{NAV_HTML}</nav></header>
        <main><article>{BODY_WITH_AD_HTML}
        <form><label>Mail</label><input><button>Go</button></form></article>
        <section id=comments><h2>2 comments</h2><article><p>{OTHER}</p></article></section></main>
        <aside><h3>Related</h3><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div class=wrap><div class="top-menu">{NAV_HTML}</div>
        <div class="post">{BODY_WITH_AD_HTML}</div>
        <div class="comment-list"><div><p>{OTHER}</p></div></div>
        <div id=sidebar><p>{OTHER}</p></div><div class="site-footer">{OTHER}</div></div>""",
    "nameless": f"""<body><div>{NAV_HTML}</div><div class=c7>{BODY_HTML}</div>
        <div>{NAV_HTML}<p>&copy; 2020 Us</div>""",
    "bare": f"<html><body>{BODY_HTML}</body></html>",
    "table": f"""<body><table><tr><td>{NAV_HTML}</td><td>{BODY_HTML}</td></tr></table>
        <div class=footer>{B}</div>""",
}


@pytest.fixture(scope="module")
def model(spark, small_data):
    return fit_block_labeller(read_text_table(spark, small_data, "pages"))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(*(5 * weights.astype(float) for weights in init_bilstm(3, 2, rng)))
    sequences = [rng.normal(size=(length, 3)) for length in (4, 2)]
    labels = [rng.random(len(sequence)) < 0.5 for sequence in sequences]

    def compute_loss():
        logits = np.concatenate(model.logits(sequences))
        return np.mean(np.logaddexp(0, logits) - logits * np.concatenate(labels))

    for weights, gradient in zip(model, model.gradients(sequences, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_parses_blocks_from_malformed_html():
    page = f"""<!DOCTYPE html><title>no</title><script>"</p>"</SCRIPT><!-- <p>no -->
        <P title="a>b">1 &lt; 2 &amp;amp; 3 < 4,<b>bo</b>ld<br>next\n line<p>&#233;&#{"0" * 5000}65;
        </span></div><svg><text>no</text></svg><li>last <a href="""
    texts = [b" ".join(block.words).decode() for block in parse_blocks(page)]
    assert texts == ["1 < 2 &amp; 3 < 4,bold next line", "éA", "last"]


@pytest.mark.parametrize("layout", UNSEEN_LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert list(predict_main_texts([UNSEEN_LAYOUTS[layout]], model)) == [MAIN_TEXT]


def test_extracts_main_text_from_held_out_pages(spark, model, medium_data):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    texts_df = extract_main_text(read_text_table(spark, medium_data, "pages"), model)
    assert_map_only(texts_df)
    pages = read_rows(medium_data, "pages")
    assert bag(texts_df) == bag(
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    )


def test_handles_edge_case_rows(spark, model):
    long_page = f"<nav>{NAV_HTML}</nav><article>{f'<p>{B}' * 10_000}</article>"
    rows = [(None, None, None, ""), (1, "u", "", ""), (2, "u", "<div>" * 50_000, "")]
    rows += [
        (3, "u", long_page, "\n".join([B] * 10_000)),
        *[(4, "u", f"<article>{A}", A)] * 2,
    ]
    pages_df = create_df_with_conflicting_columns(
        spark, [row[:3] for row in rows], SCHEMAS["pages"]
    )
    assert bag(extract_main_text(pages_df, model)) == bag(
        (*row[:2], row[3]) for row in rows
    )
