"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM processes a page's blocks in order, so each is classified with full-page
context (Leonhardt et al., 2020). Extraction is map-only and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.llm.columns import text_or_empty
from changefold.llm.html_blocks import vectorize_blocks, parse_blocks
from changefold.llm.html_examples import LayoutGenerator, label_from_markup
from changefold.llm.lstm import BiLstm, train_bilstm

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 250_000
NUM_LAYOUTS = 1500
_PAGES_PER_BATCH = 256


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = SAMPLE_PAGES,
    max_page_bytes: int = SAMPLE_PAGE_BYTES,
    n_layouts: int = NUM_LAYOUTS,
) -> BiLstm:
    """Train on a sample of ``pages`` plus ``n_layouts`` synthetic pages built from its text.

    The sample is selected by hash and contains at most ``max_pages`` pages of up to
    ``max_page_bytes`` each. If it is empty, the model is trained on synthetic pages only.
    """
    eligible_df = pages.select("html").filter(
        F.octet_length("html").between(1, max_page_bytes)
    )
    sample = eligible_df.orderBy(F.xxhash64("html")).limit(max_pages).collect()
    parsed_pages = [parse_blocks(page.html) for page in sample]
    generator = LayoutGenerator(
        [block.words for blocks in parsed_pages for block in blocks]
    )
    examples = [
        example for blocks in parsed_pages if (example := label_from_markup(blocks))
    ]
    examples += [generator.example() for _ in range(n_layouts)]
    return train_bilstm(
        [vectorize_blocks(x) for x, _ in examples], [labels for _, labels in examples]
    )


def extract_main_text(pages: DataFrame, model: BiLstm) -> DataFrame:
    """Return page_id, url and ``text`` (main blocks joined by newlines) for each input row.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses
    to one space. Each page is processed independently and in full, however long or malformed. Null
    ids, null urls and duplicate rows are preserved. A null or empty page yields empty text, and
    empty input yields an empty DataFrame.
    """

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        batches = batched((html.as_py() for html in htmls), _PAGES_PER_BATCH)
        texts = (text for batch in batches for text in predict_main_texts(batch, model))
        return pa.array(texts, pa.string())

    return pages.select(
        "page_id", "url", main_text_udf(text_or_empty("html")).alias("text")
    )


def predict_main_texts(htmls: Sequence[str], model: BiLstm) -> Iterator[str]:
    pages = [parse_blocks(html) for html in htmls]
    for blocks, logits in zip(
        pages, model.logits([vectorize_blocks(blocks) for blocks in pages])
    ):
        main_blocks = (
            block for block, is_main in zip(blocks, (logits > 0).tolist()) if is_main
        )
        yield b"\n".join(b" ".join(block.words) for block in main_blocks).decode()
