"""Extract the main text of web pages using a recurrent block labeller."""

from __future__ import annotations

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length, struct

from tillworks.llm.batches import map_slices
from tillworks.llm.block_labeller import BlockLabeller
from tillworks.llm.columns import column, text_or_empty, unpack_row
from tillworks.llm.html_blocks import parse_blocks
from tillworks.llm.page_examples import LayoutGenerator, infer_labels_from_markup
from tillworks.llm.sampling import hash_sample


def fit_labeller(
    pages: DataFrame,
    html_col: str = "html",
    sample_pages: int = 400,
    sample_page_bytes: int = 100_000,
    layouts: int = 3000,
    steps: int = 600,
) -> BlockLabeller:
    """Train the labeller on a sample of the pages and on synthetic `layouts` built from their paragraphs.

    The sample has at most `sample_pages` distinct pages of at most `sample_page_bytes` each, selected by content
    hash. If the sample is empty or no page in it has article markup, only the synthetic layouts are used.
    """
    eligible = pages.select(text_or_empty(html_col).alias("html")).filter(
        octet_length("html") <= sample_page_bytes
    )
    sample = (
        hash_sample(eligible, "html", sample_pages, pages.count())
        .select(make_valid_utf8("html"))
        .collect()
    )
    labelled_pages = list(
        filter(
            None, (infer_labels_from_markup(parse_blocks(html)) for (html,) in sample)
        )
    )
    generator = LayoutGenerator(
        [
            block.text
            for blocks, labels in labelled_pages
            for block in compress(blocks, labels)
        ]
    )
    return BlockLabeller.fit(
        [*labelled_pages, *(generator.example() for _ in range(layouts))], steps
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_col: str = "html"
) -> DataFrame:
    """Replace the HTML column with a `text` column holding the article's blocks, one per line. Requires no shuffle.

    HTML entities are decoded and whitespace is collapsed; `<br>` ends a block. Null pages and pages without an
    article give empty text. Pages are never truncated, and duplicate rows are preserved. Empty input gives empty
    output. All other columns pass through, except that an existing `text` column is replaced.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        parsed_pages = [parse_blocks(html) for html in batch["text"].to_pylist()]
        content_blocks = map(
            compress, parsed_pages, broadcast_labeller.value.label(parsed_pages)
        )
        texts = pa.array(
            ["\n".join(block.text for block in blocks) for blocks in content_blocks],
            pa.string(),
        )
        return batch.set_column(1, "text", texts)

    passthrough_cols = struct(
        *(column(name) for name in pages.columns if name != html_col)
    )
    rows = pages.select(
        passthrough_cols.alias("row"),
        make_valid_utf8(text_or_empty(html_col)).alias("text"),
    )
    return unpack_row(
        map_slices(rows, "text", extract_batch, rows.schema), {"text": col("text")}
    )
