"""Main text extraction from web pages, classifying each block with a graphical model over the DOM tree."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, octet_length

from mendline.llm.batches import slice_by_text_bytes
from mendline.llm.html_tree import TEXT_TAG, parse_page
from mendline.llm.page_layouts import generate_synthetic_pages
from mendline.llm.sampling import bounded_sample, sample_wide_rows
from mendline.llm.texts import valid_text_or_empty
from mendline.llm.tree_model import BLOCK_SEPARATOR, ContentModel
from mendline.operators.frames import create_local_df
from mendline.scratch import materialize

_BATCH_BYTES = 1 << 20


def train_content_model(
    labelled_df: DataFrame, max_pages: int = 1000, max_page_bytes: int = 100_000
) -> ContentModel:
    """Train on a sample of up to ``max_pages`` ``(html, main_text)`` rows, skipping pages over ``max_page_bytes``.

    Blocks in ``main_text`` are separated by a blank line. Rows containing a null are ignored.
    """
    valid_df = (
        labelled_df.select("html", "main_text")
        .dropna()
        .filter(octet_length("html") <= max_page_bytes)
    )
    rows = bounded_sample(valid_df, "html", max_pages).collect()
    return ContentModel.train(
        [parse_page(row.html) for row in rows], [row.main_text for row in rows]
    )


def build_bootstrap_labels(
    pages: DataFrame, num_sampled: int = 100, num_synthetic: int = 500
) -> DataFrame:
    """Build ``(html, main_text)`` training data for a corpus with no manual labels.

    Combines ``num_synthetic`` generated pages with ``num_sampled`` pages from the corpus. A sampled page is labelled
    only if it marks exactly one article; otherwise its ``main_text`` is null.
    """

    @arrow_udf("string")
    def article_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(map(_extract_article_text, htmls.to_pylist()), pa.string())

    sample = sample_wide_rows(
        pages.select("page_id", "html"), "page_id", num_sampled
    ).select(valid_text_or_empty("html").alias("html"))
    synthetic_rows = [
        {"html": html, "main_text": text}
        for html, text in generate_synthetic_pages(num_synthetic)
    ]
    labelled_sample = materialize(
        sample.withColumn("main_text", article_text_udf("html"))
    )
    return labelled_sample.union(
        create_local_df(
            pages.sparkSession, synthetic_rows, "html string, main_text string"
        )
    )


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add ``text``, made of the ``html`` blocks with a content probability above 0.5, and its length ``n_chars``.

    Character references are decoded, whitespace and line breaks within a block are collapsed to one space, and blocks
    are joined in document order with a blank line. Null, empty and boilerplate-only pages produce an empty string.
    Pages are parsed in full, with no nesting limit. All rows are kept, including duplicates and null ids or URLs.
    """

    @arrow_udf("string")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:
            for row_slice in slice_by_text_bytes(htmls, _BATCH_BYTES):
                yield pa.array(
                    _predict_main_texts(model, htmls[row_slice].to_pylist()),
                    pa.string(),
                )

    extracted = pages.withColumn("text", main_text_udf(valid_text_or_empty("html")))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _predict_main_texts(model: ContentModel, htmls: list[str]) -> Iterator[str]:
    pages = [parse_page(html) for html in htmls]
    for page, marginals in zip(pages, model.content_marginals(pages)):
        yield BLOCK_SEPARATOR.join(
            node.text
            for node, p in zip(page, marginals.tolist())
            if p > 0.5 and node.text
        )


def _extract_article_text(html: str) -> str | None:
    """Return the text of the page's ``article`` element, or ``None`` unless there is exactly one.

    Parts marked as something else, such as a sidebar or comments, are excluded.
    """
    article_nodes = [
        node
        for node in parse_page(html)
        if node.context - {"header", "main"} == {"article"}
    ]
    if sum(node.tag == "article" for node in article_nodes) != 1:
        return None
    return BLOCK_SEPARATOR.join(
        node.text for node in article_nodes if node.tag == TEXT_TAG
    )
