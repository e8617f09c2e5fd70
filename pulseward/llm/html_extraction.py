"""Extract the main text of a web page with a conditional random field (CRF) over its leaf blocks.

Block features include ancestor tags and landmarks, position relative to the headline,
text length, link density and punctuation. The model is trained on labelled pages, and
Viterbi decoding labels all blocks of a page jointly.

A labelled page has the columns ``html`` and ``main_text`` (the article's blocks, separated by blank lines).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, regexp_replace, xxhash64

from pulseward.llm.arrays import rebatch_by_bytes
from pulseward.llm.crf import LinearChainCrf, ChainStep, fit_crf
from pulseward.llm.frames import clean_text_column
from pulseward.llm.html_blocks import NUM_LINK_TYPES, HtmlPage

BLOCK_SEPARATOR = "\n\n"
# For training, pages are split into chains of at most this many blocks.
MAX_CHAIN_BLOCKS = 64
_CHAIN_SCHEMA = "features array<array<string>>, links array<int>, labels array<boolean>"
_CHAIN_ARROW_TYPES = {
    "features": pa.list_(pa.list_(pa.string())),
    "links": pa.list_(pa.int32()),
    "labels": pa.list_(pa.bool_()),
}


def extract_main_text(pages: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as article content, in order and separated by blank lines.

    Character references are decoded, and whitespace within a block, including a single line break,
    is collapsed to one space. Scripts, styles, embedded objects, hidden inline elements and the title are
    always excluded, and an unknown element does not split a sentence. Pages that are null, empty or have
    no article produce an empty string.
    """

    def extract_articles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in rebatch_by_bytes(batches):
            parsed_pages = map(HtmlPage, html_batch.to_pylist())
            yield pa.array(
                [
                    _join_selected_blocks(page, model.decode(page.steps()))
                    for page in parsed_pages
                ],
                pa.string(),
            )

    return pages.withColumn(
        "text", arrow_udf(extract_articles, "string")(clean_text_column("html"))
    )


def fit(
    labelled_pages: DataFrame, *, max_chains: int = 2000, penalty: float = 0.3
) -> LinearChainCrf:
    """Train a CRF on at most ``max_chains`` chains of up to :data:`MAX_CHAIN_BLOCKS` blocks, sampled by hash.

    Rows with a null ``html`` or ``main_text`` are dropped. A model trained on no pages extracts nothing.
    """
    chains_df = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .mapInArrow(_build_training_chains, _CHAIN_SCHEMA)
    )
    sample = (
        chains_df.orderBy(xxhash64(*chains_df.columns))
        .limit(max_chains)
        .toArrow()
        .to_pydict()
    )
    steps = [
        list(map(ChainStep, *chain))
        for chain in zip(sample["features"], sample["links"])
    ]
    return fit_crf(steps, sample["labels"], NUM_LINK_TYPES, penalty)


def label_by_markup(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Derive weak labels from markup for at most ``max_pages`` pages with an ``article`` or ``main`` tag, sampled by hash.

    ``main_text`` is null if the markup is ambiguous for any part of the article.
    """

    def label_page(page: HtmlPage) -> str | None:
        return (
            None
            if page.has_doubtful_parts()
            else _join_selected_blocks(page, page.marked_article())
        )

    def label_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            yield pa.array(
                [label_page(HtmlPage(html)) for html in html_batch.to_pylist()],
                pa.string(),
            )

    candidates_df = pages.select(clean_text_column("html").alias("html")).where(
        col("html").rlike(r"<(?i:article|main)[\s>]")
    )
    sample_df = candidates_df.orderBy(xxhash64("html")).limit(max_pages).distinct()
    return sample_df.withColumn("main_text", arrow_udf(label_batches, "string")("html"))


def strip_landmarks(labelled_pages: DataFrame) -> DataFrame:
    """Replace semantic tags with ``div`` and drop landmark attributes, to train for pages without semantic markup."""
    plain_html = regexp_replace(
        "html",
        r"<(/?)(?i:article|aside|footer|header|main|nav|section)(?=[\s>])",
        "<$1div",
    )
    return labelled_pages.withColumn(
        "html",
        regexp_replace(
            plain_html, r"""\s(?i:class|id|itemprop|role)=("[^"<>]*"|'[^'<>]*')""", ""
        ),
    )


def _join_selected_blocks(page: HtmlPage, mask: list[bool]) -> str:
    return BLOCK_SEPARATOR.join(
        block.text for block, is_selected in zip(page.blocks, mask) if is_selected
    )


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            page = HtmlPage(row["html"])
            article_texts = {
                " ".join(text.split())
                for text in row["main_text"].split(BLOCK_SEPARATOR)
            }
            steps, offsets = page.steps(), range(0, len(page.blocks), MAX_CHAIN_BLOCKS)
            page_columns = {
                "features": [sorted(step.features) for step in steps],
                "links": [step.link for step in steps],
                "labels": [block.text in article_texts for block in page.blocks],
            }
            yield pa.record_batch(
                {
                    name: pa.array(
                        [
                            values[offset : offset + MAX_CHAIN_BLOCKS]
                            for offset in offsets
                        ],
                        _CHAIN_ARROW_TYPES[name],
                    )
                    for name, values in page_columns.items()
                }
            )
