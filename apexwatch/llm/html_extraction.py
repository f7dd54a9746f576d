"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks.

Each block is labelled as article or boilerplate. The linear-chain model can keep a one-word paragraph based on
its neighbours and drop a long comment based on its ancestors. Extraction takes a single scan with no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apexwatch.llm.chain_crf import ChainCrf, fit_crf
from apexwatch.llm.frames import hash_sample
from apexwatch.llm.html_blocks import block_features, extract_text_blocks
from apexwatch.llm.page_layouts import generate_pages
from apexwatch.llm.text import text_udf
from apexwatch.scratch import materialize

MAX_TRAINING_PAGES = 1_000
SYNTHETIC_PAGE_COUNT = 600
WEAKLY_LABELLED_PAGE_COUNT = 200

_EXAMPLE_TYPE = pa.struct(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ChainCrf:
    """Train a CRF on up to ``max_pages`` pages, each with its ``html`` and main ``text`` (one block per line).

    Rows with a null in either column are dropped. With no training rows, the model extracts nothing.
    """

    def build_examples(pages: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_training_example, pages.to_pylist(), texts.to_pylist()),
            _EXAMPLE_TYPE,
        )

    example_udf = F.arrow_udf(
        build_examples, "features ARRAY<ARRAY<STRING>>, labels ARRAY<BOOLEAN>"
    )
    example = example_udf(F.make_valid_utf8("html"), F.make_valid_utf8("text"))
    sample = hash_sample(
        labelled_pages.select("html", "text").dropna(), "html", max_pages
    )
    return fit_crf([row[0] for row in sample.select(example).collect()])


def extract_main_text(model: ChainCrf, html: Column | str) -> Column:
    """Return the blocks classified as article text, joined by newlines in document order.

    Null, empty or text-free HTML returns an empty string. Long, deeply nested and malformed pages are parsed in
    full. A block is dropped if its labels tie. The result depends only on the HTML, so duplicate rows produce
    duplicate results and empty input returns no rows.
    """

    def extract(page: str) -> str:
        blocks = extract_text_blocks(page)
        labels = model.decode(block_features(blocks))
        return "\n".join(
            block.text
            for block, is_article in zip(blocks, labels, strict=True)
            if is_article
        )

    return text_udf(
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()), "string"
    )(html)


def create_synthetic_pages(
    spark: SparkSession, num_pages: int = SYNTHETIC_PAGE_COUNT
) -> DataFrame:
    """Generate labelled pages with varied layouts, as ``html`` and ``text`` columns."""
    return spark.createDataFrame(
        pa.table(list(zip(*generate_pages(num_pages), strict=True)), ["html", "text"])
    )


def sample_weakly_labelled_pages(
    pages: DataFrame, max_pages: int = WEAKLY_LABELLED_PAGE_COUNT
) -> DataFrame:
    """Sample up to ``max_pages`` pages (``page_id``, ``html``), using ``<article>`` content as the main ``text``.

    Sampled pages without article text are dropped.
    """
    sampled_ids = hash_sample(pages.select("page_id"), "page_id", max_pages)
    sample = pages.select("page_id", "html").join(
        F.broadcast(sampled_ids), "page_id", "left_semi"
    )
    article_texts = text_udf(_extract_article_texts, "array<string>")("html")
    return materialize(sample.select("html", F.explode(article_texts).alias("text")))


def _extract_article_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        map(_extract_article_text, pages.to_pylist()), pa.list_(pa.string())
    )


def _extract_article_text(html: str) -> list[str]:
    """Return the non-boilerplate ``<article>`` text as a single-element list, or an empty list if there is none."""
    blocks = extract_text_blocks(html)
    lines = [
        block.text
        for block in blocks
        if "article" in block.place.landmarks and block.place.roles == ("content",)
    ]
    return ["\n".join(lines)] if lines else []


def _build_training_example(html: str, text: str) -> dict:
    blocks = extract_text_blocks(html)
    article_lines = {" ".join(line.split()) for line in text.split("\n")}
    return {
        "features": block_features(blocks),
        "labels": [block.text in article_lines for block in blocks],
    }
