"""Main text extraction: a conditional random field (CRF) labels each HTML leaf block as content or boilerplate."""

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.crf import LinearChainCRF, LabelledSequence, fit_crf
from tillwise.llm.html_blocks import Block, extract_leaf_blocks
from tillwise.llm.page_layouts import generate_labelled_pages
from tillwise.llm.rows import map_rows
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.text import chunk_texts
from tillwise.sources.scratch import materialize

_SAMPLE_HASH_RANGE = 1 << 40
_SEMANTIC_TAG = re.compile(
    r"<(/?)(?:article|aside|footer|header|main|nav|section)(?=[\s>])", re.IGNORECASE
)
_NAMING_ATTRIBUTE = re.compile(r"\s(class|id|role|itemprop)(?=\s*=)", re.IGNORECASE)


def extract_articles(
    spark: SparkSession, data_dir: str, labelled_path: str | None = None
) -> DataFrame:
    """Extract the article text from every page.

    The model is trained on a Parquet table of labelled pages. If none is given, it is trained on input pages that
    can be labelled from their markup, plus synthetic pages that cover the boilerplate types those pages lack.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    if labelled_path:
        labelled = spark.read.parquet(labelled_path)
    else:
        labelled = materialize(
            label_by_markup(pages).unionByName(generate_labelled_pages(spark))
        )
    return extract_main_text(pages, fit_extractor(labelled)).drop("html")


def label_by_markup(
    pages: DataFrame, max_pages: int = 300, max_bytes: int = 200_000
) -> DataFrame:
    """Return ``(html, main_text)`` for sampled pages whose tags and class names determine every block's label.

    Pages are also emitted without these markup hints so that the model does not depend on them. At most ``max_pages``
    distinct pages of up to ``max_bytes`` are sampled by hash. Null and empty pages produce no rows.
    """

    def in_article(block: Block) -> bool:
        return (
            "article" in block.traits.ancestors
            and not block.traits.clutter
            and block.traits.links <= 2
        )

    def label_page(page: dict) -> Iterator[dict]:
        blocks = extract_leaf_blocks(page["html"])
        content = [
            block.text
            for block in blocks
            if in_article(block) and not block.traits.steps_from_core
        ]
        if content and len(content) == sum(
            not block.traits.clutter for block in blocks
        ):
            yield page | {"main_text": "\n".join(content)}
            stripped = _NAMING_ATTRIBUTE.sub(
                r" data-\1", _SEMANTIC_TAG.sub(r"<\1div", page["html"])
            )
            # If only markup separates boilerplate from content, the stripped copy would add label noise.
            if content == [
                block.text
                for block in extract_leaf_blocks(stripped)
                if not block.traits.steps_from_core
            ]:
                yield {"html": stripped, "main_text": "\n".join(content)}

    sample = _sample_by_hash(pages.select("html"), 2 * max_pages).filter(
        F.octet_length("html") <= max_bytes
    )
    return map_rows(
        sample.distinct().orderBy("draw").limit(max_pages),
        label_page,
        "html string, main_text string",
    )


def fit_extractor(
    labelled: DataFrame, max_pages: int = 2000, max_blocks: int = 1000
) -> LinearChainCRF:
    """Train a CRF on ``(html, main_text)`` pages, where ``main_text`` has one line per content block.

    At most ``max_pages`` distinct pages of up to ``max_blocks`` blocks are sampled by hash.
    Rows with a null in either column are ignored. A model trained on no examples extracts no text.
    """

    def featurise(page: dict) -> Iterator[dict]:
        blocks = extract_leaf_blocks(page["html"])
        if 0 < len(blocks) <= max_blocks:
            lines = [" ".join(line.split()) for line in page["main_text"].split("\n")]
            labels = [0] * len(blocks)
            matcher = SequenceMatcher(
                None, [block.text for block in blocks], lines, autojunk=False
            )
            for start, _, size in matcher.get_matching_blocks():
                labels[start : start + size] = [1] * size
            features = ["|".join(block.traits.features()) for block in blocks]
            yield page | {
                "features": features,
                "edges": [block.follows_sibling for block in blocks],
                "labels": labels,
            }

    pages = _sample_by_hash(
        labelled.select("html", "main_text").dropna(), 2 * max_pages
    ).distinct()
    examples = map_rows(
        pages,
        featurise,
        "draw long, features array<string>, edges array<boolean>, labels array<int>",
    )
    sample = examples.orderBy("draw").limit(max_pages).collect()
    return fit_crf(
        [
            LabelledSequence(
                [item.split("|") for item in row.features], row.edges, row.labels
            )
            for row in sample
        ]
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add or replace ``text`` (one line per content block, in page order) and its length, ``n_chars``.

    Each row's ``html`` is parsed independently and in full, with no deduplication or shuffle. Pages that are null,
    empty or have no article produce an empty string.
    """

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        score = lru_cache(maxsize=1 << 14)(
            lambda traits: model.score(traits.features())
        )

        def extract_text(html: str) -> str:
            blocks = extract_leaf_blocks(html)
            scores = [score(block.traits) for block in blocks]
            labels = model.decode(scores, [block.follows_sibling for block in blocks])
            return "\n".join(
                block.text for block, label in zip(blocks, labels) if label
            )

        return pa.array(
            (extract_text(html) for _, chunk in chunk_texts(htmls) for html in chunk),
            pa.string(),
        )

    return pages.withColumn("text", main_text_udf("html")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample roughly ``sample_size`` rows by hash (added as ``draw``) to limit downstream sorting and parsing."""
    hashed = df.withColumn(
        "draw", F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    )
    return hashed.filter(
        F.col("draw") < _SAMPLE_HASH_RANGE * sample_size / max(df.count(), 1)
    )
