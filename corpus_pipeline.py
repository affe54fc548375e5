"""Build training batches from raw documents: language filtering, deduplication, decontamination, redaction, packing.

Each stage consumes the previous stage's full output. Results are written to shared storage and read back, so
losing an executor only requires recomputing the current stage. Every stage except the last returns only the
columns of the documents table. Empty input produces empty output.
"""

import logging
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.language import fit_languages, filter_by_language_confidence
from tillwise.llm.packing import plan_batches
from tillwise.llm.secret_scan import mask_secrets
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.tables import read_corpus_table, ship_library
from tillwise.llm.tokens import Tokenizer
from tillwise.sources.scratch import temporary_space
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the labelled rows."""
    docs = _load_documents(spark, docs)
    return filter_by_language_confidence(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID from each group."""
    return drop_near_duplicates(
        _load_documents(spark, docs), shingle_words=3, max_bits=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        _load_documents(spark, docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return mask_secrets(_load_documents(spark, docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document's tokens to batches. A document with no tokens gets an output row but no batch."""
    return plan_batches(_load_documents(spark, docs), Tokenizer(spark))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training batch plan.

    Each stage's output is published to ``output_dir`` under the stage name, then its temporary tables are deleted.
    With ``resume``, an interrupted run on the same input continues after its last completed stage.
    """
    warehouse = Warehouse(spark, output_dir)
    stage_names = [name for name, _ in STAGES]
    completed_stages = list(takewhile(warehouse.has, stage_names)) if resume else []
    # Invalidate stale outputs so they are not mistaken for completed stages if this run is interrupted and resumed.
    for name in stage_names[len(completed_stages) :]:
        warehouse.withdraw(name)

    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed_stages:
            with temporary_space(spark):
                warehouse.write(name, stage(spark, docs, sf_dir))
        docs = warehouse.read(name)
        log.info("Stage %s gave %d rows", name, docs.count())
    return docs


def _load_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the document columns and ship the library to executors, since any stage may run first in a session."""
    ship_library(spark)
    return docs.select("doc_id", "text", "lang", "source", "n_chars")
