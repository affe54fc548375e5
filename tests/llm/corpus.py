"""Helpers for generating synthetic text and small test DataFrames."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th he in er an re on at ing sh wh ly".split(),
    "de": "sch ein ung keit ver ge ä ö ü ß pf tz".split(),
    "ru": "по ра но ст ов ко ли ни ть ый же да".split(),
}


def words(rng: Random, count: int, lang: str = "en") -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(count)
    ]


def prose(rng: Random, word_count: int, lang: str = "en") -> str:
    return " ".join(words(rng, word_count, lang))


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
