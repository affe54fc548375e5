"""Transition and conversion probabilities by page type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.clickstream.sessions import (
    UNKNOWN,
    sort_by_view_time,
    referrer,
    deduplicate_sessions,
)
from tillwise.functions.columns import or_else
from tillwise.operators.markov import absorption_probabilities
from tillwise.sources.tables import read_table

_CONVERSION_PAGE = "confirmation"


def _page_types() -> Column:
    return F.transform(
        "page_views.page_type", lambda page_type: or_else(page_type, UNKNOWN)
    )


def compute_transition_probabilities(sessions: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between page types, with views in time order.

    A null ``from_page`` marks the start of a session.
    """
    paths = deduplicate_sessions(
        sessions,
        sort_by_view_time(_page_types(), "page_views.timestamp").alias("pages"),
    )
    transitions = F.transform(
        "pages",
        lambda page, index: F.struct(
            F.get("pages", index - 1).alias("from_page"), page.alias("to_page")
        ),
    )
    counts = (
        paths.select(F.inline(transitions))
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counts.withColumn("probability", F.col("transitions") / outgoing_total)


def compute_conversion_probabilities(sessions: DataFrame) -> DataFrame:
    """Compute the probability of eventually reaching the confirmation page, by referrer and page type.

    A session's path is its page views in array order, truncated after the first confirmation, if any. Each
    referrer has its own Markov chain, estimated from its observed transitions.
    """
    pages = deduplicate_sessions(sessions, referrer(), _page_types().alias("pages"))
    conversion_pos = F.array_position("pages", _CONVERSION_PAGE).cast("int")
    paths = pages.withColumn(
        "walk",
        F.when(conversion_pos > 0, F.slice("pages", 1, conversion_pos)).otherwise(
            F.col("pages")
        ),
    )
    transitions = F.transform(
        "walk",
        lambda page, index: F.struct(
            page.alias("state"), F.get("walk", index + 1).alias("next_state")
        ),
    )
    counts = (
        paths.select(F.col("referrer").alias("chain"), F.inline(transitions))
        .groupBy("chain", "state", "next_state")
        .agg(F.count("*").alias("steps"))
    )
    return absorption_probabilities(counts, _CONVERSION_PAGE).toDF(
        "referrer", "page_type", "views", "conversion_probability"
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entry pages and transitions between page types.

    The probabilities for each ``from_page`` sum to 1.
    """
    return compute_transition_probabilities(
        read_table(spark, data_dir, "shop_sessions")
    )


def page_conversion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion probability of each page type by traffic source.

    Also returns the page type's view count, ignoring views after a session's first confirmation.
    """
    return compute_conversion_probabilities(
        read_table(spark, data_dir, "shop_sessions")
    )
