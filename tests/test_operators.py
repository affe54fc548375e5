"""Check distributed operators against brute-force reference results."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tillwise.operators.components import connected_components
from tillwise.operators.joins import salted_join
from tillwise.operators.markov import absorption_probabilities
from tillwise.operators.ordered import ordered_scan
from tillwise.operators.quantiles import order_statistics


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_window_functions(spark, like_a_cluster, keys):
    rng = random.Random(1)
    key_choices = ["hot"] * 8 + [None] * 5 + list("abxyz")
    df = spark.createDataFrame(
        [
            (
                rng.choice(key_choices),
                rng.choice([None, 1, 1, 1, 2]),
                i,
                rng.randint(-5, 5),
            )
            for i in range(600)
        ],
        "key STRING, at INT, id INT, amount INT",
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_df = df.withColumns(
        {
            "so_far": F.sum("amount").over(window),
            "next": F.lead(F.struct("at", "id")).over(window),
        }
    )
    actual_df = ordered_scan(
        df, keys, ["at", "id"], {"so_far": F.col("amount")}, next_row="next"
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, like_a_cluster, how):
    facts = spark.createDataFrame(
        list(enumerate(["hot", "hot", "a", "lost", None] * 50)), "id INT, key STRING"
    )
    lookup = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3)], "key STRING, value INT"
    )
    assert collect_rows(
        salted_join(facts, lookup, ["key"], ["id"], how)
    ) == collect_rows(facts.join(lookup, "key", how))


def test_order_statistics_returns_exact_quantiles(spark):
    rng = random.Random(2)
    amounts = [
        Decimal(rng.choice([0, 0, rng.randint(-300_000, 900_000), 10**12])) / 100
        for _ in range(100)
    ]
    df = spark.createDataFrame(
        [(amount,) for amount in amounts], "amount DECIMAL(28, 2)"
    )
    # In floating point, 0.29 * 100 is slightly less than 29.
    quantile_ranks = {0: 0, 0.29: 29, 0.4: 40, 0.7: 70, 1: 99}
    actual = collect_rows(
        order_statistics(df, ["amount"], list(quantile_ranks)), "fraction", "value"
    )
    assert actual == [
        (quantile, sorted(amounts)[rank]) for quantile, rank in quantile_ranks.items()
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1040)]
    edges = spark.createDataFrame([*chain, *star, (2000, 2001)], "a INT, b INT")
    members = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    assert collect_rows(members, "nodes") == [
        (list(range(151)),),
        (list(range(1000, 1040)),),
        ([2000, 2001],),
    ]


@pytest.mark.parametrize("block_states", [10, 2, 1])
def test_absorption_probabilities_handle_cycles(spark, block_states):
    transitions = [
        ("loop", "a", "b", 10),
        ("loop", "a", None, 90),
        ("loop", "b", "a", 1),
        ("loop", "b", "goal", 49),
        ("loop", "b", "stuck", 50),
        ("loop", "stuck", None, 50),
        ("loop", "goal", None, 49),
        ("no goal", "a", "a", 3),
        ("no goal", "a", None, 1),
    ]
    transitions_df = spark.createDataFrame(
        transitions, "chain STRING, state STRING, next_state STRING, steps LONG"
    )
    prob_from_b = 0.49 / (1 - 0.1 * 0.01)
    expected = [
        ("a", 100, prob_from_b / 10),
        ("b", 100, prob_from_b),
        ("goal", 49, 1),
        ("stuck", 50, 0),
    ]
    assert_same_rows(
        collect_rows(absorption_probabilities(transitions_df, "goal", block_states)),
        [("loop", *row) for row in expected] + [("no goal", "a", 4, 0)],
    )


def test_absorption_probabilities_match_closed_form_for_long_chain_with_self_loops(
    spark,
):
    """A symmetric random walk from state k reaches n before 0 with probability k / n, regardless of self-loops."""
    n = 2500
    states = [None, *map(str, range(1, n)), "goal"]
    step_counts = [(-1, 1), (0, 1998), (1, 1)]
    transitions = [
        ("walk", states[k], states[k + step], count)
        for k in range(1, n)
        for step, count in step_counts
    ]
    schema = "chain STRING, state STRING, next_state STRING, steps LONG"
    df = absorption_probabilities(
        spark.createDataFrame([*transitions, ("walk", "goal", None, 1)], schema), "goal"
    )
    expected = {states[k]: k / n for k in range(1, n + 1)}
    assert dict(collect_rows(df, "state", "chance")) == pytest.approx(
        expected, abs=1e-6
    )
