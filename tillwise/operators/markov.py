"""Absorption probabilities for a goal state, computed for many Markov chains at once."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else
from tillwise.operators.joins import union_tables
from tillwise.operators.ordered import ordered_scan
from tillwise.sources.scratch import materialize, materialize_with_metrics, release

# States are indexed from 1 within each chain. A transition to 0 means the goal was reached.
_SUCCESS_STATE = 0


def absorption_probabilities(
    steps_df: DataFrame, goal_state: str, block_size: int = 1024
) -> DataFrame:
    """Return ``(chain, state, visits, chance)`` from ``(chain, state, next_state, steps)`` transition counts.

    A null ``next_state`` terminates a walk, and every transition out of ``goal_state`` is terminal. Because all
    observed walks terminate, each chain's linear system has a unique solution. It is solved by state elimination,
    one block per chain at a time: a task computes the block's exit probabilities, accounting for cycles within it,
    and a join redirects all incoming transitions to those exits. The least visited states are eliminated first
    to keep the transitions sparse.
    """
    steps_df = materialize(steps_df)
    visits_df = materialize(
        steps_df.groupBy("chain", "state").agg(F.sum("steps").alias("visits"))
    )
    indexed_df = ordered_scan(
        visits_df, ["chain"], ["visits", "state"], {"origin": F.lit(1)}
    )
    states_df, metrics = materialize_with_metrics(
        indexed_df, states=or_else(F.max("origin"), 0)
    )
    targets_df = states_df.selectExpr(
        "chain", "state AS next_state", "origin AS target"
    )
    observed_df = steps_df.join(states_df, ["chain", "state"]).join(
        targets_df, ["chain", "next_state"]
    )
    success_df = states_df.where(F.col("state") == goal_state).select(
        "chain", "origin", F.lit(_SUCCESS_STATE), F.lit(1.0)
    )
    transitions_df = materialize(
        observed_df.selectExpr(
            "chain", "origin", "target", "steps / visits AS share"
        ).union(success_df)
    )

    for start in range(1, metrics["states"] + 1, block_size):
        transitions_df, previous_df = (
            materialize(
                _eliminate_states(transitions_df, start, start + block_size - 1)
            ),
            transitions_df,
        )
        release(previous_df)
    solved_df = states_df.join(transitions_df, ["chain", "origin"], "left")
    return solved_df.select(
        "chain",
        "state",
        "visits",
        F.least(or_else("share", 0.0), F.lit(1.0)).alias("chance"),
    )


def _eliminate_states(transitions_df: DataFrame, start: int, end: int) -> DataFrame:
    """Return equivalent chains with no transitions into states ``start`` to ``end``, inclusive."""
    from_block = F.col("origin").between(start, end)
    to_block = F.col("target").between(start, end)
    schema = "chain string, origin long, target long, share double"
    exits_df = materialize(
        transitions_df.where(from_block)
        .groupBy("chain")
        .applyInPandas(_block_solver(start, end), schema)
    )
    incoming_df = transitions_df.where(to_block & ~from_block).join(
        exits_df.toDF("chain", "target", "exit", "onward"), ["chain", "target"]
    )
    redirected_df = incoming_df.selectExpr(
        "chain", "origin", "exit AS target", "share * onward AS share"
    )
    grouped = union_tables(
        [exits_df, redirected_df, transitions_df.where(~to_block & ~from_block)]
    ).groupBy("chain", "origin", "target")
    return grouped.agg(F.sum("share").alias("share"))


def _block_solver(start: int, end: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def solve(transitions_pdf: pd.DataFrame) -> pd.DataFrame:
        is_internal = transitions_pdf["target"].between(start, end)
        internal_pdf = transitions_pdf[is_internal]
        outgoing_pdf = transitions_pdf[~is_internal]
        num_states = (
            np.concatenate([transitions_pdf["origin"], internal_pdf["target"]]).max()
            - start
            + 1
        )
        targets, col_idx = np.unique(outgoing_pdf["target"], return_inverse=True)
        internal_matrix = np.zeros((num_states, num_states))
        exit_matrix = np.zeros((num_states, len(targets)))
        internal_matrix[
            internal_pdf["origin"] - start, internal_pdf["target"] - start
        ] = internal_pdf["share"]
        exit_matrix[outgoing_pdf["origin"] - start, col_idx] = outgoing_pdf["share"]

        # Keep only reachable exits, so an unreachable goal has a probability of exactly 0.
        reachability = np.sign(np.eye(num_states) + internal_matrix).astype(np.float32)
        while not np.array_equal(
            next_reachability := np.sign(reachability @ reachability), reachability
        ):
            reachability = next_reachability
        row_idx, col_idx = np.nonzero(reachability @ exit_matrix)
        probabilities = np.linalg.solve(
            np.eye(num_states) - internal_matrix, exit_matrix
        )[row_idx, col_idx].clip(0, 1)
        exits = {
            "origin": row_idx + start,
            "target": targets[col_idx],
            "share": probabilities,
        }
        return pd.DataFrame({"chain": transitions_pdf["chain"].iloc[0], **exits})

    return solve
