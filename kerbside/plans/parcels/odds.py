"""Parcel delivery probabilities, modelling each client's state log as a Markov chain."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.functions.codes import RequestState
from kerbside.plans.parcels.stays import get_state_transitions
from kerbside.sources.tables import SourceTables

SCHEMA = "client_id bigint, new_state int, moves_out bigint, delivery_chance double"


def parcel_delivery_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a parcel is eventually delivered, including retries, per client and state.

    Spark aggregates the log into transition counts for each pair of states. That leaves a few hundred rows
    per client regardless of parcel volume, from which the probabilities are solved exactly.
    """
    tables = SourceTables(spark, data_dir)
    return (
        get_state_transitions(tables)
        .rows()
        .dropna(subset=["old_state"])
        .groupBy(
            "request_id",
            col("old_state").alias("origin"),
            col("new_state").alias("target"),
        )
        .count()
        .join(tables.current_requests().dropna(subset=["client_id"]), "request_id")
        .groupBy("client_id", "origin", "target")
        .agg(F.sum("count").alias("moves"))
        .groupBy("client_id")
        .applyInPandas(_solve_delivery_probabilities, SCHEMA)
    )


def _solve_delivery_probabilities(moves: pd.DataFrame) -> pd.DataFrame:
    """Solve for each state's probability of absorption in the delivered state, given one client's transition counts.

    A non-final state's probability is the mean of its successors' probabilities, weighted by transition count.
    """
    states = np.union1d(moves["origin"], moves["target"])
    outgoing_counts = (
        moves.groupby("origin")["moves"].sum().reindex(states, fill_value=0).to_numpy()
    )
    transitions = moves[~moves["origin"].isin(RequestState.FINAL)]
    origin_idx = states.searchsorted(transitions["origin"])
    target_idx = states.searchsorted(transitions["target"])

    # Exclude transitions that cannot lead to delivery, as their cycles could make the linear system singular.
    is_delivered = states == RequestState.DELIVERED
    can_deliver = is_delivered.copy()
    while (frontier_edges := can_deliver[target_idx] & ~can_deliver[origin_idx]).any():
        can_deliver[origin_idx[frontier_edges]] = True
    coefficients = np.eye(len(states))
    coefficients[origin_idx, target_idx] -= (
        can_deliver[target_idx]
        * transitions["moves"].to_numpy()
        / outgoing_counts[origin_idx]
    )
    probabilities = np.select(
        [is_delivered, can_deliver],
        [1, np.linalg.solve(coefficients, is_delivered).clip(0, 1)],
    )
    return pd.DataFrame(
        {
            "client_id": moves["client_id"].iloc[0],
            "new_state": states,
            "moves_out": outgoing_counts,
            "delivery_chance": probabilities,
        }
    )
