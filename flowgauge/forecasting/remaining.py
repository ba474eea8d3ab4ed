"""Expected time to `done` from each status, modelling a board's transitions as a Markov chain."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.events import has_fields
from flowgauge.functions.shipping import pickle_module_by_value
from flowgauge.functions.times import MINUTE, seconds_between
from flowgauge.model import DONE
from flowgauge.operators.lookups import card_boards
from flowgauge.operators.statuses import is_status_change, histories_until_first_done
from flowgauge.scale.sizes import shuffle_partitions

pickle_module_by_value(__name__)

_REMAINING_TIME_SCHEMA = "board_id bigint, status string, moves bigint, expected_minutes double, expected_moves double"


def remaining_time(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the expected minutes and transitions to `done` per board and status, including loops.

    Only completed cards are used. Spark aggregates their events to one row per board and status
    pair, and each task then solves a sparse system of linear equations.
    """
    from_status = F.col("previous.to_status")
    num_partitions = shuffle_partitions(events.sparkSession)
    return (
        histories_until_first_done(events)
        .where(has_fields("first_done") & (from_status != DONE))
        .join(card_boards(cards))
        .rows()
        .groupBy("board_id", from_status.alias("status"), "to_status")
        .agg(
            F.count_if(is_status_change()).alias("moves"),
            (F.sum(seconds_between("previous.ts", "ts")) / MINUTE).alias("minutes"),
        )
        .withColumn("task", F.pmod(F.hash("board_id"), F.lit(num_partitions)))
        .repartitionById(num_partitions, "task")
        .groupBy("task")
        .applyInPandas(expectations, _REMAINING_TIME_SCHEMA)
    )


def expectations(chains: pd.DataFrame) -> pd.DataFrame:
    """Solve moves(s) * E(s) = sum of (cost + E(target)) over all transitions out of state s.

    Runs Gaussian elimination directly on the transition graph, for all boards at once. Each pass
    eliminates an independent set of states, so any number of misspelt statuses takes a single pass.
    """
    by_status = chains.groupby(["board_id", "status"], sort=False)
    states = by_status[["minutes", "moves"]].sum()
    target_keys = pd.MultiIndex.from_frame(chains[["board_id", "to_status"]])
    targets = states.index.get_indexer(target_keys)
    transitions = pd.DataFrame(
        {"origin": by_status.ngroup(), "target": targets, "weight": chains.moves}
    )
    # The last row, indexed by target -1, represents the absorbing `done` state.
    costs = np.vstack([states.to_numpy(float), [0, 0]])

    elimination_steps = []
    while len(transitions := _aggregate_transitions(transitions)):
        outgoing, transitions = _eliminate_states(
            _select_states_to_eliminate(transitions, len(costs)), transitions, costs
        )
        elimination_steps.append(outgoing)
    for outgoing in reversed(elimination_steps):
        _add_downstream_costs(outgoing, costs)
    solution = states.assign(
        expected_minutes=costs[:-1, 0], expected_moves=costs[:-1, 1]
    )
    return solution.drop(columns="minutes").reset_index()


def _aggregate_transitions(transitions: pd.DataFrame) -> pd.DataFrame:
    return (
        transitions[transitions.origin != transitions.target]
        .groupby(["origin", "target"], as_index=False)
        .sum()
    )


def _select_states_to_eliminate(
    transitions: pd.DataFrame, num_states: int
) -> np.ndarray:
    """Return a mask of the states whose elimination causes less fill-in than any neighbour's."""
    origin = transitions.origin.to_numpy()
    target = transitions.target.to_numpy()
    fill_in = np.bincount(origin, minlength=num_states) * np.bincount(
        target % num_states, minlength=num_states
    )
    rank = np.argsort(
        np.lexsort([np.random.default_rng(0).random(num_states), fill_in])
    )
    is_selected = np.arange(num_states) < num_states - 1
    is_selected[np.where(rank[origin] > rank[target], origin, target)[target >= 0]] = (
        False
    )
    return is_selected


def _eliminate_states(
    is_selected: np.ndarray, transitions: pd.DataFrame, costs: np.ndarray
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Eliminate the selected states, updating `costs` in place.

    Returns their outgoing transition probabilities and the remaining transitions, rerouted to
    bypass them.
    """
    is_outgoing = is_selected[transitions.origin]
    is_incoming = is_selected[transitions.target]
    outgoing = transitions[is_outgoing]
    incoming = transitions[is_incoming]
    weight_sums = np.bincount(outgoing.origin, outgoing.weight, len(costs))
    costs[weight_sums > 0] /= weight_sums[weight_sums > 0, None]
    outgoing = outgoing.assign(weight=outgoing.weight / weight_sums[outgoing.origin])
    _add_downstream_costs(incoming, costs)
    paths = incoming.merge(
        outgoing, left_on="target", right_on="origin", suffixes=("", "_on")
    )
    rerouted = paths.assign(
        target=paths.target_on, weight=paths.weight * paths.weight_on
    )
    return outgoing, pd.concat(
        [transitions[~is_outgoing & ~is_incoming], rerouted[transitions.columns]]
    )


def _add_downstream_costs(transitions: pd.DataFrame, costs: np.ndarray) -> None:
    np.add.at(
        costs,
        transitions.origin.to_numpy(),
        transitions[["weight"]].to_numpy() * costs[transitions.target],
    )
