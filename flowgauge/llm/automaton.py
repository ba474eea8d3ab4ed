"""A generalised suffix automaton: a compact index of all substrings of multiple sequences."""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from flowgauge.llm.common.arrays import lengths_to_offsets

# Sentinel that occurs in no sequence. It resets the match, so it separates sequences in a stream.
SEPARATOR = -1
ROOT = 0
UNBOUNDED = 2**31 - 1


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, using about 50 bytes per indexed symbol.

    State s represents substrings with the same end positions, of length greater than
    `longest[link[s]]` and at most `longest[s]`. Its edges, sorted by symbol, are the slice
    `edge_bounds[s]:edge_bounds[s + 1]` of `edge_symbols` and `edge_targets`.
    """

    longest: np.ndarray
    link: np.ndarray
    edge_bounds: np.ndarray
    edge_symbols: np.ndarray
    edge_targets: np.ndarray

    def stream(
        self, symbols: np.ndarray, max_length: int = UNBOUNDED
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest indexed substring ending at each symbol."""
        longest, link, offsets, labels, targets = map(memoryview, self)
        matches = np.zeros((2, len(symbols)), np.int32)
        states, lengths = map(memoryview, matches)
        state, length = ROOT, 0
        for position, symbol in enumerate(memoryview(symbols)):
            while True:
                end = offsets[state + 1]
                edge = bisect_left(labels, symbol, offsets[state], end)
                if edge < end and labels[edge] == symbol:
                    state, length = targets[edge], length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                length = longest[state]
            if length > max_length:
                length = max_length
                if longest[link[state]] == max_length:
                    state = link[state]
            states[position], lengths[position] = state, length
        return matches[0], matches[1]

    def nearest(self, marked_states: np.ndarray) -> np.ndarray:
        """Return the first marked state on each state's suffix link chain, or the root if none."""
        nearest = np.maximum(self.link, ROOT)
        nearest[marked_states] = marked_states
        while ((ancestors := nearest[nearest]) != nearest).any():
            nearest = ancestors
        return nearest


def build_automaton(sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
    """Index sequences of non-negative symbols in linear time (Blumer et al., 1985)."""
    longest, link, edges = [0], [-1], [{}]

    def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
        longest.append(length)
        link.append(suffix_link)
        edges.append(outgoing)
        return len(longest) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Follow an edge, cloning its target if that state also represents longer substrings."""
        target = edges[state][symbol]
        if longest[target] == longest[state] + 1:
            return target
        link[target] = clone = add_state(
            longest[state] + 1, link[target], dict(edges[target])
        )
        while state >= ROOT and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = link[state]
        return clone

    for sequence in sequences:
        last = ROOT
        for symbol in sequence:
            if symbol in edges[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, add_state(longest[last] + 1, ROOT, {})
            while state >= ROOT and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state >= ROOT:
                link[last] = get_or_clone_target(state, symbol)

    flat_edges = (
        value
        for outgoing in edges
        for edge in sorted(outgoing.items())
        for value in edge
    )
    symbols, targets = np.fromiter(flat_edges, np.int32).reshape(-1, 2).T
    columns = (
        longest,
        link,
        lengths_to_offsets([len(outgoing) for outgoing in edges]),
        symbols,
        targets,
    )
    return SuffixAutomaton(
        *(np.ascontiguousarray(column, np.int32) for column in columns)
    )
