"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training, and each observed n-gram is an arc out of its history. If a state has no
arc for a token, its failure arc backs off to the history one word shorter and applies the backoff weight.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from kerbside.llm.ngram_counts import BlockNgrams

_TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class Smoothing:
    """P(w | h) = (count(h w) + m P(w | shorter h)) / (count(h) + m), with the prior mass m = scale * count(h)^growth.

    The prior mass grows with the history count in the same way as the number of distinct continuations (Heaps' law).
    Unigrams use additive smoothing with `pseudocount`, and all unknown tokens share one extra vocabulary entry.
    """

    scale: float = 8.0
    growth: float = 0.75
    pseudocount: float = 0.5

    def __post_init__(self) -> None:
        if self.scale <= 0 or self.pseudocount <= 0:
            raise ValueError("Smoothing needs a positive scale and pseudocount.")

    def prior_mass(self, history_counts: np.ndarray) -> np.ndarray:
        return self.scale * np.maximum(history_counts, 1) ** self.growth

    def unigram(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        return (counts + self.pseudocount) / (
            num_tokens + self.pseudocount * (vocab_size + 1)
        )


class BackoffAutomaton:
    """The subset of the corpus automaton that is reachable from one block of texts.

    State IDs match the block's n-gram indices, and the last state is the root (the empty history). The root has an
    arc for every token; arcs for unknown tokens loop back to the root.
    """

    def __init__(
        self,
        ngrams: BlockNgrams,
        counts: np.ndarray,
        num_tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        self._order = len(ngrams.ending)
        self._root = len(ngrams.keys)
        self._failure = np.full(self._root, self._root, np.int32)
        source = self._failure.copy()
        label = np.empty(self._root, np.int32)
        label[ngrams.ending[0]] = ngrams.tokens
        probability = smoothing.unigram(counts, num_tokens, vocab_size)
        mass = smoothing.prior_mass(counts)
        for lower_order, higher_order in zip(ngrams.ending, ngrams.ending[1:]):
            positions = np.flatnonzero(higher_order >= 0)
            ngram = higher_order[positions]
            history = lower_order[positions - 1]
            suffix = lower_order[positions]
            source[ngram], label[ngram], self._failure[ngram] = (
                history,
                ngrams.tokens[positions],
                suffix,
            )
            probability[ngram] = (
                counts[ngram] + mass[history] * probability[suffix]
            ) / (counts + mass)[history]
        self._backoff_weight = np.log10(mass / (counts + mass))

        is_state = counts > 0
        arcs = np.flatnonzero(is_state | (source == self._root))
        is_state[ngrams.ending[-1][ngrams.ending[-1] >= 0]] = False
        self._arcs = pd.Index(_arc_keys(source[arcs], label[arcs]))
        self._target = np.where(is_state[arcs], arcs, self._failure[arcs])
        self._weight = np.log10(probability[arcs])

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream, in a single left-to-right pass.

        The stream is split into fixed-size lanes that advance in lockstep. Each lane starts `order - 1` tokens early
        to recover the full history of its first state, so the number of steps is independent of text length.
        """
        lane_starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(lane_starts), self._root)
        steps = range(1 - self._order, _TOKENS_PER_LANE)
        weights = [
            self._advance(states, tokens.take(lane_starts + step, mode="clip"))
            for step in steps
        ]
        return np.stack(weights[-_TOKENS_PER_LANE:], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by one token, following failure arcs as needed, and return the path weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(_arc_keys(states[pending], tokens[pending]))
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._weight[arcs]
            states[matched] = self._target[arcs]
            weights[pending] += self._backoff_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return weights


def _arc_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (states.astype(np.int64) << 32) | tokens
