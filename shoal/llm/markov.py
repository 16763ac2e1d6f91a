"""Hidden Markov model forward-backward recursions for discrete symbols (Rabiner 1989), vectorized over sequences."""

from dataclasses import dataclass

import numpy as np

from shoal.llm.batches import lengths_to_offsets, concat_ranges

# Weight of the corpus-wide symbol distribution mixed into each state's emissions to avoid zero probabilities.
EMISSION_SMOOTHING = 0.01


@dataclass(frozen=True)
class HiddenMarkovModel:
    """`start[i]` is P(first state is i), `transition[i, j]` P(j follows i), `emission[s, i]` P(state i emits s)."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, num_states: int) -> "HiddenMarkovModel":
        """Return a randomly initialized model, using a fixed seed.

        States are paired, with rare transitions between pairs, so both topics and word order can be learned.
        """
        rng = np.random.default_rng(0)
        pair_ids = np.arange(num_states) // 2
        emission = (symbol_counts + 1.0)[:, None] * rng.lognormal(
            0, 0.5, (len(symbol_counts), num_states)
        )
        emission *= rng.lognormal(0, 0.5, emission.shape)[:, pair_ids]
        transition = rng.uniform(0.2, 1, (num_states, num_states)) * np.where(
            pair_ids[:, None] == pair_ids, 1, 1e-3
        )
        return cls(
            np.full(num_states, 1 / num_states),
            _normalize(transition, 1),
            _normalize(emission, 0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate a smoothed model from the summed results of `expected_counts` (the Baum-Welch M-step)."""
        num_states = counts.shape[1]
        start = counts[0]
        transition = counts[1 : num_states + 1]
        emission = counts[num_states + 1 :]
        unigram_probs = _normalize(emission.sum(axis=1, keepdims=True) + 1, 0)
        # States with few tokens are smoothed more strongly towards the unigram distribution.
        prior_tokens = 1 + emission.any(axis=1).sum() / num_states
        emission = emission + unigram_probs * (
            EMISSION_SMOOTHING * emission.sum(axis=0) + prior_tokens
        )
        return cls(
            _normalize(start + 0.1, 0),
            _normalize(transition + 0.1, 1),
            _normalize(emission, 0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood over all state paths, using the scaled forward algorithm."""
        order, indices, time_steps = _to_time_major(offsets[:-1], np.diff(offsets))
        symbols = symbols[indices]
        ones = np.ones(len(self.start))
        predicted = np.tile(self.start, (len(order), 1))
        log_likelihoods = np.zeros(len(order))
        for step in time_steps:
            forward = self.emission[symbols[step]]
            forward *= predicted[: len(forward)]
            scale = forward @ ones
            log_likelihoods[: len(scale)] += np.log10(scale)
            predicted = forward @ self.transition
            predicted /= scale[:, None]
        return log_likelihoods[np.argsort(order)]

    def expected_counts(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        is_first: np.ndarray,
    ) -> np.ndarray:
        """Compute expected counts over segments of `symbols` with forward-backward (the Baum-Welch E-step).

        Segments flagged `is_first` begin a text and use the start distribution; the rest use a uniform one.
        The result has one column per state. Its rows are the start counts (one row), followed by the
        transition counts and the emission counts.
        """
        num_states = len(self.start)
        transition = self.transition.astype(np.float32)
        emission = self.emission.astype(np.float32)
        order, indices, time_steps = _to_time_major(starts, lengths)
        symbols = symbols[indices]
        ones = np.ones(num_states, np.float32)

        # `evidence` holds each emission probability divided by its time step's scaling factor.
        evidence = emission.take(symbols, axis=0)
        posterior = np.empty_like(evidence)
        predicted = np.where(is_first[order, None], self.start, 1 / num_states).astype(
            np.float32
        )
        for step in time_steps:
            step_evidence = evidence[step]
            predicted = predicted[: step.stop - step.start]
            step_evidence /= ((step_evidence * predicted) @ ones)[:, None]
            predicted = (
                np.multiply(step_evidence, predicted, out=posterior[step]) @ transition
            )

        transition_sums = np.zeros((num_states, num_states))
        next_evidence = np.empty((0, num_states), np.float32)
        for step in reversed(time_steps):
            continuing = slice(step.start, step.start + len(next_evidence))
            transition_sums += posterior[continuing].T @ next_evidence
            backward = next_evidence @ transition.T
            posterior[continuing] *= backward
            evidence[continuing] *= backward
            next_evidence = evidence[step]

        emission_counts = np.zeros(emission.shape)
        symbol_order = np.argsort(symbols, kind="stable")
        symbol_counts = np.bincount(symbols, minlength=len(emission))
        emission_counts[symbol_counts > 0] = np.add.reduceat(
            posterior.take(symbol_order, axis=0),
            lengths_to_offsets(symbol_counts[symbol_counts > 0])[:-1],
        )
        return np.vstack(
            [
                posterior[time_steps[0]][is_first[order]].sum(axis=0),
                transition_sums * self.transition,
                emission_counts,
            ]
        )


def _to_time_major(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Return a time-major layout: the sequence order (longest first), gather indices, and a slice per time step."""
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    indices = starts[order][
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    return order, indices, list(map(slice, step_offsets[:-1], step_offsets[1:]))


def _normalize(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
