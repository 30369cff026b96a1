"""A linear-chain conditional random field (CRF) that tags tokens as inside or outside a span.

With two tags, the transition matrix reduces to a bias and a single coupling weight, which applies
when two adjacent tokens are both inside. The probability of a tag sequence y is then
proportional to ``exp(sum(score[t] * y[t]) + coupling * sum(y[t - 1] * y[t]))``, where a token's
score is the bias plus the weights of its hashed features.
"""

import math
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from resow.llm.arrays import batch_slices

NUM_HASHED_FEATURES = 1 << 21
MAX_SCORE = 30
SCAN_STEPS = 96

BATCH_TOKENS = 1 << 15
MIN_STEPS = 120
LEARNING_RATE = 1.0
# AdaGrad damping: features whose gradients stay below roughly this value get only small updates.
DAMPING = 1.0


@dataclass(frozen=True)
class Chains:
    """Concatenated token sequences. Sequence i spans ``bounds[i]`` to ``bounds[i + 1]``."""

    # Indices into the weight vector, with one row per feature type and one column per token.
    features: np.ndarray
    bounds: np.ndarray

    def part(self, sequences: slice) -> "Chains":
        """Return a contiguous slice of the sequences."""
        bounds = self.bounds[sequences.start : sequences.stop + 1]
        return Chains(self.features[:, bounds[0] : bounds[-1]], bounds - bounds[0])

    def links(self) -> np.ndarray:
        """Return a mask of the adjacent token pairs that belong to the same sequence."""
        same_sequence = np.ones(self.bounds[-1] + 1, dtype=bool)
        same_sequence[self.bounds] = False
        return same_sequence[1:-1]


@dataclass(frozen=True)
class Tagger:
    """The parameters of a CRF model."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(cls, chains: Chains, labels: np.ndarray) -> "Tagger":
        """Fit the model by maximising the likelihood of the labels with mini-batch AdaGrad."""
        weights = np.zeros(NUM_HASHED_FEATURES, np.float32)
        if not labels.any():
            return cls(weights, -MAX_SCORE, 0.0)
        shared_params = np.array(
            [math.log(labels.sum() / (len(labels) + 1 - labels.sum())), 0.0]
        )
        grad_buffer = np.zeros_like(weights)
        grad_sq_sum = np.full_like(weights, DAMPING**2)
        shared_grad_sq_sum = np.full(2, DAMPING**2)
        batches = list(batch_slices(np.diff(chains.bounds), BATCH_TOKENS))
        for batch_slice in islice(cycle(batches), max(MIN_STEPS, len(batches))):
            batch = chains.part(batch_slice)
            batch_labels = labels[
                chains.bounds[batch_slice.start] : chains.bounds[batch_slice.stop]
            ]
            token_probs, pair_probs = cls(weights, *shared_params).marginals(batch)
            errors = (batch_labels - token_probs).astype(np.float32)

            feature_ids = batch.features.ravel()
            np.add.at(grad_buffer, feature_ids, np.tile(errors, len(batch.features)))
            grad = grad_buffer[feature_ids]
            grad_sq_sum[feature_ids] += grad**2
            weights[feature_ids] += (
                LEARNING_RATE * grad / np.sqrt(grad_sq_sum[feature_ids])
            )
            grad_buffer[feature_ids] = 0

            observed_pairs = (
                batch_labels[1:] & batch_labels[:-1] & batch.links()
            ).sum()
            grad = np.array([errors.sum(), observed_pairs - pair_probs.sum()])
            shared_grad_sq_sum += grad**2
            shared_params += LEARNING_RATE * grad / np.sqrt(shared_grad_sq_sum)
        return cls(weights, *shared_params.tolist())

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``P(y[t] = 1)`` and ``P(y[t] = y[t + 1] = 1)`` using forward-backward."""
        scores = self.bias + self.weights[chains.features].sum(axis=0, dtype=np.float64)
        odds = np.exp(scores.clip(-MAX_SCORE, MAX_SCORE))
        same_sequence = chains.links()
        transitions = np.where(same_sequence, math.exp(self.coupling), 1.0)
        forward_msgs = _forward_messages(odds, transitions)
        backward_msgs = _forward_messages(odds[::-1], transitions[::-1])[::-1]
        forward = odds * forward_msgs
        backward = odds * backward_msgs
        unary = forward * backward_msgs
        pairwise = forward[:-1] * transitions * backward[1:]
        return unary / (1 + unary), same_sequence * pairwise / (
            1 + forward[:-1] + backward[1:] + pairwise
        )


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each token's forward message: the odds multiplier from all preceding tokens.

    The recurrence is sequential, so it is vectorised across short chunks of tokens. The first pass
    computes each chunk's transfer matrix, and the second propagates the actual messages.
    """
    num_chunks = -(-len(odds) // SCAN_STEPS)
    chunk_odds, chunk_transitions = (
        np.pad(values, (0, num_chunks * SCAN_STEPS - len(values)), constant_values=1.0)
        .reshape(num_chunks, SCAN_STEPS)
        .T.copy()
        for values in (odds, transitions)
    )
    outside, inside = np.repeat(np.eye(2)[:, :, None], num_chunks, axis=2)
    for step in range(SCAN_STEPS):
        weighted = chunk_odds[step] * inside
        outside, inside = (
            outside + weighted,
            outside + chunk_transitions[step] * weighted,
        )
        scale = 1 / (outside[0] + outside[1])
        outside, inside = outside * scale, inside * scale

    messages = np.empty((SCAN_STEPS, num_chunks))
    message = 1.0
    for chunk, (a, b, c, d) in enumerate(np.vstack([inside, outside]).T.tolist()):
        messages[0, chunk], message = message, (a + b * message) / (c + d * message)
    for step in range(SCAN_STEPS - 1):
        weighted = chunk_odds[step] * messages[step]
        messages[step + 1] = (1 + chunk_transitions[step] * weighted) / (1 + weighted)
    return messages.T.ravel()[: len(odds)]
