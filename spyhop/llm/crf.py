"""Linear-chain conditional random field (CRF) for BIO sequence tagging.

Each token is a column of feature indices, one per feature template. Its emission score for a tag
is the sum of those features' weights, and each pair of adjacent tags adds a transition weight
(Lafferty, McCallum and Pereira, 2001). Every sequence starts from an implicit ``OUTSIDE`` tag.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spyhop.llm.batches import concat_ranges

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_EPOCHS = 6
_BATCH_SEQUENCES = 64
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Crf:
    """CRF parameters, indexed as ``weights[feature, tag]`` and ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the emission score of each token for each tag."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: Sequence[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for the concatenated sequences delimited by ``offsets``."""
        emissions = np.ascontiguousarray(self.scores(features).T)
        step_scores = self.transitions[:, :, None] + emissions
        starts = offsets[:-1][np.diff(offsets) > 0]
        step_scores[:, :, starts] = step_scores[OUTSIDE][:, starts]
        return viterbi(step_scores)


def viterbi(step_scores: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path, starting from tag 0.

    ``step_scores[a, b, t]`` is the score of moving from tag ``a`` to tag ``b`` at position ``t``.
    The Viterbi recurrence is a product of (max, +) matrices. Multiplying them pairwise finds the
    same path in O(log n) array operations, whereas a left-to-right scan needs one per token.
    """
    length, levels = step_scores.shape[2], []
    if not length:
        return np.zeros(0, int)
    while step_scores.shape[2] > 1:
        if step_scores.shape[2] % 2:
            step_scores = np.concatenate(
                [step_scores, np.zeros_like(step_scores[:, :, :1])], axis=2
            )
        left = step_scores[:, :, 0::2]
        right = step_scores[:, :, 1::2]
        levels.append((left, right))
        step_scores = (left[:, :, None] + right[None]).max(axis=1)
    path = np.array([0, step_scores[0, :, 0].argmax()])
    for left, right in reversed(levels):
        indices = np.arange(left.shape[2])
        endpoints = path[: len(indices) + 1]
        path = np.empty(2 * len(indices) + 1, int)
        path[0::2] = endpoints
        path[1::2] = (
            left[endpoints[:-1], :, indices].T + right[:, endpoints[1:], indices]
        ).argmax(axis=0)
    return path[1 : length + 1]


def expected_counts(
    model: Crf, features: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Compute per-token tag marginals and expected transition counts using forward-backward."""
    mask = np.arange(lengths.max()) < lengths[:, None]
    scores = model.scores(features)
    transitions = np.exp(model.transitions)
    emissions = np.ones((*mask.shape, len(TAGS)))
    emissions[mask] = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward = [np.tile(np.eye(len(TAGS))[OUTSIDE], (len(lengths), 1))]
    for t in range(mask.shape[1]):
        alpha = forward[-1] @ transitions * emissions[:, t]
        forward.append(alpha / alpha.sum(axis=1, keepdims=True))
    pair_probs = np.empty((*mask.shape, *transitions.shape))
    backward = np.ones_like(forward[0])
    for t in reversed(range(mask.shape[1])):
        weighted_beta = emissions[:, t] * backward
        pair_probs[:, t] = (
            forward[t][:, :, None] * transitions * weighted_beta[:, None, :]
        )
        beta = weighted_beta @ transitions.T
        backward = np.where(mask[:, t, None], beta / beta.sum(axis=1, keepdims=True), 1)
    pair_probs = pair_probs[mask] / pair_probs[mask].sum(axis=(1, 2), keepdims=True)
    return [pair_probs.sum(axis=1), pair_probs.sum(axis=0)]


def fit_crf(
    features: np.ndarray, tags: np.ndarray, offsets: np.ndarray, feature_count: int
) -> Crf:
    """Fit a CRF by maximising the likelihood of ``tags`` with AdaGrad. Training is deterministic."""
    model = Crf(np.zeros((feature_count, len(TAGS))), np.zeros((len(TAGS), len(TAGS))))
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    sequences = np.flatnonzero(lengths)
    prev_tags = np.roll(tags, 1)
    prev_tags[offsets[sequences]] = OUTSIDE
    order = np.concatenate([rng.permutation(sequences) for _ in range(_EPOCHS)])
    for start in range(0, len(order), _BATCH_SEQUENCES):
        batch = order[start : start + _BATCH_SEQUENCES]
        tokens = concat_ranges(offsets[batch], lengths[batch])
        token_grad, transition_grad = expected_counts(
            model, features[:, tokens], lengths[batch]
        )
        token_grad[np.arange(len(tokens)), tags[tokens]] -= 1
        np.subtract.at(transition_grad, (prev_tags[tokens], tags[tokens]), 1)
        feature_ids, errors = features[:, tokens].ravel(), np.tile(
            token_grad.T, len(features)
        )
        weight_grad = np.column_stack(
            [np.bincount(feature_ids, error, feature_count) for error in errors]
        )
        for parameter, gradient, accumulator in zip(
            parameters, (weight_grad, transition_grad), accumulators
        ):
            gradient += _WEIGHT_DECAY * parameter
            accumulator += gradient**2
            parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model
