"""Linear-chain conditional random fields over batches of equally long sequences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray, mask: np.ndarray
              ) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of ``tags``, and its gradients for the scores and the moves.

    ``scores`` is (steps, sequences, tags), ``moves`` (from tag, to tag), ``tags``
    and ``mask`` (steps, sequences); a sequence's masked-out steps come last.
    """
    steps, count, kinds = scores.shape
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for t in range(1, steps):
        step = scores[t] + _log_sum(forward[t - 1][:, :, None] + moves, 1)
        forward[t] = np.where(mask[t][:, None], step, forward[t - 1])
    for t in range(steps - 2, -1, -1):
        step = _log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        backward[t] = np.where(mask[t + 1][:, None], step, backward[t + 1])
    total = _log_sum(forward[-1], 1)

    live = mask[:, :, None] / count
    chosen = np.eye(kinds, dtype=scores.dtype)[tags]
    d_scores = (np.exp(forward + backward - total[None, :, None]) - chosen) * live
    pairs = np.exp(forward[:-1, :, :, None] + moves + (scores[1:] + backward[1:])[:, :, None, :] - total[None, :, None, None])
    d_moves = ((pairs - chosen[:-1, :, :, None] * chosen[1:, :, None, :]) * live[1:, :, :, None]).sum(axis=(0, 1))
    gold = (scores * chosen * mask[:, :, None]).sum() + (moves[tags[:-1], tags[1:]] * mask[1:]).sum()
    return float((total.sum() - gold) / count), d_scores, d_moves


def best_tags(scores: np.ndarray, moves: np.ndarray, last: np.ndarray | None = None) -> np.ndarray:
    """The most likely tags (Viterbi) of one batch, as (steps, sequences); ``last`` sets the final ones."""
    steps, count, _ = scores.shape
    back = np.zeros(scores.shape, dtype=np.int8)
    best = scores[0]
    for t in range(1, steps):
        ways = best[:, :, None] + moves
        back[t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[t]
        if t % 64 == 0:  # sums that grow on would lose their last digits
            best -= best.max(axis=1, keepdims=True)
    tags = np.zeros((steps, count), dtype=np.int8)
    tags[-1] = best.argmax(axis=1) if last is None else last
    rows = np.arange(count)
    for t in range(steps - 1, 0, -1):
        tags[t - 1] = back[t, rows, tags[t]]
    return tags


def best_tags_of_long(scores_of: Callable[[int, int], np.ndarray], steps: int, moves: np.ndarray,
                      block: int = 512, at_once: int = 256) -> np.ndarray:
    """The most likely tags of one long sequence, the same as in one piece, in memory that hardly grows with it.

    ``scores_of(a, b)`` returns the scores of a part. The sequence is cut into
    blocks, worked on side by side. A first pass finds, for every block, the
    best score from each tag before it to each tag at its end; these join to the
    best tags at all borders. A second pass decodes each block between its own.
    """
    whole = steps // block
    groups = [(a, min(at_once, whole - a), block) for a in range(0, whole, at_once)]
    if steps % block:
        groups.append((whole, 1, steps % block))

    def scores(first: int, count: int, length: int) -> np.ndarray:
        at = first * block
        return scores_of(at, at + count * length).reshape(count, length, -1).transpose(1, 0, 2)

    reach = []
    for group in groups:
        own = scores(*group)
        best = moves + own[0][:, None, :]
        if group[0] == 0:
            best[0] = own[0][0]
        for step in own[1:]:
            best = (best[:, :, :, None] + moves).max(axis=2) + step[:, None, :]
        reach.append(best)
    back, so_far = [], np.zeros(len(moves), moves.dtype)
    for ways in np.concatenate(reach):
        ways = so_far[:, None] + ways
        back.append(ways.argmax(axis=0))
        so_far = ways.max(axis=0) - ways.max()
    ends = np.empty(len(back), np.int8)
    tag = so_far.argmax()
    for at in range(len(back) - 1, -1, -1):
        ends[at], tag = tag, back[at][tag]

    tags = []
    for first, count, length in groups:
        own = scores(first, count, length).copy()
        own[0, first == 0:] += moves[ends[max(0, first - 1):first + count - 1]]
        tags.append(best_tags(own, moves, ends[first:first + count]).T.ravel())
    return np.concatenate(tags)


class Adam:
    """Gradient steps with per-parameter rates."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9 ** self.steps), self.square[k] / (1 - 0.99 ** self.steps)
            self.params[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
