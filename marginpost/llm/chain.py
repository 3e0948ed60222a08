"""Batched forward-backward algorithm for linear chains with binary tags.

A tag sequence's weight is the product of the unary potentials ``odds[t]`` of its tagged tokens and
the potentials ``pairwise[t]`` wherever both t - 1 and t are tagged. Any two-tag transition matrix
can be written in this form. Chains are concatenated, with a pairwise potential of 1 at the first
token of each to keep them independent.
"""

from __future__ import annotations

import numpy as np


class Posterior:
    """The posterior distribution over tag sequences."""

    def __init__(self, odds: np.ndarray, pairwise: np.ndarray) -> None:
        self._odds, self._bonds = odds, pairwise
        self._forward = _forward_filter_odds(odds, pairwise)
        self._backward = _forward_filter_odds(odds[::-1], np.roll(pairwise, -1)[::-1])[
            ::-1
        ]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability that each token is tagged."""
        weight = self._forward * self._backward
        return weight / (weight + self._odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that both t - 1 and t are tagged, for each t >= 1."""
        left = self._forward[:-1]
        right = self._backward[1:]
        joint_weight = left * right * self._bonds[1:]
        return joint_weight / (1 + left + right + joint_weight)

    def log_partition(self) -> float:
        """Return the log partition function: the log of the total weight of all tag sequences."""
        return float(np.log1p(self._forward).sum())


def _forward_filter_odds(odds: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute forward-filtered odds: r[t] = odds[t] (1 + pairwise[t] r[t - 1]) / (1 + r[t - 1])."""
    return _scan(odds, odds * pairwise, np.ones_like(odds))


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate r[t] = (a[t] + b[t] r[t - 1]) / (1 + c[t] r[t - 1]) for all t, starting from zero.

    Two steps compose into one of the same form, so a recursive prefix scan replaces a Python loop.
    """
    if len(a) < 2:
        return a
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (1 + c[odd] * a[even])
    result = np.empty_like(a)
    result[0] = a[0]
    result[odd] = _scan(
        (a[odd] + b[odd] * a[even]) * scale,
        (a[odd] * c[even] + b[odd] * b[even]) * scale,
        (c[even] + c[odd] * b[even]) * scale,
    )
    previous = result[1:-1:2]
    result[2::2] = (a[2::2] + b[2::2] * previous) / (1 + c[2::2] * previous)
    return result
