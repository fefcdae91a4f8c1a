"""Gamma and beta functions of whole arrays."""

from __future__ import annotations

import numpy as np

_SHIFT = 10


def log_gamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The logarithm of the gamma function at each ``x`` > 0, with its first and second derivative.

    The asymptotic series is taken at ``x + 10`` and carried back by the function's recurrence.
    """
    x = np.asarray(x, "f8")
    below = x[..., None] + np.arange(_SHIFT)
    y = x + _SHIFT
    value = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi)
    value += 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7) + 1 / (1188 * y**9)
    first = np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) + 1 / (240 * y**8)
    second = 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7) - 1 / (30 * y**9)
    return value - np.log(below).sum(-1), first - (1 / below).sum(-1), second + (1 / below**2).sum(-1)


def beta_share(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of the beta distribution (a, b) below ``x``, by its continued fraction."""
    flipped = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(flipped, 1 - x, x), np.where(flipped, b, a), np.where(flipped, a, b)
    with np.errstate(divide="ignore"):
        scale = a * np.log(x) + b * np.log1p(-x) + log_gamma(a + b)[0] - log_gamma(a)[0] - log_gamma(b)[0]
    tiny = 1e-300
    d = 1 / np.where(np.abs(1 - (a + b) * x / (a + 1)) < tiny, tiny, 1 - (a + b) * x / (a + 1))
    c, total, m = np.ones_like(d), d.copy(), 0
    change = np.full_like(d, 2.0)
    while np.any(np.abs(change - 1) > 1e-14) and m < 1_000_000:
        m += 1
        change = np.ones_like(d)
        for term in (
            m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        ):
            d, c = 1 + term * d, 1 + term / c
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = np.where(np.abs(c) < tiny, tiny, c)
            change = change * (c * d)
        total = total * change
    share = np.exp(scale) * total / a
    return np.where(flipped, 1 - share, share)


def beta_point(share: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The point below which ``share`` of each beta distribution lies, by halving the range that holds it."""
    low, high = np.zeros_like(a), np.ones_like(a)
    for _ in range(60):
        middle = (low + high) / 2
        above = beta_share(middle, a, b) < share
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2
