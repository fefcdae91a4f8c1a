"""Splitting texts into segments such that equal windows fall into segments of equal key."""

from __future__ import annotations

import numpy as np

SEED_BYTES = 32
#: Hash bits below this hold a place in the buffer, so that ties go to the first place.
_PLACE_BITS = 24
MAX_BUFFER = 1 << _PLACE_BITS


def _seed_hashes(buffer: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED_BYTES`` bytes from each place on, built by doubling."""
    hashes = (buffer.astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < SEED_BYTES:
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0x94D049BB133111EB)


def segments(buffer: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share the place of their smallest seed hash.

    Returns each run's first window, number of windows, key, and the seed's
    distance from the first window. The smallest
    seed of a window depends on its bytes alone: equal windows, wherever they
    stand, have equal keys.
    """
    if len(buffer) < window:
        return (np.zeros(0, "i8"),) * 4
    hashes, seeds = _seed_hashes(buffer), window - SEED_BYTES + 1
    mask = np.uint64(MAX_BUFFER - 1)
    least = (hashes & ~mask) | np.arange(len(hashes), dtype="u8")
    width = 1
    while 2 * width <= seeds:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < seeds:
        least = np.minimum(least[: width - seeds], least[seeds - width :])
    places = (least & mask).astype("i8")
    first = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
    return first, np.diff(np.append(first, len(places))), hashes[places[first]].view("i8"), places[first] - first

