"""Passages that repeat one piece of text back to back, such as looping output or pasted lists.

A run is a stretch of words that equals itself ``period`` words later, at least
twice around, and that no neighbouring word continues. Its smallest rotation,
the Lyndon root, is the longest Lyndon word from some place on, in one of the
two orders of the alphabet. So every place gives two candidates. Each is
extended to both sides by longest common extensions, which the suffix trees of
the words and of their reversal answer in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
#: How often stretches that may hold runs are narrowed before their trees are built.
NARROWINGS = 4

#: first word, words, period
Run = tuple[int, int, int]


class SuffixTree:
    """The suffix tree of ``symbols`` (numbers from 0), built online by Ukkonen's method.

    ``common`` gives the length of the longest common prefix of two suffixes:
    the depth of their leaves' lowest common ancestor, which is the least depth
    that an Euler tour passes between the two.
    """

    def __init__(self, symbols: list[int]):
        leaves, lows = _euler_tour(*_ukkonen([*symbols, -1]))
        self.place = np.empty(len(leaves), "i4")
        self.place[leaves] = np.arange(len(leaves), dtype="i4")
        levels = [np.array(lows, "i4")]
        while 2 << len(levels) - 1 <= len(leaves):
            last, half = levels[-1], 1 << len(levels) - 1
            levels.append(np.concatenate([np.minimum(last[:-half], last[half:]), last[-half:]]))
        self.least = np.stack(levels)
        self.level_of = np.frexp(np.arange(len(leaves) + 1))[1] - 1

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.place[a], self.place[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = self.level_of[high - low]
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level)])


def _ukkonen(text: list[int]) -> tuple[list[int], list[int], list[dict[int, int]], list[int]]:
    """Inner nodes' edges (start, end) and children, and where each leaf's edge starts.

    Node 0 is the root; the leaf of suffix i is child ``~i``. The last symbol must be unique.
    """
    starts, ends, links, children, leaf_starts = [0], [0], [0], [{}], []
    node = edge = length = waiting = 0
    for at, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            first = text[edge]
            child = children[node].get(first)
            if child is None:
                children[node][first] = ~len(leaf_starts)
                leaf_starts.append(at)
                if unlinked:
                    links[unlinked] = node
                    unlinked = 0
            else:
                if child >= 0:
                    start = starts[child]
                    span = ends[child] - start
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                else:
                    start = leaf_starts[~child]
                middle = text[start + length]
                if middle == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                split = len(starts)
                starts.append(start)
                ends.append(start + length)
                links.append(0)
                children.append({middle: child, symbol: ~len(leaf_starts)})
                leaf_starts.append(at)
                children[node][first] = split
                if child >= 0:
                    starts[child] = start + length
                else:
                    leaf_starts[~child] = start + length
                if unlinked:
                    links[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return starts, ends, children, leaf_starts


def _euler_tour(
    starts: list[int], ends: list[int], children: list[dict[int, int]], leaf_starts: list[int]
) -> tuple[list[int], list[int]]:
    """The leaves in the order of a tour, and the least depth passed on the way to each from the one before."""
    leaves, lows, low = [], [], 0
    open_edges = [(child, 0) for child in children[0].values()]
    while open_edges:
        node, depth = open_edges.pop()
        low = min(low, depth)
        if node < 0:
            leaves.append(~node)
            lows.append(low)
            low = len(leaf_starts)
        else:
            depth += ends[node] - starts[node]
            open_edges += [(child, depth) for child in children[node].values()]
    return leaves, lows


def _next_smaller_suffix(keys: list[int], tree: SuffixTree) -> list[int]:
    """For each suffix, the place of the next one that is smaller; ``keys`` ends with a least key.

    The word between the two places is the longest Lyndon word from the first place on.
    """
    end = len(keys) - 1
    place, least = tree.place.tolist(), tree.least.tolist()
    following = [end] * (end + 1)
    for at in range(end - 1, -1, -1):
        other = at + 1
        while other < end:
            mine, its = keys[at], keys[other]
            if mine == its:
                low, high = place[at], place[other]
                if low > high:
                    low, high = high, low
                level = (high - low).bit_length() - 1
                row = least[level]
                same = min(row[low + 1], row[high + 1 - (1 << level)])
                mine, its = keys[at + same], keys[other + same]
            if its < mine:
                break
            other = following[other]
        following[at] = other
    return following


def runs_of(symbols: list[int], min_words: int = MIN_WORDS) -> list[Run]:
    """All runs of at least ``min_words`` symbols, by start, then period."""
    n = len(symbols)
    if n < 2:
        return []
    tree, reversal = SuffixTree(symbols), SuffixTree(symbols[::-1])
    least = -n - max(symbols) - 1
    following = [
        *_next_smaller_suffix([*symbols, least], tree)[:n],
        *_next_smaller_suffix([*(-s for s in symbols), least], tree)[:n],
    ]
    second = np.array(following)
    first = np.tile(np.arange(n), 2)[second < n]
    second = second[second < n]
    end = second + tree.common(first, second)
    # The reversal's suffix n - i starts with symbol i - 1; suffix n is empty.
    start = first - reversal.common(n - first, n - second)
    period, length = second - first, end - start
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(2 * period, min_words)]
    return sorted({(a, b, c) for a, b, c in found.tolist()}, key=lambda run: (run[0], run[2]))


def _repeated_stretches(symbols: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches covered by strings of ``size`` symbols that occur more than once; hash twins only widen them."""
    if len(symbols) <= size:
        return []
    hashes = symbols[: len(symbols) - size + 1].astype("u8")
    for i in range(1, size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + symbols[i : len(hashes) + i].astype("u8")
    hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    if not equal.any():
        return []
    change = np.zeros(len(symbols) + 1, "i8")
    places = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    change[places] += 1
    change[places + size] -= 1
    covered = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype("i1")
    edges = np.flatnonzero(np.diff(covered)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def word_runs(words: list[bytes], min_words: int = MIN_WORDS) -> list[Run]:
    """All runs of at least ``min_words`` words, by start, then period.

    In a run, at least half of its words follow each other once more, a period
    later. So each run lies in a stretch that repeated strings of half
    ``min_words`` cover, and trees are only built for such stretches.
    """
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter(map(numbers.setdefault, words, range(len(words))), "i8", len(words))
    size = max(1, (min_words + 1) // 2)
    stretches = [(0, len(words))]
    for _ in range(NARROWINGS):
        stretches = [
            (start + a, start + b)
            for start, end in stretches
            for a, b in _repeated_stretches(symbols[start:end], size)
            if b - a >= min_words
        ]
    return [
        (start + at, length, period)
        for start, end in stretches
        for at, length, period in runs_of(np.unique(symbols[start:end], return_inverse=True)[1].tolist(), min_words)
    ]


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words, one space apart, with only the first period left of every run."""
    if runs:
        change = np.zeros(len(words) + 1, "i8")
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The runs of every whole text, and the text without their repeats.

    Words are separated by ASCII white space. Returns the id, ``n_words``,
    ``runs`` (``start`` in words from 0, ``length`` and smallest ``period``, by
    start, then period) and ``collapsed``: the words one space apart, each run
    cut down to its first period. One row per input row; null and empty texts
    have no words. Nothing is shuffled. Memory grows with the longest stretch
    of one text that repeats itself, by about 1 KB a word.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode().split()  # bytes.split() parts at ASCII white space alone
                runs = word_runs(words, min_words)
                named = [{"start": a, "length": b, "period": c} for a, b, c in runs]
                rows.append((len(words), named, collapse(words, runs).decode()))
            found = pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"], index=batch.index)
            yield pd.concat([batch[["id"]], found], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        find, f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return found.withColumnRenamed("id", id_col)
