"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces no longer than a sequence and dealt at random
into groups of bounded size. Each group is packed on its own by first-fit
decreasing; a tournament tree over the bins' free space finds the first bin
that fits in logarithmic time. What first-fit leaves open is then closed by
cutting pieces of the emptiest sequences, and the rest of a group, less than
one sequence, becomes sequences whose lengths are powers of two. So no
sequence needs padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_GROUP_PIECES = 16_384
MEMO_WORDS = 600_000

#: piece number, first token within the piece, tokens
Part = tuple[int, int, int]


def _splits_words(config: dict) -> bool:
    """Whether a tokenizer first cuts texts into words, none of which holds white space or a letter beside a stop."""
    first = config.get("pre_tokenizer") or {}
    first = (first.get("pretokenizers") or [{}])[0] if first.get("type") == "Sequence" else first
    if (first.get("type"), first.get("behavior"), first.get("invert")) != ("Split", "Removed", True):
        return False
    pattern = first["pattern"].get("Regex")
    return pattern is not None and regex.findall(pattern, "ab. \n\t\u00a0é,  x") == ["ab", ".", "é", ",", "x"]


class WordEncoder:
    """Token ids of whole texts as bytes, equal to the tokenizer's own.

    Where the tokenizer splits texts at white space, and between letters and
    punctuation, before it merges, the ids of each word are remembered. Other
    tokenizers encode each text as a whole, which takes longer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_words = _splits_words(json.loads(self.tokenizer.to_str()))
        self.memo: dict[str, bytes] = {"": b""}

    def encode(self, text: str | None) -> bytes:
        if not self.by_words:
            return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, self.dtype).tobytes()
        words = (text or "").replace("\n", " ").split(" ")
        if new := set(words).difference(self.memo):
            if len(self.memo) > MEMO_WORDS:
                self.memo = {"": b""}
                new = set(words) - {""}
            # A full stop or comma behind a letter is split off before any merge.
            marked = {w for w in new if w[-1] in ".," and w[-2:-1].isalpha()}
            if parts := (new - marked).union((w[:-1] for w in marked), ".,").difference(self.memo):
                self._learn(list(parts))
            self.memo.update((w, self.memo[w[:-1]] + self.memo[w[-1]]) for w in marked)
        return b"".join(map(self.memo.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, self.dtype).tobytes()
        of_word = np.array(found.word_ids, "int64")
        ends = (np.searchsorted(of_word, np.arange(len(words)), "right") * self.dtype.itemsize).tolist()
        self.memo.update((w, ids[a:b]) for w, a, b in zip(words, [0, *ends], ends))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


class FreeSpaceTree:
    """A tournament tree over bins: each inner node holds the most free space below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it; returns the bin."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bin_ = node - self.leaves
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return bin_


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[Part]]:
    """Pieces to bins, largest piece first, each into the first bin with room."""
    tree, bins = FreeSpaceTree(len(lengths), capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        bin_ = tree.take(lengths[piece])
        if bin_ == len(bins):
            bins.append([])
        bins[bin_].append((piece, 0, lengths[piece]))
    return bins


def _cut(parts: list[Part], size: int) -> list[Part]:
    """Take ``size`` tokens off the end of ``parts``."""
    taken = []
    while size:
        piece, first, length = parts.pop()
        part = min(size, length)
        taken.append((piece, first + length - part, part))
        if part < length:
            parts.append((piece, first, length - part))
        size -= part
    return taken


def close_gaps(bins: list[list[Part]], capacity: int) -> list[list[Part]]:
    """Fill the fullest open bins from the emptiest; split the last one by powers of two."""
    used = [sum(length for _, _, length in parts) for parts in bins]
    still_open = sorted((i for i, n in enumerate(used) if n < capacity), key=lambda i: (-used[i], i))
    fill, give = 0, len(still_open) - 1
    while fill < give:
        to, source = still_open[fill], still_open[give]
        size = min(capacity - used[to], used[source])
        bins[to] += _cut(bins[source], size)
        used[to] += size
        used[source] -= size
        fill += used[to] == capacity
        give -= used[source] == 0
    if fill == give:
        rest = still_open[fill]
        while used[rest] & (used[rest] - 1):
            size = used[rest] & -used[rest]
            bins.append(_cut(bins[rest], size))
            used[rest] -= size
    return [parts for parts in bins if parts]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    group_pieces: int = DEFAULT_GROUP_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document, ended by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: the document's id, ``start`` (tokens of the
    document before the piece), ``length``, ``doc_tokens`` (with the end
    token), ``sequence_id``, ``offset`` (within the sequence, gapless from 0)
    and ``token_ids`` (little-endian unsigned 32-bit). Each token lies in
    exactly one piece. A sequence is full, or its length is a power of two.

    Null and empty texts are documents of the end token alone; repeated rows
    are packed each for itself; other columns are left out. Pieces are dealt
    by hash, so neither one huge document nor one source fills a task.
    ``tokenizer_file`` must be readable under this path on every executor.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        width, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text) + end
                total = len(ids) // width
                rows += [
                    (doc, at, total, width, ids[at * width : (at + capacity) * width])
                    for at in range(0, total, capacity)
                ]
                if len(rows) >= 8192:
                    yield pd.DataFrame(rows, columns=["id", "start", "doc_tokens", "width", "ids"])
                    rows = []
            yield pd.DataFrame(rows, columns=["id", "start", "doc_tokens", "width", "ids"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 36
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= group_pieces:
                packed, sequence = _pack_group(pd.concat(waiting, ignore_index=True), capacity, sequence)
                waiting = []
                yield packed
        if waiting:
            yield _pack_group(pd.concat(waiting, ignore_index=True), capacity, sequence)[0]

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"id {id_type}, start long, doc_tokens long, width int, ids binary"
    )
    dealt = pieces.withColumn("deal", F.xxhash64("id", "start")).repartition("deal")
    # Sorted, so that a task run again after a lost executor packs alike.
    packed = dealt.sortWithinPartitions("deal", "id", "start").drop("deal").mapInPandas(
        pack,
        f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary",
    )
    return packed.withColumnRenamed("id", id_col)


def _pack_group(group: pd.DataFrame, capacity: int, sequence: int) -> tuple[pd.DataFrame, int]:
    widths, starts, totals = group["width"].tolist(), group["start"].tolist(), group["doc_tokens"].tolist()
    ids, docs = group["ids"].tolist(), group["id"].tolist()
    lengths = [len(b) // w for b, w in zip(ids, widths)]
    rows = []
    for parts in close_gaps(first_fit_decreasing(lengths, capacity), capacity):
        offset = 0
        for piece, first, length in parts:
            tokens = np.frombuffer(ids[piece], f"<u{widths[piece]}", length, first * widths[piece])
            rows.append((
                docs[piece], starts[piece] + first, length, totals[piece], sequence, offset,
                tokens.astype("<u4").tobytes(),
            ))
            offset += length
        sequence += 1
    columns = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    return pd.DataFrame(rows, columns=columns), sequence
