"""Exact SentencePiece token counts for texts of any length.

Encoding a huge text in one call needs memory and time that grow with the
text. Instead it is encoded in overlapping chunks with offsets, and the chunks
are spliced where both encodings start a token and where the vocabulary proves
that no piece can reach across: no piece holds the two characters side by side,
so no merge on one side depends on the other. If an overlap holds no such
place, it is widened.

The same proof lets ordinary texts be counted word by word with a memo: when no
piece has a space after another character, every word is encoded on its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
DEFAULT_CHUNK_CHARS = 65_536
DEFAULT_OVERLAP_CHARS = 1_024
MEMO_WORDS = 1_000_000

_WORD_STARTS = re.compile(f"(?<=[^{SPACE}]){SPACE}")


class TokenCounter:
    """Counts tokens as the model's own ``encode`` of the whole text would."""

    def __init__(
        self, model_file: str, chunk_chars: int = DEFAULT_CHUNK_CHARS, overlap_chars: int = DEFAULT_OVERLAP_CHARS
    ):
        from sentencepiece import SentencePieceProcessor

        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("overlap_chars must be positive and below chunk_chars")
        self.model = SentencePieceProcessor(model_file=model_file)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.known = {p for p in pieces if len(p) == 1}
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        # A model that rewrites characters, or drops spaces, gives no such proof.
        self.plain = self.model.normalize("ﬁ  Ａ x ") == f"{SPACE}ﬁ{SPACE}{SPACE}Ａ{SPACE}x{SPACE}"
        self.by_word = self.plain and not any(pair[1] == SPACE != pair[0] for pair in self.joined)
        # A single space at the very end is a word without letters.
        self.last_space = self._encoded("x ") - self._encoded("x")
        self.memo: dict[str, int] = {"": self.last_space}

    def _encoded(self, text: str) -> int:
        return len(self.model.encode(text, num_threads=1))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.plain:
            return self._encoded(text)
        text = text.replace(" ", SPACE)
        if len(text) > self.chunk_chars:
            return self._count_spliced(text)
        return self._count_words(text) if self.by_word else self._encoded(text)

    def _count_words(self, text: str) -> int:
        simple = SPACE + SPACE not in text and text[0] != SPACE
        words = text.split(SPACE) if simple else _WORD_STARTS.split(text)
        if new := set(words).difference(self.memo):
            if len(self.memo) > MEMO_WORDS:
                self.memo = {"": self.last_space}
                new = set(words) - {""}
            new = list(new)
            # encode() puts a space before each text, which is the one split off.
            self.memo.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return sum(map(self.memo.__getitem__, words))

    def _token_starts(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of ``text[start:end]`` start, in characters of ``text``."""
        found = self.model.encode(text[start:end], return_type="offset_mapping", num_threads=1)
        return [start + begin for begin, _ in found["offsets"]]

    def _stable(self, text: str, at: int) -> bool:
        """No piece, and no run of unknown characters, can reach across ``at``."""
        return text[at - 1 : at + 1] not in self.joined and text[at] in self.known

    def _splice(self, text: str, left: list[int], right: list[int], low: int, high: int) -> int | None:
        """The first proven boundary in ``(low, high)`` at which both encodings start a token."""
        shared = set(left[bisect_left(left, low + 1) :]).intersection(right[: bisect_left(right, high)])
        return next((at for at in sorted(shared) if at > low and self._stable(text, at)), None)

    def _count_spliced(self, text: str) -> int:
        total = begin = 0  # begin: a proven boundary; all tokens before it are counted
        start, end = 0, self.chunk_chars
        left = self._token_starts(text, start, end)
        while end < len(text):
            overlap, at = self.overlap_chars, None
            while at is None and end - overlap > begin:
                right_start = end - overlap
                right_end = min(len(text), right_start + max(self.chunk_chars, 2 * overlap))
                right = self._token_starts(text, right_start, right_end)
                at = self._splice(text, left, right, right_start, end)
                overlap *= 2
            if at is None:  # no boundary in the whole chunk: lengthen the chunk itself
                end = min(len(text), end + (end - begin))
                left = self._token_starts(text, start, end)
                continue
            total += bisect_left(left, at) - bisect_left(left, begin)
            begin, start, end, left = at, right_start, right_end, right
        return total + len(left) - bisect_left(left, begin)


@lru_cache(maxsize=2)
def _counter(model_file: str, chunk_chars: int, overlap_chars: int) -> TokenCounter:
    """One counter per worker process, so that its memo serves many tasks."""
    return TokenCounter(model_file, chunk_chars, overlap_chars)


def token_count(
    text: Column,
    model_file: str,
    chunk_chars: int = DEFAULT_CHUNK_CHARS,
    overlap_chars: int = DEFAULT_OVERLAP_CHARS,
) -> Column:
    """Tokens in ``text``, without begin or end tokens; 0 for null and for empty texts.

    ``model_file`` must be readable under this path on every executor.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file, chunk_chars, overlap_chars)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(
    docs: DataFrame, model_file: str, max_tokens: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Size of every text: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``max_tokens``).

    One row per input row, repeated rows included; null texts count as empty.
    Other columns are left out. No shuffle.
    """
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), model_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
