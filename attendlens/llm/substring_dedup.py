"""Removal of long byte strings that occurred before, anywhere in the corpus.

Every window of ``window`` bytes that also starts earlier is removed. To find
them without sorting the whole corpus in one place:

1. Texts are split into segments of neighbouring windows such that equal
   windows always lie in segments of equal key (``windows.segments``). Keys
   that occur once need no further look.
2. Segments that are equal as a whole are copies: only the first one goes on.
3. The different segments of one key are cut into parts at the same distances
   from their smallest seed. Equal parts are copies again, and a part whose
   middle no other has holds no repeated window.
4. All other parts are suffix-sorted, with their middle as one symbol. This
   brings equal windows side by side; all but the earliest go.

A key with very many different segments is dealt over several sorts, whose
earliest windows are then compared by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.suffix_sort import suffix_order
from attendlens.llm.windows import MAX_BUFFER, SEED_BYTES, segments
from attendlens.session import workspace

DEFAULT_WINDOW = 100
#: Different segments of one key in one sort, and symbols that are enough for a sort.
SORT_SEGMENTS = 2048
SORT_SYMBOLS = 1 << 12
#: Neighbouring windows that are compared as a whole before they are sorted.
PART_WINDOWS = 16


def _segment_rows(docs: DataFrame, window: int, keys_only: bool) -> DataFrame:
    """All segments: ``key``, and unless ``keys_only`` content hash, document, start, windows and the seed's distance."""
    id_type = docs.schema["doc"].dataType.simpleString()
    step = MAX_BUFFER - window + 1

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            found = []
            for doc, text in zip(batch["doc"], batch["text"]):
                data = text.encode()
                for at in range(0, len(data) - window + 1, step):
                    part = data[at : at + MAX_BUFFER]
                    starts, windows, keys, seeds = segments(np.frombuffer(part, "u1"), window)
                    if keys_only:
                        found.append(pd.DataFrame({"key": keys}))
                        continue
                    ends = (starts + windows + window - 1).tolist()
                    content = [xxh3_64_intdigest(part[a:b]) for a, b in zip(starts.tolist(), ends)]
                    found.append(pd.DataFrame({
                        "key": keys, "content": np.array(content, "u8").view("i8"), "doc": doc,
                        "start": starts + at, "windows": windows, "seed": seeds,
                    }))
            if found:
                yield pd.concat(found, ignore_index=True)

    columns = f"key long, content long, doc {id_type}, start long, windows int, seed int"
    return docs.mapInPandas(split, "key long" if keys_only else columns)


#: key, sort, sorts of the key, document, start, seed's distance, bytes
Segment = tuple[int, int, int, object, int, int, bytes]


class SortString(NamedTuple):
    """Bytes from ``start`` on in a document, to sort with others.

    ``shared`` of them, from ``split`` on, are sorted as one symbol: strings
    with an equal window have equal shared bytes at the same place in it.
    """

    doc: object
    start: int
    data: bytes
    spread: bool
    split: int = 0
    shared: int = 0


def _sorted_windows(strings: list[SortString], window: int) -> pd.DataFrame:
    """Windows in ``strings`` that occur earlier in them, as runs; of spread keys also the earliest, with hashes."""
    from xxhash import xxh3_128_digest

    names: dict[bytes, int] = {}
    symbols, places = [], []
    for i, s in enumerate(strings):
        end, last = s.split + s.shared, len(s.data) - window
        symbols += [b + 1 for b in s.data[: s.split]]
        if s.shared:
            symbols.append(names.setdefault(s.data[s.split : end], 257 + len(names)))
        symbols += [b + 1 for b in s.data[end:]]
        # Windows start up to the shared bytes, if there are any.
        places += [(i, at) for at in range(last + 1)]
        places += [None] * (len(symbols) - len(places))
    repeated, found = [bytearray(len(s.data) - window + 3) for s in strings], []

    def close(equal: list[tuple]) -> None:
        doc, start, i, at = min(equal)
        for place in equal:
            if place[:2] != (doc, start):  # a repeated row has its places twice
                repeated[place[2]][place[3] + 1] = 1
        if strings[i].spread:
            found.append((doc, start, start + window, xxh3_128_digest(strings[i].data[at : at + window])))

    equal, current = [], None
    for rank in suffix_order([*symbols, 0])[1:]:
        if place := places[rank]:
            i, at = place
            s = strings[i]
            here = s.data[at : at + window]
            if here != current:
                if equal:
                    close(equal)
                equal, current = [], here
            equal.append((s.doc, s.start + at, i, at))
    close(equal)
    for s, marks in zip(strings, repeated):
        if 1 in marks:
            edges = np.flatnonzero(np.diff(np.frombuffer(marks, "i1"))).tolist()
            found += [(s.doc, s.start + a, s.start + b - 1 + window, None) for a, b in zip(edges[::2], edges[1::2])]
    return pd.DataFrame(found, columns=["doc", "start", "end", "twin"])


def _differing_parts(rows: list[Segment], window: int) -> tuple[list[SortString], list[tuple]]:
    """Parts of one key's segments that must be sorted, and spans of those that equal an earlier part."""
    parts: dict[tuple[int, bytes], dict[tuple[int, bytes], list[tuple]]] = {}
    for _, _, _, doc, start, seed, data in rows:
        last = len(data) - window
        for part in range((seed - last) // PART_WINDOWS, seed // PART_WINDOWS + 1):
            end = seed - part * PART_WINDOWS  # the part's last window, if the segment goes so far
            low, high = max(0, end - PART_WINDOWS + 1), min(last, end)
            middle = data[end : end - PART_WINDOWS + 1 + window]
            same = parts.setdefault((part, middle), {})
            same.setdefault((end - low, data[low : high + window]), []).append((doc, start + low))
    left, copies = [], []
    for (_, middle), same in parts.items():
        for (split, data), places in same.items():
            first = min(places)
            copies += [(doc, start, start + len(data), None) for doc, start in places if (doc, start) != first]
            if len(same) > 1:
                left.append(SortString(*first, data, False, split, len(middle)))
    return left, copies


def _differing_segments(texts: DataFrame, chosen: DataFrame, window: int) -> DataFrame:
    """Suffix-sort the chosen segments, those of one key together; ``_sorted_windows`` of all."""
    id_type = texts.schema["doc"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (s["key"], s["sort"], s["sorts"], doc, s["start"], s["seed"], data[s["start"] : s["start"] + s["windows"] + window - 1])
                for doc, text, wanted in zip(batch["doc"], batch["text"], batch["wanted"])
                for data in [text.encode()]
                for s in wanted
            ]
            yield pd.DataFrame(rows, columns=["key", "sort", "sorts", "doc", "start", "seed", "bytes"])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch.columns)))
        waiting, size, copies = [], 0, []
        for _, group in groupby(rows, key=itemgetter(0, 1)):
            group = list(group)
            if group[0][2] == 1:
                strings, same = _differing_parts(group, window)
                copies += same
            else:
                strings = [SortString(doc, start, data, True) for *_, doc, start, _, data in group]
            waiting += strings
            size += sum(len(s.data) - s.shared for s in strings)
            if size > SORT_SYMBOLS:
                yield _sorted_windows(waiting, window)
                waiting, size = [], 0
        if waiting:
            yield _sorted_windows(waiting, window)
        yield pd.DataFrame(copies, columns=["doc", "start", "end", "twin"])

    wanted = chosen.groupBy("doc").agg(F.collect_list(F.struct("key", "sort", "sorts", "start", "windows", "seed")).alias("wanted"))
    strings = texts.join(wanted, "doc").select("doc", "text", "wanted").mapInPandas(
        cut, f"key long, sort long, sorts long, doc {id_type}, start long, seed int, bytes binary"
    )
    return strings.repartition("key", "sort").sortWithinPartitions("key", "sort").mapInPandas(
        sort, f"doc {id_type}, start long, end long, twin binary"
    )


def repeated_spans(docs: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Byte spans (``doc``, ``start``, ``end``) whose windows all occur earlier; spans may overlap."""
    if window < SEED_BYTES:
        raise ValueError(f"window must be at least {SEED_BYTES} bytes")
    texts = docs.filter(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= window)).select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text")
    )
    folder = workspace(docs.sparkSession, "repeated_spans")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    repeated_keys = _segment_rows(texts, window, True).groupBy("key").count().filter("count > 1").select("key")
    candidates = written(_segment_rows(texts, window, False).join(repeated_keys, "key"), "segments")
    place = F.struct("doc", "start", "windows", "seed")
    firsts = written(candidates.groupBy("key", "content").agg(F.min(place).alias("first")), "contents")
    copies = candidates.join(firsts, ["key", "content"]).filter("doc <> first.doc OR start <> first.start").select(
        "doc", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    sorts = firsts.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / SORT_SEGMENTS).alias("sorts"), F.count(F.lit(1)).alias("n"))
    chosen = firsts.join(sorts.filter("n > 1"), "key").select(
        "key", "sorts", F.expr("pmod(content, sorts)").alias("sort"), "first.*"
    )
    found = written(_differing_segments(texts, chosen, window), "windows")
    twins = found.filter("twin IS NOT NULL")
    earliest = twins.groupBy("twin").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = twins.join(earliest, "twin").filter("doc <> first.doc OR start <> first.start")
    spans = ["doc", "start", "end"]
    return copies.unionByName(found.filter("twin IS NULL").select(spans)).unionByName(later.select(spans))


def _told_apart(texts: DataFrame) -> DataFrame:
    """``texts`` (``id``, ``text``) with ``doc``: the id, or a number in the order of ids where different texts share one."""
    hashed = texts.withColumn("hash", F.md5("text"))
    named = hashed.filter("id IS NOT NULL AND text IS NOT NULL").select("id", "hash")
    if named.groupBy("id").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).filter("a <> b").isEmpty():
        return texts.withColumn("doc", F.col("id"))
    folder = workspace(texts.sparkSession, "numbered_texts")
    named.distinct().orderBy("id", "hash").withColumn("doc", F.monotonically_increasing_id()).write.parquet(folder)
    return hashed.join(texts.sparkSession.read.parquet(folder), ["id", "hash"], "left").drop("hash")


def drop_repeated_bytes(
    docs: DataFrame, window: int = DEFAULT_WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text without the bytes covered by a string of ``window`` bytes that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one; both
    places may overlap, and all are judged on the texts as given. Returns the
    id, ``n_bytes``, ``spans`` (what was removed: ``start`` and ``end`` in
    bytes, apart from each other and ascending) and ``kept`` (the other bytes;
    a cut may fall inside a character). One row per input row. Null texts count
    as empty; rows without an id stay whole and remove nothing. Rows that share
    an id and a text count as one document; different texts that share an id are
    documents of their own, in the order of their MD5.
    """
    texts = _told_apart(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    found = repeated_spans(texts, window, "doc", "text").groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("found")
    )
    id_type = docs.schema[id_col].dataType.simpleString()

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch["id"], batch["text"], batch["found"]):
                data, merged, kept, at = (text or "").encode(), [], [], 0
                for start, end in sorted((s["start"], min(s["end"], len(data))) for s in (spans if spans is not None else ())):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    elif start < end:
                        merged.append({"start": start, "end": end})
                for span in merged:
                    kept.append(data[at : span["start"]])
                    at = span["end"]
                rows.append((doc, len(data), merged, b"".join(kept) + data[at:]))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "spans", "kept"])

    joined = texts.join(found, "doc", "left").select("id", "text", "found")
    return joined.mapInPandas(
        remove, f"id {id_type}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    ).withColumnRenamed("id", id_col)
