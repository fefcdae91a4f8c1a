"""Licence notices in texts, found through a positional index of their rarest words.

Every template has a key phrase that a text must hold word for word. For a text
with all words of a key phrase, the places of those that the fewest documents
have are looked up. Each place says where the phrase would start; only starts on which these words
agree are compared word by word. Then enough of the template's words must stand around the phrase, in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that separate words, to spaces; A-Z to lower case. Bytes of non-ASCII characters are word bytes.
_FOLD = bytes(
    b if b > 0x7F or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


@dataclass(frozen=True)
class Template:
    """``key``, a part of ``text``, must stand in a text as it is; of all words of ``text``, the share ``Finder.min_share``."""

    label: str
    text: str
    key: str


_GNU_BEFORE = "you can redistribute it and or modify it under the terms of the "
_GNU_KEY = "{} as published by the free software foundation either version {}"
_GNU_AFTER = " of the license or at your option any later version"

#: Notices by which texts and files commonly name their licence.
NOTICES = (
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction including without limitation the "
             "rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
             "free of charge to any person obtaining a copy"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
             "granted provided that the above copyright notice and this permission notice appear in all copies",
             "for any purpose with or without fee is hereby granted"),
    Template("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
             "and accompanying documentation covered by this license", "free of charge to any person or organization"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    *(
        Template(f"{short}-{version[0]}", _GNU_BEFORE + _GNU_KEY.format(name, version) + _GNU_AFTER, _GNU_KEY.format(name, version))
        for short, name, version in (
            ("gpl", "gnu general public license", "2"), ("gpl", "gnu general public license", "3"),
            ("lgpl", "gnu lesser general public license", "2 1"), ("lgpl", "gnu lesser general public license", "3"),
            ("agpl", "gnu affero general public license", "3"),
        )
    ),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


class Finder:
    """Finds phrases, which must stand word for word, and notices, which may deviate outside their key phrase."""

    def __init__(
        self, phrases: dict[str, str], notices: Iterable[Template], doc_counts: dict[bytes, int],
        rare_words: int = 3, min_share: float = 0.6,
    ):
        self.min_share = min_share
        templates = [(label, words_of(p), words_of(p), True) for p, label in phrases.items()]
        templates += [(t.label, words_of(t.text), words_of(t.key), False) for t in notices]
        self.templates = [
            (*template, frozenset(template[2]), sorted(set(template[2]), key=lambda w: (doc_counts.get(w, 0), w))[:rare_words])
            for template in templates if template[2]
        ]
        self.vocabulary = frozenset().union(*(t[4] for t in self.templates))

    def find(self, words: list[bytes]) -> tuple[list[int], set[str], set[str], float]:
        """Starts of all phrases, their labels, all labels, and the best share of a template's words."""
        held = self.vocabulary.intersection(words)
        possible = [t for t in self.templates if t[4] <= held]
        places: dict[bytes, list[int]] = {word: [] for t in possible for word in t[5]}
        if possible:
            for at, word in enumerate(words):
                if word in places:
                    places[word].append(at)
        starts, exact_labels, labels, best = [], set(), set(), 0.0
        for label, wanted, key, exact, _, rarest in possible:
            agreed = set.intersection(*(
                {at - offset for at in places[word] for offset, w in enumerate(key) if w == word} for word in rarest
            ))
            found = [at for at in agreed if at >= 0 and words[at : at + len(key)] == key]
            if exact and found:
                starts += found
                exact_labels.add(label)
                best = 1.0
            elif not exact:
                share = max((self.share_around(words, at, wanted, key) for at in found), default=0.0)
                if share >= self.min_share:
                    labels.add(label)
                    best = max(best, share)
        return sorted(starts), exact_labels, labels | exact_labels, best

    @staticmethod
    def share_around(words: list[bytes], at: int, wanted: list[bytes], key: list[bytes]) -> float:
        """The share of a notice's words that stand in order around its key phrase; an eighth as many may come between."""
        offset = next(i for i in range(len(wanted)) if wanted[i : i + len(key)] == key)
        more = len(wanted) // 8
        before = words[max(0, at - offset - more) : at]
        after = words[at + len(key) : at + len(wanted) - offset + more]
        matched = sum(
            block.size
            for there, part in ((before, wanted[:offset]), (after, wanted[offset + len(key) :]))
            for block in SequenceMatcher(None, there, part, autojunk=False).get_matching_blocks()
        )
        return (len(key) + matched) / len(wanted)


def word_document_counts(docs: DataFrame, words: Iterable[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many texts each of ``words`` occurs, over all texts."""
    wanted = frozenset(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(wanted.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str],
    notices: Iterable[Template] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences that each whole text names, in lower case and by words alone.

    ``phrases`` maps a phrase to its label. Returns the id, ``n_words``,
    ``phrase_starts`` (word numbers, from 0, of all places where a phrase
    stands), ``phrase_labels``, ``labels`` (those of ``notices`` too), both
    sorted, and ``score``: the best share of a template's words found in place,
    0 without a label. One row per input row; null texts count as empty. The
    texts are read twice: to count how many hold each template word, and to
    scan them. Nothing but those counts is shuffled.
    """
    notices = tuple(notices)
    vocabulary = {w for text in (*phrases, *(t.text for t in notices)) for w in words_of(text)}
    counts = word_document_counts(docs, vocabulary, text_col)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(phrases, notices, counts)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                starts, exact, labels, score = finder.find(words)
                rows.append((len(words), starts, sorted(exact), sorted(labels), score))
            found = pd.DataFrame(
                rows, columns=["n_words", "phrase_starts", "phrase_labels", "labels", "score"], index=batch.index
            )
            yield pd.concat([batch[["id"]], found], axis=1)

    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan,
        f"id {id_type}, n_words long, phrase_starts array<long>, phrase_labels array<string>, "
        "labels array<string>, score double",
    )
    return found.withColumnRenamed("id", id_col)
