"""Each corpus operator against a brute-force version on small, odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from attendlens.llm import bit_sliced, licenses, line_dedup, packing, simhash, substring_dedup, token_counts, toxicity, url_rules
from attendlens.llm.decontamination import contaminated
from attendlens.llm.suffix_sort import suffix_order

ODD_TEXTS = [
    None, "", " ", "  ", "\n", "a", " a  b ", "a\n\n b", "▁ a▁b", "<s> x </s>", "é 一二三 😀 ü", "x\x00y\x1cz",
    "no" * 400, "the cat sat. " * 300, "It's <|endoftext|> DON'T, stop.", "É É., 5.", "the cat sat. " * 300,
]


def documents(spark, texts):
    """Documents with ids by place, a row without an id, a repeated row, and columns named as internal ones are."""
    rows = [(i, t, f"s{i % 2}", 1.5, "x", "y") for i, t in enumerate(texts)]
    rows += [(None, "text without an id", None, None, None, None), *rows[-1:]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id double, part string, doc string")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_model(spark):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    docs = documents(spark, ODD_TEXTS)
    rows = token_counts.count_tokens(docs, file, 100).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row["doc_id"] is not None:
            text = ODD_TEXTS[row["doc_id"]] or ""
            n = len(model.encode(text))
            assert row[1:] == (len(text.encode()), n, n > 100)
    assert token_counts.count_tokens(docs.limit(0), file, 100).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(64, 4), (33, 8), (200, 20)])
def test_spliced_counts_equal_whole_texts(chunk, overlap):
    counter = token_counts.TokenCounter(tokenizer_file("piece_bpe_32k.model"), chunk, overlap)
    for text in [*filter(None, ODD_TEXTS), "中文字" * 100, "a" * 700 + " b", " " * 300]:
        assert counter.count(text) == len(counter.model.encode(text)), text[:40]


def test_line_dedup_by_site_share(spark):
    texts = ["Menu\nown %d\n\n Menu" % i if i % 4 else "own %d\nNo menu here" % i if i == 4 else "own %d" % i for i in range(40)] + [None, ""]
    docs = documents(spark, texts)
    rows = line_dedup.drop_boilerplate(docs, max_share=0.4, min_pages=10, dropped_col="n").collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = None if row["doc_id"] is None else texts[row["doc_id"]]
        if row["doc_id"] is None:
            assert row["text"] == "text without an id"
        elif text is None:
            assert (row["text"], row["n"]) == (None, 0)
        else:
            # Half of the even source's pages and all of the odd one's have the menu.
            kept = [line for line in text.split("\n") if line.strip() != "Menu"]
            assert (row["text"], row["n"]) == ("\n".join(kept), text.count("Menu"))


def test_small_and_large_sites_lose_the_same_lines(spark):
    # Of each site's pages, 15% have the menu and 5% the note; the pair of copies is on a site of its own.
    rows = [
        (site, "\n".join(["Menu"] * (i % 20 < 3) + ["Note"] * (i % 20 == 5) + [f"own {i}"]))
        for site, pages in (("small", 20), ("large", 400)) for i in range(pages)
    ] + [("pair", "Menu\nsame")] * 2
    cleaned = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "source string, text string")).collect()
    left = {site: {line for r in cleaned if r["source"] == site for line in r["text"].split("\n")} for site, _ in rows}
    assert left == {
        "small": {f"own {i}" for i in range(20)} | {"Note"},
        "large": {f"own {i}" for i in range(400)} | {"Note"},
        "pair": {"Menu", "same"},
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trip(spark, name):
    from tokenizers import Tokenizer

    file, capacity = tokenizer_file(name), 64
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(documents(spark, ODD_TEXTS[:-1]), file, 1, capacity, group_pieces=7).collect()
    docs, sequences = {}, {}
    for row in rows:
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert len(ids) == row["length"] > 0
        docs.setdefault(row["doc_id"], set()).add((row["start"], tuple(ids), row["doc_tokens"]))
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for doc, text in enumerate(ODD_TEXTS[:-2]):
        found = [i for _, ids, _ in sorted(docs[doc]) for i in ids]
        assert found == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {n for *_, n in docs[doc]} == {len(found)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity and end & (end - 1) == 0


def test_first_fit_decreasing_equals_a_linear_search():
    sizes = [random.Random(5).randint(1, 100) for _ in range(300)]
    free, expected = [], []
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        at = next((b for b, room in enumerate(free) if room >= sizes[i]), len(free))
        if at == len(free):
            free.append(100)
            expected.append([])
        free[at] -= sizes[i]
        expected[at].append((i, 0, sizes[i]))
    assert packing.first_fit_decreasing(sizes, 100) == expected


def test_toxicity_on_held_out_rows(spark):
    """Sentences and insults are made up for the test."""
    draw = random.Random(2)
    plain, rude = "river stone walks under green light while many birds sing".split(), ["nitwit", "dunce", "oaf"]
    rows = []
    for i in range(400):
        words = draw.choices(plain, k=draw.randint(5, 60))
        if i % 4 == 0:
            words[:: 5] = draw.choices(rude, k=len(words[::5]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.filter("doc_id < 300").select("doc_id", "toxic"))
    scored = docs.filter("doc_id >= 300").withColumn("score", toxicity.toxicity_score(F.col("text"), model))
    assert scored.filter((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() >= 97
    odd = documents(spark, ODD_TEXTS).select(toxicity.toxicity_score(F.col("text"), model)).collect()
    assert all(0 <= r[0] <= 1 for r in odd)
    unlabelled = toxicity.train(docs, docs.limit(0).select("doc_id", "toxic"))
    assert unlabelled.score("anything", unlabelled.table()) == 0.5


def test_top_k_equals_sorting_all_scores(spark):
    draw = np.random.default_rng(4)
    vectors = [(i, draw.normal(size=6).round(1).tolist()) for i in range(150)]
    vectors += [(150 + i, [0.5] * 6) for i in range(30)] + [(7, vectors[7][1])]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6), (904, [1.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    rows = bit_sliced.exact_top_k(df, df.filter("vec_id % 10 = 0 OR vec_id > 900"), k=5).collect()
    values = {i: np.floor(1024 * np.array(v, "f4").astype("f8")).astype(int) for i, v in vectors}
    expected = {
        (q, rank, i, score)
        for q in range(0, 180, 10)
        for rank, (score, i) in enumerate(
            sorted(((int(values[q] @ v), i) for i, v in values.items() if i != q), key=lambda r: (-r[0], r[1]))[:5], 1
        )
    }
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(8)
    base = [draw.choice("abcdefgh") * 3 for _ in range(300)]
    texts = [" ".join(base[:i] + ["edit"] + base[i:]) for i in range(0, 300, 12)]
    texts += [" ".join(draw.choices(base, k=draw.randint(1, 9))) for _ in range(60)] + [None, "", " \t", "One  Two", "one two"]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint_of(t, 3) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id until nothing changes
        spread = {
            i: min(group[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2) for i in prints
        }
        if spread == group:
            break
        group = spread
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items() if i is not None} == {
        i: (prints[i], group[i]) for i in prints
    }
    assert len(set(group.values())) < len(group)


def test_license_phrases_equal_a_scan_of_all_places(spark):
    phrases = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
    texts = [*ODD_TEXTS, "Released UNDER the MIT-license, under the mit license.", "cc by-nc cc by nc", "under the émit license"]
    docs = documents(spark, texts)
    for row in licenses.scan_licenses(docs, phrases).collect():
        if row["doc_id"] is None:
            continue
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if words[i : i + len(p.split())] == p.split()]
        assert row["n_words"] == len(words)
        assert row["phrase_starts"] == [i for i, _ in places]
        assert row["phrase_labels"] == sorted({label for _, label in places})
        assert set(row["phrase_labels"]) <= set(row["labels"]) and 0 <= row["score"] <= 1


def test_license_notices_may_deviate_outside_their_key_phrase():
    def labels(text, counts=None):
        return licenses.Finder({}, licenses.NOTICES, counts or {}).find(licenses.words_of(text))[2]

    for notice in licenses.NOTICES:
        assert notice.key in notice.text
        assert notice.label in labels(f"Some code. {notice.text.upper()}! More code.")
        assert not labels(notice.text.replace(notice.key, " ".join(reversed(notice.key.split()))))
    assert labels("Licensed, as agreed, under Apache License, Version 2.0") == {"apache-2"}
    assert labels("The words mit and license, or an mit license, aren't a notice") == set()
    gnu = "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
    assert labels(gnu + "Foundation; either version 2.1 of the License, or (at your option) any later version.") == {"lgpl-2"}
    # Which words are rare decides what is looked up, not what is found.
    text = "the the license mit the mit license released under the mit license"
    assert labels(text) == labels(text, {b"mit": 9, b"license": 1, b"the": 5}) == {"mit"}


def test_license_scan_of_an_empty_table_and_a_long_text(spark):
    long = "mit the license under " * 100_000 + "under the mit license"
    docs = documents(spark, [long])
    rows = licenses.scan_licenses(docs, {"under the mit license": "mit"}).filter("doc_id = 0").collect()
    assert all(r["phrase_starts"] == [400_000] and r["score"] == 1 for r in rows) and len(rows) == 2
    assert licenses.scan_licenses(docs.limit(0), {"under the mit license": "mit"}).collect() == []


def test_suffix_order_equals_sorting():
    draw = random.Random(1)
    for _ in range(500):
        text = [draw.randint(1, 3) for _ in range(draw.randint(0, 25))] + [0]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("segments_a_sort", [3, 2048])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, segments_a_sort):
    monkeypatch.setattr(substring_dedup, "SORT_SEGMENTS", segments_a_sort)
    draw, window = random.Random(3), 40
    parts = ["".join(draw.choices("ab c\nü", k=draw.randint(20, 300))) for _ in range(12)]
    texts = ["".join(draw.choice(parts)[draw.randint(0, 30) :] for _ in range(draw.randint(0, 5))) for _ in range(80)]
    texts += ["a" * 500, "a" * 300, None, "", "ab" * 200]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                gone[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
        expected[doc] = (len(data), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).digest())
    rows = substring_dedup.drop_repeated_bytes(documents(spark, texts), window).collect()
    assert len(rows) == len(texts) + 2
    assert {r["doc_id"]: (r["n_bytes"], hashlib.sha256(r["kept"]).digest()) for r in rows if r["doc_id"] is not None} == expected


def test_texts_that_share_an_id_keep_what_is_theirs(spark):
    draw = random.Random(9)
    a, b, c = ("".join(draw.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(1, a), (1, b), (1, b), (2, c), (2, c + a), (3, b), (None, a)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, doc string")
    kept = [(r["doc_id"], bytes(r["kept"]).decode()) for r in substring_dedup.drop_repeated_bytes(docs).collect()]
    # Whichever text of id 2 comes first, its own part stays and the other has nothing new.
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (1, b), (2, c), (2, ""), (3, ""), (None, a)], key=str)


def test_leaks_tolerate_replaced_words(spark):
    draw = random.Random(6)
    words = ["w%d" % i for i in range(400)]
    items = [draw.choices(words, k=n) for n in (15, 20, 40, 60, 5)]
    replaced = [w if i % 7 else "other" for i, w in enumerate(items[2])]
    noise = [draw.choices(words, k=30) for _ in range(40)]
    docs = documents(spark, [
        " ".join(noise[0] + items[0] + noise[1]), " ".join(noise[2] + replaced), " ".join(items[3][20:45]).upper(),
        " ".join(noise[3] + items[4]), None, "", *[" ".join(n) for n in noise[4:]], ", ".join(items[1] + items[0]),
    ])
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (8, None), (None, "x"), (9, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["first_word"] for r in contaminated(docs, benchmark).collect()}
    assert found == {(0, 0): 30, (1, 2): 30, (2, 3): -20, (3, 4): 30, (42, 1): 0, (42, 0): 20}
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_match_word_for_word(spark):
    docs = documents(spark, ["one two three four five", "one TWO, three", "two three", "one two four", "three", "x one two three"])
    benchmark = spark.createDataFrame([(0, "One two three"), (1, "three"), (2, "four five six")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 0), (5, 0), (0, 1), (1, 1), (2, 1), (4, 1), (5, 1)}


@pytest.mark.parametrize("size, replaced", [(13, 2), (15, 3), (16, 3)])
def test_leaks_are_found_wherever_words_are_replaced(spark, size, replaced):
    item = [f"w{i}" for i in range(size)]
    ways = list(combinations(range(size), replaced))
    docs = documents(spark, [" ".join("other" if i in way else w for i, w in enumerate(item)) for way in ways])
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    # At most two of some 13 neighbouring words are replaced.
    expected = {n for n, way in enumerate(ways) if any(sum(at <= i < at + 13 for i in way) <= 2 for at in range(size - 12))}
    assert {r["doc_id"] for r in contaminated(docs, benchmark).collect()} == expected


def test_url_rules_equal_trying_every_rule(spark):
    rules = [url_rules.UrlRule(*r) for r in (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"))]
    urls = [
        None, "", "example.net/en/", "http://", "https://A.Example.NET/en/x?q#f", "http://example.net", "http://net/",
        "http://example.net/english", "http://myexample.com/de/1", "ftp://b.example.com/de/", "http://x.org/a/login/b",
        "http://example.com#/de/", "http://example.com/DE/",
    ]
    pages = spark.createDataFrame([*enumerate(urls), (None, urls[4])], "page_id long, url string")
    for row in url_rules.judge_urls(pages, rules).collect():
        url = urls[4] if row["page_id"] is None else urls[row["page_id"]]
        parts = re.fullmatch(r"([^/?#]*)([^?#]*).*", (url or "").partition("://")[2], re.S)
        host, path = parts[1].lower(), parts[2]
        fits = [
            r for r in rules for h, _, p in [r.pattern.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)
        ]
        best = max(fits, key=lambda r: len(r.pattern), default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, best and best.pattern), url
        assert row["verdict"] == (best.verdict if best else "block" if "login" in path else "allow")


def test_general_url_rules(spark):
    blocked = [
        "http://m.casino-win.example.com/en/a", "http://free-bets.example.org", "https://casino.example/x", "http://a.b/login",
        "http://a.b/en/login?next=/", "http://a.b/login/reset", "http://m.ads-track.example.com/", "http://my-poker-club.example/",
    ]
    allowed = [
        "http://a.b/login-help", "http://casinos.example.com/", "http://a.b/casino-win/", "http://alphabets.example.com/",
        "http://a.b/research", "http://loads.example.com/", "http://a.b", None,
    ]
    pages = spark.createDataFrame([*enumerate(blocked + allowed)], "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, ()).collect()}
    assert [verdicts[i] for i in range(len(verdicts))] == ["block"] * len(blocked) + ["allow"] * len(allowed)
    assert url_rules.judge_urls(pages.limit(0), ()).count() == 0
