"""Operators that compare documents with each other, against brute force on small corpora."""

import os
import random
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from txrisk.llm import packing, repeats, simhash, url_rules
from txrisk.llm.components import components

SCHEMA = "doc_id long, text string, extra string"


def corpus(seed):
    """Random texts with shared passages, copies, inner repeats and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(60)) for _ in range(3)]
    texts = [" ".join(word() for _ in range(rng.randint(0, 80))) + rng.choice([*shared, ""]) + " " + word() for _ in range(40)]
    texts += [texts[3], texts[3], "ab" * 200, "ab" * 120, "x" * 99, "x" * 99, shared[0][:130] * 2, "", None, None]
    return [(i, t, "kept") for i, t in enumerate(texts)]


def brute_force(docs):
    seen, out = set(), {}
    for key, text, _ in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        out[key] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return out


@pytest.mark.parametrize("common", [30_000, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_PLACES", common)
    docs = corpus(1)
    got = repeats.remove_repeats(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == brute_force(docs)
    assert all(r.extra == "kept" for r in got)


def test_repeated_passages_of_odd_rows(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=150))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 150), (1, 0), (1, 0), (2, 0)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_every_close_pair_meets(spark):
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(600)]
    bits = np.unique(np.array([int(centre[i % 30]) ^ f for i, f in enumerate(flips)], np.uint64))
    prints = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    for distance in (0, 3, 4, 5):
        got = {(r.a, r.b) for r in simhash.close_pairs(prints, distance).distinct().collect()}
        signed = bits.view(np.int64)
        want = {tuple(sorted((int(signed[i]), int(signed[j])))) for i in range(len(bits)) for j in range(i)
                if int(bits[i] ^ bits[j]).bit_count() <= distance}
        assert got == want


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, "A b\tc"), (3, "a B c"), (9, None), (7, " "), (None, "a b c")], "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_duplicates(docs).collect()}
    assert got[5] == got[3] == got[None] and got[5][1] == 3
    assert got[9] == got[7] == ("0" * 16, 7)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, WORLD it's 3 o'clock...", None, "", "É ǅ İstanbul naïve\x1cx <|endoftext|> <|EndOfText|>",
             "word " * 9000, "a", "a", "日本語 text, éa."]
    got = packing.pack(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), path, 2).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted((r for r in got if r.doc_id == i), key=lambda r: r.start):
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, crc32(ids[at:at + p.length].tobytes()), len(ids))
            at += p.length
        assert at == len(ids)
    for s in {r.sequence_id for r in got}:
        at = 0
        for p in sorted((r for r in got if r.sequence_id == s), key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096


def test_url_verdicts_equal_brute_force(spark):
    rng = random.Random(2)
    part = lambda *xs: rng.choice(xs)
    urls = [(i, f"{part('http', 'HTTP')}://{part('', 'www.', 'A.b.')}{part('example.com', 'x.net', 'com')}"
             f"{part('', '/', '/en/', '/en/a', '/e')}{part('', '?q=/en/', '#x')}") for i in range(300)]
    urls += [(900, None), (901, "no scheme/en/"), (902, ""), (903, "://")]
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/e", "allow"),
             ("net", "", "block"), ("b.x.net", "/en/a", "allow")]
    pages = spark.createDataFrame([(*u, "old") for u in urls], "page_id long, url string, verdict string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.filter_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict").collect()
    con = duckdb.connect()
    con.register("urls", pages.toPandas())
    con.register("rules", listed.toPandas())
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, con.execute(url_rules.BRUTE_FORCE_SQL).fetchall()))
