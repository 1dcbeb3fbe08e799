"""Pattern packing, whitening and token alignment against plain computations on small inputs."""

import os
from collections import Counter
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txrisk.llm import byte_tokens, pattern_packing, token_alignment, whitening

HOME = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(HOME, "byte_bpe_50k.json"), os.path.join(HOME, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "Hello, world.\nIt's 3 o'clock...", " two  spaces \n \n and\ttabs\r\n", "naïve déjà vu 日本語 text",
         "<|endoftext|> and <s> are plain <0x41>", "a ▁ b", "é 　 \x1c x", "word " * 3000, "same text", "same text",
         "ends with a space ", "ends with a line\n", "🙂 ok🙂", "\n", "x\n y"]


def read(path):
    return Path(path).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "no key", "x", "y"), (2, " ", "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, n_a string").repartition(3)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab 'sté.\n\t \u0085\x1f9日<|"), max_size=30))
def test_chunked_ids_are_the_tokenizers(text):
    encoder, tokenizer = _encoders()
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@cache
def _encoders():
    return byte_tokens.ByteEncoder(read(BYTES)), Tokenizer.from_file(BYTES)


def test_packed_pieces_give_back_every_token(docs):
    got = pattern_packing.pack_by_patterns(docs, BYTES, 0).collect()
    tokenizer = Tokenizer.from_file(BYTES)
    for key, text in [*enumerate(TEXTS), (None, "no key")]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in got if p.doc_id == key), key=lambda p: p.start)
        own = own[::2] if key == 2 else own  # this row is there twice
        assert [p.piece for p in own] == list(range(len(own)))
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert all(p.length == 2048 for p in own[1:]) and sum(p.length for p in own) == len(ids)
        assert all(p.ids_crc32 == crc32(ids[p.start:p.start + p.length].tobytes()) for p in own)
    sequences = {}
    for p in sorted(got, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(sequences.values()) // 2048)
    assert pattern_packing.pack_by_patterns(docs.limit(0), BYTES, 0).count() == 0


@pytest.mark.parametrize("lengths", [[330] * 4000 + list(range(1, 600)) * 8, [700] * 10, [2048] * 3 + [1], [1500, 1400] * 50 + [600] * 99])
def test_plans_place_every_piece_once(lengths):
    histogram = np.bincount(lengths, minlength=2049)
    places = pattern_packing.plan(histogram, 2048)
    taken = []
    for length in np.flatnonzero(histogram):
        own = places[places[:, 0] == length]
        rank = np.arange(histogram[length])
        at = np.searchsorted(own[:, 1], rank, "right") - 1
        first = own[at, 2] + (rank - own[at, 1]) * own[at, 3]
        taken += zip(first.tolist(), (first + length).tolist())
    taken.sort()
    assert all(a[1] <= b[0] for a, b in zip(taken, taken[1:]))
    assert all(a // 2048 == (b - 1) // 2048 for a, b in taken)
    used = len({a // 2048 for a, _ in taken})
    assert used <= sum(count for _, count in pattern_packing.best_fit(histogram, 2048))


def test_least_squares_counts_reach_the_best_fit():
    patterns = pattern_packing.exact_fills(np.array([2, 3, 5, 6]), 8)
    assert sorted(map(tuple, patterns.tolist())) == [(3, 3, 2), (5, 3, 0), (6, 2, 0)]
    counts = pattern_packing.fit_counts(patterns, np.bincount([5] * 4 + [3] * 8 + [2] * 5 + [6] * 3, minlength=9))
    assert dict(zip(map(tuple, patterns.tolist()), counts.round(6).tolist())) == {(3, 3, 2): 2, (5, 3, 0): 4, (6, 2, 0): 3}


def whitened(vectors):
    """The same result by a full eigendecomposition of the distinct vectors."""
    x = np.floor(np.array(vectors, float) * 64).astype(np.int64) + 1_000_000
    own = np.unique(x, axis=0)
    n, total = len(own), own.sum(axis=0)
    centred = (n * own - total) / n
    values, found = np.linalg.eigh(centred.T @ centred / n)
    values, found = values[::-1], found[:, ::-1]
    return n, ((n * x - total) ** 2).sum(axis=1), (n * x - total) / n @ found / np.sqrt(np.maximum(values, 1e-30)), values / values.sum()


@pytest.mark.parametrize("size", [3, 40])
def test_whitening_equals_a_full_decomposition(spark, size):
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((400, size)) * np.linspace(3, 1, size)).astype(np.float32).tolist()
    vectors += vectors[:1] * 300
    odd = [(None, vectors[0]), (1000, None), (1001, [None] * size), (1002, [float("nan")] * size), (1003, []),
           (1004, [float("-inf")] * size), (1005, [1.0])]
    rows = [(k, v, "x") for k, v in [*enumerate(vectors), *odd]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5)
    got = whitening.whiten(frame).toPandas()
    n, deviation, want, explained = whitened(vectors)
    count = min(size, 16)
    assert len(got) == (len(vectors) + 1) * count and set(got.n) == {n} and got.identity_error.max() < 1e-12
    got = got[got.vec_id.notna()].sort_values(["vec_id", "component"])
    assert [int(d) for d in got.deviation[::count]] == deviation.tolist()
    white = got.whitened.to_numpy().reshape(-1, count)
    assert np.allclose(white * np.sign((white * want[:, :count]).sum(axis=0)), want[:, :count], atol=1e-9)
    assert np.allclose(got.explained[:count], explained[:count], rtol=1e-12)


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_leading_pairs_of_close_and_equal_values():
    rng = np.random.default_rng(1)
    values = np.concatenate([[5, 5 - 1e-6, 5 - 2e-6, 3, 3], np.linspace(2.9, 0, 295)])
    turn = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_pairs(lambda columns: matrix @ columns, 300, 6)
    assert np.allclose(found, values[:6], atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)


def aligned(text, tokenizer, model):
    """The tokens of both tokenizers with their byte ranges, the common ends, and all overlapping pairs."""
    bytes_of = {number: token for token, number in byte_tokens.token_bytes(read(BYTES))[0].items()}
    a = [(k, bytes_of[k]) for k in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode())
         for k in model.encode(text)]
    whole = (" " + text).encode()
    if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return [], [], [], []
    places = []
    for tokens in (a, b):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        places.append([(k, end - len(t), end) for (k, t), end in zip(tokens, ends)])
    a, b = places
    ends = sorted({x[2] for x in a} & {x[2] for x in b})
    groups = [([x[0] for x in a if low < x[2] <= high], [x[0] for x in b if low < x[2] <= high])
              for low, high in zip([0, *ends], ends)]
    return a, b, groups, [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]


def test_alignment_equals_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_ROWS", 4)
    short = docs.where("text is null or length(text) < 1000")
    found = token_alignment.rate_links(token_alignment.align_tokens(short, BYTES, PIECES)).collect()
    tokenizer, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    texts = [(r.doc_id, r.text) for r in short.collect()]
    want = {key: aligned(text or "", tokenizer, model) for key, text in texts}
    count = Counter(link for key, _ in texts for link in set(want[key][3]))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    assert len(found) == len(texts)
    for r in found:
        a, b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links))
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert r.count_sum == sum(count[link] for link in links)
        assert r.n_best == sum(count[link] == best[link[0]] for link in links)


@given(st.lists(st.integers(1, 4), min_size=1, max_size=12), st.randoms())
@settings(max_examples=100, deadline=None)
def test_chunks_join_to_whole_texts(sizes, rng):
    text = " ".join(rng.choice(["ab", "c.\n", "\nd", "é", "'s"]) * k for k in sizes)
    assert " ".join(byte_tokens.chunks(text)) == text


def test_alignment_of_an_empty_table(docs):
    assert token_alignment.rate_links(token_alignment.align_tokens(docs.limit(0), BYTES, PIECES)).count() == 0
