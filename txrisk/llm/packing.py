"""Packing of tokenised documents into training sequences by column generation."""

from __future__ import annotations

import json
import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txrisk.session import cut_lineage

SEQUENCE_TOKENS = 4096
#: Lengths are planned in steps of so many tokens.
STEP = 16
#: Rows of one length are ranked in so many slices.
SLICES = 1024
CACHED_CHUNKS = 300_000
WORD_END = "\0"
MOST_ROUNDS = 5000
PIECES = "array<struct<start: long, length: long, crc32: long>>"


class ChunkEncoder:
    """Encodes texts chunk by chunk, where a chunk is what stands between white space.

    It gives the tokenizer's own ids for lower-casing byte-level tokenizers that mark word ends,
    drop white space and never join what it separates. Chunks stay known between texts until too
    many are held. Words of Latin letters are merged by tiktoken from the same vocabulary, which
    is several times faster; the tokenizer itself encodes all else.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        self.merges = tiktoken.Encoding("words", pat_str=r"(?s).+", special_tokens={},
                                        mergeable_ranks=word_ranks(model["vocab"], model["end_of_word_suffix"]))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        chunked = [self._chunks(t) for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
        self._learn(set().union(*chunked) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in chunked]

    @staticmethod
    def _chunks(text: str) -> list[str]:
        if re.search("[\x1c-\x1f]", text):  # white space to Python, but not to tokenizers
            return [text]
        if text.isascii() and "<|" not in text:
            text = text.lower()  # other letters and special tokens are left to the tokenizer
        return text.split()

    def _learn(self, new: set[str]) -> None:
        rest = []
        marks = {m: self._ids([m])[0] for m in ".,"}
        for chunk in new:
            mark = marks.get(chunk[-1], b"")
            word = (chunk[:-1] if mark else chunk).lower()
            if word.isalpha() and max(word) < "\u0250":
                found = self.merges.encode_ordinary(word + WORD_END)
                self.known[chunk] = struct.pack(f"<{len(found)}I", *found) + mark
            else:
                rest.append(chunk)
        self.known.update(zip(rest, self._ids(rest)))

    def _ids(self, chunks: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes()
                for found in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]


def word_ranks(vocabulary: dict[str, int], suffix: str) -> dict[bytes, int]:
    """The vocabulary as bytes, with ``WORD_END`` for the suffix of word ends. A byte that is no
    printable character is written as one of the characters from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in token.removesuffix(suffix)) + WORD_END.encode() * token.endswith(suffix): number
            for token, number in vocabulary.items()}


def cut_pieces(ids: bytes, size: int) -> list[dict]:
    """A document's ids in full sequences and a rest."""
    return [{"start": at // 4, "length": len(part) // 4, "crc32": crc32(part)}
            for at in range(0, len(ids), 4 * size) for part in [ids[at:at + 4 * size]]]


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one sequence, by dynamic programming over its length."""
    worth = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fit = int(np.searchsorted(sizes, room, "right"))
        worth[room] = worth[room - 1]
        if fit:
            got = worth[room - sizes[:fit]] + values[:fit]
            k = int(np.argmax(got))
            if got[k] > worth[room] + 1e-12:
                worth[room], taken[room] = got[k], k
    pattern = np.zeros(len(sizes))
    room = capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return float(worth[capacity]), pattern


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size) and how many sequences follow each, for all pieces.

    The linear program that covers the histogram with the fewest sequences is solved by
    column generation: the dual prices of the sizes value new patterns until none is worth more
    than a sequence. Its counts are rounded down, and what is left over is packed by first
    fit, longest first; that is at most one sequence's worth of pieces for each size.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[s] for s in sizes], float)
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    counts = inverse @ demand
    for _ in range(MOST_ROUNDS):
        worth, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + 1e-7:
            break
        change = inverse @ pattern
        steps = np.divide(counts, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        out = int(np.argmin(steps))
        counts = np.maximum(counts - steps[out] * change, 0)
        counts[out] = steps[out]
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    whole = np.floor(counts + 1e-6).astype(int)
    left = demand.astype(int)
    planned = []
    for column, count in zip(patterns.T.astype(int), whole):
        used = np.flatnonzero(column)
        count = min(int(count), int((left[used] // column[used]).min()))
        if count:
            left -= count * column
            planned.append(({int(sizes[k]): int(column[k]) for k in used}, count))
    rest = Counter(tuple(sorted(Counter(b).items())) for b in first_fit(
        [int(s) for s, n in zip(sizes[::-1], left[::-1]) for _ in range(n)], capacity))
    return planned + [(dict(pattern), count) for pattern, count in rest.items()]


def first_fit(pieces: list[int], capacity: int) -> list[list[int]]:
    """Put each piece into the first sequence that has room for it."""
    bins: list[list[int]] = []
    room: list[int] = []
    for piece in pieces:
        at = next((k for k, r in enumerate(room) if r >= piece), None)
        if at is None:
            bins.append([])
            room.append(capacity)
            at = -1
        bins[at].append(piece)
        room[at] -= piece
    return bins


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
             size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The key, the number of tokens and the pieces of every document, an end mark included."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    last = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf(f"tokens long, pieces {PIECES}")
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already share the cores
        own = ChunkEncoder(definition.value)
        for batch in texts:
            rows = []
            for at in range(0, len(batch), 500):
                rows += [(len(ids) // 4 + 1, cut_pieces(ids + last, size))
                         for ids in own.encode([t or "" for t in batch[at:at + 500]])]
            yield pd.DataFrame(rows, columns=["tokens", "pieces"])

    once = cut.asNondeterministic()  # else the texts are encoded again for each field that is read
    return docs.select(key, once(F.col(text)).alias("cut")).select(key, "cut.*")


def pack(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
         size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of every document in a sequence of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizers file whose tokenizer drops white space; each document
    ends with ``end_id``. Documents longer than a sequence fill whole sequences; the rests share
    sequences by a plan over the histogram of their lengths. Returns one row for each piece: the
    key, start (tokens of the document before it), length, ids_crc32 (of its ids as little-endian
    32-bit numbers), doc_tokens, sequence_id and offset (its place there; no gaps).

    NULL and empty texts are a lone end mark. Repeated rows are packed as often as they occur,
    and NULL keys are kept. The driver sees only the histogram, of at most ``size`` / ``STEP`` lengths.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(tokenize(docs, tokenizer, end_id, key, text, size).select(
        F.col(key).alias("_key"), F.col("tokens").alias("doc_tokens"), F.inline("pieces")).withColumns({
            "steps": F.ceil(F.col("length") / STEP).cast("int"),
            "slice": F.pmod(F.xxhash64("_key", "start", "crc32"), F.lit(SLICES)).cast("int")}))
    sliced = pieces.groupBy("steps", "slice").count()
    before = F.sum("count").over(Window.partitionBy("steps").orderBy("slice")) - F.col("count")
    histogram = {r["steps"]: r["n"] for r in sliced.groupBy("steps").agg(F.sum("count").alias("n")).collect()}
    places, ranked, sequence = [], Counter(), 0
    for pattern, count in plan(histogram, size // STEP):
        for steps, each in pattern.items():
            places.append((steps, ranked[steps], ranked[steps] + each * count, each, sequence))
            ranked[steps] += each * count
        sequence += count
    planned = spark.createDataFrame(places, "steps int, low long, high long, each long, sequence long")
    order = Window.partitionBy("steps", "slice").orderBy("_key", "start", "crc32")
    rank = pieces.withColumn("place", F.row_number().over(order) - 1).join(
        sliced.select("steps", "slice", before.alias("before")), ["steps", "slice"]).withColumn(
        "rank", F.col("place") + F.col("before"))
    put = rank.join(F.broadcast(planned), "steps").where("rank >= low and rank < high").withColumn(
        "sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
    inside = Window.partitionBy("sequence_id").orderBy("steps", "rank").rowsBetween(Window.unboundedPreceding, 0)
    return put.select(F.col("_key").alias(key), "start", "length", F.col("crc32").alias("ids_crc32"), "doc_tokens",
                      "sequence_id", (F.sum("length").over(inside) - F.col("length")).alias("offset"))
