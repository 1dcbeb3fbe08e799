"""Packing of tokenised documents by length patterns, fitted with non-negative least squares."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.byte_tokens import ByteEncoder
from txrisk.session import cut_lineage

SEQUENCE_TOKENS = 2048
#: Patterns fill a whole sequence, a half, a quarter or an eighth.
HALVINGS = 3
FIT_STEPS = 400
#: Pieces of one length are ranked in so many slices.
SLICES = 1024
PIECES = "array<struct<piece: int, start: long, length: int, crc32: long>>"


def cut_pieces(ids: bytes, size: int) -> list[dict]:
    """A document's ids in pieces of ``size`` tokens; only the first may be shorter."""
    first = (len(ids) // 4 - 1) % size + 1
    edges = [0, *range(4 * first, len(ids) + 1, 4 * size)]
    return [{"piece": k, "start": a // 4, "length": (b - a) // 4, "crc32": crc32(ids[a:b])}
            for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def exact_fills(lengths: np.ndarray, room: int) -> np.ndarray:
    """All ways to fill ``room`` exactly with one to three of the lengths, longest first; 0 stands for no piece."""
    known = np.zeros(room + 1, bool)
    known[0] = known[lengths[lengths <= room]] = True
    each = np.flatnonzero(known)
    a, b = (m.ravel() for m in np.meshgrid(each, each, indexing="ij"))
    c = room - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack([a, b, c], axis=1)[known[c]]


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to repeat each pattern so that together they use the histogram's pieces: the non-negative
    least-squares solution, by projected gradient steps with momentum that restarts when it leads uphill."""
    wanted = histogram.astype(float)
    wanted[0] = 0

    def used(counts: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(part, counts, len(wanted)) for part in patterns.T)
        total[0] = 0
        return total

    def gain(missing: np.ndarray) -> np.ndarray:
        return missing[patterns].sum(axis=1)

    direction = np.ones(len(patterns))
    for _ in range(30):  # power iteration: the largest curvature bounds the step
        direction = gain(used(direction))
        curvature = np.linalg.norm(direction)
        direction /= curvature
    counts = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(steps):
        moved = np.maximum(ahead + gain(wanted - used(ahead)) / (1.01 * curvature), 0)
        if (ahead - moved) @ (moved - counts) > 0:
            speed = 1.0
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead = moved + (speed - 1) / faster * (moved - counts)
        counts, speed = moved, faster
    return counts


def best_fit(histogram: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences have each: longest pieces first, each to where it leaves the least room.

    Pieces of one length and sequences with one filling are handled together, so the work grows with the
    number of lengths and not with that of pieces.
    """
    rooms: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(size + 1)]
    open_ = np.zeros(size + 1, np.int64)
    for length in range(size, 0, -1):
        left = int(histogram[length])
        while left:
            fitting = np.flatnonzero(open_[length:])
            if len(fitting):
                room, copies = length + int(fitting[0]), 1
                filling, count = rooms[room].pop()
                put = min(count, left)
                open_[room] -= put
                if count > put:
                    rooms[room].append((filling, count - put))
            else:
                room, copies, filling = size, min(left, size // length), ()
                put = left // copies
            rooms[room - copies * length].append((filling + (length,) * copies, put))
            open_[room - copies * length] += put
            left -= put * copies
    return [found for room in rooms for found in room]


def plan(histogram: np.ndarray, size: int, halvings: int = HALVINGS) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first rank, first position and step.

    The piece with rank r of its length lies at position ``first position + (r - first rank) * step`` of all
    sequences laid end to end. Patterns of up to three pieces that fill a sequence, or a half, a quarter and so
    on of one, are fitted to the histogram and their counts rounded so that running totals stay true. Larger
    fills come first, so none crosses the end of a sequence. What is left is packed by best fit.
    """
    left = histogram.astype(np.int64)
    ranked = np.zeros(size + 1, np.int64)
    places, position = [], 0

    def put(pieces: tuple[int, ...], count: int, room: int) -> None:
        nonlocal position
        inside = 0
        for length in pieces:
            places.append((length, ranked[length], position + inside, room))
            ranked[length] += count
            left[length] -= count
            inside += length
        position += count * room

    if left[size]:
        put((size,), int(left[size]), size)
    while halvings and size % 2**halvings:
        halvings -= 1
    rooms = [size >> k for k in range(halvings + 1)]
    fills = [exact_fills(np.flatnonzero(left), room) for room in rooms]
    if sum(map(len, fills)):
        patterns = np.concatenate(fills)
        room_of = np.repeat(rooms, list(map(len, fills)))
        counts = np.diff(np.floor(np.cumsum(fit_counts(patterns, left)) + 0.5), prepend=0).astype(np.int64)
        for k in np.flatnonzero(counts > 0):
            pieces = tuple(int(p) for p in patterns[k] if p)
            count = min(int(counts[k]), *(int(left[p]) // pieces.count(p) for p in pieces))
            if count:
                put(pieces, count, int(room_of[k]))
    position = -(-position // size) * size
    for pieces, count in best_fit(left, size):
        put(pieces, count, size)
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack_by_patterns(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                     size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in as few sequences of at most ``size`` tokens as the plan finds.

    ``tokenizer`` is the path of a byte-level tokenizers file; each document ends with ``end_id``. Only documents
    longer than a sequence are cut, into whole sequences and a first piece with the rest. Returns one row for
    each piece: the key, piece (from 0), start (tokens of the document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), sequence_id and offset (its place there; no gaps).

    NULL and empty texts are a lone end mark. Repeated rows are packed as often as they occur, rows without a key
    as well, and an empty table gives no rows. Other columns are left out. The plan is made on Spark's driver from
    the histogram of at most ``size`` lengths, and has at most a few rows for each pattern, however many documents there are.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    last = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf(PIECES)
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ByteEncoder(definition.value)
        for batch in texts:
            yield pd.Series([cut_pieces(encoder.encode(t or "") + last, size) for t in batch])

    row = F.monotonically_increasing_id()
    pieces = cut_lineage(docs.select(F.col(key).alias("_key"), F.inline(cut(F.col(text)))).withColumn("row", row))
    slice_ = F.pmod(F.xxhash64("row"), F.lit(SLICES)).alias("slice")
    sliced = pieces.groupBy("length", slice_).count()
    histogram = np.zeros(size + 1, np.int64)
    for r in sliced.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    placed = spark.sparkContext.broadcast(plan(histogram, size))

    @F.pandas_udf("long")
    def position(length: pd.Series, rank: pd.Series) -> pd.Series:
        lengths, ranks, first, step = placed.value.T
        top = np.int64(histogram.max() + 1)
        at = np.searchsorted(lengths * top + ranks, length.to_numpy() * top + rank.to_numpy(), "right") - 1
        return pd.Series(first[at] + (rank.to_numpy() - ranks[at]) * step[at])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("slice")) - F.col("count")
    inside = F.row_number().over(Window.partitionBy("length", "slice").orderBy("row")) - 1
    ranked = pieces.select("*", slice_).withColumn("inside", inside).join(
        sliced.select("length", "slice", before.alias("before")), ["length", "slice"])
    at = ranked.withColumn("at", position(F.col("length"), F.col("before") + F.col("inside")))
    return at.select(F.col("_key").alias(key), "piece", "start", F.col("length").cast("long").alias("length"),
                     F.col("crc32").alias("ids_crc32"), F.floor(F.col("at") / size).alias("sequence_id"),
                     (F.col("at") % size).alias("offset"))
