"""Removal of repeated passages: suffixes of suspicious places, sorted by bucket-pointer refinement.

A passage of ``PASSAGE`` bytes that occurs twice has the same least-hash gram of ``GRAM`` bytes in
both places. So each document is cut into runs of neighbouring passages with the same least gram, and
only the text of runs whose gram occurs more than once has to meet and be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import cut_lineage

PASSAGE = 100
GRAM = 32
SPAN = PASSAGE - GRAM + 1
#: Bytes of text that are cut into runs together, and that are sorted together.
CHUNK_BYTES = 200_000
SORTED_BYTES = 1_000_000
#: The filter of repeated grams has 64 bits for each of them, but no more than 32 MB. If more
#: grams than that repeat, more unique runs are sorted; none is missed.
FILTER_BITS = 28
FILTER_SLICES = 256
#: A gram in more places than this (4 MB of text), and in more than this share of all, has its
#: passages dealt out one by one if its surroundings differ.
COMMON_PLACES = 30_000
COMMON_SHARE = 1e-7
#: A table of whole texts that repeat is sent to all tasks up to so many rows of 40 bytes.
BROADCAST_ROWS = 1_000_000
COMMON_SHARE = 1e-6

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX32 = np.uint32(0x85EBCA6B)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _mixed(code: np.ndarray, word: np.ndarray) -> np.ndarray:
    code = (code ^ word) * _MIX
    return code ^ (code >> np.uint64(29))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of at least eight bytes."""
    words = _words(data)
    longest = np.argsort(-sizes)
    starts, sizes = starts[longest], sizes[longest]
    code = _mixed(sizes.astype(np.uint64), words[starts + sizes - 8])
    for at in range(0, int(sizes[0]) - 7 if len(sizes) else 0, 8):
        inside = int(np.searchsorted(-sizes, -(at + 8), "right"))
        code[:inside] = _mixed(code[:inside], words[starts[:inside] + at])
    out = np.empty_like(code)
    out[longest] = code
    return out


def runs_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of passages of the texts that lie between ``offsets``: first passage, number of
    passages, hash of the gram, and whether the gram occurs again within the run, as in text that
    repeats itself at once."""
    if len(data) < PASSAGE:
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(bool)
    code = data.astype(np.uint32) + np.uint32(1)
    size = 1
    while size < GRAM:
        code = (code[:-size] * _MIX32 + code[size:]) * _MIX32
        code ^= code >> np.uint32(15)
        size *= 2
    least = _over_window(np.minimum, code)
    fresh = np.ones(len(least), bool)
    fresh[1:] = least[1:] != least[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(least)]] = True
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        fresh[max(end - PASSAGE + 1, begin):end] = False  # a passage would reach into the next text
    starts = np.flatnonzero(fresh)
    ends = offsets[np.searchsorted(offsets, starts, "right")] - PASSAGE + 1
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    # a gram is the least of a window if the greatest least of all its windows is its own
    around = np.full(len(code) + SPAN - 1, 0, np.uint32)
    around[SPAN - 1:SPAN - 1 + len(least)] = least
    chosen = np.flatnonzero(_over_window(np.maximum, around) == code)
    places = np.sort((code[chosen].astype(np.uint64) << np.uint64(32)) | chosen.astype(np.uint64))
    value = least[starts].astype(np.uint64) << np.uint64(32)
    first = places[np.searchsorted(places, value | starts.astype(np.uint64))]
    last = places[np.searchsorted(places, value | (ends + SPAN - 2).astype(np.uint64), "right") - 1]
    at = (first & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return starts, ends - starts, _hash_ranges(data, at, np.full(len(at), GRAM)), first != last


def _over_window(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or greatest of every ``SPAN`` consecutive values."""
    count, size = len(values) - SPAN + 1, 1
    while 2 * size <= SPAN:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[:count], values[SPAN - size:SPAN - size + count])


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ranges one after the other, and where each begins."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    return data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


class _Shared:
    """The grams that may occur more than once, and those too common to be sorted together."""

    def __init__(self, bits: np.ndarray, common: np.ndarray) -> None:
        self.bits, self.common = bits, common

    def has(self, gram: np.ndarray) -> np.ndarray:
        place = gram & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _runs(batches: Iterator[pa.RecordBatch], shared: _Shared | None, texts: bool) -> Iterator[pa.RecordBatch]:
    """Rows for the runs of documents: grams and hashes alone, or those of shared grams with
    their places and, if asked for, their texts. Of equal runs in the same rows of text only the
    first one is given with its text, and how many there are."""
    for batch in batches:
        ids, marks, column = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2)
        edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        whole = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(column):
            end = min(max(int(np.searchsorted(edges, edges[row] + CHUNK_BYTES)), row + 1), len(column))
            data, offsets = whole[edges[row]:edges[end]], edges[row:end + 1] - edges[row]
            starts, counts, grams, again = runs_of(data, offsets)
            if shared is None:
                starts, counts, grams = (np.append(x, x[again]) for x in (starts, counts, grams))
            elif len(starts):
                kept = shared.has(grams)
                starts, counts, grams, again = starts[kept], counts[kept], grams[kept], again[kept]
                alone = np.isin(grams, shared.common)
                if alone.any():
                    each = np.where(alone, counts, 1)
                    step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    starts, grams, again = np.repeat(starts, each) + step, np.repeat(grams, each), np.repeat(again, each)
                    alone, counts = np.repeat(alone, each), np.where(np.repeat(alone, each), 1, np.repeat(counts, each))
                    grams[alone] = _hash_ranges(data, starts[alone], np.full(alone.sum(), PASSAGE))
            if len(starts):
                yield _rows(data, offsets, starts, counts, grams, again, ids.slice(row), marks[row:],
                            shared is not None, texts)
            row = end


def _rows(data, offsets, starts, counts, grams, again, ids, marks, places: bool, texts: bool) -> pa.RecordBatch:
    run = _hash_ranges(data, starts, counts + PASSAGE - 1)
    if not places:
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(run.view(np.int64))], ["gram", "run"])
    rows = np.searchsorted(offsets, starts, "right") - 1
    copies = np.ones(len(run), np.int64)
    if texts:
        order = np.lexsort((starts - offsets[rows], marks[rows], _ranks(ids.slice(0, len(offsets) - 1))[rows], run, grams))
        fresh = np.flatnonzero(np.concatenate(([True], (run[order][1:] != run[order][:-1]) |
                                               (grams[order][1:] != grams[order][:-1]))))
        copies, order = np.diff(np.append(fresh, len(order))), order[fresh]
        rows, starts, counts, grams, run, again = (x[order] for x in (rows, starts, counts, grams, run, again))
    out = {"gram": grams.view(np.int64), "run": run.view(np.int64), "doc": ids.take(pa.array(rows)), "mark": marks[rows],
           "start": starts - offsets[rows], "passages": counts}
    if texts:
        out |= {"again": again, "places": copies, "bytes": _binary(*_gather(data, starts, counts + PASSAGE - 1))}
    return pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in out.items()})


def _ranks(keys: pa.Array) -> np.ndarray:
    """The place of each key in their order, NULL first; equal keys have the same."""
    return np.asarray(pa.compute.rank(keys, sort_keys="ascending", null_placement="at_start", tiebreaker="dense"))


def equal_passages(data: np.ndarray, starts: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Passages that begin at ``starts`` and occur more than once, with the bucket of each.

    ``left`` is how many bytes follow each position in its own text. All suffixes are first
    sorted into buckets by eight bytes. Then each bucket is sorted by the buckets of the suffixes
    that begin where the sorted part ends, which doubles its length; a bucket's number is its place
    in the sorted order, and suffixes alone in their bucket are done.
    """
    position = np.flatnonzero(left >= 8)
    if not len(position):
        return position, position
    first = _words(data).byteswap()[position]
    order = np.argsort(first)
    position, first = position[order], first[order]
    bucket = np.zeros(len(data), np.int64)
    begins = np.concatenate(([True], first[1:] != first[:-1]))
    number = np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
    bucket[position] = number
    depth = 8
    while True:
        several = np.concatenate((~begins[1:], [False])) | ~begins
        longer = min(2 * depth, PASSAGE)
        position = position[several & (left[position] >= (longer if depth < PASSAGE else PASSAGE))]
        if depth == PASSAGE or not len(position):
            break
        key = (bucket[position] << 32) | bucket[position + longer - depth]
        order = np.argsort(key)
        position, key = position[order], key[order]
        begins = np.concatenate(([True], key[1:] != key[:-1]))
        old = key >> 32
        fresh = np.concatenate(([True], old[1:] != old[:-1]))
        place = np.arange(len(key))
        inside = np.maximum.accumulate(np.where(begins, place, 0)) - np.maximum.accumulate(np.where(fresh, place, 0))
        bucket[position] = old + inside
        depth = longer
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    position = position[wanted[position]]
    return position, bucket[position]


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For runs in the order of their grams: which of their passages begin earlier in another run
    or in the same one. Runs that occur once and share nothing are left out."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.column("bytes").nbytes
        if size > SORTED_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            grams = table.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on
            if cut:
                yield from _compare(table.slice(0, cut))
            held, size = table.slice(cut).to_batches(), table.slice(cut).column("bytes").nbytes if cut else 0
    if held:
        yield from _compare(pa.Table.from_batches(held))


def _compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sort the passages of whole gram buckets. A run alone in its bucket is done, unless it
    repeats itself."""
    table = table.combine_chunks()
    grams = table.column("gram").to_numpy()
    border = np.concatenate(([True], grams[1:] != grams[:-1], [True]))
    several = ~(border[1:] & border[:-1]) | table.column("again").to_numpy()
    chosen = np.flatnonzero(several)
    texts = table.column("bytes").take(pa.array(chosen)).to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    position, bucket = equal_passages(data, np.flatnonzero(left >= PASSAGE), left)
    run = np.searchsorted(offsets, position, "right") - 1
    doc = _ranks(table.column("doc").combine_chunks())[chosen[run]]
    mark, start = (table.column(c).to_numpy()[chosen[run]] for c in ("mark", "start"))
    order = np.lexsort((start + position - offsets[run], mark, doc, bucket))
    later = np.sort(position[order[1:][bucket[order][1:] == bucket[order][:-1]]])
    run = np.searchsorted(offsets, later, "right") - 1
    breaks = np.flatnonzero((later[1:] != later[:-1] + 1) | (run[1:] != run[:-1])) + 1
    first, last = np.append(0, breaks)[:len(later)], np.append(breaks, len(later))[:len(later)] - 1
    owner = run[first]
    pairs = np.stack((later[first] - offsets[owner], later[last] + 1 - offsets[owner]), axis=1).astype(np.int32).ravel()
    bounds = np.searchsorted(chosen[owner], np.arange(table.num_rows + 1)).astype(np.int32)
    early = pa.ListArray.from_arrays(pa.array(2 * bounds), pa.array(pairs))
    matter = (table.column("places").to_numpy() > 1) | (np.diff(bounds) > 0)
    out = table.select(["gram", "run", "doc", "mark", "start"]).append_column("early", early)
    yield from out.filter(pa.array(matter)).to_batches()


def _shared_grams(runs: DataFrame) -> _Shared:
    """Collect the fixed-size filter of repeated grams, and the bounded list of common ones."""
    kinds = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("run", F.lit(64)).cast("int")))
    grams = cut_lineage(runs.groupBy("gram").agg(F.count(F.lit(1)).alias("places"), kinds.alias("kinds"))
                        .where("places > 1"))
    repeated, places = grams.agg(F.count(F.lit(1)), F.coalesce(F.sum("places"), F.lit(0))).first()
    bits = min(max(16, int(64 * repeated).bit_length()), FILTER_BITS)
    common = grams.where((F.col("places") > max(COMMON_PLACES, COMMON_SHARE * places)) & (F.col("kinds") == -1))
    part = 2**bits // FILTER_SLICES

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch["gram"].to_numpy() & (2**bits - 1)
            for k in np.unique(place // part):
                own = slices.setdefault(int(k), np.zeros(part, bool))
                own[place[place // part == k] % part] = True
        for k, own in slices.items():
            yield pd.DataFrame({"slice": [k], "bits": [np.packbits(own, bitorder="little").tobytes()]})

    whole = np.zeros(2**bits // 8, np.uint8)
    wide = part // 8
    slot = F.floor(F.col("gram").bitwiseAND(F.lit(2**bits - 1)) / part)
    for k, own in grams.select("gram").repartition(slot).mapInPandas(fill, "slice long, bits binary").toLocalIterator():
        whole[k * wide:(k + 1) * wide] |= np.frombuffer(own, np.uint8)
    return _Shared(whole, np.array([r[0] for r in common.select("gram").collect()], np.int64).view(np.uint64))


def _split_copies(given: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repeats of documents whose whole text occurs earlier, and all other documents.

    Every passage of a copy begins earlier, and whatever it shares with later documents its
    original shares as well; so copies need not be looked at again.
    """
    same = {"code": F.xxhash64("text"), "size": F.octet_length("text").cast("long")}
    texts = cut_lineage(given.select("doc", "mark", *[v.alias(k) for k, v in same.items()])
                        .groupBy("code", "mark", "size").agg(F.min(F.struct("doc")).alias("first"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").drop("n"))
    if texts.count() <= BROADCAST_ROWS:
        texts = F.broadcast(texts)
    met = given.withColumns(same).join(texts, ["code", "mark", "size"], "left")
    is_copy = F.col("first").isNotNull() & ~F.struct("doc").eqNullSafe(F.col("first"))
    copies = met.where(is_copy & (F.col("size") >= PASSAGE)).select("doc", "mark", F.array(F.struct(
        F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))).alias("repeats")).distinct()
    return copies, met.where(~is_copy).select("doc", "mark", "text")


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The byte ranges of every document that belong to passages which also begin earlier.

    Returns the key, ``mark`` (a hash of the text, which tells rows with the same key apart)
    and ``repeats``, an array of ranges [start, end) that may overlap, for documents that have
    any.
    """
    whole, given = _split_copies(docs.select(F.col(key).alias("doc"), F.hash(text).alias("mark"),
                                             F.coalesce(F.col(text), F.lit("")).alias("text")))
    kind = given.schema["doc"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(_shared_grams(
        given.mapInArrow(lambda b: _runs(b, None, False), "gram long, run long")))
    place = f"gram long, run long, doc {kind}, mark int, start long, passages long"
    runs = given.mapInArrow(lambda b: _runs(b, shared.value, True), f"{place}, again boolean, places long, bytes binary")
    distinct = runs.repartition("gram").groupBy("gram", "run").agg(
        F.min(F.struct("doc", "mark", "start")).alias("first"), F.sum("places").alias("places"),
        F.max("again").alias("again"), F.first("bytes").alias("bytes")).select("gram", "run", "first.*", "places", "again", "bytes")
    early = distinct.sortWithinPartitions("gram").mapInArrow(
        _sorted_runs, f"gram long, run long, doc {kind}, mark int, start long, early array<int>")
    early = early.select("gram", "run", F.struct("doc", "mark", "start").alias("first"), "early")
    places = given.mapInArrow(lambda b: _runs(b, shared.value, False), place)
    is_first = F.struct("doc", "mark", "start").eqNullSafe(F.col("first"))
    own = F.transform(F.sequence(F.lit(0), F.size("early") - 2, F.lit(2)), lambda i: F.struct(
        F.get("early", i).cast("long").alias("a"), F.get("early", i + 1).cast("long").alias("b")))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("passages").alias("b")))
    ranges = places.join(early, ["gram", "run"]).where(~is_first | (F.size("early") > 0)).select(
        "doc", "mark", "start", F.inline(F.when(is_first, own).otherwise(everything)))
    found = ranges.groupBy("doc", "mark").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("a")).alias("start"),
        (F.col("start") + F.col("b") + (PASSAGE - 1)).alias("end"))).alias("repeats"))
    return found.unionByName(whole).withColumnRenamed("doc", key)


def _cut(text: str | None, ranges: np.ndarray | None) -> tuple[bytes, list[dict]]:
    data = (text or "").encode()
    if ranges is None or not len(ranges):
        return data, []
    merged: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    edges = [0, *(x for r in merged for x in r), len(data)]
    return (b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])),
            [{"start": a, "end": b} for a, b in merged])


def without(text: str | None, ranges: np.ndarray) -> bytes:
    """A text as UTF-8 bytes without the given byte ranges, which may overlap."""
    return _cut(text, ranges)[0]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", kept: str = "kept",
                   removed: str = "removed") -> DataFrame:
    """Add what is left of every text without its repeated passages, as UTF-8 bytes.

    A byte goes if any ``PASSAGE`` bytes that cover it also begin earlier: in a document with a
    smaller key or earlier in the same one. Passages are judged on the input, so overlapping
    ones count, and never reach from one document into the next. ``kept`` holds the remaining
    bytes, which may begin or end within a character, and ``removed`` the merged byte ranges.

    NULL and empty texts are empty. NULL keys come first. Rows with the same key are ordered by
    a hash of their texts; rows with the same key and text are one document and get the same
    result. Input columns named like ``kept`` or ``removed`` are replaced.
    """
    ranges = find_repeats(docs, key, text).withColumnsRenamed({key: "_doc", "mark": "_mark", "repeats": "_repeats"})

    @F.pandas_udf("kept binary, removed array<struct<start: long, end: long>>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_cut, texts, found), columns=["kept", "removed"])

    met = docs.drop(kept, removed).join(ranges, F.col(key).eqNullSafe(F.col("_doc")) & (F.hash(text) == F.col("_mark")),
                                        "left").drop("_doc", "_mark")
    done = met.withColumn("_cut", cut(F.col(text), F.col("_repeats")))
    return done.withColumns({kept: F.col("_cut.kept"), removed: F.col("_cut.removed")}).drop("_cut", "_repeats")
