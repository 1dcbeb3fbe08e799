"""SimHash near-duplicates: fingerprints meet at the anchor points of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.components import components
from txrisk.session import cut_lineage

SHINGLE_WORDS = 4
DISTANCE = 4
_LOWER = bytes(ord(chr(b).lower()) if b < 128 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are what stands between ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    count = max(len(words) - shingle_words + 1, 1)
    tops = ends[min(shingle_words, len(words)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, tops)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def segments(distance: int) -> list[tuple[int, int, int]]:
    """How the 64 bits are cut: first bit, width and reach of each segment.

    The reaches plus one each add up to ``distance`` + 1, so two fingerprints that differ in at
    most ``distance`` bits differ within the reach of at least one segment.
    """
    reaches = [1] * ((distance + 1) // 2) + [0] * ((distance + 1) % 2)
    edges = [64 * k // len(reaches) for k in range(len(reaches) + 1)]
    return [(a, b - a, reach) for a, b, reach in zip(edges, edges[1:], reaches)]


def anchors(values: np.ndarray, width: int, reach: int, all_near: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Anchor points near the values of one segment, with the values' places.

    With a reach of 1 the anchors are a covering code: the words of the longest Hamming code
    that fits, followed by any further bits. Every value is at most 1 bit from exactly one
    anchor, its home. ``all_near`` adds the homes of all values that differ by 1 bit; they lie
    within 2 bits. With a reach of 0 every value is an anchor.
    """
    place = np.arange(len(values))
    if not reach:
        yield place, values
        return
    one = np.uint64(1)
    size = 2 ** ((width + 1).bit_length() - 1) - 1
    syndrome = np.zeros(len(values), np.int64)
    for k in range(size):
        syndrome ^= np.where(values >> np.uint64(k) & one, k + 1, 0)
    home = values ^ np.where(syndrome > 0, one << np.maximum(syndrome - 1, 0).astype(np.uint64), np.uint64(0))
    yield place, home
    if not all_near:
        return
    for k in range(size, width):
        yield place, home ^ (one << np.uint64(k))
    for k in range(1, size + 1):
        other = syndrome ^ k
        two = (syndrome > 0) & (other > k)
        yield place[two], values[two] ^ (one << np.uint64(k - 1)) ^ (one << (other[two] - 1).astype(np.uint64))


def _anchored(prints: DataFrame, distance: int, all_near: bool) -> DataFrame:
    """One row for each fingerprint and anchor: segment, anchor and the fingerprint."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(0).to_numpy()
            bits = given.view(np.uint64)
            for k, (first, width, reach) in enumerate(segments(distance)):
                own = bits >> np.uint64(first) & np.uint64(2**width - 1)
                for place, anchor in anchors(own, width, reach, all_near):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(place), k, np.int32)), pa.array(anchor.view(np.int64)),
                        pa.array(given[place])], ["segment", "anchor", "bits"])

    return prints.select("bits").mapInArrow(deal, "segment int, anchor long, bits long")


def close_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs (a, b) of different fingerprints that differ in at most ``distance`` bits.

    ``prints`` has distinct 64-bit values in ``bits``. Each one waits at its home anchor and
    visits all anchors near it, where it is compared with those that wait there. A fingerprint
    has a fixed number of possible neighbours, however many documents there are.
    """
    homes = _anchored(prints, distance, False).withColumnRenamed("bits", "a")
    visits = _anchored(prints, distance, True).withColumnRenamed("bits", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return visits.join(homes, ["segment", "anchor"]).where(near).select("a", "b")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = DISTANCE,
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The key, fingerprint and component of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and so are
    those that a chain of links connects. ``fingerprint`` has 16 hexadecimal digits;
    ``component_id`` is the least key that can be reached, NULL if no document there has a key.
    NULL, empty and blank texts have the fingerprint 0 and are linked like any others. Repeated
    rows stay repeated.
    """
    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    prints = cut_lineage(docs.select(key, printed(F.col(text)).alias("bits")))
    first = prints.groupBy("bits").agg(F.min(key).alias("first"))
    roots = components(close_pairs(first, distance), "a", "b")
    rooted = first.join(roots, first["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
