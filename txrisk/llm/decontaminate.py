"""Benchmark decontamination: find test questions and answers inside training documents."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
BLOCK_CHARS = 8_000_000
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"

#: A-Z in lower case; ASCII characters other than letters and digits become spaces.
#: All bytes of non-ASCII characters belong to words.
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_PLAIN).split()


def _windows(text: str, size: int) -> set[str]:
    words = plain_words(text)
    last = max(len(words) - size, 0)
    return {_joined(words[i:i + size]) for i in range(last + 1)} if words else set()


def _joined(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _automaton(items: list[tuple[str | None, str]], size: int) -> ahocorasick.Automaton:
    """All windows of all items; each leads to its word count and the items that have it."""
    owners: dict[str, set[str | None]] = {}
    for item, text in items:
        for window in _windows(text, size):
            owners.setdefault(window, set()).add(item)
    found = ahocorasick.Automaton()
    found.add_word("\n", None)  # never occurs; without any word there is no automaton
    for window, ids in owners.items():
        found.add_word(window, (window.count(" ") - 1, ids))
    found.make_automaton()
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the original text, in characters."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate(([0], np.frombuffer(text.encode().translate(_PLAIN), np.uint8) != 32, [0])).astype(np.int8)
    edge = np.diff(inside)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return chars[np.flatnonzero(edge == 1)], chars[np.flatnonzero(edge == -1)]


def _scan(automaton: ahocorasick.Automaton, text: str | None) -> dict:
    words = plain_words(text)
    joined = _joined(words)
    ids: set[str | None] = set()
    hits: list[tuple[int, int]] = []
    starts = None
    for end, (count, owners) in automaton.iter(joined):
        if starts is None:
            starts = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
        last = int(np.searchsorted(starts, end))
        hits.append((last - count, last))
        ids |= owners
    if not hits:
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    hits = _merged(hits)
    begin, stop = word_bounds(text)
    return {"n_words": len(words), "n_hit": sum(b - a for a, b in hits), "items": sorted(ids - {None}),
            "spans": [{"start": int(begin[a]), "end": int(stop[b - 1])} for a, b in hits]}


def _scanner(items: list[tuple[str | None, str]], size: int):
    @F.pandas_udf(FOUND)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(items, size)
        for batch in texts:
            yield pd.DataFrame([_scan(automaton, t) for t in batch],
                               columns=["n_words", "n_hit", "items", "spans"])
    return scan


def _blocks(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).distinct()
    for item, words in rows.toLocalIterator():
        if block and size + len(words) > limit:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window_words: int = WINDOW_WORDS, found: str = "contamination",
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add the column ``found``: what of each document also stands in the benchmark.

    Texts are compared as words: A-Z in lower case, split at every ASCII character that is no
    letter or digit. A window is ``window_words`` consecutive words of an item; a shorter item
    with any word is one window. The new column holds n_words, n_hit (words inside occurrences
    of windows), items (sorted ids of the items whose windows occur) and spans (merged
    character ranges in the original text).

    NULL and empty texts have no words and no hits. Items without words or id find nothing to
    report under items, yet the words of an item without id count as hits. Repeated items count
    once. An input column named like ``found`` is replaced. The documents are read once and
    never shuffled; one automaton holds every window of a block of at most ``block_chars``
    characters of items (a longer item is its own block), and larger benchmarks are scanned
    for block by block.
    """
    parts = []
    out = docs.drop(found)
    for k, items in enumerate(_blocks(benchmark, item_id, item_text, block_chars)):
        parts.append(f"_{found}_{k}")
        out = out.withColumn(parts[-1], _scanner(items, window_words)(F.col(text)))
    if len(parts) == 1:
        return out.withColumnRenamed(parts[0], found)

    @F.pandas_udf(FOUND)
    def union(blocks: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_union, blocks, texts), columns=["n_words", "n_hit", "items", "spans"])

    return out.withColumn(found, union(F.array(*parts), F.col(text))).drop(*parts)


def _union(blocks: list[dict], text: str | None) -> dict:
    """One finding from those of several blocks of items."""
    spans = _merged([(s["start"], s["end"]) for b in blocks for s in b["spans"]])
    begin, _ = word_bounds(text or "")
    return {"n_words": blocks[0]["n_words"],
            "n_hit": sum(int(np.searchsorted(begin, b) - np.searchsorted(begin, a)) for a, b in spans),
            "items": sorted({i for b in blocks for i in b["items"]}),
            "spans": [{"start": a, "end": b} for a, b in spans]}


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty stands inside benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
