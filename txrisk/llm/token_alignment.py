"""Alignment of two tokenizers' tokens by the bytes they cover."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txrisk.llm.byte_tokens import KNOWN_CHUNKS, ByteEncoder, chunks, token_bytes
from txrisk.session import run_dir

#: Documents whose pair counts are looked up together.
BLOCK_ROWS = 2048
#: Documents that are aligned and given back together.
TEXTS_AT_ONCE = 500
SPACE = "▁"
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def overlaps(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How two rows of tokens over the same bytes lie on each other, given the bytes of each token.

    Returns the group of every token of either row, and the links as positions in both rows. All tokens are
    sorted by their start; a group ends where a token starts at the furthest end so far.
    """
    ends = np.concatenate([np.cumsum(sizes_a), np.cumsum(sizes_b)])
    starts = ends - np.concatenate([sizes_a, sizes_b])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reach[:-1]]))
    cut = len(sizes_a)
    low = np.searchsorted(ends[cut:], starts[:cut], "right")
    count = np.searchsorted(starts[cut:], ends[:cut], "left") - low
    link_a = np.repeat(np.arange(cut), count)
    link_b = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
    return group[:cut], group[cut:], link_a, link_b


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens.

    Texts are handled in chunks that no token crosses, each distinct chunk once; a text for which that
    fails is handled whole.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        self.first = ByteEncoder(definition, special=False)
        self.second = SentencePieceProcessor(model_proto=model)
        bytes_of = {number: token for token, number in token_bytes(definition)[0].items()}
        self.bytes_a = [bytes_of.get(k, b"") for k in range(max(bytes_of) + 1)]
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(k) else p.replace(SPACE, " ").encode()
                        for k, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, b))) for b in (self.bytes_a, self.bytes_b))
        self.chunked = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.known: dict[str, tuple | None] = {}

    def align(self, texts: list[str]) -> list[tuple | None]:
        """For each text, with a space before it: tokens of both, groups, links, the groups as text and the id pairs
        of all links. None where the tokens' bytes are not those of the text."""
        ids_a = [self.first.ids(" " + t) for t in texts]
        ids_b = self.second.encode(texts, num_threads=1)
        whole = [b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == b" " + t.encode()
                 for t, a, b in zip(texts, ids_a, ids_b)]
        kept = np.flatnonzero(whole)
        found: list[tuple | None] = [None] * len(texts)
        if not len(kept):
            return found
        ids_a, ids_b = [ids_a[k] for k in kept], [ids_b[k] for k in kept]
        count_a, count_b = (np.array(list(map(len, ids))) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        group_a, group_b, link_a, link_b = overlaps(self.sizes_a[a], self.sizes_b[b])
        text_a, text_b = np.repeat(np.arange(len(kept)), count_a), np.repeat(np.arange(len(kept)), count_b)
        written = self._written(np.concatenate([a, b]), np.concatenate([group_a, group_b]),
                                np.repeat([0, 1], [len(a), len(b)]), np.concatenate([text_a, text_b]))
        n_groups = np.diff(np.append(group_a[np.cumsum(count_a) - count_a], group_a[-1] + 1))
        pairs = a[link_a] << 32 | b[link_b]
        edges = np.searchsorted(text_a[link_a], np.arange(len(kept) + 1))
        for k, place in enumerate(kept):
            own = pairs[edges[k]:edges[k + 1]]
            found[place] = (int(count_a[k]), int(count_b[k]), int(n_groups[k]), len(own), written[k], own.tobytes())
        return found

    @staticmethod
    def _written(ids: np.ndarray, group: np.ndarray, side: np.ndarray, text: np.ndarray) -> list[str]:
        """The groups of each text, as a1,a2|b1;a3|b2,b3."""
        order = np.lexsort((side, group))
        mark = np.zeros(len(ids), np.int64)
        for rank, own in enumerate((side, group, text), 1):
            mark[np.flatnonzero(np.diff(own[order]))] = rank
        marks = np.array([",", "|", ";", "\n"])[mark].tolist()
        marks[-1] = ""
        return "".join(chain.from_iterable(zip(map(str, ids[order].tolist()), marks))).split("\n")

    def documents(self, texts: list[str]) -> Iterator[tuple]:
        """A row of ``ALIGNED`` for every text; one without tokens has zeros and no groups."""
        cut = [chunks(" " + t)[1:] if self.chunked else [] for t in texts]
        new = list(set().union(*cut) - self.known.keys())
        if len(self.known) + len(new) > KNOWN_CHUNKS:
            self.known, new = {}, list(set().union(*cut))
        self.known.update(zip(new, self.align(new)))
        for text, parts in zip(texts, cut):
            found = [self.known[p] for p in parts]
            if text and (not found or None in found):
                found = self.align([text])
            if not text or None in found:
                yield 0, 0, 0, 0, "", [], []
                continue
            n_a, n_b, n_groups, n_links, written, pairs = zip(*found)
            distinct, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
            yield sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(written), distinct, times.astype(np.int32)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie on each other in every document.

    ``byte_tokenizer`` is the path of a byte-level tokenizers file (A), ``piece_model`` that of a sentencepiece model
    (B) that puts a space before a text; A gets that space too. Strings of special tokens are plain text. Where tokens of
    both end at the same byte, a group ends. Returns the key, n_a, n_b, n_groups, n_links (pairs of overlapping
    tokens), groups (ids as ``a1,a2|b1;a3|b2,b3``), and the distinct linked id pairs (A's id times 2^32 plus B's)
    with how often each occurs.

    NULL and empty texts, and those that one tokenizer can't give back byte by byte, have no tokens: zeros and
    empty values. Repeated rows stay repeated. Other columns are left out.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    with open(piece_model, "rb") as file:
        model = context.broadcast(file.read())

    @F.pandas_udf(ALIGNED)
    def aligned(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(definition.value, model.value)
        columns = [field.split()[0] for field in ALIGNED.split(", ")]
        for batch in texts:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                yield pd.DataFrame(aligner.documents([t or "" for t in batch[at:at + TEXTS_AT_ONCE]]), columns=columns)

    once = aligned.asNondeterministic()  # else texts are aligned again for each field that is read
    return docs.select(F.col(key), once(F.col(text)).alias("found")).select(key, "found.*")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Adds how common each document's links are in the whole corpus, in place of pairs and times.

    A pair's count is the number of documents that hold it. ``n_best`` is how many of a document's links have the
    highest count that their A id has with any B id, ``count_sum`` the sum of the counts over its links; both are 0
    without links. ``aligned`` has the columns pairs and times; all others are kept.

    Counts are gathered block by block and only the distinct pairs of a block travel, so a pair that stands in most
    documents is no hot key. An A id has no more partners than B has tokens.
    """
    spark = aligned.sparkSession
    path = run_dir(spark, "alignment")
    block = F.floor(F.monotonically_increasing_id() / BLOCK_ROWS)
    aligned.withColumn("_block", block).write.parquet(path)
    stored = spark.read.parquet(path)
    held = spark.read.parquet(path).select("_block", F.explode("pairs").alias("pair")).groupBy("_block", "pair").count()
    partners = Window.partitionBy(F.shiftright("pair", 32))
    counts = held.groupBy("pair").agg(F.sum("count").alias("documents"))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(partners))
    known = held.select("_block", "pair").join(counts, "pair")

    def rate(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        rows = docs.num_rows
        own = docs["pairs"].combine_chunks()
        each = np.append(0, np.cumsum(own.value_lengths().to_numpy()))
        pairs = pairs.sort_by("pair")
        at = np.searchsorted(pairs["pair"].to_numpy(), own.flatten().to_numpy())
        times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        added = []
        for column in ("best", "documents"):
            total = np.append(0, np.cumsum(pairs[column].to_numpy().astype(np.int64)[at] * times)) if len(at) else np.zeros(1, np.int64)
            added.append(pa.array(total[each[1:]] - total[each[:-1]] if rows else total[:0]))
        kept = docs.drop_columns(["pairs", "times", "_block"])
        return kept.append_column("n_best", added[0]).append_column("count_sum", added[1])

    result = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema
                       if f.name not in ("pairs", "times", "_block")) + ", n_best long, count_sum long"
    return stored.groupBy("_block").cogroup(known.groupBy("_block")).applyInArrow(rate, result)
