"""Document fingerprints by winnowing the hashes of overlapping word sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8

#: A hash and a position share one number, so that the least number of a window is its least
#: hash and, among equal hashes, the rightmost.
_POSITIONS = 2**31 - 1


def fingerprint_documents(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint",
                          gram_words: int = GRAM_WORDS, window: int = WINDOW) -> DataFrame:
    """Add the column ``fingerprint``: an array of (hash, position), in text order.

    Words are runs of letters and digits, in lower case. Every ``gram_words`` consecutive words
    give a 32-bit hash, whose position is that of its first word. Of every ``window``
    consecutive hashes the least is kept, the rightmost if several are equal. So two texts that
    share ``gram_words + window - 1`` consecutive words share a kept hash, and no text shares
    one by position alone.

    A text with fewer words than a gram has the hash of all its words; one with fewer hashes
    than a window has one window. NULL, empty and wordless texts have an empty fingerprint.
    Equal texts have equal fingerprints. An input column named like ``fingerprint`` is replaced.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    count = F.size("_words")
    grams = F.transform(F.sequence(F.lit(0), count - gram_words), lambda i: _packed(
        F.hash(*[F.get("_words", i + k) for k in range(gram_words)]), i))
    hashes = (F.when(count >= gram_words, grams)
              .when(count > 0, F.array(_packed(F.hash("_words"), F.lit(0))))
              .otherwise(F.array().cast("array<long>")))
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_hashes") - window + 1, F.lit(1))),
                          lambda i: F.array_min(F.slice("_hashes", i, window)))
    return (docs.drop(fingerprint)
            .withColumn("_words", words).withColumn("_hashes", hashes).drop("_words")
            .withColumn("_kept", F.array_compact(F.array_distinct(windows))).drop("_hashes")
            .withColumn(fingerprint, F.transform("_kept", lambda x: F.struct(
                F.shiftright(x, 31).cast("int").alias("hash"),
                (F.lit(_POSITIONS) - x.bitwiseAND(F.lit(_POSITIONS))).cast("int").alias("position")))).drop("_kept"))


def _packed(value: Column, position: Column) -> Column:
    return F.shiftleft(value.cast("long"), 31) + (F.lit(_POSITIONS) - position)


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, in text order."""
    return F.array_distinct(F.transform(fingerprint, lambda x: x["hash"]))


def as_text(found: Column) -> Column:
    """Hashes as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.lpad(F.hex(
        x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def likeness(left: Column, right: Column) -> Column:
    """The share of hashes that two documents have in common among all of theirs: 0 to 1,
    and 1 for two empty fingerprints."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(left, right)).cast("double"),
                                   F.size(F.array_union(left, right))), F.lit(1.0))
