"""Named queries of the corpus operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import (decontaminate, html_text, licenses, packing, pattern_packing, repeats, simhash, token_alignment,
                        toxicity, whitening)
from txrisk.session import table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
PIECE_MODEL = "piece_bpe_32k.model"


#: Rows of text that Python gets at a time. Texts may be long, and executors small.
BATCH_ROWS = "2000"


def texts(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' ids and texts. From here on the session hands text to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return table(spark, folder, "documents").select("doc_id", "text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that spoils it."""
    found = decontaminate.find_benchmark_text(texts(spark, folder),
                                              table(spark, folder, "benchmark"))
    hit = F.col("contamination")
    return found.select("doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
                        F.size(hit["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated(hit).alias("contaminated"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_text(table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in every document, with its coverage and place."""
    found = licenses.scan_licenses(texts(spark, folder))
    return found.select("doc_id", F.inline("licenses"))


def is_held_out(key: str) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a classifier fitted on labelled documents that are
    not held out."""
    docs = texts(spark, folder)
    labels = table(spark, folder, "labels").where(~is_held_out("doc_id"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_on(docs, labels), score="score")
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier in the corpus."""
    cut = repeats.remove_repeats(texts(spark, folder))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(texts(spark, folder))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens in training sequences. The tokenizer file is looked for in the
    folder that TOKENIZER_DIR names, unless its path is given."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(texts(spark, folder), path, END_ID)


def pattern_packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens in as few shorter sequences as possible; only documents longer than a sequence are cut."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    return pattern_packing.pack_by_patterns(table(spark, folder, "documents"), path, BYTE_END_ID)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, with unit variance on each."""
    white = whitening.whiten(table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer lie on each other in every document, and how common
    its links are. The tokenizer files are looked for in the folder that TOKENIZER_DIR names, unless one is given."""
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(table(spark, folder, "documents"), os.path.join(home, BYTE_TOKENIZER),
                                           os.path.join(home, PIECE_MODEL))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
