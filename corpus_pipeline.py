"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that works on all its predecessor kept. All but
the last return the columns of ``documents``; ``folder`` holds the tables that a stage needs besides.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import decontaminate, packing, queries, repeats, simhash, toxicity
from txrisk.session import run_dir, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject. It is fitted on those labelled
    documents that are not held out. NULL and empty texts stay."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", queries.BATCH_ROWS)
    labels = table(spark, folder, "labels").where(~queries.is_held_out("doc_id"))
    model = toxicity.fit_on(docs, labels)
    scored = toxicity.score_toxicity(docs, model, score="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least doc_id. Rows that share
    a doc_id stay or go together, and those without one stay."""
    groups = simhash.group_near_duplicates(docs)
    copies = groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).where("first < doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that occur earlier in the corpus. Characters of which
    only a part was repeated go as a whole, and ``n_chars`` follows the text. NULL texts stay NULL."""
    found = repeats.find_repeats(docs).withColumnsRenamed({"doc_id": "_doc", "mark": "_mark", "repeats": "_repeats"})

    @F.pandas_udf("string")
    def rest(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else repeats.without(t, r).decode("utf-8", "ignore")
                          for t, r in zip(texts, ranges)], dtype=object)

    own = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.hash("text") == F.col("_mark"))
    cut = docs.join(found, own, "left").withColumn("text", rest(F.col("text"), F.col("_repeats")))
    length = F.when(F.col("_repeats").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long"))
    return cut.withColumn("n_chars", length).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark. NULL and empty texts stay."""
    found = decontaminate.find_benchmark_text(docs, table(spark, folder, "benchmark"), found="_found")
    return found.where(~decontaminate.is_contaminated(F.col("_found"))).drop("_found")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents with their places in training sequences. NULL and empty texts are a lone end mark."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER), queries.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = table(spark, folder, "documents")
    root = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage_{k}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
