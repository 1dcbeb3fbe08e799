"""The bronze layer: raw rows plus lineage, append-only, partitioned by load date."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import calendar
from txrisk.schema import BRONZE_COLUMNS, TXN_COLUMNS, TXN_SCHEMA

log = logging.getLogger(__name__)

FORMATS = ("csv", "json", "parquet")


def not_all_null(cols=TXN_COLUMNS):
    """True when at least one of the source fields is present (lineage excluded)."""
    return F.coalesce(*[F.col(c).cast("string") for c in cols]).isNotNull()


def with_lineage(df: DataFrame, ingested_at, source) -> DataFrame:
    """Add ingestion_timestamp, its UTC date and source_file."""
    ts = ingested_at if not isinstance(ingested_at, (dt.datetime, str)) else F.lit(ingested_at).cast("timestamp")
    return df.withColumns({
        "ingestion_timestamp": ts,
        "ingestion_date": calendar.utc_date(ts),
        "source_file": source,
    })


def bronze_from_batches(batches: DataFrame) -> DataFrame:
    """Bronze rows of landed Parquet drops: rows with any source field present,
    stamped with the drop file's arrival time and path. Repeats are kept."""
    rows = batches.where(not_all_null())
    return with_lineage(rows, F.col("received_at"), F.col("source_file")).select(*BRONZE_COLUMNS)


def append_partitioned(df: DataFrame, path: str, by: str = "ingestion_date") -> int:
    """Append ``df`` to the table at ``path`` partitioned by ``by``; returns rows written."""
    obs = Observation("bronze_append")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("append").partitionBy(by).parquet(path))
    rows = obs.get["rows"]
    log.info("appended %d rows to %s", rows, path)
    return rows


def overwrite_partitioned(df: DataFrame, path: str, by: str) -> int:
    """Replace the whole table at ``path``, partitioned by ``by``; returns rows written."""
    obs = Observation("overwrite")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").partitionBy(by).parquet(path))
    return obs.get["rows"]


def read_source(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read raw transactions in ``fmt`` (csv, json or parquet; any case).

    CSV binds fields by position against the fixed schema; JSON matches fields by
    name; unparsable values become NULL and the row stays.
    """
    kind = fmt.lower()
    if kind == "csv":
        return spark.read.schema(TXN_SCHEMA).option("header", True).option("mode", "PERMISSIVE").csv(path)
    if kind == "json":
        return spark.read.schema(TXN_SCHEMA).option("mode", "PERMISSIVE").json(path)
    if kind == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported source format {fmt!r}; expected one of {FORMATS}")


def ingest_files(spark: SparkSession, source: str, target: str, fmt: str = "csv",
                 as_of: dt.datetime | None = None) -> dict:
    """Load raw files into bronze: read, drop all-empty rows, stamp lineage with
    the load time and the file each row came from, append by ingestion date."""
    raw = read_source(spark, source, fmt).select(*TXN_COLUMNS, F.col("_metadata.file_path").alias("_file"))
    obs = Observation("ingest")
    raw = raw.observe(obs, F.count(F.lit(1)).alias("read"),
                      F.count_if(~not_all_null()).alias("empty"))
    when = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    rows = with_lineage(raw.where(not_all_null()), when, F.col("_file")).select(*BRONZE_COLUMNS)
    written = append_partitioned(rows, target)
    report = {"rows_read": obs.get["read"], "rows_dropped_empty": obs.get["empty"], "rows_written": written}
    log.info("ingest %s -> %s: %s", source, target, report)
    return report
