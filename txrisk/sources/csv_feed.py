"""CSV export files held as one row per text line (file_name, line_no, line).

Fields bind by position to the 12-column transaction schema. Parsing is strict
and column-wise, entirely with built-in expressions: a field that does not fit
its type becomes NULL, and no line is dropped.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from txrisk.functions import text
from txrisk.schema import REQUIRED_COLUMNS, TXN_COLUMNS, TXN_FIELDS, TXN_SCHEMA
from txrisk.session import cut_lineage
from txrisk.sources import bronze as bronze_io

log = logging.getLogger(__name__)

# A field with the comma after it, from the left; commas between double quotes belong to the field. From a quote
# that nothing closes on, the rest of the line is one field.
FIELD = r'(?s)\G((?:[^",]++|"[^"]*+")*+|.*),'
BRONZE_SCHEMA = "source_file string, ingestion_timestamp timestamp, ingestion_date date"
NUMERIC_KINDS = {"double", "int", "timestamp"}


def clean_line(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undo doubled quotes inside them."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """The unquoted fields of a line."""
    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD), F.lit(1)), unquote)


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their raw fields: every line but line 1 of a file and
    empty lines. Adds ``fields`` (array of unquoted texts) and ``clean``."""
    df = lines.withColumn("clean", clean_line(F.col("line")))
    df = df.where((F.col("line_no") != 1) & (F.col("clean") != ""))
    return df.withColumn("fields", split_fields(F.col("clean")))


def _kind(dtype) -> str:
    return {"StringType": "string", "DoubleType": "double", "IntegerType": "int",
            "TimestampType": "timestamp"}[type(dtype).__name__]


def typed_field(raw: Column, kind: str) -> Column:
    """Convert one raw field: strings keep their exact text (empty is NULL);
    numbers and times are trimmed and must match their format fully."""
    if kind == "string":
        return F.when(raw != "", raw)
    trimmed = F.trim(raw)
    if kind == "double":
        return text.to_double_strict(trimmed)
    if kind == "int":
        return text.to_int_strict(trimmed)
    return text.to_utc_timestamp_iso(trimmed)


def parse_fields(split: DataFrame) -> DataFrame:
    """Typed transaction columns from ``fields`` by position."""
    return split.withColumns({
        name: typed_field(F.get(F.col("fields"), i), _kind(dtype))
        for i, (name, dtype) in enumerate(TXN_FIELDS)
    })


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """One typed row per data line, with file_name and line_no."""
    return parse_fields(split_lines(lines)).select("file_name", "line_no", *TXN_COLUMNS)


def parse_text_timestamps(lines: DataFrame) -> DataFrame:
    """The second field of every data line, read strictly as
    ``yyyy-MM-dd HH:mm:ss[.ffffff]`` in UTC; anything else gives NULL."""
    df = split_lines(lines).withColumn("ts_text", F.get(F.col("fields"), 1))
    return df.select("file_name", "line_no", "ts_text",
                     text.to_utc_timestamp_plain(F.col("ts_text")).alias("parsed_ts"))


def field_checks(lines: DataFrame) -> DataFrame:
    """Per data line: field count, raw fields, typed values and per-column
    flags ``ne_<col>`` (non-empty after trimming) and ``bad_<col>`` (non-empty
    but unconvertible)."""
    df = parse_fields(split_lines(lines)).withColumn("n_fields", F.size("fields"))
    flags = {}
    for i, (name, dtype) in enumerate(TXN_FIELDS):
        raw = F.get(F.col("fields"), i)
        non_empty = F.coalesce(F.trim(raw) != "", F.lit(False))
        flags[f"ne_{name}"] = non_empty
        bad = non_empty & F.col(name).isNull() if _kind(dtype) in NUMERIC_KINDS else F.lit(False)
        flags[f"bad_{name}"] = bad
    return df.withColumns(flags)


def quarantine_reason(checked: DataFrame) -> Column:
    """First failing rule: field_count, empty, unconvertible, missing_required."""
    all_empty = F.forall("fields", lambda f: f == "")
    unconvertible = F.lit(False)
    for name in TXN_COLUMNS:
        unconvertible = unconvertible | F.col(f"bad_{name}")
    missing = F.lit(False)
    for name in REQUIRED_COLUMNS:
        missing = missing | F.col(name).isNull()
    return (F.when(F.col("n_fields") != len(TXN_COLUMNS), F.lit("field_count"))
            .when(all_empty, F.lit("empty"))
            .when(unconvertible, F.lit("unconvertible"))
            .when(missing, F.lit("missing_required")))


def validate_schema(lines: DataFrame) -> DataFrame:
    """Per schema column: header agreement across files, non-empty,
    unconvertible and NULL counts, and NULLs in required columns."""
    headers = (lines.where(F.col("line_no") == 1)
               .select(F.split(clean_line(F.col("line")), ",", -1).alias("h")))
    header_ok = headers.agg(*[
        F.coalesce(F.bool_and(F.coalesce(F.get(F.col("h"), i) == name, F.lit(False))), F.lit(False))
        .alias(f"h_{name}") for i, name in enumerate(TXN_COLUMNS)])
    checked = field_checks(lines)
    counts = checked.agg(*[
        x for name in TXN_COLUMNS for x in (
            F.count_if(F.col(f"ne_{name}")).alias(f"ne_{name}"),
            F.count_if(F.col(f"bad_{name}")).alias(f"bad_{name}"),
            F.count_if(F.col(name).isNull()).alias(f"null_{name}"))])
    both = counts.crossJoin(header_ok)
    rows = []
    for i, name in enumerate(TXN_COLUMNS):
        required = name in REQUIRED_COLUMNS
        rows.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
            F.col(f"h_{name}").alias("present_in_header"),
            F.col(f"ne_{name}").alias("non_empty"), F.col(f"bad_{name}").alias("unconvertible"),
            F.col(f"null_{name}").alias("nulls"), F.lit(required).alias("required"),
            (F.col(f"null_{name}") if required else F.lit(0).cast("long")).alias("required_nulls")))
    return both.select(F.inline(F.array(*rows)))


def check_headers(lines: DataFrame) -> DataFrame:
    """Per file: whether its first line names exactly the schema's columns in their order (``accepted`` or
    ``rejected``), the first position that doesn't, and the number of data lines. Letter case doesn't matter. A file
    without a first line is rejected at position 1."""
    text_ = clean_line(F.col("line"))
    files = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, text_)).alias("_header"),
        F.count_if((F.col("line_no") != 1) & (text_ != "")).alias("data_lines"))
    files = files.withColumn("_names", F.transform(split_fields(F.col("_header")), F.lower))
    wanted = F.array(*map(F.lit, TXN_COLUMNS))
    positions = F.sequence(F.lit(0), F.greatest(F.size("_names"), F.lit(len(TXN_COLUMNS))) - 1)
    wrong = F.filter(positions, lambda i: ~F.get("_names", i).eqNullSafe(F.get(wanted, i)))
    first = F.when(F.col("_header").isNull(), 1).otherwise(F.get(wrong, 0) + 1)
    return files.select("file_name", F.when(first.isNull(), "accepted").otherwise("rejected").alias("status"),
                        first.alias("first_mismatch"), "data_lines")


def load_strict(lines: DataFrame, target: str, as_of: dt.datetime) -> DataFrame:
    """Append the files whose header matches the schema to bronze, and load nothing from any other file. Returns
    the header check with ``rows_loaded`` per file."""
    files = cut_lineage(check_headers(lines))
    accepted = files.where(F.col("status") == "accepted").select("file_name")
    ingest_csv_lines(lines.join(accepted, "file_name", "left_semi"), target, as_of)
    stored = lines.sparkSession.read.schema(BRONZE_SCHEMA).parquet(target).where(
        F.col("ingestion_timestamp") == F.lit(as_of).cast("timestamp"))
    loaded = stored.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    return files.join(loaded, "file_name", "left").fillna(0, ["rows_loaded"]).select(
        "file_name", "status", "first_mismatch", "data_lines", "rows_loaded")


def ingest_csv_lines(lines: DataFrame, target: str, as_of: dt.datetime, fmt: str = "csv") -> dict:
    """Load CSV export lines into bronze: parse, drop rows whose 12 fields are
    all NULL, stamp lineage (load time, source file), append by ingestion date."""
    if fmt.lower() != "csv":
        raise ValueError(f"unsupported source format {fmt!r} for CSV lines")
    parsed = parse_csv_lines(lines)
    obs = Observation("csv_ingest")
    parsed = parsed.observe(obs, F.count(F.lit(1)).alias("read"),
                            F.count_if(~bronze_io.not_all_null()).alias("empty"))
    rows = bronze_io.with_lineage(parsed.where(bronze_io.not_all_null()), as_of, F.col("file_name"))
    written = bronze_io.append_partitioned(rows.select(*bronze_io.BRONZE_COLUMNS), target)
    report = {"rows_read": obs.get["read"], "rows_dropped_empty": obs.get["empty"],
              "rows_written": written}
    log.info("csv ingest into %s: %s", target, report)
    return report


# Writer and reader options under which exported rows read back unchanged:
# UTC timestamps with microseconds, NULL as an empty field, empty strings
# quoted, NaN spelled out, and no trimming of spaces.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_transactions_csv(df: DataFrame, path: str) -> None:
    """Write the 12 transaction columns as a CSV folder with a header line."""
    df.select(*TXN_COLUMNS).write.options(**CSV_EXPORT_OPTIONS).mode("overwrite").csv(path)


def read_transactions_csv(spark, path: str) -> DataFrame:
    """Read an exported CSV folder back with the fixed transaction schema."""
    # A quoted empty text must not look like NULL, so it is read as a character no text has.
    rows = (spark.read.schema(TXN_SCHEMA).options(**CSV_EXPORT_OPTIONS).option("emptyValue", "\x00")
            .option("mode", "FAILFAST").option("multiLine", "true").csv(path))
    return rows.withColumns({name: F.when(F.col(name) == "\x00", "").otherwise(F.col(name))
                             for name, kind in rows.dtypes if kind == "string"})
