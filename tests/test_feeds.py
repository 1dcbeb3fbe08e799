"""CSV line and JSON message parsing on made-up feed rows."""

import datetime as dt
import math
import os
from txrisk.plans.features import latest_transactions
from txrisk.schema import TXN_COLUMNS, TXN_SCHEMA
from txrisk.session import run_dir
from txrisk.sources import csv_feed

HEADER = ("transaction_id,timestamp,amount,merchant_id,merchant_category,user_id,card_number_hash,"
          "location_lat,location_lon,device_id,ip_address,is_fraud")
UTC = dt.timezone.utc


def _lines(spark, lines, name="f.csv"):
    rows = [(name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_csv_parsing_rules(spark):
    # Made-up export lines with the defects the parser must handle.
    lines = [
        "﻿" + HEADER + "\r",
        "T1,2024-01-03 10:00:00,19.99,M1, Food ,U1,c,1.5,2.5,d,ip,1\r",
        "",
        "T2,2024-01-03T10:00:00Z,\"1,234.56\",M1,\"retail, online\",U1,c,abc,2.5,d,ip,true",
        "T3,01/03/2024 10:00:00, 12 ,M1,food,U1,c,1,2,d,ip, 0 ",
        ",,,,,,,,,,,",
        "T4,2024-01-03 10:00:00.5,$19.99",
        HEADER,
    ]
    rows = {r["line_no"]: r for r in csv_feed.parse_csv_lines(_lines(spark, lines)).collect()}
    assert sorted(rows) == [2, 4, 5, 6, 7, 8]
    r = rows[2]
    assert (r["transaction_id"], r["amount"], r["merchant_category"], r["is_fraud"]) == ("T1", 19.99, " Food ", 1)
    assert r["timestamp"] == dt.datetime(2024, 1, 3, 10, 0)
    r = rows[4]
    assert r["amount"] is None and r["merchant_category"] == "retail, online"
    assert r["location_lat"] is None and r["is_fraud"] is None and r["timestamp"] == dt.datetime(2024, 1, 3, 10)
    r = rows[5]
    assert r["timestamp"] is None and r["amount"] == 12.0 and r["is_fraud"] == 0
    assert all(rows[6][c] is None for c in ("transaction_id", "amount", "user_id"))
    assert rows[7]["amount"] is None and rows[7]["user_id"] is None
    assert rows[8]["transaction_id"] == "transaction_id" and rows[8]["amount"] is None


def test_quarantine_reasons(spark):
    lines = [HEADER, "T1,2024-01-03 10:00:00,1.5,M,c,U,c,1,2,d,i,0", "T2,2024-01-03 10:00:00,1.5",
             ",,,,,,,,,,,", "T3,2024-01-03 10:00:00,abc,M,c,U,c,1,2,d,i,0", "T4,2024-01-03 10:00:00,1.5,M,c,,c,1,2,d,i,0"]
    checked = csv_feed.field_checks(_lines(spark, lines))
    reasons = [r["r"] for r in checked.select(csv_feed.quarantine_reason(checked).alias("r")).orderBy(
        "line_no").collect()]
    assert reasons == [None, "field_count", "empty", "unconvertible", "missing_required"]


def test_text_timestamps_are_strict(spark):
    lines = [HEADER, "a,2024-01-03 10:00:00.123456,1", "a,2024-01-03T10:00:00,1", "a, 2024-01-03 10:00:00,1",
             "a,,1"]
    got = [r["parsed_ts"] for r in csv_feed.parse_text_timestamps(_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [dt.datetime(2024, 1, 3, 10, 0, 0, 123456), None, None, None]


def test_csv_export_reads_back_unchanged(spark, odd):
    rows = latest_transactions(spark, odd).select(*TXN_COLUMNS)
    path = os.path.join(run_dir(spark, "csv_export_test"), "t")
    csv_feed.write_transactions_csv(rows, path)
    back = csv_feed.read_transactions_csv(spark, path)

    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, rows.collect()), key=str)



def test_ingest_files_by_format(spark):
    from txrisk.schema import BRONZE_COLUMNS, TXN_SCHEMA
    from txrisk.sources import bronze

    root = run_dir(spark, "ingest_test")
    rows = [("T1", dt.datetime(2024, 1, 1, tzinfo=UTC), 5.0, "M", "food", "U", None, None, None, None, None, 0),
            (None,) * 12]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    df.write.option("header", True).csv(os.path.join(root, "csv"))
    df.write.json(os.path.join(root, "json"))
    df.write.parquet(os.path.join(root, "parquet"))
    as_of = dt.datetime(2024, 2, 1, tzinfo=UTC)
    for fmt in ("CSV", "json", "Parquet"):
        target = os.path.join(root, "bronze_" + fmt.lower())
        report = bronze.ingest_files(spark, os.path.join(root, fmt.lower()), target, fmt, as_of)
        assert report == {"rows_read": 2, "rows_dropped_empty": 1, "rows_written": 1}
        out = spark.read.parquet(target).select(*BRONZE_COLUMNS).first()
        assert out["transaction_id"] == "T1" and out["ingestion_date"] == dt.date(2024, 2, 1)
        assert out["source_file"].startswith("file:")
    try:
        bronze.ingest_files(spark, root, os.path.join(root, "x"), "avro", as_of)
    except ValueError as err:
        assert "avro" in str(err)
    else:
        raise AssertionError("unknown format accepted")


def test_no_sixtieth_second(spark):
    from txrisk.functions import text
    times = ["2024-01-03 10:00:59", "2024-01-03 10:00:60", "2024-01-03 10:60:00", "2024-01-03 24:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] is not None for r in df.select(text.to_utc_timestamp_plain(df.t)).collect()] == [True, False, False, False]


def test_stray_quote_leaves_the_fields_before_it(spark):
    # made-up lines; the second has a quote that nothing closes
    got = csv_feed.split_lines(_lines(spark, [HEADER, 'a,b,"c, ""d""",,', 'a,b,c"d,e,f', '"x,y",,z']))
    assert [r.fields for r in got.orderBy("line_no").collect()] == [
        ["a", "b", 'c, "d"', "", ""], ["a", "b", 'c"d,e,f'], ["x,y", "", "z"]]


def test_exported_empty_text_reads_back(spark):
    row = ("T", None, 1.0, "", None, 'a "b", c', "c", 1.0, 2.0, "d", "ip", 1)
    df = spark.createDataFrame([row], TXN_SCHEMA)
    path = os.path.join(run_dir(spark, "csv_empty"), "out")
    csv_feed.write_transactions_csv(df, path)
    assert [tuple(r) for r in csv_feed.read_transactions_csv(spark, path).collect()] == [row]


def test_line_separators_and_control_characters_inside_fields(spark):
    # made-up lines with characters that end lines elsewhere or could serve as marks
    got = csv_feed.split_lines(_lines(spark, [HEADER, 'a,"b\u2028c",d', "a\x01b,c", "x\r\u2028,y\r"]))
    assert [r.fields for r in got.orderBy("line_no").collect()] == [["a", "b\u2028c", "d"], ["a\x01b", "c"], ["x\r\u2028", "y"]]


def test_files_with_a_foreign_header_are_rejected(spark):
    row = "T1,2024-01-03 10:00:00,1.5,M,c,U,c,1,2,d,i,0"
    swapped = HEADER.replace("amount,merchant_id", "merchant_id,amount")
    files = {"good": ["\ufeff" + HEADER.upper() + "\r", row, ",,,,,,,,,,,", row, ""], "swapped": [swapped, row], "long": [HEADER + ",x", row],
             "short": [HEADER.rsplit(",", 1)[0], row], "spaced": [HEADER.replace("amount", " amount"), row], "empty": [HEADER]}
    lines = _lines(spark, ["", row], "headless").where("line_no = 2")
    for name, text in files.items():
        lines = lines.unionByName(_lines(spark, text, name))
    target = os.path.join(run_dir(spark, "strict"), "bronze")
    got = {r[0]: tuple(r)[1:] for r in csv_feed.load_strict(lines, target, dt.datetime(2024, 5, 1, tzinfo=UTC)).collect()}
    assert got == {"good": ("accepted", None, 3, 2), "swapped": ("rejected", 3, 1, 0), "long": ("rejected", 13, 1, 0),
                   "short": ("rejected", 12, 1, 0), "spaced": ("rejected", 3, 1, 0), "empty": ("accepted", None, 0, 0),
                   "headless": ("rejected", 1, 1, 0)}
    assert {r.source_file for r in spark.read.parquet(target).collect()} == {"good"}
