"""A second run over changed input, and exports that a crash left half-written."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.ordering import dense_ids
from ledgerline.plans import jobs
from ledgerline.sources import warehouse
from ledgerline.sources.feed import csv_to_feed_rows


def test_lines_that_land_in_the_same_session_are_staged(spark, tmp_path):
    folder = tmp_path / "tables"
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder.mkdir()
    for name in ("feed_rows", "feed_files", "raw_customer_rows", "raw_sale_rows"):
        (folder / f"{name}.parquet").mkdir()
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet" / "part-0.parquet")
    before = jobs.stage_raw_sales_job(spark, str(folder)).count()
    rows = spark.read.parquet(os.path.join(source, "feed_rows.parquet"))
    new = rows.limit(50).withColumn("feed_file", F.lit("landed-later.csv")).withColumn("line_no", F.monotonically_increasing_id() + 2)
    new.coalesce(1).write.mode("append").parquet(str(folder / "feed_rows.parquet"))
    assert jobs.stage_raw_sales_job(spark, str(folder)).count() == before + 50


def test_export_after_a_crash_is_complete(spark, tmp_path):
    half = tmp_path / "report"
    half.mkdir()
    (half / "part-00000.csv").write_text("a\n")
    written = warehouse.export_csv(spark.range(3), str(half), single_file=True)
    assert written != str(half) and spark.read.option("header", True).csv(written).count() == 3
    assert warehouse.export_csv(spark.range(3), str(half)) == written


def test_rows_without_a_bucket_get_ids(spark):
    rows = spark.createDataFrame([(None, 1), (1, 2), (1, 3), (None, 4)], "bucket int, x int")
    got = dense_ids(rows, "id", F.lit(10), [F.col("bucket")], ["x"]).orderBy("id").collect()
    assert [(r.id, r.x) for r in got] == [(11, 1), (12, 4), (13, 2), (14, 3)]


def test_declared_charsets(spark):
    columns = "_path string, feed_file string, customer_ref string, sale_ref string, name string, email string, city string, state string, sale_date string, amount string, status string"
    text = "José".encode().decode("latin-1")
    raw = spark.createDataFrame([("f", "f", "1", "2", text, *["x"] * 6)], columns)
    log = lambda charset: spark.createDataFrame([("f", charset)], "file_name string, encoding string").withColumn("received_at", F.lit("2026-05-04").cast("timestamp_ntz"))
    assert csv_to_feed_rows(raw, log("utf8")).first().name == "José"
    with pytest.raises(Exception, match="windows-1252"):
        csv_to_feed_rows(raw, log("windows-1252")).collect()
