"""Sources and sinks: CSV feed files, optional inputs, guards, CSV export, written tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.sources import warehouse
from ledgerline.sources.feed import read_feed_csv, scan_feed, feed_lines
from ledgerline.sources.tables import (
    EmptyBatchError,
    MissingColumnsError,
    read_table,
    record_tables,
    require_columns,
    require_nonempty,
    table_parts,
    table_path,
)

HEADER = "customer_ref,sale_ref,name,email,city,state,sale_date,amount,status"


def _write(path: str, text: str, encoding: str) -> None:
    with open(path, "wb") as f:
        f.write(text.encode(encoding))


def test_csv_files_are_decoded_by_their_declared_encoding(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-")
    # invented feed lines for the test
    body = '7,70,"João ""Jo"" Silva",j@x.com,São Paulo,SP,2025-08-05,"12.50", Concluído \n8,,NA,,,,,,\n'
    _write(f"{folder}/a.csv", HEADER + "\n" + body, "ISO-8859-1")
    _write(f"{folder}/b.csv", HEADER + "\n" + body, "UTF-8")
    files = spark.createDataFrame(
        [("a.csv", dt.datetime(2026, 4, 6), "ISO-8859-1"), ("b.csv", dt.datetime(2026, 4, 7), "UTF-8")],
        "file_name string, received_at timestamp_ntz, encoding string",
    )
    rows = read_feed_csv(spark, folder, files)
    got = sorted(tuple(r) for r in rows.select("feed_file", "line_no", "name", "city", "status", "customer_ref").collect())
    assert got == [
        ("a.csv", 2, 'João "Jo" Silva', "São Paulo", " Concluído ", 7),
        ("a.csv", 3, "NA", None, None, 8),
        ("b.csv", 2, 'João "Jo" Silva', "São Paulo", " Concluído ", 7),
        ("b.csv", 3, "NA", None, None, 8),
    ]
    typed = scan_feed(feed_lines(rows, files)).where("line_no = 3").select("name").distinct().collect()
    assert typed == [(None,)]


def test_csv_header_binds_by_name_in_any_order(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-")
    _write(f"{folder}/c.csv", "status,amount,sale_date,state,city,email,name,sale_ref,customer_ref,extra\natrasado,1.00,2025-01-01,SP,X,e@x.y,Ana,5,6,z\n", "UTF-8")
    row = read_feed_csv(spark, folder, encoding="UTF-8").first()
    assert (row.customer_ref, row.sale_ref, row.name, row.status) == (6, 5, "Ana", "atrasado")


def test_csv_without_a_required_column_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-")
    _write(f"{folder}/d.csv", "name,email\nAna,a@b.c\n", "UTF-8")
    with pytest.raises(MissingColumnsError):
        read_feed_csv(spark, folder, encoding="UTF-8")


def test_missing_feed_gives_an_empty_batch(spark):
    empty = tempfile.mkdtemp(prefix="no-feed-")
    assert jobs.scan_feed_job(spark, empty).count() == 0
    with pytest.raises(Exception):
        read_table(spark, empty, "customer_dim")


def test_guards(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert require_columns(df, ["y"]).columns == ["y"]
    with pytest.raises(MissingColumnsError):
        require_columns(df, ["z"])
    with pytest.raises(EmptyBatchError):
        require_nonempty(df.where("x > 1"), "stage")


def test_empty_report_exports_header_only(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "report")
    df = spark.createDataFrame([], "customer_id long, name string")
    warehouse.export_csv(df, out, single_file=True)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))
    assert text.strip() == "customer_id,name"


def test_export_keeps_padding_and_quotes(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "report")
    df = spark.createDataFrame([(" a ", 'x "y"')], "a string, b string")
    warehouse.export_csv(df, out, single_file=True)
    back = spark.read.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(out).first()
    assert tuple(back) == (" a ", 'x "y"')


def test_materialize_writes_once_and_never_over_a_partial_folder(spark):
    root = tempfile.mkdtemp(prefix="mat-")
    partial = os.path.join(root, "t")
    os.makedirs(partial)
    open(os.path.join(partial, "part-crashed"), "w").close()
    df = spark.range(5)
    first = warehouse.materialize(df, partial)
    assert first.count() == 5
    assert os.path.exists(os.path.join(partial, "part-crashed"))
    again = warehouse.materialize(spark.range(7), partial)
    assert again.count() == 5


def test_shared_dir_comes_from_the_session(spark):
    assert warehouse.shared_dir(spark).endswith("shared")
    assert F is not None


def test_a_run_adds_a_part_to_a_table_and_copies_nothing(spark, sf0001):
    run = tempfile.mkdtemp(prefix="catalogue-")
    stored = read_table(spark, sf0001, "raw_sale_rows")
    more = stored.limit(3).withColumn("line_no", F.lit(1))
    warehouse.materialize(more, f"{run}/more")
    record_tables(spark, f"{run}/first", sf0001, appended={"raw_sale_rows": f"{run}/more"})
    record_tables(spark, f"{run}/second", f"{run}/first", {"customer_dim": f"{run}/none"}, {"raw_sale_rows": f"{run}/more"})
    assert read_table(spark, f"{run}/first", "raw_sale_rows").count() == stored.count() + 3
    both = read_table(spark, f"{run}/second", "raw_sale_rows")
    assert both.columns == stored.columns and both.count() == stored.count() + 6
    assert table_parts(spark, f"{run}/second", "raw_sale_rows") == [table_path(sf0001, "raw_sale_rows"), f"{run}/more", f"{run}/more"]
    record_tables(spark, f"{run}/second", sf0001)  # finished before: nothing changes
    assert table_parts(spark, f"{run}/second", "customer_dim") == [f"{run}/none"]
    assert read_table(spark, f"{run}/first", "taken_files", optional=True).count() == 0
