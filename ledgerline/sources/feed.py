"""The landed sales feed: lines of delivered CSV files and their arrival log.

A file delivered twice lands twice, so every feed operator first reduces the
landed rows to one copy per ``(feed_file, line_no)``.  *Feed order* is files
by their first arrival (ties by name), then line number; it decides which
line is "first" or "last" everywhere in the pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.parse import parse_amount
from ledgerline.functions.text import null_token_to_null
from ledgerline.sources.tables import require_columns

FEED_COLUMNS = [
    "feed_file",
    "line_no",
    "customer_ref",
    "sale_ref",
    "name",
    "email",
    "city",
    "state",
    "sale_date",
    "amount",
    "status",
]
TEXT_COLUMNS = ["name", "email", "city", "state", "sale_date", "amount", "status"]

# A line's place in feed order as one BIGINT: the file's rank in arrival
# order in the high bits, the line number in the low LINE_BITS bits.
LINE_BITS = 32
POSITION = "_pos"
FEED_ORDER = [POSITION]


def file_arrivals(feed_files: DataFrame) -> DataFrame:
    """One row per file name: first and last arrival, declared encoding and delivery count."""
    return feed_files.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("encoding", "received_at").alias("encoding"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def file_order(feed_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Rank of every file in arrival order: first arrival, then name.

    Files that landed without an entry in the arrival log rank after all
    logged ones.  The table has one row per file, so ranking it in a single
    ordered window is cheap.  The ranks are never cached, so files that land
    during a session are ranked by the next query.
    """
    logged = file_arrivals(feed_files).select(F.col("file_name").alias("feed_file"), "received_at")
    landed = feed_rows.select("feed_file").distinct()
    files = logged.join(landed, "feed_file", "full_outer")
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("received_at"), F.asc("feed_file")))
    return files.withColumn("_file_rank", rank.cast("bigint"))


def without_copies(rows: DataFrame) -> DataFrame:
    """The landed rows with each line once.

    Rows sharing ``(feed_file, line_no)`` are exact copies (a redelivered file,
    or a line landed twice).  Only files that hold such rows are shuffled as
    whole rows; they are found by their line numbers alone, and one small row
    for each is sent to every task.
    """
    copies = rows.groupBy("feed_file", "line_no").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    repeated = F.broadcast(copies.select(F.col("feed_file").alias("_repeated")).distinct())
    in_repeated = F.col("feed_file").eqNullSafe(F.col("_repeated"))
    return rows.join(repeated, in_repeated, "left_anti").unionByName(rows.join(repeated, in_repeated, "left_semi").distinct())


def feed_lines(feed_rows: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each line of each distinct file once, with its file's first arrival.

    Adds ``received_at`` (null for a file missing from the log) and the
    feed-order position ``_pos``.
    """
    rows = require_columns(feed_rows, FEED_COLUMNS)
    lines = without_copies(rows)
    # One small row a file, sent to every task: a feed of any size keeps its lines where they are.
    order = F.broadcast(file_order(rows, feed_files))
    return lines.join(order, "feed_file", "left").withColumn(
        POSITION, F.shiftleft(F.col("_file_rank"), LINE_BITS).bitwiseOR(F.col("line_no"))
    )


def feed_position() -> Column:
    """A line's place in feed order (a BIGINT; smaller comes first)."""
    return F.col(POSITION)


def position_line(pos: Column | str) -> Column:
    """The line number encoded in a feed position."""
    col = F.col(pos) if isinstance(pos, str) else pos
    return col.bitwiseAND(F.lit((1 << LINE_BITS) - 1))


def position_file_rank(pos: Column | str) -> Column:
    """The file rank encoded in a feed position."""
    col = F.col(pos) if isinstance(pos, str) else pos
    return F.shiftright(col, LINE_BITS)


def with_first_file(
    df: DataFrame, lines: DataFrame, pos: str, file_col: str = "first_file", files: DataFrame | None = None
) -> DataFrame:
    """Add the file name of feed position ``pos``, looked up in the one-row-per-file rank table.

    ``files`` is that table (``file_order``); without it the table is taken
    from ``lines``, which is cheap when the lines are a written table.
    """
    source = files if files is not None else lines.select("_file_rank", "feed_file").distinct()
    names = source.select("_file_rank", F.col("feed_file").alias(file_col))
    ranked = df.withColumn("_file_rank", position_file_rank(pos))
    return ranked.join(F.broadcast(names), "_file_rank", "left").drop("_file_rank")


def scan_feed(lines: DataFrame) -> DataFrame:
    """Typed feed rows: null tokens become null, amounts parse, dates stay text."""
    text = {c: null_token_to_null(c) for c in TEXT_COLUMNS}
    return lines.withColumns(text).select(
        "feed_file",
        "line_no",
        "customer_ref",
        "sale_ref",
        "name",
        "email",
        "city",
        "state",
        "sale_date",
        parse_amount("amount").alias("amount"),
        "status",
    )


def read_feed_csv(
    spark: SparkSession,
    paths: str | list[str],
    feed_files: DataFrame | None = None,
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Read delivered feed CSV files into landed feed rows.

    Files are read as ISO-8859-1, which maps every byte to one character and
    loses nothing; a file whose arrival log declares another charset is then
    re-decoded from those bytes, so each file is decoded by its own encoding.
    Columns are bound by header name; ``multiLine`` keeps quoted newlines
    inside a value, which makes each file one read task and keeps record
    order, from which ``line_no`` (header is line 1) is derived.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(paths)
        .withColumn("_path", F.col("_metadata.file_path"))
        .withColumn("feed_file", F.col("_metadata.file_name"))
    )
    if feed_files is None:
        feed_files = raw.sparkSession.createDataFrame([], "file_name string, received_at timestamp_ntz, encoding string")
    return csv_to_feed_rows(raw, feed_files, encoding)


def csv_to_feed_rows(raw: DataFrame, feed_files: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Landed feed rows from CSV text read as ISO-8859-1 with ``_path`` and ``feed_file``.

    Each file's values are re-decoded by the charset its arrival log
    declares (``encoding`` when the file is not logged), written with or
    without dashes; a charset that Spark cannot decode raises an error.  ``line_no`` counts
    records in file order with the header as line 1; the shop numbers are
    cast to integers (null when not a number).
    """
    raw = raw.withColumn("_seq", F.monotonically_increasing_id())
    data_cols = [c for c in raw.columns if c not in ("_path", "feed_file", "_seq")]
    declared = file_arrivals(feed_files).select(F.col("file_name").alias("feed_file"), F.col("encoding").alias("_enc"))
    raw = raw.join(declared, "feed_file", "left").withColumn("_enc", F.coalesce(F.col("_enc"), F.lit(encoding)))
    enc = F.regexp_replace(F.upper(F.col("_enc")), "[^A-Z0-9]", "")
    unknown = F.raise_error(F.concat(F.lit("cannot decode feed files declared as "), F.col("_enc")))
    decoded = {}
    for c in data_cols:
        expr = F.when(enc.isin("ISO88591", "LATIN1"), F.col(c))
        for charset in ("UTF-8", "UTF-16", "UTF-16BE", "UTF-16LE", "US-ASCII"):
            expr = expr.when(enc == charset.replace("-", ""), F.decode(F.encode(F.col(c), "ISO-8859-1"), charset))
        decoded[c] = expr.otherwise(unknown)
    rows = raw.withColumns(decoded)
    line = F.row_number().over(Window.partitionBy("_path").orderBy("_seq")) + 1
    rows = rows.withColumn("line_no", line.cast("bigint"))
    for ref in ("customer_ref", "sale_ref"):
        if ref in rows.columns:
            rows = rows.withColumn(ref, F.col(ref).try_cast("bigint"))
    return require_columns(rows, FEED_COLUMNS)
