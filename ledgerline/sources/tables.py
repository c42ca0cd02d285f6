"""Reading stored tables and guarding batches.

Tables are Parquet folders or files named after the table.  A missing input
can be optional (an empty batch with the table's schema) or required.

The folder of a finished run names its tables in a catalogue instead: each
table is a list of written folders, so a run that appends rows adds one folder
and copies nothing, and every job can read the tables a run has left.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.schemas import TABLE_SCHEMAS
from ledgerline.sources.warehouse import finished_version, materialize, path_exists

CATALOGUE = "tables"


class MissingColumnsError(ValueError):
    """A batch lacks a column the operator needs."""


class EmptyBatchError(ValueError):
    """A stage received no rows where it needs some."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, optional: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``; an optional missing table reads as empty.

    A table of several parts reads as one, with the columns of its schema.
    """
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in (err.getCondition() or str(err)):
            raise
        parts = _catalogued(spark, folder, name)
        if parts:
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*parts)
        if optional:
            return empty_table(spark, TABLE_SCHEMAS[name])
        raise


def _catalogued(spark: SparkSession, folder: str, name: str) -> list[str]:
    catalogue = finished_version(spark, f"{folder.rstrip('/')}/{CATALOGUE}")
    if catalogue is None:
        return []
    rows = spark.read.parquet(catalogue).collect()  # one row for each table and run that appended to it
    return [r.path for r in sorted(rows, key=lambda r: r.position) if r.table == name]


def table_parts(spark: SparkSession, folder: str, name: str) -> list[str]:
    """The Parquet folders that make up a table, oldest first; none for a missing table."""
    path = table_path(folder, name)
    return [path] if path_exists(spark, path) else _catalogued(spark, folder, name)


def record_tables(
    spark: SparkSession, run: str, before: str, replaced: dict[str, str] | None = None, appended: dict[str, str] | None = None
) -> str:
    """Finish a run: ``run`` becomes a folder of tables, those of ``before`` with the run's changes.

    ``replaced`` and ``appended`` name the written folders that hold a table anew or add rows to it.
    A run recorded before keeps its catalogue, so recording again changes nothing.
    """
    replaced, appended = replaced or {}, appended or {}
    rows = []
    for name in TABLE_SCHEMAS:
        parts = [replaced[name]] if name in replaced else table_parts(spark, before, name)
        parts = [*parts, appended[name]] if name in appended else parts
        rows += [(name, position, path) for position, path in enumerate(parts)]
    materialize(spark.createDataFrame(rows, "table string, position int, path string").coalesce(1), f"{run}/{CATALOGUE}")
    return run


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Refuse a batch lacking any of ``names``; bind the rest by name.

    Extra columns and any column order are accepted; the result holds exactly
    ``names`` in that order.
    """
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"batch lacks required columns: {', '.join(missing)}")
    return df.select(*names)


def require_nonempty(df: DataFrame, what: str) -> DataFrame:
    """Fail a stage on an empty input; the check reads at most one row."""
    if df.isEmpty():
        raise EmptyBatchError(f"{what}: the input batch is empty")
    return df
