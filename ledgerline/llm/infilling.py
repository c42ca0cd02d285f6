"""Fill-in-the-middle training texts: a document's middle moves behind its beginning and end.

A text is a row of units, each a word with the white space before it.  One full match of the
repeated unit keeps where every repetition ended, which gives the number of units and, by index,
both places to cut at.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.postings import Batches

#: Units never give characters back, so a long text needs no memory for other ways to match it.
_UNITS = regex.compile(r"((?>[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+))*+")
_MARKS = regex.compile(r"<[PSM]>")
_COLUMNS = "n_units long, form string, prefix_chars long, middle_chars long"


class Infill(NamedTuple):
    n_units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    text: str


def infill(text: str, doc_id: int | None, seed: int = 42, share: int = 50, suffix_first: int = 80) -> Infill:
    """One text rearranged by four numbers drawn from the hash of ``seed`` and ``doc_id``.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of these in the order suffix, prefix,
    middle (``spm``), the others as prefix, suffix, middle (``psm``).
    """
    ends = _UNITS.fullmatch(text).ends(1)
    name = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(name[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or chosen % 100 >= share or _MARKS.search(text):
        return Infill(len(ends), "plain", None, None, text)
    first, last = ((0, *ends)[k] for k in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if order % 100 < suffix_first:
        return Infill(len(ends), "spm", first, last - first, f"<S>{suffix}<P>{prefix}<M>{middle}")
    return Infill(len(ends), "psm", first, last - first, f"<P>{prefix}<S>{suffix}<M>{middle}")


def fill_in_middle(documents: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """The documents with rearranged texts, and ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    Columns of these names are replaced.  Null and empty texts, and those that hold one of the marks ``<P>``,
    ``<S>`` and ``<M>``, stay as they are with form ``plain``.  Rows that repeat an id are cut by the same numbers, a
    null id counts as empty, and an empty table stays empty.
    """
    documents = documents.drop("n_units", "form", "prefix_chars", "middle_chars")
    kept = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*kept).alias("row"), F.col("doc_id").cast("bigint").alias("id"), "text")

    def rearrange(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                done = [infill(text.as_py() or "", name, seed, share, suffix_first) for text, name in zip(part.column("text"), part.column("id").to_pylist(), strict=True)]
                texts = [d.text if text.is_valid else None for d, text in zip(done, part.column("text"), strict=True)]
                numbers = [pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string()), *numbers], ["row", "text", *Infill._fields[:4]])

    schema = rows.select("row", "text", *[F.lit(None).cast(t).alias(c) for c, t in (x.split() for x in _COLUMNS.split(", "))]).schema
    made = rows.mapInArrow(rearrange, schema)
    return made.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns], *Infill._fields[:4])


def restored(text: Column, form: Column) -> Column:
    """The document as it was before ``fill_in_middle``."""
    parts = F.split(text, _MARKS.pattern, -1)
    order = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
    return F.coalesce(order, text)


def infilling_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, and what comes back from them."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    sha256 = lambda text: F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        sha256(F.col("text")).alias("output_sha256"), sha256(restored(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )
