"""Document fingerprints by winnowing, in Spark's own functions only.

Every run of ``gram`` words is hashed; of each ``window`` neighbouring hashes the smallest is kept,
the rightmost on ties.  Two texts that share ``window + gram - 1`` words in a row therefore share a
kept hash.  A kept entry is one number: the hash above, the place (counted down, so that the smallest
number is the rightmost) below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import keyed, original_id

_PLACES = 2**31 - 1


def gram_entries(text: str, gram: int = 5) -> Column:
    """One entry for every run of ``gram`` words; a text of fewer words has one."""
    return F.expr(
        f"""transform(array(transform(split({text}, ' '), w -> xxhash64(w))),
              h -> transform(sequence(0, greatest(size(h) - {gram}, 0)),
                i -> (xxhash64(slice(h, i + 1, {gram})) & 9223372032559808512L) | ({_PLACES}L - i)))[0]"""
    )


def winnowed(entries: str, window: int = 8) -> Column:
    """The smallest entry of every window, in text order."""
    return F.expr(f"array_distinct(transform(sequence(1, greatest(size({entries}) - {window} + 1, 1)), i -> array_min(slice({entries}, i, {window}))))")


def hashes(entries: str) -> Column:
    """The hash of every kept run, in text order."""
    return F.expr(f"transform({entries}, x -> int(shiftright(x, 32)))")


def places(entries: str) -> Column:
    """First word of every kept run, from 0."""
    return F.expr(f"transform({entries}, x -> int({_PLACES}L - (x & {_PLACES}L)))")


def likeness(a: str, b: str) -> Column:
    """Twice the shared hashes over all different hashes of both, from 0 to 1."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)))


def with_next(texts: DataFrame) -> DataFrame:
    """Keyed documents with the text and fingerprint of the next id (after the last, of the first).

    The ids are cut at their quantiles into ranges, each ordered on its own; the first document of a range is
    lent to the range before it.
    """
    count = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.agg(F.percentile_approx("id", [k / count for k in range(1, count)] or [0.5])).first()[0] or []
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<bigint>"), lambda c: c < F.col("id")))
    dealt = texts.withColumn("bucket", bucket).withColumn("lent", F.lit(0))
    ranges = dealt.groupBy("bucket").agg(F.min(F.struct("id", "tag")).alias("first"))
    every = Window.orderBy("bucket")
    before = F.coalesce(F.lag("bucket").over(every), F.max("bucket").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    lent = ranges.select("first.id", "first.tag", before.alias("before"))
    borrowed = dealt.join(F.broadcast(lent), ["id", "tag"]).withColumn("bucket", F.col("before")).withColumn("lent", F.lit(1)).drop("before")
    order = Window.partitionBy("bucket").orderBy("lent", "id", "tag")
    after = [F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "fingerprint")]
    return dealt.unionByName(borrowed).select("*", *after).where("lent = 0")


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """``name`` has all kept hashes of the column ``text``, ``name_places`` the first word of each."""
    kept = texts.withColumn("entries", gram_entries(text)).withColumn("entries", winnowed("entries"))
    return kept.withColumn(name, hashes("entries")).withColumn(f"{name}_places", places("entries")).drop("entries")


def compared_fingerprints(documents: DataFrame) -> DataFrame:
    """Per document its fingerprint, that of a text whose second half comes from the next document, and likenesses.

    A fingerprint is every kept hash in text order, with its place.  Null texts count as empty.  Rows that share
    an id are ordered by a hash of their text.
    """
    texts = keyed(documents).withColumn("text", F.coalesce("text", F.lit("")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    both = with_next(with_fingerprint(texts, "text", "fingerprint")).withColumn("edited", edited)
    return with_fingerprint(both, "edited", "edited_fingerprint").select(
        original_id(),
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "fingerprint_places",
        "edited_fingerprint",
        "edited_fingerprint_places",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def fingerprints_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, written as text."""
    found = compared_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumns({c: F.array_join(c, " ") for c in ("fingerprint", "edited_fingerprint")})
