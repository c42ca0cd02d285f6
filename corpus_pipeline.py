"""A training corpus from raw documents: filter, de-duplicate, decontaminate and mix.

Every stage takes ``(spark, docs, folder)`` and returns documents; ``run`` writes each
stage's result as Parquet under the session's checkpoint folder and reads it back for the
next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import contaminated_documents
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.repeats import cut_repeats
from ledgerline.llm.similarity import one_of_each_class
from ledgerline.llm.texts import only
from ledgerline.llm.toxicity import labelled_sample, score_toxicity, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not go; the model learns from the labelled ones.

    Scoring flags documents from 0.3 on, for review; removal is final, so it takes more evidence.  Null and empty texts
    and repeated rows stay.
    """
    model = train_toxicity(*labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True)))
    return score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class stays; every text without words stays, rows that repeat id and text once."""
    return one_of_each_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 20 words and more stay only where they first stand; null and empty texts stay as they are."""
    cut = cut_repeats(docs)
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go when at least a twentieth of their words stand in benchmark passages; texts without words stay."""
    found = contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return only(docs, found.where("contaminated"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents, interleaved by source; null and empty texts are placed like others."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark contamination", remove_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    shared = spark.sparkContext.getCheckpointDir()
    if shared is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    target = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
