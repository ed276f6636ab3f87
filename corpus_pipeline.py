"""From raw documents to training sequences, stage by stage.

Each stage takes all that its predecessor kept, applies one operator and
returns the columns of ``documents``; the last returns the packed pieces.
``run`` writes each stage's result as Parquet before the next one reads it, so
a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm import credentials, language, minhash, mixing, packing
from lensfold.operators.joins import broadcast_if_small
from lensfold.runtime import cut_lineage
from lensfold.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in no known language: null, or without a letter."""
    model = language.learn(docs)
    return docs.withColumn("__p", language.language_of(spark, "text", model)).where(
        F.col("__p.lang_pred") != language.UNKNOWN).drop("__p")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group, once if its row repeats.

    Only ids that are dropped or repeat meet the texts, so most texts never move.
    """
    marks = cut_lineage(minhash.near_duplicates(docs).groupBy(F.col("doc_id").alias("__id")).agg(
        F.max("kept").alias("__kept"), F.count("kept").alias("__rows")).where("__rows > 1 OR NOT __kept").drop("__rows"), "marks")
    marked = docs.join(broadcast_if_small(marks), F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    return marked.where("__kept IS NULL").unionByName(
        marked.where("__kept").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    found = credentials.scan(docs, credentials.train(credentials.starter_findings(spark)))
    cleaned = credentials.redact(docs, found)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the mix says, up to three times.

    Rows that share their id, or have none, and are equally long are taken equally often.
    Of a source's equally long rows the mix takes those with the lowest hashes once more, so
    the highest of these hashes tells how often a row is taken, and texts need not move.
    """
    mixed = cut_lineage(mixing.mix(docs, mixing.words_in("text")).where("size > 0").select(
        F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.struct("source").alias("__source"),
        (F.col("taken") / F.col("size")).cast("int").alias("times")), "mix")
    lengths = cut_lineage(mixed.groupBy("__source", "__size").agg(
        F.max(F.struct("times", mixing.draw("__id").alias("draw"))).alias("__most"), F.min("times").alias("__least")), "mix-lengths")
    # Ids whose equally long rows lie in several sources.
    across = cut_lineage(mixed.groupBy("__id", "__size").agg(
        F.max("times").alias("__times"), F.min("__source").alias("low"), F.max("__source").alias("high")).where(
        "low <> high").select("__id", F.col("__size").alias("__long"), "__times"), "mix-shared")
    sized = docs.withColumn("__words", mixing.words_in("text"))
    own = F.when(mixing.draw("doc_id") <= F.col("__most.draw"), F.col("__most.times")).otherwise(F.col("__least"))
    return sized.join(broadcast_if_small(lengths), (F.col("__words") == F.col("__size")) & (F.struct("source") == F.col("__source"))).join(
        broadcast_if_small(across), F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__words") == F.col("__long")), "left").withColumn(
        "__times", F.coalesce("__times", own)).where("__times > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the texts into pieces and packs them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", drop_near_copies),
    ("secret scans", remove_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
