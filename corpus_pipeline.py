"""A training corpus from a table of documents, stage by stage.

Low-quality documents go, then lines that many documents repeat, near copies
and documents that hold benchmark passages; the rest is mixed from its sources
to target weights. Each stage works on the whole table its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table
from tidemark.llm.contamination import mark_contamination
from tidemark.llm.jobs import held_out
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.mixing import mix_sources
from tidemark.llm.quality import score_quality
from tidemark.llm.simhash import near_duplicates

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below ``LEAST_QUALITY``; learns from ``labels``."""
    labels = table(spark, sf_dir, "labels").where(~held_out())
    return score_quality(docs, docs, labels).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many documents repeat; ``n_chars`` follows the text."""
    changed = F.col("n_dropped") > 0
    text = F.when(changed, F.col("kept")).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        size = F.when(changed, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", size)
    return drop_repeated_lines(docs).select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the least ``doc_id``.

    Documents without ``doc_id`` come last. Rows are told apart by ``doc_id``
    and text together, as an id may be missing or repeated.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    groups = (near_duplicates(docs.select(key.alias("doc_id"), "text"), words=4, max_bits=4)
              .groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("group"), F.count("*").alias("n")))
    members = stored(groups.join(docs.select(key, "doc_id").distinct(), "key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key"))
    kept = members.groupBy("group").agg(first.alias("first")).select("first.key", F.lit(True).alias("kept"))
    # Documents that go, and kept ones that have several equal rows.
    listed = stored(members.join(kept, "key", "left").where("kept is null or n > 1").select("key", "kept"))
    rows, repeated = docs.select(F.struct("*").alias("row"), key), listed.where("kept")
    left = rows.join(listed, "key", "left_anti")
    if not repeated.isEmpty():
        left = left.unionByName(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("row", "key"))
    return left.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return mark_contamination(docs, table(spark, sf_dir, "benchmark")).where("not contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mix: documents' columns, then ``shard``, ``copy`` and ``n_words``."""
    return mix_sources(docs).select("row.*", F.col("shard").alias("mix_shard"), F.col("copy").alias("mix_copy"),
                                    F.col("n_words").alias("mix_words"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading after each."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
