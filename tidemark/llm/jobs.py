"""The corpus operators as jobs over a folder of tables.

Each job takes the session and the folder with ``documents``, ``embeddings``,
``pages``, ``benchmark`` and ``labels`` and covers every row of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import table
from tidemark.llm.contamination import mark_contamination
from tidemark.llm.divergence import source_divergence
from tidemark.llm.hosts import filter_urls
from tidemark.llm.interactions import audit_filters, text_failures
from tidemark.llm.jaccard import similar_documents
from tidemark.llm.rendering import extract_text
from tidemark.llm.knn import top_k
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.lines import drop_repeated_lines
from tidemark.llm.mixing import plan_mix
from tidemark.llm.policy import license_coverage
from tidemark.llm.quality import score_quality
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.toxicity import score_toxicity


def held_out() -> Column:
    """A fifth of all documents, by ``doc_id``, from whose labels nothing is learnt."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others.

    Components are taken in 256ths, rounded down.
    """
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = table(spark, tables_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_k(vectors, vectors.where("id % 50 = 0"), k=5)


# Hosts with the paths below them that are always let in or kept out.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits and the verdict."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return filter_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the license notices in its text."""
    return scan_licenses(table(spark, tables_dir, "documents").select("doc_id", "text")).select("row.doc_id", "licenses")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its visible text."""
    return extract_text(table(spark, tables_dir, "pages").select("page_id", "html")).select("row.page_id", "text")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many go as repeated, and a hash of the text left."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: toxicity from 0 to 1, and 1 from 0.5 on."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, docs, labels.where(~held_out())).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probability of good quality, and 1 from 0.3 on."""
    docs, labels = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "labels")
    scored = score_quality(docs, docs, labels.where(~held_out())).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint as hexadecimal digits and its group's least ``doc_id``."""
    found = near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words in benchmark windows, and a digest of the items found."""
    docs, benchmark = table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark")
    return mark_contamination(docs, benchmark).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda sum_, piece: sum_ + piece["n_words"])
    return plan_mix(table(spark, tables_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language, order of the five text filters and step: what the filter removes there.

    ``good_lost`` and ``toxic_lost`` count removed documents labelled of good
    quality and toxic; a document counts if any of its labels says so.
    """
    failed = text_failures(table(spark, tables_dir, "documents").select("doc_id", "lang", "text"))
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    rows = failed.withColumnRenamed("lang", "part").join(labels, "doc_id", "left")
    return audit_filters(rows, "ABCDE", ["good_lost", "toxic_lost"]).select(
        "part", F.array_join("order", "").alias("filter_order"), "step", "kept", "removed", "redundant",
        "unique_fails", "good_lost", "toxic_lost", "shapley")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and source: how far every other source is, and the words it stands out by."""
    return source_divergence(table(spark, tables_dir, "documents").select("lang", "source", "text"))


def license_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per license that documents state: how many do, and their words."""
    return license_coverage(table(spark, tables_dir, "documents").select("text"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many word 3-grams it has and the least ``doc_id`` it is similar to."""
    return similar_documents(table(spark, tables_dir, "documents").select("doc_id", "text"))
