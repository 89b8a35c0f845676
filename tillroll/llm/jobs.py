"""The operators applied to whole tables. Each function takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, exact_dedup, jaccard, licences, mixing, packing, resampling, secrets, toxicity
from tillroll.llm.tables import read_table


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2, 3 in turn, takes of every document."""
    docs = read_table(spark, base_dir, "documents")
    docs = mixing.mix(docs, weights=(1.0, 2.0, 3.0), max_repeats=3, preference=mixing.variety(F.col("text")))
    return docs.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 ids."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), capacity=1024, end_id=2).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    found = exact_dedup.duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.col("phrase_labels").alias("base_labels"),
        "labels",
        "score",
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, by known form and by passing for random."""
    found = secrets.scan(read_table(spark, base_dir, "documents"))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind, *_ in secrets.FORMS],
        F.sha2(secrets.written(F.col("known")), 256).alias("base_sha256"),
        secrets.written(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near duplicates: five-word shingles, three quarters of them shared."""
    found = jaccard.similar_classes(read_table(spark, base_dir, "documents"), width=5, percent=75)
    return found.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words stand in ten-word passages of the benchmark, and of which items."""
    found = decontamination.passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), width=10)
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's words, and the tenth of all longer documents drawn by it."""
    docs, benchmark = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    found = resampling.resample(docs, benchmark, percent=10, least_words=20, longest=1, buckets=10_000, seed=2024)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
