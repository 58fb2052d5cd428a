"""The training-data jobs: each runs one operator over the landed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm import decontamination, divergence, language, line_dedup, mixing, near_duplicates, neighbours, quality, secrets, templates, toxicity, warc
from logmill.llm.labelled import fold
from logmill.plans.tables import table
from logmill.session import run_dir

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, its source weighing 5, 2 or 1."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    sizes = mixing.source_sizes(docs)
    targets = mixing.share_targets(sizes, SOURCE_WEIGHTS)
    mixed = mixing.mix_sources(docs.select("doc_id", "size", F.array("source").alias("sources")), targets)
    by_source = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    return (
        mixed.withColumn("own", F.get("sources", F.lit(0)))
        .join(F.broadcast(by_source), F.col("own").eqNullSafe(F.col("source")))
        .select("doc_id", "size", "source_size", "target", (F.size("uses") * F.col("size")).alias("taken"))
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that occur in documents, with where they stand."""
    return decontamination.benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that occur earlier in the corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85% or more."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=85)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out to measure it."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    seen = labels.filter(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, seen)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    docs = table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, docs.filter(fold("doc_id", 4) != 2))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and the offending spans for every document; a third of the labels is held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    seen = labels.filter(fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, seen)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", predicted, "spans")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages written as web archives and read back: size, digest and kind of each page's record."""
    path = f"{run_dir(spark, 'page-archives')}/warc"
    warc.write_pages(table(spark, tables_dir, "pages"), path)
    records = warc.read_records(spark, path)

    revisit = F.element_at("headers", "warc-type") == "revisit"
    stated = F.element_at("headers", "warc-payload-length").cast("long"), F.substring(F.element_at("headers", "warc-payload-digest"), 6, 32)
    return records.select(
        F.regexp_extract(F.element_at("headers", "warc-record-id"), r"page:(-?\d*)", 1).try_cast("long").alias("page_id"),
        F.when(revisit, stated[0]).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, stated[1]).otherwise(warc.base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.element_at("headers", "warc-type").alias("record_type"),
        F.regexp_extract(F.element_at("headers", "warc-refers-to"), r"page:(-?\d*)", 1).try_cast("long").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, by pattern and by learnt format."""
    return secrets.find_secrets(table(spark, tables_dir, "documents"))


def differing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the 50 words that mark each source."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return templates.extract_main_text(table(spark, tables_dir, "pages"))
