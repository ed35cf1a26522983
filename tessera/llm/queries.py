"""The operators applied to the tables of a data folder, with the figures their reports need."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, html_extraction, licenses, near_duplicates, packing, page_layouts, personal_data, quality_classifier, quality_rules, token_alignment, token_counts, warc
from tessera.session import read_table, work_dir

#: The vocabulary file, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"), words=2)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read the archives back and list what they hold."""
    folder = work_dir(spark, "warc")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder, date="2024-03-01T00:00:00Z", segment_bytes=1 << 14)
    page = lambda c: F.regexp_extract(c, "^<urn:page:([0-9-]+)(?:/[0-9a-f]+)?>$", 1).try_cast("long")
    stored = F.col("type") == "response"
    return warc.read_archives(spark, folder).select(
        page(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.replace("digest", F.lit("sha1:"), F.lit(""))).alias("payload_digest"),
        F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to"), "complete")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens, with a checksum of their ids."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), vocabulary_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), vocabulary_path())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and language distances of every document, and which ones to keep."""
    return quality_rules.quality_rules(read_table(spark, sf_dir, "documents"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is of good quality and not toxic, learned from the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return quality_classifier.classify_quality(read_table(spark, sf_dir, "documents"), labels)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the common kinds."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    base = personal_data.KINDS[:4]
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in base], F.sha2(text(of(base)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(read_table(spark, sf_dir, "documents"), vocabulary_path(), vocabulary_path(PIECES))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return token_alignment.score_links(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")


def page_texts(spark: SparkSession, sf_dir: str, training_pages: int = 800) -> DataFrame:
    """Main text of every web page, by a model trained on labelled pages of many layouts."""
    model = html_extraction.train(page_layouts.labelled_pages(training_pages))
    return html_extraction.extract_text(read_table(spark, sf_dir, "pages"), model).withColumn("n_chars", F.length("text").cast("long"))
