"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the data set) and works on all rows that the one before it
kept. Their results are written as Parquet in the cluster's shared folder, so a stage never runs
twice and lost executors cost no finished work.

Documents without text go in the first stage; so do those too short to judge. Rows without an id are judged
like any other. Of rows that repeat an id and text, the near-duplicate stage keeps one; the others treat each
by itself. Extra columns pass through to the last stage, and an empty table stays empty.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import find_leaks
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import redact
from tessera.llm.quality_rules import quality_rules
from tessera.llm.queries import vocabulary_path
from tessera.llm.tables import Workspace, small_or_not
from tessera.session import read_table


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame], repeats: bool = True) -> DataFrame:
    """The rows whose key isn't in ``dropped(docs)``, which sees every row under a ``doc_id`` of its own.

    That key is the row's id. Where any id is missing or repeated, it is a number instead, written with
    the rows so that it never changes; without ``repeats``, rows with equal id and text are then one.
    """
    space = Workspace(docs.sparkSession, "dropped")
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").count():
        rows = docs if repeats else docs.dropDuplicates(["doc_id", "text"])
        rows = space.keep(rows.withColumn("_row", F.monotonically_increasing_id()))
    else:
        rows = docs.withColumn("_row", F.col("doc_id"))
    found = dropped(rows.withColumn("doc_id", F.col("_row")).drop("_row"))
    found = space.keep(found.select(F.col("doc_id").alias("_row")).distinct())
    return rows.join(small_or_not(found), "_row", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or far from their language's make-up."""
    return _without(docs.where("text is not null"), lambda rows: quality_rules(rows).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return _without(docs, lambda rows: near_duplicates(rows).where("not kept"), repeats=False)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, lambda rows: find_leaks(rows, read_table(spark, sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in place of personal data."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data set."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = space.keep(stage(spark, docs, sf_dir))
    return docs
