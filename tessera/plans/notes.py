"""Operator-note jobs over ``note_lines`` (one row per text line: path, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.session import read_table, work_dir
from tessera.sources import files


def note_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "note_lines")


def word_counts(lines: DataFrame, column: str = "value", separator: str = " ") -> DataFrame:
    """Occurrences of each token when every line is split at each single ``separator``.

    Tokens are compared as exact code points; empty tokens from adjacent separators count too.
    The count is a plain aggregation, so frequent words are combined inside each task first.
    """
    words = lines.select(F.explode(text.split_literal(F.col(column), separator)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines."""
    line = F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("value")
    files.write_text(counts.select(line), path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines back; the count follows the last tab, so words may hold tabs."""
    lines = spark.read.option("lineSep", "\n").text(path)
    pattern = r"(?s)^(.*)\t([0-9]+)$"
    return lines.select(F.regexp_extract("value", pattern, 1).alias("word"),
                        F.regexp_extract("value", pattern, 2).cast("bigint").alias("count"))


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts of the notes (split on single spaces, case-sensitive), written as text."""
    out = work_dir(spark, "word-count")
    write_word_counts(word_counts(note_lines(spark, sf_dir)), out)
    return read_word_counts(spark, out)


def note_split_array(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each line split at runs of white space, with the token count."""
    tokens = text.split_whitespace(F.col("value"))
    return note_lines(spark, sf_dir).select("path", "line_no", tokens.alias("tokens"),
                                            F.size(tokens).alias("n_tokens"))


def note_split_columns(spark: SparkSession, sf_dir: str, width: int = 5) -> DataFrame:
    """Each line split on single spaces into trimmed columns col_0..col_4."""
    return note_lines(spark, sf_dir).select("path", "line_no", *text.token_columns(F.col("value"), " ", width))


def note_split_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per space-separated token with its position, keeping the line's path and number."""
    return note_lines(spark, sf_dir).select(
        "path", "line_no", F.posexplode(text.split_literal(F.col("value"), " ")).alias("pos", "token"))


def search_index(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Every word of every line, weighted by how few other lines hold it; ``path`` is a new folder for the entries.

    ``weight`` is count * ln(lines / lines with the word). Words that make up more than a ten-thousandth of
    all entries number fewer than 10,000, so their line counts are sent to every task and their
    entries stay where they are; only the others are joined by word.
    """
    words = F.filter(text.split_literal(F.col("value"), " "), lambda w: w != "")
    files.write_parquet(lines.select(F.explode(words).alias("word"), "path", "line_no").groupBy("word", "path", "line_no").agg(F.count("*").alias("count")), path)
    entries = spark.read.parquet(path)
    held = entries.groupBy("word").agg(F.count("*").alias("n"))
    share = entries.count() / 10_000
    common = F.broadcast(held.where(F.col("n") > share))
    rare = entries.join(common, "word", "left_anti").join(held.where(F.col("n") <= share), "word")
    weight = F.col("count") * F.ln(F.lit(float(lines.count())) / F.col("n"))
    return entries.join(common, "word").unionByName(rare).select("word", "path", "line_no", "count", weight.alias("weight"))


def note_search_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search index of the notes: each word with the lines that hold it and its weight there."""
    return search_index(spark, note_lines(spark, sf_dir), work_dir(spark, "note-index"))


def note_length_or_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null-safe length of each line in UTF-16 code units (0 for NULL)."""
    df = note_lines(spark, sf_dir)
    return df.select("path", "line_no", text.length_or_zero(df, "value").alias("len"))


def read_note_files(spark: SparkSession, path: str) -> DataFrame:
    """Note files read as text lines; a carriage return before the line feed is removed."""
    lines = files.read_text_lines(spark, path, line_sep="\n")
    return lines.select(F.regexp_replace("value", r"\r\z", "").alias("value"))


# Reference SQL (DuckDB dialect) over a view named note_lines.
WORD_COUNT_SQL = "SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM note_lines) GROUP BY word"
NOTE_SEARCH_INDEX_SQL = """
WITH w AS (SELECT word, path, line_no, COUNT(*) AS count
           FROM (SELECT unnest(string_split(value, ' ')) AS word, path, line_no FROM note_lines) WHERE word <> '' GROUP BY ALL)
SELECT word, path, line_no, count, count * ln((SELECT COUNT(*) FROM note_lines) / COUNT(*) OVER (PARTITION BY word)) AS weight FROM w"""
NOTE_SPLIT_ROWS_SQL = """
SELECT path, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT path, line_no, string_split(value, ' ') AS t FROM note_lines)"""
NOTE_SPLIT_COLUMNS_SQL = """
SELECT path, line_no, trim(t[1], ' ') AS col_0, trim(t[2], ' ') AS col_1, trim(t[3], ' ') AS col_2,
       trim(t[4], ' ') AS col_3, trim(t[5], ' ') AS col_4
FROM (SELECT path, line_no, string_split(value, ' ') AS t FROM note_lines)"""
NOTE_SPLIT_ARRAY_SQL = """
SELECT path, line_no, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT path, line_no, regexp_split_to_array(value, '[ \\t\\r\\n]+') AS t FROM note_lines)"""
NOTE_LENGTH_OR_ZERO_SQL = """
SELECT path, line_no, CAST(COALESCE(length(regexp_replace(value, '[\\x{10000}-\\x{10FFFF}]', '..', 'g')), 0) AS INTEGER)
  AS len FROM note_lines"""
NOTE_TEXT_READ_SQL = "SELECT regexp_replace(value, '\\r$', '') AS value FROM note_lines"
