"""File input and output: text lines, delimited text, CSV, JSON lines, Parquet and ORC.

Every function takes its paths as arguments. Round trips are written so that reading back
loses nothing: declared schemas instead of inference, microsecond timestamp formats, and an
explicit marker for NULL in text formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Marker for NULL in CSV, so that NULL and empty text stay apart on a round trip.
CSV_NULL = "\\N"

# Timestamp text format that keeps microseconds (the CSV/JSON default drops them).
MICROS_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MICROS_TS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_text_lines(spark: SparkSession, path: str, line_sep: str | None = None,
                    with_file: bool = False) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``).

    ``line_sep`` fixes the separator; by default Spark splits on ``\\n``, ``\\r\\n`` and ``\\r``.
    ``with_file`` adds ``source_file`` with the path each line came from.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(path)
    if with_file:
        df = df.withColumn("source_file", F.input_file_name())
    return df


def write_text(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write a single string column as text lines, each ended by ``\\n``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("lineSep", "\n").text(path)


def write_delimited(df: DataFrame, path: str, columns, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write the columns as ``sep``-joined lines without a header (the classic report format)."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("value")
    write_text(df.select(line), path, mode=mode)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Read ``sep``-joined lines (no header, no quoting) into typed columns of ``schema``."""
    parts = F.split(F.col("value"), sep, -1)
    cols = [F.get(parts, i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return spark.read.option("lineSep", "\n").text(path).select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header; NULL is written as ``\\N`` and empty text as ``""``.

    Text that starts with a backslash gets one more, so that it can't be taken for the NULL marker.
    """
    marked = {f.name: F.when(F.col(f.name).startswith("\\"), F.concat(F.lit("\\"), f.name)).otherwise(F.col(f.name))
              for f in df.schema if f.dataType.typeName() == "string"}
    (df.withColumns(marked).write.mode(mode)
       .option("header", True)
       .option("timestampFormat", MICROS_TS_FORMAT)
       .option("timestampNTZFormat", MICROS_TS_NTZ_FORMAT)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", '""')
       .option("nullValue", CSV_NULL)
       .option("escapeQuotes", True)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    rows = (spark.read
            .option("header", True)
            .option("timestampFormat", MICROS_TS_FORMAT)
            .option("timestampNTZFormat", MICROS_TS_NTZ_FORMAT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .option("nullValue", CSV_NULL)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path))
    return rows.withColumns({f.name: F.when(F.col(f.name).startswith("\\"), F.substr(f.name, F.lit(2))).otherwise(F.col(f.name))
                             for f in schema if f.dataType.typeName() == "string"})


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; NULL fields are written as ``null`` rather than dropped."""
    (df.write.mode(mode)
       .option("ignoreNullFields", False)
       .option("timestampFormat", MICROS_TS_FORMAT)
       .option("timestampNTZFormat", MICROS_TS_NTZ_FORMAT)
       .json(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema (never inferred, so types are exact)."""
    return (spark.read
            .option("timestampFormat", MICROS_TS_FORMAT)
            .option("timestampNTZFormat", MICROS_TS_NTZ_FORMAT)
            .option("mode", "FAILFAST")
            .schema(schema)
            .json(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).orc(path)


def read_partition_glob(spark: SparkSession, base_path: str, pattern: str, fmt: str = "parquet") -> DataFrame:
    """Read partition folders matching a glob below ``base_path``, keeping partition columns.

    Without ``basePath`` a glob read loses the ``name=value`` folder columns.
    """
    return spark.read.format(fmt).option("basePath", base_path).load(f"{base_path.rstrip('/')}/{pattern}")


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a glob; reading a pattern without matches fails."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))
