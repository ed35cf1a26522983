"""Enum columns: text labels stored with a small integer code, any other value rejected.

Validation happens in the column that is written: an unused validating column would be
optimised away, so the strict form puts ``raise_error`` into the code column itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_of(column: Column, labels: dict[str, int]) -> Column:
    """The code of an exactly matching label, NULL for anything else (NULL included)."""
    expr = None
    for label, code in labels.items():
        cond = column == F.lit(label)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("tinyint")


def encode(df: DataFrame, column: str, labels: dict[str, int], code_column: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid rows with ``code_column``, rejected rows with the offending value)."""
    code = code_of(F.col(column), labels)
    tagged = df.withColumn(code_column, code)
    valid = tagged.where(F.col(code_column).isNotNull())
    rejected = tagged.where(F.col(code_column).isNull()).drop(code_column).withColumn(
        "rejected_value", F.col(column))
    return valid, rejected


def encode_strict(df: DataFrame, column: str, labels: dict[str, int], code_column: str) -> DataFrame:
    """Add ``code_column``; the job fails on the first value that is not a label."""
    code = code_of(F.col(column), labels)
    message = F.concat(F.lit(f"invalid value for enum column {column}: "), F.coalesce(F.col(column), F.lit("NULL")))
    return df.withColumn(code_column, F.when(code.isNotNull(), code).otherwise(F.raise_error(message)).cast("tinyint"))


def decode(column: Column, labels: dict[str, int]) -> Column:
    """Label text of a code."""
    expr = None
    for label, code in labels.items():
        cond = column == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
