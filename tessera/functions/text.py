"""Text expressions: splitting, null-safe UTF-16 length, UTF-8 decoding of binary payloads."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# White space that separates tokens: space, tab, carriage return, line feed.
WHITESPACE_RUN = "[ \t\r\n]+"


def split_literal(text: Column, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty tokens at both ends."""
    return F.split(text, re.escape(separator), -1)


def split_whitespace(text: Column) -> Column:
    """Split at each maximal run of white space; leading or trailing runs give empty tokens."""
    return F.split(text, WHITESPACE_RUN, -1)


def token_columns(text: Column, separator: str, width: int, prefix: str = "col_") -> list[Column]:
    """``width`` columns ``col_0..``: token i with surrounding spaces trimmed, NULL past the end."""
    parts = split_literal(text, separator)
    return [F.trim(F.get(parts, i)).alias(f"{prefix}{i}") for i in range(width)]


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units (characters beyond the Basic Multilingual Plane count 2); NULL gives 0."""
    return F.coalesce((F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int"), F.lit(0))


def length_or_zero(df: DataFrame, column: str) -> Column:
    """:func:`utf16_length` of a column of one primitive type; arrays, maps and structs are rejected.

    Non-string primitives are measured by their text form.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        raise TypeError(f"length takes one primitive argument, not {dtype.simpleString()}")
    return utf16_length(F.col(column).cast("string"))


def utf8_text(binary: Column) -> Column:
    """Binary payload decoded as UTF-8; each invalid byte sequence becomes U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def register_length_function(spark, name: str = "length_or_zero") -> None:
    """Register :func:`utf16_length` as a SQL function ``name(text)`` for use in SQL statements.

    It is a SQL function (evaluated in the JVM, no Python). Its parameter is declared as a
    string, so SQL casts primitive arguments to text; the DataFrame form
    :func:`length_or_zero` additionally rejects arrays, maps and structs by type.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS INT "
        "RETURN coalesce(CAST(octet_length(encode(value, 'UTF-16BE')) / 2 AS INT), 0)"
    )
