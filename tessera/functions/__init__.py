"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst substitutes a projected expression into every filter and projection that refers to
    it, so a costly expression (a split, a regular expression) used by many later expressions
    would run once per use. Producing the values from a one-element ``inline`` generator keeps a
    single evaluation per row while staying inside whole-stage code generation.
    """
    return df.select("*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))))
