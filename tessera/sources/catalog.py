"""Catalog input and output: databases, named tables over files, partition registration.

Tables are external (``LOCATION``), so dropping a name never removes data. Partitioned tables
over existing folders stay empty until their partitions are registered, which
:func:`publish_snapshot` does with an explicit location per partition.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Characters Spark escapes as %XX in partition folder names (besides control characters).
PARTITION_ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


def escape_partition_value(value: str) -> str:
    """The folder-name form of a partition value, as Spark writes it."""
    out = []
    for ch in value:
        if ch in PARTITION_ESCAPED or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


#: Holds the partition values of a row if one of them is too long for a folder name, else NULL.
LONG_VALUES = StructField("_long_partition_values", ArrayType(StringType()))

#: A folder name has at most 255 bytes, and escaping makes three bytes of one.
FOLDER_TEXT_BYTES = 64


def fit_folder_names(rows: DataFrame, names) -> DataFrame:
    """Put a hash in place of text in the partition columns that is too long to name a folder.

    The text itself goes to the column ``LONG_VALUES``; :func:`whole_values` puts it back after a read.
    """
    text = [n for n in names if rows.schema[n].dataType == StringType()]
    too_long = {n: F.octet_length(n) > FOLDER_TEXT_BYTES for n in text}
    kept = F.when(reduce(or_, too_long.values(), F.lit(False)), F.array(*[F.col(n).cast("string") for n in names]))
    return rows.withColumns({LONG_VALUES.name: kept.cast(LONG_VALUES.dataType)} | {
        n: F.when(long, F.concat(F.lit("sha256-"), F.sha2(n, 256))).otherwise(F.col(n)) for n, long in too_long.items()})


def whole_values(rows: DataFrame, names) -> DataFrame:
    """The text of the partition columns as it was written; a folder's NULL was empty text."""
    return rows.withColumns({n: F.coalesce(F.get(LONG_VALUES.name, F.lit(i)), n, F.lit("")) for i, n in enumerate(names)
                             if rows.schema[n].dataType == StringType()}).drop(LONG_VALUES.name)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def drop_external_table(spark: SparkSession, database: str, table: str) -> None:
    """Forget a table name before re-creating it; refuses to drop a managed table.

    Dropping an external table removes only the catalog entry, never its files. A managed table
    of the same name would lose its data, so that case is an error instead.
    """
    qualified = f"{database}.{table}"
    if not spark.catalog.tableExists(qualified):
        return
    kind = spark.catalog.getTable(qualified).tableType
    if kind != "EXTERNAL":
        raise RuntimeError(f"{qualified} exists as a {kind.lower()} table; refusing to replace it")
    spark.sql(f"DROP TABLE {_quote(database)}.{_quote(table)}")


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def _literal(value) -> str:
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _replace_view(spark: SparkSession, database: str, name: str, select: str) -> None:
    """Point a view at a new query in one statement; an external table of that name is forgotten first."""
    qualified = f"{database}.{name}"
    if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType != "VIEW":
        drop_external_table(spark, database, name)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(database)}.{_quote(name)} AS {select}")


def publish_snapshot(spark: SparkSession, database: str, name: str, location: str, schema: StructType,
                     partition_fields, partitions, replaces: str | None = None) -> str:
    """Make ``database.name`` show exactly the given partition folders, without a gap for readers.

    ``partitions`` lists (partition values, folder) pairs. They are registered in a new external
    table of their own, and then the view ``name`` is pointed at it in one statement, so a reader
    finds the old snapshot or the new one, whole. The catalog holds empty text as NULL and long text as a
    hash (see :func:`fit_folder_names`); the view turns both back. Returns the new table's name; pass it as ``replaces`` next time to forget it.
    """
    ensure_database(spark, database)
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    qualified = f"{_quote(database)}.{_quote(table)}"
    data = [f for f in schema.fields if f.name not in partition_fields]
    parts = [schema[p] for p in partition_fields]
    spark.sql(
        f"CREATE TABLE {qualified} ({_ddl(StructType([*data, LONG_VALUES, *parts]))}) USING parquet "
        f"PARTITIONED BY ({', '.join(_quote(p) for p in partition_fields)}) LOCATION {_literal(location)}"
    )
    specs = []
    for values, folder in partitions:
        assignment = ", ".join(f"{_quote(n)} = {_literal(v) if v != '' else 'NULL'}" for n, v in zip(partition_fields, values))
        specs.append(f"PARTITION ({assignment}) LOCATION {_literal(folder)}")
    for start in range(0, len(specs), 500):
        spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {' '.join(specs[start:start + 500])}")
    text = {f.name: i for i, f in enumerate(parts) if f.dataType == StringType()}
    columns = [f"coalesce(get({LONG_VALUES.name}, {text[c]}), {_quote(c)}, '') AS {_quote(c)}" if c in text else _quote(c) for c in schema.fieldNames()]
    _replace_view(spark, database, name, f"SELECT {', '.join(columns)} FROM {qualified}")
    if replaces:
        drop_external_table(spark, database, replaces)
    return table


def split_partition_path(path: Column, names) -> list[Column]:
    """Split ``a/b`` partition paths into named columns; a path with another part count fails."""
    parts = F.split(path, "/", -1)
    ok = F.size(parts) == len(names)
    bad = F.raise_error(F.concat(F.lit("partition path has the wrong number of parts: "), path))
    return [F.when(ok, F.get(parts, i)).otherwise(bad).alias(n) for i, n in enumerate(names)]


def create_table_as(spark: SparkSession, database: str, table: str, schema: StructType,
                    location: str | None = None, fmt: str = "parquet") -> str:
    """Create ``database.table`` with the schema over ``location`` (replacing an older external
    definition of the name)."""
    ensure_database(spark, database)
    name = f"{_quote(database)}.{_quote(table)}"
    drop_external_table(spark, database, table)
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt}{where}")
    return name


def insert_into(df: DataFrame, qualified: str, overwrite: bool = False) -> None:
    """Insert rows through the catalog (columns matched by position, as SQL INSERT does)."""
    df.write.insertInto(qualified, overwrite=overwrite)


def create_text_table(spark: SparkSession, database: str, table: str, schema: StructType,
                      location: str, sep: str) -> str:
    """Declare a delimited-text table over existing files; short rows pad with NULL.

    The lines are a table of their own (``<table>_lines``), and ``table`` is a view that splits
    them, so empty text between or after separators stays empty text.
    """
    lines = create_table_as(spark, database, f"{table}_lines", StructType([StructField("value", StringType())]),
                            location, "text OPTIONS (lineSep '\\n')")
    parts = f"split(value, {_literal(chr(92) + 'Q' + sep + chr(92) + 'E')}, -1)"
    columns = [f"try_cast(get({parts}, {i}) AS {f.dataType.simpleString()}) AS {_quote(f.name)}" for i, f in enumerate(schema.fields)]
    _replace_view(spark, database, table, f"SELECT {', '.join(columns)} FROM {lines}")
    return f"{_quote(database)}.{_quote(table)}"


def list_databases(spark: SparkSession) -> list[str]:
    return [d.name for d in spark.catalog.listDatabases()]
