"""Catalog registration: external Parquet tables, discovered tables and views."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Types of Parquet files that scans read as a wider declared type.
READ_AS = {
    "tinyint": ["smallint", "int", "bigint", "double"],
    "smallint": ["int", "bigint", "double"],
    "int": ["bigint", "double"],
    "float": ["double"],
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _ensure_database(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")


def register_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: list[str] | None = None
) -> DataFrame:
    """Drop and recreate an external Parquet table over `path`.

    Scans of the table see only the declared columns. Partitioned tables have
    their partition folders recovered so that existing data is visible at once.
    """
    _ensure_database(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _partition_columns(df: DataFrame, root: str) -> list[str]:
    """Partition columns from the key=value folders below `root` of one input file."""
    files = df.inputFiles()
    if not files:
        return []
    root = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    rel = files[0].split(":", 1)[-1].lstrip("/")
    rel = rel[len(root):] if rel.startswith(root) else rel
    return [seg.split("=", 1)[0] for seg in rel.strip("/").split("/")[:-1] if "=" in seg]


def _common_type(name: str, a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that reads values stored as either."""
    if a == b or b.simpleString() in READ_AS.get(a.simpleString(), []):
        return b
    if a.simpleString() in READ_AS.get(b.simpleString(), []):
        return a
    raise ValueError(f"column {name} is {a.simpleString()} in some files and {b.simpleString()} in others")


def _widened(schema: T.StructType, other: T.StructType) -> T.StructType:
    """Columns of both schemas, in the order of the first, each wide enough for both."""
    others = {f.name: f.dataType for f in other.fields}
    fields = [T.StructField(f.name, _common_type(f.name, f.dataType, others.pop(f.name, f.dataType))) for f in schema.fields]
    return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in other.fields if f.name in others])


def _footers(spark: SparkSession, *paths: str) -> T.StructType | None:
    """Schema merged on the cluster from the footers of Parquet files; None if their types differ."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*paths).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _merged_schema(spark: SparkSession, files: list[str]) -> T.StructType:
    """Common schema of Parquet files in order of delivery. Files whose types differ are halved, so
    the number of reads follows the number of type changes."""
    schema = _footers(spark, *files)
    if schema is not None:
        return schema
    half = len(files) // 2
    return _widened(_merged_schema(spark, files[:half]), _merged_schema(spark, files[half:]))


def _found_schema(spark: SparkSession, path: str, parts: list[str]) -> T.StructType:
    """Data columns of all Parquet files below `path`."""
    schema = _footers(spark, path)
    if schema is None:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
        schema = _merged_schema(spark, [r.path for r in files.select("path", "modificationTime").orderBy("modificationTime", "path").collect()])
    return T.StructType([f for f in schema.fields if f.name not in parts])


def discover_table(spark: SparkSession, name: str, path: str, format: str = "parquet") -> DataFrame:
    """Infer a table from the files under `path` and register or update it.

    The schema is merged over all files, so columns that appear in newer files are added, and a
    number column that newer files store in a wider type is widened for the whole table (an
    external table is declared anew for that; its files stay). Types without a common one raise a
    ValueError that names the column. Partition folders are discovered and recovered; partition
    columns are text, so a later folder may hold any value.
    """
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    found = reader.load(path)
    parts = _partition_columns(found, path)
    if format == "parquet":
        schema = _found_schema(spark, path, parts)
    else:
        schema = T.StructType([f for f in found.schema.fields if f.name not in parts])
    declare = True
    if spark.catalog.tableExists(name):
        known = T.StructType([f for f in spark.table(name).schema.fields if f.name not in parts])
        if format == "parquet":
            schema = _widened(known, schema)
        new = [f for f in schema.fields if f.name not in known.names]
        declare = format == "parquet" and any(schema[f.name].dataType != f.dataType for f in known.fields)
        if declare and spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} owns its files, so its columns can't be declared anew")
        if declare:
            spark.sql(f"DROP TABLE {name}")
        elif new:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_ddl(T.StructType(new))})")
    if declare:
        _ensure_database(spark, name)
        columns = T.StructType(schema.fields + [T.StructField(p, T.StringType()) for p in parts])
        opts = " OPTIONS (header 'true')" if format == "csv" else ""
        spark.sql(
            f"CREATE TABLE {name} ({_ddl(columns)}) USING {format}{opts}"
            + (f" PARTITIONED BY ({', '.join(parts)})" if parts else "")
            + f" LOCATION '{path}'"
        )
    if parts:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Create or replace one temporary view per DataFrame; returns the names
    registered, read back from the catalog."""
    for view_name, df in views.items():
        df.createOrReplaceTempView(view_name)
    listed = spark.sql("SHOW VIEWS").filter("isTemporary")
    return listed.filter(listed.viewName.isin(list(views))).select(listed.viewName.alias("view_name"))
