"""Readers for the raw inputs, always with declared schemas.

Each reader takes a path (a file or a folder of files) and returns a lazy
DataFrame.  Because the schema is declared, Spark skips schema inference,
prunes unread columns at the Parquet scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import schemas


def read_raw(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read any file format Spark supports with a declared schema."""
    reader = spark.read.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def spread_rows(df: DataFrame, tasks: int | None) -> DataFrame:
    """Deal the rows over ``tasks`` tasks before CPU-heavy work; None leaves the scan as it is.

    Parsing JSON text costs far more than reading it, and a file with a single
    row group is read by a single task.  Ask for this only for such files:
    inputs with many row groups are read in parallel without the shuffle.
    """
    return df.repartition(tasks) if tasks else df


def scan_orders(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Raw purchase records, every stored row, values exactly as stored."""
    return read_raw(spark, path, schemas.PURCHASES, fmt, options)


def scan_products(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Raw catalog documents, every stored row, unparsed."""
    return read_raw(spark, path, schemas.PRODUCT_DOCS, fmt, options)


def scan_order_feed(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Messages of the order log as a bounded table."""
    return read_raw(spark, path, schemas.ORDER_FEED, fmt, options)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a database table over JDBC into the declared columns and types.

    JDBC sources take their schema from the database, so the declared one is
    enforced after loading: columns are selected by name and cast.  For
    large tables pass ``partition_column`` (numeric) with ``bounds`` and
    ``num_partitions`` so the read is split into parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds and num_partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    loaded = reader.load()
    return loaded.select(*[loaded[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table (Hive metastore or session catalog) by name."""
    return spark.table(name)


def table_path(base_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
