"""Typed access to the raw tables of one table folder.

Each table is a Parquet dataset ``<root>/<name>.parquet`` read with its declared
schema, so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleethealth import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (or the file's, if undeclared)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int = 100) -> DataFrame:
    """The files of one raw table as a stream, oldest first."""
    table = f"{root.rstrip('/')}/{name}.parquet"
    files = spark.readStream.schema(schemas.RAW_TABLES[name]).option("maxFilesPerTrigger", str(files_per_trigger))
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return files.parquet(table)
    # A stream reads folders only, so a table of one file is picked from the folder around it.
    return files.option("pathGlobFilter", f"{name}.parquet").parquet(root)


class Tables:
    """Lazy accessor: ``Tables(spark, root).equipment`` reads ``equipment``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def registry(equipment: DataFrame) -> DataFrame:
    """The asset registry with one row per equipment_id.

    Rows that share an equipment_id are exact copies, so any one of them stands
    for the asset. This is a partial (map-side) aggregation on the id, hash
    partitioned by equipment_id, which later joins on the id reuse.
    """
    return equipment.filter("equipment_id IS NOT NULL").dropDuplicates(["equipment_id"])
