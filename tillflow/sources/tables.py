"""Read the tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tillflow.session import utc_session


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table without rows, which Spark plans away wherever it is joined or added."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None, optional: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as ``schema``; an ``optional`` table that is missing reads as empty."""
    utc_session(spark)
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as error:
        if not optional or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty(spark, schema)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset at ``path``; a missing one reads as empty with ``schema``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty(spark, schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``."""
    try:
        spark.read.schema("any string").parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
