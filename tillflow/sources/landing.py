"""Landing folders of delivered CSV files, read with Spark's file sources.

``list_landing`` gives the manifest (one row per file: path, base name,
byte size, delivery time) from a ``binaryFile`` listing that never reads
file contents. ``read_landing_lines`` reads the physical lines of chosen
files with the text source and numbers them from 1 per file.

Line numbers: text files carry no row index, so each line takes
``monotonically_increasing_id()`` straight off the scan, which rises by one
from line to line of an input split. The lines are written once with that id;
counts per split then give the number of each split's first line, so no line
is moved to be numbered.

A file that is gone or cannot be read to its end has no lines here. It is
found by halving the list of files where reading fails, so the others load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillflow.session import scratch_path

# Tables of up to this many input splits are sent to every task.
BROADCAST_SPLITS = 500_000


def _plain_path(col) -> F.Column:
    """File URI to a plain path; ``+`` is protected from URL decoding."""
    decoded = F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:(//)?", "")


def list_landing(spark: SparkSession, *folders: str) -> DataFrame:
    """Manifest of the files directly inside ``folders`` (globs allowed)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .option("ignoreMissingFiles", "true")
        .load(list(folders))
        .select("path", "length", "modificationTime")
    )
    path = F.regexp_replace("path", r"^file:(//)?", "")
    return files.select(
        path.alias("file_path"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.col("length").cast("long").alias("file_size"),
        F.col("modificationTime").alias("modified_at"),
    )


def literal(path: str) -> str:
    """A path whose name is plain text, for readers that take patterns."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def spool_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """Write the lines of all readable files to scratch tables, and return the tables' folders."""
    folder = scratch_path(spark, "lines")
    try:
        spark.read.text([literal(p) for p in paths]).select(
            _plain_path(F.col("_metadata.file_path")).alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("raw_line"),
        ).write.parquet(folder)
        return [folder]
    except Exception as error:
        if not re.search("PATH_NOT_FOUND|FAILED_READ_FILE|FileNotFoundException", str(error)):
            raise
        half = len(paths) // 2
        return spool_lines(spark, paths[:half]) + spool_lines(spark, paths[half:]) if half else []


def read_landing_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Physical lines of the given files: ``file_path, line_no, raw_line``, and ``chunk``.

    Lines with the same ``chunk`` follow one another in the file and in the scan.
    """
    spooled = spool_lines(spark, paths) if paths else []
    if not spooled:
        return spark.createDataFrame([], "file_path string, line_no int, raw_line string, chunk string")
    lines = spark.read.parquet(*spooled).withColumn(
        "chunk", F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start", "split")
    )
    before = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift")
    )
    few = splits.count() <= BROADCAST_SPLITS
    return lines.join(F.broadcast(splits) if few else splits, ["file_path", "split"]).select(
        "file_path", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "raw_line", *(["chunk"] if few else [])
    )


def lines_of(spark: SparkSession):
    """A reader of the landing lines of just the files a run needs."""

    def read(files: DataFrame) -> DataFrame:
        paths = [r.file_path for r in files.select("file_path").distinct().collect()]
        return read_landing_lines(spark, paths)

    return read


def landing_manifest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of manifest rows for files arriving in ``folder``."""
    reader: DataStreamReader = spark.readStream.format("binaryFile")
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = reader.schema(schema).load(folder).select("path", "length", "modificationTime")
    path = F.regexp_replace("path", r"^file:(//)?", "")
    return files.select(
        path.alias("file_path"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.col("length").cast("long").alias("file_size"),
        F.col("modificationTime").alias("modified_at"),
    )
