"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructField, StructType

from tillflow.session import checkpoint_root, scratch_path
from tillflow.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, as it is."""
    return spark.read.parquet(table_path(folder, name))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text")
    )


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the rows that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """At most ``limit`` ids, the same ones on every run whatever the partitioning."""
    return rows.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(limit)


def map_texts(
    rows: DataFrame,
    columns: str,
    make: Callable[[], Callable[[list[str]], dict[str, list]]],
) -> DataFrame:
    """Add ``columns`` (DDL) computed from whole texts, one Arrow batch at a time.

    ``rows`` has the columns ``doc_id`` and ``text``. ``make`` runs once per
    task and returns the function from a list of texts to the new columns.
    """
    added = StructType.fromDDL(columns)
    schema = StructType([StructField("doc_id", rows.schema["doc_id"].dataType), *added.fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compute = make()
        for batch in batches:
            out = compute(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | {
                f.name: pd.Series(out[f.name], index=batch.index, dtype=object if not out[f.name] else None)
                for f in added.fields
            })

    return rows.select("doc_id", "text").mapInPandas(run, schema)


def settle(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep it in the shared checkpoint folder, so a lost executor costs no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Like ``settle``, but as a Parquet table in the shared folder, compressed by ``codec`` if one is named."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, from 0 in the given order within a row's group, and ``n``, the size of the group.

    All rows are sorted together over as many tasks as there are partitions,
    so no task holds a whole group. Null is a group of its own.
    """
    placed = store(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_id", F.monotonically_increasing_id())
    ).withColumn("_run", F.shiftright("_id", 33))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(F.col(group).alias("_group"), F.col("_run").alias("_part")).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")
    ).select(
        "_group", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("n"),
    )
    same = placed[group].eqNullSafe(runs["_group"]) & (placed["_run"] == runs["_part"])
    return placed.join(runs, same).withColumn("position", F.col("_id") + F.col("_shift")).drop(
        "_id", "_run", "_group", "_part", "_shift"
    )
