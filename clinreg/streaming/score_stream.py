"""Continuous scoring of JSON scoring requests arriving as files.

The deployed model is read once when the job starts and compiled into a literal-coefficient
expression, so a newer saved version takes effect only at the next start. Each row is scored
on its own (no state), once. Accepted and rejected rows go to two partitions of one Parquet
file sink, which commits every micro-batch in its metadata log, so a stopped and restarted
job resumes where it left off with no lost or repeated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clinreg.sources.tables import SCORE_REQUESTS


def start_scoring(
    spark: SparkSession,
    source: str,
    out_dir: str,
    terms: Sequence[tuple[Sequence[int], float]],
    score_rows,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring the files at `source`, a folder or pattern, in arrival order.

    `score_rows(df, terms)` is the same row-wise scoring used in batch, so the stream and the
    batch job give the same rows.
    """
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (
        score_rows(reader.parquet(source), terms)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("accepted")
        .option("path", f"{out_dir}/scored")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_sink(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All committed rows, accepted and rejected (read through the sink's metadata log)."""
    return spark.read.schema(schema).parquet(f"{out_dir}/scored").select(*schema.names)
