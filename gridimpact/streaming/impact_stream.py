"""Event-versus-baseline summaries maintained by Structured Streaming.

The stream keeps per-key cohort sums and counts as aggregation state in its checkpoint. Every
micro-batch publishes the keys it changed (update mode) as one partition ``epoch=<id>`` of an
updates table, written with dynamic partition overwrite: a restart that replays an epoch
rewrites that epoch's partition instead of adding to it, so nothing is counted twice. The
current summary is, per key, its row from the latest epoch. There is no watermark: files that
arrive late, however late, still land in the right cohort, and the state stays one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridimpact.operators import cohort
from gridimpact.operators.readings import load_readings, price_readings
from gridimpact.sources.tables import LOAD_SCHEMA, PRICE_SCHEMA
from gridimpact.study import DEFAULT_STUDY, Study


def read_arrivals(spark: SparkSession, landing_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_impact_stream(readings: DataFrame, keys: Sequence[str], measures: Sequence[str], updates_dir: str,
                        checkpoint_dir: str, study: Study = DEFAULT_STUDY, name: str | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start the stateful aggregation; each epoch writes its changed keys under ``updates_dir``.

    ``state_partitions`` sets how many partitions hold the aggregation state (default: the
    cluster's parallelism). A stream fixes it at its first start and keeps it in its checkpoint;
    restarts reuse the stored value.
    """
    spark = readings.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    state = cohort.cohort_state(readings, keys, measures, study)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(updates_dir)
        )

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    if name:
        writer = writer.queryName(name)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def latest_rows(spark: SparkSession, updates_dir: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per key, its row from the latest epoch that changed it; no rows if no epoch changed any."""
    values = cohort.state_columns(measures)
    schema = [*(f"{k} string" for k in keys), *(f"{c} {'double' if c.endswith('_sum_large') else 'long'}" for c in values), "epoch long"]
    updates = spark.read.schema(", ".join(schema)).parquet(updates_dir)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def start_nodal_stream(spark: SparkSession, landing_dir: str, updates_dir: str, checkpoint_dir: str,
                       study: Study = DEFAULT_STUDY) -> StreamingQuery:
    readings = price_readings(read_arrivals(spark, landing_dir, PRICE_SCHEMA))
    return start_impact_stream(readings, cohort.NODE_KEYS, cohort.PRICE_MEASURES, updates_dir, checkpoint_dir, study)


def start_load_stream(spark: SparkSession, landing_dir: str, updates_dir: str, checkpoint_dir: str,
                      study: Study = DEFAULT_STUDY) -> StreamingQuery:
    readings = load_readings(read_arrivals(spark, landing_dir, LOAD_SCHEMA))
    return start_impact_stream(readings, cohort.LOAD_KEYS, cohort.LOAD_MEASURES, updates_dir, checkpoint_dir, study)


def nodal_summary_from_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    return cohort.nodal_from_state(latest_rows(spark, updates_dir, cohort.NODE_KEYS, cohort.PRICE_MEASURES))


def load_summary_from_updates(spark: SparkSession, updates_dir: str) -> DataFrame:
    return cohort.load_from_state(latest_rows(spark, updates_dir, cohort.LOAD_KEYS, cohort.LOAD_MEASURES))
