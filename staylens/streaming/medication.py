"""Running medication-event aggregates over emar arriving as a stream of files.

The stream is read with emar's declared schema. Per micro-batch, Spark's
stateful aggregation emits the updated running totals of the admissions the
batch touched (update mode); ``foreachBatch`` writes them to a results
table under the batch id. The file source's checkpointed log guarantees a
file is counted once across restarts; a replayed batch writes identical
rows under the same batch id, so the newest row per admission is the
current total either way. No watermark is set, so late rows always count.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.time import elapsed, interval_seconds
from staylens.sources.schemas import schema_of
from staylens.sources.tables import table_path


def emar_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """The files of the emar table as a stream, under the declared schema.

    The table may be a folder of part files, or a single file; Spark streams folders only, so a
    single file is picked out of its folder by its exact name.
    """
    path = table_path(source_dir, "emar")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").take(1)
    reader = spark.readStream.schema(schema_of("emar")).option("maxFilesPerTrigger", files_per_batch)
    if files and files[0]["path"].endswith("/emar.parquet"):
        return reader.option("pathGlobFilter", "emar.parquet").parquet(source_dir)
    return reader.parquet(path)


def count_aggregates() -> list[Column]:
    given = F.coalesce(F.col("event_txt").isin(list(presets.GIVEN_EVENTS)), F.lit(False))
    return [F.count(F.lit(1)).alias("events"), F.count_if(given).alias("given")]


def timing_aggregates() -> list[Column]:
    delay = interval_seconds(elapsed("scheduletime", "chart_time"))
    lag = F.when(F.col("storetime") > F.col("chart_time"), interval_seconds(elapsed("chart_time", "storetime")))
    return [F.sum(delay).alias("delay_seconds"), F.sum(lag).alias("lag_seconds")]


def running_totals(events: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Totals per admission; events without an admission don't count."""
    return events.filter(F.col("admission_id").isNotNull()).groupBy("admission_id").agg(*aggregates)


def run_running_totals(totals: DataFrame, folder: str) -> DataFrame:
    """Brings the totals of a stream up to date and returns the newest ones per admission.

    Results and checkpoint lie side by side in ``folder``, so a restart, in whatever application,
    goes on where the results end.
    """
    results = f"{folder}/results"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{results}/batch_id={batch_id}")

    query = totals.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
    query.foreachBatch(keep).trigger(availableNow=True).start().awaitTermination()
    spark = totals.sparkSession
    columns = [c for c in totals.columns if c != "admission_id"]
    try:
        log = spark.read.schema(totals.schema.add("batch_id", "long")).parquet(results)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], totals.schema)
    latest = log.groupBy("admission_id").agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("newest"))
    return latest.select("admission_id", "newest.*")
