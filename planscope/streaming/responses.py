"""Structured Streaming versions of the landing jobs.

Responses arrive as Parquet files in landing order. Each job is a streaming
query whose progress lives in a checkpoint folder; sinks are written per
micro-batch into a partition named by the batch id with dynamic overwrite,
so a batch replayed after a failure replaces its own output and nothing is
written twice. Sinks read back as ordinary tables.

State kept by Spark (de-duplication of response ids, page-key aggregates,
hourly windows) lives in the state store; on a cluster use the RocksDB
provider so state can outgrow executor memory.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from planscope.operators import flatten as FL
from planscope.operators import paging as P
from planscope.operators.responses import COLLECTION, OK, PAGE, good_responses, plans_of, with_outcome
from planscope.plans.incremental import OfferStore, offer_versions

_PAGE_SCHEMA = "run_id long, countyfips string, state string, zipcode string, year int, page_offset long"
LANDED_SCHEMA = f"response_id long, {_PAGE_SCHEMA}, attempt int, status int, outcome string, fetched_at timestamp, landed_at timestamp"
PROGRESS_SCHEMA = f"{_PAGE_SCHEMA}, has_good boolean, last_attempt int, n_plans int, total long, batch_id int"
WINDOW_SCHEMA = "window_start timestamp, n_responses long, n_good long, batch_id int"
LANDED_COLUMNS = ["response_id", "run_id", "countyfips", "state", "zipcode", "year", "page_offset", "attempt",
                  "status", "outcome", "fetched_at", "landed_at"]


def response_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Landed response files under ``path`` (a folder or a glob) as a stream."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing a previous attempt."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The rows written so far under ``path``; before the first one, an empty table of ``schema``, or None without it."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema) if schema else None
        raise


def run_to_end(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append") -> StreamingQuery:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    q = w.foreachBatch(batch_fn).start()
    q.awaitTermination()
    return q


class LandResponses:
    """Land each distinct response once: ok pages (with bodies) and failures in separate sinks."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.ok_path, self.failed_path, self.checkpoint = f"{self.root}/ok", f"{self.root}/failed", f"{self.root}/_checkpoint"

    def run(self, stream: DataFrame) -> None:
        classified = with_outcome(stream).drop("doc").dropDuplicates(["response_id"])

        def batch(df: DataFrame, batch_id: int) -> None:
            df.persist(StorageLevel.DISK_ONLY)  # a batch may hold more text than executors have memory
            write_batch(df.where(F.col("outcome") == OK), self.ok_path, batch_id)
            write_batch(df.where(F.col("outcome") != OK).drop("body"), self.failed_path, batch_id)
            df.unpersist()
        run_to_end(classified, self.checkpoint, batch)

    def table(self, spark: SparkSession) -> DataFrame:
        good, failed = (read_batches(spark, path, LANDED_SCHEMA).select(*LANDED_COLUMNS) for path in (self.ok_path, self.failed_path))
        return good.unionByName(failed)


class CollectionProgress:
    """Live per-page state (streaming aggregate) and the per-collection summary derived from it."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.pages_path, self.checkpoint = f"{self.root}/pages", f"{self.root}/_checkpoint"

    def run(self, stream: DataFrame) -> None:
        pages = P.page_states(P.response_facts(stream))
        run_to_end(pages, self.checkpoint, lambda df, i: write_batch(df, self.pages_path, i), output_mode="update")

    def table(self, spark: SparkSession) -> DataFrame:
        log = read_batches(spark, self.pages_path, PROGRESS_SCHEMA)
        latest = log.withColumn("__r", F.row_number().over(Window.partitionBy(*PAGE).orderBy(F.desc("batch_id"))))
        pages = latest.where("__r = 1").drop("__r", "batch_id")
        return P.collection_states(pages).select(*COLLECTION, "n_pages", "n_plans", "last_total", "failed_offsets", "complete")


class FailureWindows:
    """Good and failed fetches per UTC hour of fetch time; a copy counts once, if it lands within a day of its window."""

    def __init__(self, root: str, lateness: str = "24 hours"):
        self.root, self.lateness = root.rstrip("/"), lateness
        self.path, self.checkpoint = f"{self.root}/windows", f"{self.root}/_checkpoint"

    def run(self, stream: DataFrame) -> None:
        r = with_outcome(stream).drop("doc", "body").withColumn("w", F.window("fetched_at", "1 hour"))
        on_time = r.where(F.col("landed_at") < F.col("w.end") + F.expr(f"INTERVAL {self.lateness}"))
        deduped = on_time.withWatermark("fetched_at", "25 hours").dropDuplicatesWithinWatermark(["response_id"])
        agg = deduped.groupBy("w").agg(F.count(F.lit(1)).alias("n_responses"), F.count_if(F.col("outcome") == OK).alias("n_good"))
        out = agg.select(F.col("w.start").alias("window_start"), "n_responses", "n_good")
        run_to_end(out, self.checkpoint, lambda df, i: write_batch(df, self.path, i), output_mode="update")

    def table(self, spark: SparkSession) -> DataFrame:
        log = read_batches(spark, self.path, WINDOW_SCHEMA)
        w = Window.partitionBy("window_start").orderBy(F.desc("batch_id"))
        last = log.withColumn("__r", F.row_number().over(w)).where("__r = 1")
        return last.select("window_start", "n_responses", "n_good", (F.col("n_responses") - F.col("n_good")).alias("n_failed"))


class UpsertOffers:
    """Merge each micro-batch's plan versions into a stored current-offers table."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.store, self.checkpoint = OfferStore(spark, f"{self.root}/offers"), f"{self.root}/_checkpoint"

    def run(self, stream: DataFrame) -> None:
        def batch(df: DataFrame, batch_id: int) -> None:
            self.store.merge(offer_versions(df))
        run_to_end(stream, self.checkpoint, batch)

    def table(self) -> DataFrame:
        from planscope.plans.incremental import OFFER_COLUMNS, OFFER_KEY
        return self.store.current().select(*OFFER_KEY, *OFFER_COLUMNS)


class FlattenBenefits:
    """Append benefit rows as pages arrive; each page key is flattened once, from its first landed good response."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.rows_path, self.keys_path, self.checkpoint = f"{self.root}/benefits", f"{self.root}/page_keys", f"{self.root}/_checkpoint"

    def run(self, stream: DataFrame) -> None:
        spark = stream.sparkSession

        def batch(df: DataFrame, batch_id: int) -> None:
            g = good_responses(df).select(*PAGE, "landed_at", "response_id",
                                          F.transform(plans_of("doc"), FL.benefit_payload).alias("plans"))
            w = Window.partitionBy(*PAGE).orderBy("landed_at", "response_id")
            first = g.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")
            seen = read_batches(spark, self.keys_path)
            if seen is not None:
                from planscope.operators.responses import null_safe_join
                first = null_safe_join(first, seen.where(F.col("batch_id") < batch_id).select(*PAGE), PAGE, "left_anti")
            first = first.persist(StorageLevel.DISK_ONLY)
            write_batch(FL.benefit_rows(first), self.rows_path, batch_id)
            write_batch(first.select(*PAGE), self.keys_path, batch_id)
            first.unpersist()
        run_to_end(stream, self.checkpoint, batch)

    def table(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.rows_path, FL.BENEFIT_SCHEMA).drop("batch_id")
