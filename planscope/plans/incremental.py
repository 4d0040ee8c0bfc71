"""Incremental jobs over a growing landing table: flatten new pages, merge offers.

State lives in folders the caller names (on a cluster: under the shared
folder). Writes are idempotent per increment, and a checkpoint is stored only
after the rows it covers are written, so a job stopped at any point can be
re-run without losing or repeating rows.
"""
from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators import flatten as FL
from planscope.operators.responses import PAGE, PLACE, good_responses, plans_of
from planscope.operators.versions import good_plan_rows, version_order
from planscope.session import shared_folder
from planscope.sources.tables import plan_responses

OFFER_KEY = [*PLACE, "plan_id"]
OFFER_COLUMNS = ["plan_name", "premium", "metal_level", "design_type", "run_id", "fetched_at", "first_seen_at"]


def new_pages(responses: DataFrame, after: datetime | None, payload=None) -> DataFrame:
    """Pages first landed after ``after``: page keys with a good response landed after it and none before.

    Each such key's page is its greatest-attempt (then response_id) good
    response landed after ``after``. ``payload`` maps each plan, as in
    :func:`planscope.plans.tables.page_plans`.
    """
    plans = plans_of("doc")
    if payload is not None:
        plans = F.transform(plans, payload)
    g = good_responses(responses).select(*PAGE, "attempt", "response_id", "landed_at", plans.alias("plans"))
    if after is None:
        fresh = g
    else:
        old = F.max((F.col("landed_at") <= F.lit(after)).cast("int")).over(Window.partitionBy(*PAGE))
        fresh = g.withColumn("__old", old).where((F.col("__old") == 0) & (F.col("landed_at") > F.lit(after))).drop("__old")
    w = Window.partitionBy(*PAGE).orderBy(F.col("attempt").desc(), F.col("response_id").desc())
    return fresh.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def benefits_since(responses: DataFrame, after: datetime | None) -> DataFrame:
    """Benefit rows of the pages first landed after ``after``."""
    return FL.benefit_rows(new_pages(responses, after, FL.benefit_payload))


def incremental_flatten_benefits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Benefit rows of all increments so far; adds the pages landed since the last call with the same ``out_dir``."""
    out = out_dir or shared_folder(spark, "benefit-increments")
    job = IncrementalBenefits(spark, f"{out}/benefits", f"{out}/checkpoints")
    job.run(plan_responses(spark, data_dir))
    return job.table()


class IncrementalBenefits:
    """Append benefit rows of newly landed pages to ``table_dir``; keep checkpoints in ``state_dir``.

    Each increment is written to its own partition, named by the checkpoint
    it starts from, with dynamic partition overwrite: re-running an increment
    after a stop replaces that partition instead of adding rows twice.
    """

    def __init__(self, spark: SparkSession, table_dir: str, state_dir: str):
        self.spark, self.table_dir, self.state_dir = spark, table_dir, state_dir

    def checkpoint(self) -> datetime | None:
        try:
            row = self.spark.read.parquet(self.state_dir).agg(F.max("landed_at")).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return row[0] if row else None

    def run(self, responses: DataFrame) -> datetime | None:
        """Process one increment; return the new checkpoint."""
        start = self.checkpoint()
        label = "start" if start is None else start.isoformat()
        rows = benefits_since(responses, start).withColumn("increment_from", F.lit(label))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("increment_from").parquet(self.table_dir))
        read = responses if start is None else responses.where(F.col("landed_at") > F.lit(start))
        new = read.agg(F.max("landed_at")).first()[0]
        if new is not None:
            self.spark.createDataFrame([(new,)], "landed_at timestamp").write.mode("append").parquet(self.state_dir)
        return new if new is not None else start

    def table(self) -> DataFrame:
        return self.spark.read.schema(FL.BENEFIT_SCHEMA).parquet(self.table_dir).drop("increment_from")


def offer_versions(responses: DataFrame) -> DataFrame:
    """Every version of every offer (plan rows of good responses with a string id)."""
    rows = good_plan_rows(responses, lambda p: F.struct(
        J.text(p, "id").alias("plan_id"), J.text(p, "name").alias("plan_name"), J.num(p, "premium").alias("premium"),
        J.text(p, "metal_level").alias("metal_level"), J.text(p, "design_type").alias("design_type")))
    return rows.select(*PLACE, "plan.*", "run_id", "fetched_at", "response_id", "position").where(
        F.col("plan_id").isNotNull()).withColumn("first_seen_at", F.col("fetched_at"))


def merge_offers(current: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Merge offer versions into a current-offers table (same columns, plus the version order).

    A key keeps its newest version (fetched_at, then response_id, then lowest
    position) and its earliest first_seen_at; keys absent from ``versions``
    are kept unchanged.
    """
    both = versions if current is None else current.unionByName(versions)
    payload = F.struct(*[c for c in OFFER_COLUMNS if c != "first_seen_at"], "response_id", "position")
    merged = both.groupBy(*OFFER_KEY).agg(F.max_by(payload, version_order()).alias("v"),
                                          F.min("first_seen_at").alias("first_seen_at"))
    return merged.select(*OFFER_KEY, "v.*", "first_seen_at").select(
        *OFFER_KEY, *OFFER_COLUMNS, "response_id", "position")


def upsert_plan_offers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current offers: the latest version of every plan at every place and year, merged into the store ``out_dir``."""
    store = OfferStore(spark, out_dir or shared_folder(spark, "offers"))
    return store.merge(offer_versions(plan_responses(spark, data_dir))).select(*OFFER_KEY, *OFFER_COLUMNS)


class OfferStore:
    """A stored current-offers table, written as numbered versions under ``root``.

    A merge reads the newest complete version, merges a run's versions in, and
    writes the next version; readers never see a partly written table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self, complete: bool = True) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.startswith("v=") and (not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        v = self._versions()
        return self.spark.read.parquet(f"{self.root}/v={v[-1]}") if v else None

    def next_path(self) -> str:
        """Where the next version goes: after all others, including one that a stopped merge left unfinished."""
        return f"{self.root}/v={max(self._versions(complete=False), default=-1) + 1}"

    def merge(self, versions: DataFrame) -> DataFrame:
        merge_offers(self.current(), versions).write.mode("errorifexists").parquet(self.next_path())
        return self.current()


def _sql():
    from planscope.plans import sql_fragments as Q
    from planscope.plans.tables import BENEFIT_ROWS_SQL

    upsert = f"""
WITH {Q.RESPONSES_CTE}, {Q.GOOD_PLANS_CTE},
v AS (SELECT countyfips, state, zipcode, year, {Q.text('plan', 'id')} AS plan_id, {Q.text('plan', 'name')} AS plan_name,
             {Q.num('plan', 'premium')} AS premium, {Q.text('plan', 'metal_level')} AS metal_level,
             {Q.text('plan', 'design_type')} AS design_type, run_id, fetched_at, response_id, position FROM good_plans),
f AS (SELECT countyfips, state, zipcode, year, plan_id, min(fetched_at) AS first_seen_at FROM v WHERE plan_id IS NOT NULL GROUP BY ALL),
l AS (SELECT * FROM v WHERE plan_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY countyfips, state, zipcode, year, plan_id ORDER BY fetched_at DESC, response_id DESC, position) = 1)
SELECT l.countyfips, l.state, l.zipcode, l.year, l.plan_id, plan_name, premium, metal_level, design_type, run_id,
       fetched_at, first_seen_at
FROM l JOIN f ON {Q.on('l', 'f', ['countyfips', 'state', 'zipcode', 'year', 'plan_id'])}
"""
    return upsert, BENEFIT_ROWS_SQL


# From the start, the increment holds every page: the flattened benefits.
UPSERT_PLAN_OFFERS_SQL, INCREMENTAL_FLATTEN_BENEFITS_SQL = _sql()
