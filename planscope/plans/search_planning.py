"""Planning collection runs: which places are enough, how to share them out, and how much was never received."""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planscope.functions import json as J
from planscope.operators import paging as P
from planscope.operators.responses import COLLECTION, PLACE, null_safe_join
from planscope.operators.versions import good_plan_rows
from planscope.plans import sql_fragments as Q
from planscope.plans.alignment import collected_ids
from planscope.session import checkpoint_dir
from planscope.sources.requests import place_checks
from planscope.sources.tables import plan_responses, search_places


def covering_sets(members: DataFrame, part: str, group: str, item: str) -> DataFrame:
    """(part, group) of few groups that hold every item of their ``part``, given distinct rows (part, group, item).

    The result is that of taking the group with most items left, the smallest among equals, again and again. A group
    with more items left than any other that has one of them is taken at once, since no later choice can change
    that; so each round takes many groups, in a few aggregations.
    """
    checkpoint_dir(members.sparkSession)
    left, chosen = members.select(part, group, item).checkpoint(), None
    while True:
        of_group, of_item = Window.partitionBy(part, group), Window.partitionBy(part, item)
        rows = left.withColumn("__size", -F.count("*").over(of_group)).withColumn("__best", F.min(F.struct("__size", group)).over(of_item))
        wins = rows.groupBy(part, group).agg(F.min(F.col(f"__best.{group}") == F.col(group)).alias("__wins")).where("__wins")
        taken = wins.select(part, group).checkpoint()
        if taken.isEmpty():
            return chosen if chosen is not None else taken
        chosen = taken if chosen is None else chosen.unionByName(taken)
        gone = left.join(taken, [part, group]).select(part, item).distinct()
        left = left.join(gone, [part, item], "left_anti").checkpoint()


def fewest_search_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Few places of each year whose searches together return every plan of the year, with the plans each returns."""
    rows = good_plan_rows(plan_responses(spark, data_dir), lambda p: J.text(p, "id")).where("plan is not null")
    # Places that return the same plans are as good as each other, so one stands for all.
    sets = rows.groupBy(*PLACE).agg(F.sort_array(F.collect_set("plan")).alias("plans"))
    sets = sets.groupBy("year", "plans").agg(F.min(F.struct("countyfips", "state", "zipcode")).alias("place")).checkpoint()
    chosen = covering_sets(sets.select("year", "place", F.explode("plans").alias("plan")), "year", "place", "plan")
    counted = sets.select("year", F.col("place").alias("known"), F.size("plans").cast("long").alias("n_plans"))
    found = chosen.withColumnRenamed("year", "of").join(counted, (F.col("of") == F.col("year")) & F.col("place").eqNullSafe(F.col("known")))
    return found.select("place.countyfips", "place.state", "place.zipcode", "year", "n_plans")


def share_out(sizes: list[tuple[int, int]], n_tasks: int) -> list[list[int]]:
    """How many jobs of each (size, count) go to each task when the longest are dealt first, each to the least busy task."""
    loads, dealt = np.zeros(n_tasks, np.int64), []
    for size, count in sorted(sizes, reverse=True):
        low, high = int(loads.min()), int(loads.max()) + size * (count // n_tasks + 1)
        taken = lambda level: np.maximum(-(-(level - loads) // size), 0)  # jobs started below a load of ``level``
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if taken(middle).sum() <= count else (low, middle - 1)
        given = taken(low)
        for task in np.argsort(loads + given * size, kind="stable")[: count - int(given.sum())]:
            given[task] += 1
        loads += given * size
        dealt.append(given.tolist())
    return dealt


def fetch_schedule(places: DataFrame, responses: DataFrame, n_tasks: int = 8) -> DataFrame:
    """Each valid place with its ``expected_pages`` and its ``task``, so that all tasks take about equally long.

    Expected are the pages of 25 plans for the largest total ever reported for the county and year, or else for the
    county, or else one. Only the number of places of each size reaches the driver.
    """
    valid = place_checks(places).where("valid").select(*PLACE).distinct()
    totals = P.collection_states(P.page_states(P.response_facts(responses))).groupBy("countyfips", "year").agg(F.max("last_total").alias("total"))
    county = totals.groupBy("countyfips").agg(F.max("total").alias("county_total"))
    known = valid.join(totals, ["countyfips", "year"], "left").join(county, "countyfips", "left")
    pages = F.greatest(F.ceil(F.coalesce("total", "county_total", F.lit(0)) / 25), F.lit(1)).cast("long")
    sized = known.select(*PLACE, pages.alias("expected_pages"), F.pmod(F.xxhash64(*PLACE), F.lit(1024)).alias("bucket"))

    # Places of one size are numbered per bucket, and the buckets' counts carried on, so that no task numbers them all.
    counts = sized.groupBy("expected_pages", "bucket").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("expected_pages").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumn("before", before)
    sizes = sorted(((r.expected_pages, r.n) for r in counts.groupBy("expected_pages").agg(F.sum("count").alias("n")).collect()), reverse=True)
    bounds = [(size, task, int(end - n), int(end)) for (size, _), given in zip(sizes, share_out(sizes, n_tasks)) for task, (n, end) in enumerate(zip(given, np.cumsum(given))) if n]
    tasks = responses.sparkSession.createDataFrame(bounds, "expected_pages long, task int, first long, stop long")
    number = F.row_number().over(Window.partitionBy("expected_pages", "bucket").orderBy(*PLACE)) - 1
    numbered = sized.withColumn("number", number).join(counts.drop("count"), ["expected_pages", "bucket"]).withColumn("number", F.col("number") + F.col("before"))
    return numbered.join(F.broadcast(tasks), ["expected_pages"]).where("number >= first and number < stop").select(*PLACE, "expected_pages", "task")


def fetch_task_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places to search, dealt to eight fetch tasks of about equal length."""
    return fetch_schedule(search_places(spark, data_dir), plan_responses(spark, data_dir))


def unseen_plans(responses: DataFrame) -> DataFrame:
    """Per county and year: how many plans no collection returned, estimated from those that one or two returned."""
    checkpoint_dir(responses.sparkSession)
    pages = collected_ids(responses).where("has_good").select(*COLLECTION, "ids").checkpoint()
    collections = pages.select(*COLLECTION).distinct().groupBy("countyfips", "year").agg(F.count("*").alias("n_collections"))
    seen = pages.select(*COLLECTION, F.explode("ids").alias("plan_id")).where("plan_id is not null").distinct()
    times = seen.groupBy("countyfips", "year", "plan_id").agg(F.count("*").alias("times"))
    counts = times.groupBy("countyfips", "year").agg(F.count("*").alias("n_seen"), F.count_if(F.col("times") == 1).alias("n_once"), F.count_if(F.col("times") == 2).alias("n_twice"))
    counted = null_safe_join(collections, counts, ["countyfips", "year"], "left").fillna(0, ["n_seen", "n_once", "n_twice"])
    m, f, g = (F.col(c).cast("double") for c in ("n_collections", "n_once", "n_twice"))
    a = (m - 1) / m
    counted = counted.withColumn("n_unseen", F.when(m > 1, a * f * (f - 1) / (2 * (g + 1))))
    n = F.col("n_unseen")
    variance = n + a**2 * f * (2 * f - 1) ** 2 / (4 * (g + 1) ** 2) + a**2 * f**2 * g * (f - 1) ** 2 / (4 * (g + 1) ** 4)
    spread = F.exp(1.96 * F.sqrt(F.log(1 + F.try_divide(variance, n**2))))
    return counted.select("*", F.when(n == 0, n).otherwise(n / spread).alias("unseen_low"), F.when(n == 0, n).otherwise(n * spread).alias("unseen_high"))


def unseen_plans_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many plans of each county and year were never received, with a 95 % interval."""
    return unseen_plans(plan_responses(spark, data_dir))


UNSEEN_PLANS_SQL = f"""
WITH {Q.RESPONSES_CTE}, {Q.PAGE_PLANS_CTE},
m AS (SELECT countyfips, year, count(*) AS m FROM (SELECT DISTINCT {Q.COLL} FROM pages) GROUP BY ALL),
ids AS (SELECT DISTINCT {Q.COLL}, {Q.text('plan', 'id')} AS plan_id FROM page_plans),
times AS (SELECT countyfips, year, plan_id, count(*) AS n FROM ids WHERE plan_id IS NOT NULL GROUP BY ALL),
counts AS (SELECT countyfips, year, count(*) AS seen, count(*) FILTER (n = 1) AS f, count(*) FILTER (n = 2) AS g FROM times GROUP BY ALL),
known AS (SELECT m.countyfips, m.year, m, coalesce(seen, 0) AS seen, coalesce(f, 0) AS f, coalesce(g, 0) AS g, (m - 1) / m AS a
          FROM m LEFT JOIN counts c ON {Q.on('m', 'c', ['countyfips', 'year'])}),
unseen AS (SELECT *, CASE WHEN m > 1 THEN a * f * (f - 1) / (2 * (g + 1)) END AS u FROM known),
spread AS (SELECT *, CASE WHEN u > 0 THEN exp(1.96 * sqrt(ln(1 + (u + a * a * f * (2 * f - 1) ** 2 / (4 * (g + 1) ** 2)
             + a * a * f * f * g * (f - 1) ** 2 / (4 * (g + 1) ** 4)) / (u * u)))) ELSE 1 END AS k FROM unseen)
SELECT countyfips, year, m, seen, f, g, u, u / k, u * k FROM spread
"""
