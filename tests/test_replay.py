"""Collections answered from landed responses, over pages made up for the test."""
import json
from datetime import datetime

import pytest

from planscope.sources import replay
from planscope.sources.fetch import LANDED_SCHEMA

T = datetime(2025, 1, 1)
RUNS = """run_id bigint, market string, page_size int, sort_by string, sort_order string, year int, started_at timestamp, finished_at timestamp"""


def write_tables(spark, folder, pages, runs=(), places=()):
    """``pages``: (run, county, ZIP, offset, attempt, ids of the plans or None for a failure, total)."""
    rows = []
    for i, (run, county, zipcode, offset, attempt, ids, total) in enumerate(pages):
        body = None if ids is None else json.dumps({"total": total, "plans": [{"id": p, "deductibles": [{"amount": 1}]} for p in ids]})
        rows.append((i, run, county, "TX", zipcode, 2025, offset, 25, attempt, 503 if ids is None else 200, body, T, T))
    spark.createDataFrame(rows, LANDED_SCHEMA).write.parquet(f"{folder}/plan_responses.parquet")
    spark.createDataFrame([(r, "Individual", 25, "premium", "asc", 2025, T, end) for r, end in runs], RUNS).write.parquet(f"{folder}/collection_runs.parquet")
    spark.createDataFrame([(c, "TX", z, 2025, T) for c, z in places], "countyfips string, state string, zipcode string, year int, added_at timestamp").write.parquet(
        f"{folder}/search_places.parquet")
    return folder


def test_collects_each_valid_place_once(spark, scratch_dir):
    pages = [(1, "00001", "00100", 0, 1, ["a", "b"], 3), (2, "00001", "00100", 2, 1, ["c"], 3),  # two runs complete each other
             (1, "00002", "00100", 0, 1, ["a"], 2), (1, "00002", "00100", 1, 1, None, None),  # the second page always failed
             (1, "00003", None, 0, 1, ["a"], 1)]
    places = [("00001", "00100"), ("00001", "00100"), ("00002", "00100"), ("00004", "00100"), ("3", "00100"), ("00003", None)]
    folder = write_tables(spark, scratch_dir, pages, places=places)
    for _ in range(2):
        rows = replay.collect_recorded_places(spark, folder, f"{scratch_dir}/out").collect()
        assert sorted((r.countyfips, r.n_pages, r.n_plans, r.last_total, r.n_benefits, r.n_deductibles, r.complete) for r in rows) == [
            ("00001", 2, 3, 3, 0, 3, True), ("00002", 1, 1, 2, 0, 1, False), ("00004", 0, 0, None, 0, 0, False)]
    failed = spark.read.option("header", True).csv(f"{scratch_dir}/out/failed_pages").collect()
    assert sorted((r.countyfips, r.page_offset, r.reason) for r in failed) == [("00002", "1", "http_error"), ("00004", "0", "http_error")]


def test_resumes_stopped_runs_and_marks_the_finished_ones(spark, scratch_dir):
    pages = [(1, "00001", None, 0, 1, ["a"], 3), (1, "00001", None, 1, 1, None, None), (1, "00001", None, 2, 1, ["c"], 3),  # holds the last page
             (2, "00001", None, 1, 1, ["b"], 3), (2, "00001", None, 0, 1, ["a"], 3),  # lacks the last page
             (3, "00009", None, 0, 1, None, None),  # nobody has it
             (4, "00001", None, 0, 1, ["a"], 1), (5, "00001", None, 0, 1, None, None)]
    folder = write_tables(spark, scratch_dir, pages, runs=[(1, None), (2, None), (3, None), (4, None), (5, T), (6, None)])
    rows = replay.resume_from_recorded(spark, folder, f"{scratch_dir}/out").collect()
    assert {(r.run_id, r.page_offset, r.n_plans, r.ok, r.run_finished) for r in rows} == {
        (1, 1, 1, True, True), (2, 2, 1, True, True), (3, 0, 0, False, False), (4, None, None, None, True), (6, None, None, None, True)}
    runs = spark.read.parquet(f"{scratch_dir}/out/runs")
    assert {r.run_id for r in runs.where("finished_at IS NULL").collect()} == {3}
    again = replay.resume_from_recorded(spark, folder, f"{scratch_dir}/out").collect()
    assert {(r.run_id, r.page_offset, r.ok) for r in again} == {(1, None, None), (2, None, None), (3, 0, False), (4, None, None), (6, None, None)}
    landed = spark.read.parquet(f"{scratch_dir}/out/responses")
    assert sorted((r.run_id, r.attempt, r.status) for r in landed.collect()) == [(1, 2, 200), (2, 1, 200), (3, 2, 404), (3, 3, 404)]


@pytest.fixture
def small_broadcasts(spark):
    """Broadcasts of more than 48 MB fail, as do those of larger tables in a driver with little memory."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "48m")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def write_long_page(spark, folder):
    """A stopped run without its page, and one that landed it twice: its body is long, but small once compressed."""
    pages = [(1, "00001", None, 0, 1, None, None), (2, "00001", "00100", 0, 1, None, None), (3, "00001", None, 0, 1, ["a" * 14_000_000], 1),
             (3, "00001", "00100", 0, 1, ["b" * 14_000_000], 1)]
    write_tables(spark, f"{folder}/once", pages, runs=[(1, None), (3, T)], places=[("00001", "00100")])
    once = spark.read.parquet(f"{folder}/once/plan_responses.parquet")
    once.unionByName(once).write.parquet(f"{folder}/twice/plan_responses.parquet")
    for name in ("collection_runs", "search_places"):
        spark.read.parquet(f"{folder}/once/{name}.parquet").write.parquet(f"{folder}/twice/{name}.parquet")
    return f"{folder}/twice"


def test_collects_places_with_long_pages(spark, scratch_dir, small_broadcasts):
    rows = replay.collect_recorded_places(spark, write_long_page(spark, scratch_dir), f"{scratch_dir}/out").collect()
    assert [(r.n_pages, r.n_plans, r.n_deductibles, r.complete) for r in rows] == [(1, 1, 1, True)]
    assert spark.read.parquet(f"{scratch_dir}/out/responses").count() == 1


def test_resumes_runs_with_long_pages(spark, scratch_dir, small_broadcasts):
    rows = replay.resume_from_recorded(spark, write_long_page(spark, scratch_dir), f"{scratch_dir}/out").collect()
    assert [(r.run_id, r.n_plans, r.run_finished) for r in rows] == [(1, 1, True)]
    assert spark.read.parquet(f"{scratch_dir}/out/responses").count() == 1


def test_fetches_long_pages(spark, scratch_dir, small_broadcasts):
    rows = replay.fetch_plan_pages(spark, write_long_page(spark, scratch_dir), f"{scratch_dir}/out").collect()
    assert sorted((r.run_id, r.n_plans, r.ok) for r in rows) == [(1, 0, False), (2, 0, False), (3, 1, True), (3, 1, True)]
    assert spark.read.parquet(f"{scratch_dir}/out/responses").count() == 4
