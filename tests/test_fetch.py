"""Fetching with an in-process transport that replays made-up responses (no network)."""
import json

from planscope.sources.fetch import LANDED_SCHEMA, fetch_pages, land, response_id


def replay(pages):
    """A transport that serves made-up responses: ``pages`` maps (countyfips, offset) to those of successive requests."""
    def transport():
        served = {}

        def send(body_json):
            request = json.loads(body_json)
            assert request["household"]["people"] and request["market"] == "Individual"
            key = (request["place"]["countyfips"], request["offset"])
            served[key] = served.get(key, 0) + 1
            options = pages.get(key, [(400, '{"error": "unknown page"}')])
            return options[min(served[key], len(options)) - 1]
        return send
    return transport


def _plans(n, start=0):
    return [{"id": f"1000{i:010d}"[:14], "premium": 100.0 + i} for i in range(start, start + n)]


def test_pages_advance_by_plans_received_and_retry(spark):
    ok = lambda n, start, total: (200, json.dumps({"plans": _plans(n, start), "total": total}))
    pages = {
        ("00001", 0): [ok(25, 0, 60)], ("00001", 25): [(503, None), ok(25, 25, 60)], ("00001", 50): [ok(10, 50, 60)],
        ("00002", 0): [ok(10, 0, 30)], ("00002", 10): [ok(10, 10, 30)], ("00002", 20): [ok(10, 20, 30)],
        ("00003", 0): [ok(0, 0, 5)],
        ("00004", 0): [(200, '{"error": null, "plans": []}')],
    }
    places = spark.createDataFrame(
        [(c, "S1", "00100", 2025) for c in ("00001", "00002", "00003", "00004")],
        "countyfips string, state string, zipcode string, year int")
    rows = fetch_pages(places, replay(pages), run_id=7, partitions=2, backoff_s=0).collect()
    got = sorted((r.countyfips, r.page_offset, r.attempt, r.status) for r in rows)
    assert got == [
        ("00001", 0, 1, 200), ("00001", 25, 1, 503), ("00001", 25, 2, 200), ("00001", 50, 1, 200),
        ("00002", 0, 1, 200), ("00002", 10, 1, 200), ("00002", 20, 1, 200),
        ("00003", 0, 1, 200), ("00004", 0, 1, 200),
    ]
    assert len({r.response_id for r in rows}) == len(rows)


def test_landed_pages_are_read_back_without_fetching_again(spark, scratch_dir):
    pages = {("00001", 0): [(200, json.dumps({"plans": _plans(3), "total": 3}))]}
    places = spark.createDataFrame([("00001", "S1", "00100", 2025)], "countyfips string, state string, zipcode string, year int")
    land(fetch_pages(places, replay(pages), run_id=1, partitions=1), f"{scratch_dir}/landed")
    back = spark.read.parquet(f"{scratch_dir}/landed")
    assert back.count() == 1 and back.where("status = 200").count() == 1


def test_stopped_runs_resume_where_they_stopped(spark, scratch_dir):
    from datetime import datetime
    from planscope.sources.paging import resume_runs
    ok = lambda n, start, total: (200, json.dumps({"plans": _plans(n, start), "total": total}))
    # Made-up landed history: run 1 stopped after a failed second page of county 00001.
    landed_rows = [
        (1, 1, "00001", "S1", "00100", 2025, 0, 25, 1, 200, ok(25, 0, 60)[1], datetime(2025, 1, 1), datetime(2025, 1, 1)),
        (response_id(1, ("00001", "S1", "00100", 2025), 25, 1), 1, "00001", "S1", "00100", 2025, 25, 25, 1, 503, None, datetime(2025, 1, 1, 0, 1), datetime(2025, 1, 1, 0, 1)),
        (3, 2, "00002", "S1", "00100", 2025, 0, 25, 1, 200, ok(5, 0, 5)[1], datetime(2025, 1, 2), datetime(2025, 1, 2)),
    ]
    responses = spark.createDataFrame(landed_rows, LANDED_SCHEMA)
    runs = spark.createDataFrame(
        [(1, 2025, "Individual", 25, "premium", "asc", datetime(2025, 1, 1), None),
         (2, 2025, "Individual", 25, "premium", "asc", datetime(2025, 1, 2), datetime(2025, 1, 2, 1))],
        "run_id bigint, year int, market string, page_size int, sort_by string, sort_order string, "
        "started_at timestamp, finished_at timestamp")
    service = replay({("00001", 25): [ok(25, 25, 60)], ("00001", 50): [ok(10, 50, 60)]})
    out = resume_runs(spark, responses, runs, service, f"{scratch_dir}/landed", f"{scratch_dir}/runs", partitions=1)
    fetched = sorted((r.countyfips, r.page_offset) for r in spark.read.parquet(f"{scratch_dir}/landed").collect())
    assert fetched == [("00001", 25), ("00001", 50)]
    assert {r.run_id: r.finished_at is not None for r in out.collect()} == {1: True, 2: True}
    both = responses.unionByName(spark.read.parquet(f"{scratch_dir}/landed").select(*responses.columns))
    assert both.select("response_id").distinct().count() == 5  # the second try of offset 25 has an id of its own
    assert both.where("page_offset = 25 and status = 200").select("attempt").collect() == [(2,)]


def test_resumed_place_uses_pages_it_already_holds(spark):
    page = lambda start: (200, json.dumps({"plans": _plans(10, start), "total": 30}))
    held = json.dumps([{"page_offset": 0, "has_good": False, "last_attempt": 3, "n_plans": 0, "total": 0},
                       {"page_offset": 10, "has_good": True, "last_attempt": 1, "n_plans": 10, "total": 30}])
    places = spark.createDataFrame([("00001", "S1", None, 2025, 0, held)], "countyfips string, state string, zipcode string, "
                                   "year int, start_offset bigint, landed_pages string")
    rows = fetch_pages(places, replay({("00001", o): [page(o)] for o in (0, 10, 20)}), run_id=1, partitions=1).collect()
    assert sorted((r.page_offset, r.attempt) for r in rows) == [(0, 4), (20, 1)]


def test_places_become_tables_in_one_call(spark, scratch_dir):
    from planscope.plans.pipeline import collect_places
    plans = [{**p, "new_key": "x"} for p in _plans(3)]
    places = spark.createDataFrame([("00001", "S1", "00100", 2025)], "countyfips string, state string, zipcode string, year int")
    service = replay({("00001", 0): [(200, json.dumps({"plans": plans, "total": 3}))]})
    out = collect_places(places, service, 5, f"{scratch_dir}/landed", f"{scratch_dir}/tables", partitions=1)
    assert [(r.run_id, r.new_key) for r in out["plans"].collect()] == [(5, "x")] * 3
    assert [(r.n_plans, r.complete) for r in out["summary"].collect()] == [(3, True)]
