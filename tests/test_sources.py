import json

import pytest

from helpers import assert_same, duck, sf_dir
from planscope.sources import paging, replay, requests


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", [(replay.fetch_plan_pages, paging.FETCH_PLAN_PAGES_SQL),
                                     (paging.resume_stopped_runs, paging.RESUME_STOPPED_RUNS_SQL)],
                         ids=["fetch_plan_pages", "resume_stopped_runs"])
def test_paging_matches_sql(spark, sf, job, sql):
    d = sf_dir(sf)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_validate_places_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(requests.validate_search_places(spark, d), duck(d), requests.VALIDATE_SEARCH_PLACES_SQL)


def test_request_bodies_parse_to_expected_values(spark):
    rows = requests.build_search_requests(spark, sf_dir("odd")).collect()
    assert rows
    for r in rows:
        body = json.loads(r.request_json)
        assert body == {
            "household": {"people": [{"is_pregnant": False, "is_parent": False, "uses_tobacco": False,
                                      "gender": "Male"}], "has_married_couple": False},
            "place": {"countyfips": r.countyfips, "state": r.state, "zipcode": r.zipcode},
            "market": "Individual", "sort": "premium", "order": "asc", "year": r.year, "limit": 25, "offset": 0,
        }


def test_places_with_odd_spelling_are_invalid(spark):
    # Made-up places covering each malformed form.
    rows = [("01001", "AL", "12345", 2025), ("1001", "AL", "12345", 2025), ("01001", "al", "12345", 2025),
            ("01001", "AL", " 12345 ", 2025), ("01001", "AL", None, 2025), ("01001", "AL", "1234", 2025),
            ("01001", "AL", "12345", 2025)]
    df = spark.createDataFrame(rows, "countyfips string, state string, zipcode string, year int")
    got = {(r.countyfips, r.state, r.zipcode): (r.valid, r.reason, r.n_rows) for r in requests.place_checks(df).collect()}
    assert got[("01001", "AL", "12345")] == (True, None, 2)
    assert got[("1001", "AL", "12345")] == (False, "countyfips", 1)
    assert got[("01001", "al", "12345")] == (False, "state", 1)
    assert got[("01001", "AL", " 12345 ")] == (False, "zipcode", 1)
    assert got[("01001", "AL", None)] == (False, "zipcode", 1)
    assert got[("01001", "AL", "1234")] == (False, "zipcode", 1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_request_bodies_match_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(requests.build_search_requests(spark, d), duck(d), requests.BUILD_SEARCH_REQUESTS_SQL)
