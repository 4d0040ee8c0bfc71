"""Places to search: validation and request bodies for the plan-search service."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planscope.operators.responses import PLACE
from planscope.session import shared_folder
from planscope.sources.tables import search_places

# Default household of the search: one adult, no pregnancy, parenthood or tobacco use.
DEFAULT_PERSON = {"is_pregnant": False, "is_parent": False, "uses_tobacco": False, "gender": "Male"}
MARKET = "Individual"
PAGE_SIZE = 25


def _exactly(c: Column, pattern: str, length: int) -> Column:
    return F.coalesce(c.rlike(pattern) & (F.length(c) == length), F.lit(False))


def place_checks(places: DataFrame) -> DataFrame:
    """Distinct places with ``valid``, ``reason`` (first failed check) and ``n_rows``.

    A valid place has a 5-digit county code, a 2-letter upper-case state and a
    5-digit ZIP, exactly as written (no trimming or case folding).
    """
    counted = places.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n_rows"))
    county_ok = _exactly(F.col("countyfips"), "^[0-9]{5}$", 5)
    state_ok = _exactly(F.col("state"), "^[A-Z]{2}$", 2)
    zip_ok = _exactly(F.col("zipcode"), "^[0-9]{5}$", 5)
    reason = (F.when(~county_ok, F.lit("countyfips")).when(~state_ok, F.lit("state"))
              .when(~zip_ok, F.lit("zipcode")))
    return counted.select(*PLACE, (county_ok & state_ok & zip_ok).alias("valid"), reason.alias("reason"), "n_rows")


def validate_search_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct place to search, marked valid or with the reason it is not.

    Valid places are written to ``out_dir``/places and the others to ``out_dir``/quarantine.
    """
    out, checked = out_dir or shared_folder(spark, "search-places"), place_checks(search_places(spark, data_dir))
    write_place_lists(checked, f"{out}/places", f"{out}/quarantine")
    return checked


def write_place_lists(checked: DataFrame, search_dir: str, quarantine_dir: str) -> None:
    """Write valid places as the search list and the rest, with reasons, to a quarantine."""
    checked.where("valid").select(*PLACE, "n_rows").write.mode("overwrite").parquet(search_dir)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_dir)


def request_body(place: dict[str, Column] | None = None, year: Column | None = None, offset: Column | int = 0,
                 limit: int = PAGE_SIZE, market: str = MARKET, person: dict | None = None) -> Column:
    """The search request as a struct; ``to_json`` of it is the request body."""
    person = person or DEFAULT_PERSON
    people = F.array(F.struct(*[F.lit(v).alias(k) for k, v in person.items()]))
    place = place or {k: F.col(k) for k in ("countyfips", "state", "zipcode")}
    return F.struct(
        F.struct(people.alias("people"), F.lit(False).alias("has_married_couple")).alias("household"),
        F.struct(*[c.alias(k) for k, c in place.items()]).alias("place"),
        F.lit(market).alias("market"), F.lit("premium").alias("sort"), F.lit("asc").alias("order"),
        (year if year is not None else F.col("year")).alias("year"),
        F.lit(limit).alias("limit"),
        (offset if isinstance(offset, Column) else F.lit(offset).cast("long")).alias("offset"),
    )


def request_rows(places: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """One request per distinct place, with its JSON body (nulls written as JSON null)."""
    counted = places.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n_rows"))
    body = F.to_json(request_body(limit=limit), {"ignoreNullFields": "false"})
    return counted.select(*PLACE, body.alias("request_json"), "n_rows")


def build_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan-search request body for every distinct place to search."""
    return request_rows(search_places(spark, data_dir))


VALIDATE_SEARCH_PLACES_SQL = """
WITH c AS (SELECT countyfips, state, zipcode, year, count(*) AS n_rows FROM search_places GROUP BY ALL),
v AS (SELECT *, coalesce(regexp_full_match(countyfips, '[0-9]{5}'), false) AS c_ok,
                coalesce(regexp_full_match(state, '[A-Z]{2}'), false) AS s_ok,
                coalesce(regexp_full_match(zipcode, '[0-9]{5}'), false) AS z_ok FROM c)
SELECT countyfips, state, zipcode, year, c_ok AND s_ok AND z_ok AS valid,
       CASE WHEN NOT c_ok THEN 'countyfips' WHEN NOT s_ok THEN 'state' WHEN NOT z_ok THEN 'zipcode' END AS reason, n_rows
FROM v
"""

BUILD_SEARCH_REQUESTS_SQL = """
SELECT countyfips, state, zipcode, year,
       to_json({'household': {'people': [{'is_pregnant': false, 'is_parent': false, 'uses_tobacco': false, 'gender': 'Male'}],
                              'has_married_couple': false},
                'place': {'countyfips': countyfips, 'state': state, 'zipcode': zipcode},
                'market': 'Individual', 'sort': 'premium', 'order': 'asc', 'year': year, 'limit': 25,
                'offset': CAST(0 AS BIGINT)})::VARCHAR AS request_json,
       count(*) AS n_rows
FROM search_places GROUP BY ALL
"""
