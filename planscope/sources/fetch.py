"""Fetch plan-search pages from the service, places in parallel, pages in order.

:func:`fetch_pages` is the distributed source: requests are hash-partitioned
by place, and each task pages through its places one request at a time with
its own transport. Every response, retries included, becomes one landed row.
Land the result once (``write``) and read it back: a DataFrame that calls a
service would call it again on every action.

A transport is a zero-argument factory returning ``send(body_json) ->
(status, body_text)``. It is built once per task, so it can hold a
connection; it must be picklable, and credentials belong inside it, never in
a column.
"""
from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planscope.operators.responses import PLACE
from planscope.sources.requests import PAGE_SIZE, request_body

LANDED_SCHEMA = (
    "response_id bigint, run_id bigint, countyfips string, state string, zipcode string, year int, "
    "page_offset bigint, page_limit int, attempt int, status int, body string, "
    "fetched_at timestamp, landed_at timestamp"
)
RETRYABLE = frozenset({429, 500, 502, 503, 504})
_BATCH_CHARS = 4_000_000  # body text a task holds before it hands rows on

Transport = Callable[[], Callable[[str], tuple[int, str | None]]]


def response_id(run_id: int, place: tuple, offset: int, attempt: int) -> int:
    """Stable id of one try, so a re-run task lands identical copies."""
    key = json.dumps([run_id, *place, offset, attempt])
    return int.from_bytes(hashlib.sha256(key.encode()).digest()[:8], "big") >> 1


def _page_result(status: int, body: str | None) -> tuple[bool, int, int]:
    """(good, plans on the page, reported total) of one response."""
    if status != 200 or body is None:
        return False, 0, 0
    try:
        doc = json.loads(body)
    except ValueError:
        return False, 0, 0
    if not isinstance(doc, dict) or "error" in doc:
        return False, 0, 0
    plans = doc.get("plans") or []
    total = doc.get("total")
    return True, len(plans) if isinstance(plans, list) else 0, int(total) if isinstance(total, (int, float)) else 0


def page_through(send, run_id: int, request: dict, page_size: int, max_attempts: int, backoff_s: float = 0.5,
                 start_offset: int = 0, landed: dict[int, dict] | None = None) -> Iterator[dict]:
    """Landed rows of one place: request, retry failed tries, advance by plans received.

    ``request`` is the place's search request; only its offset and limit
    change from page to page. ``landed`` tells what the run already holds per
    offset: a good page is not requested again, and attempts at a failed one
    are numbered on from the last.
    """
    offset, place = start_offset, request["place"]
    key = (place["countyfips"], place["state"], place["zipcode"], request["year"])
    while True:
        before = (landed or {}).get(offset, {})
        good, n, total = before.get("has_good", False), before.get("n_plans", 0), before.get("total", 0)
        first = before.get("last_attempt", 0) + 1
        for attempt in range(first, first + max_attempts) if not good else ():
            status, body = send(json.dumps({**request, "limit": page_size, "offset": offset}))
            now = datetime.now(timezone.utc)
            yield {"response_id": response_id(run_id, key, offset, attempt), "run_id": run_id,
                   "countyfips": key[0], "state": key[1], "zipcode": key[2], "year": key[3],
                   "page_offset": offset, "page_limit": page_size, "attempt": attempt, "status": status,
                   "body": body, "fetched_at": now, "landed_at": now}
            good, n, total = _page_result(status, body)
            if good or status not in RETRYABLE:
                break
            time.sleep(backoff_s * (attempt - first + 1))
        if not good or n == 0 or offset + n >= total:
            return
        offset += n


def fetch_pages(requests: DataFrame, transport: Transport, run_id: int | None = None, page_size: int = PAGE_SIZE,
                max_attempts: int = 3, partitions: int | None = None, backoff_s: float = 0.5) -> DataFrame:
    """Landed responses for every place in ``requests`` (place columns).

    Optional request columns override the arguments per place: ``run_id``,
    ``page_size``, ``request_json`` (the body to send, as
    :func:`planscope.sources.requests.request_rows` builds it), and, to resume a
    place, ``start_offset`` and ``landed_pages``. ``partitions`` caps the number
    of places fetched at once.
    """
    cols = [c for c in ("run_id", "page_size", "start_offset", "landed_pages") if c in requests.columns]
    if run_id is None and "run_id" not in requests.columns:
        raise ValueError("give run_id or a run_id column")
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    if "request_json" not in requests.columns:
        requests = requests.withColumn("request_json", F.to_json(request_body(), {"ignoreNullFields": "false"}))
    places = requests.repartition(n, *PLACE).select("request_json", *cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport()
        rows, held = [], 0
        for pdf in batches:
            for row in pdf.to_dict("records"):
                landed = {p["page_offset"]: p for p in json.loads(row.get("landed_pages") or "[]")}
                for response in page_through(send, int(row.get("run_id", run_id)), json.loads(row["request_json"]),
                                             int(row.get("page_size", page_size)), max_attempts, backoff_s,
                                             int(row.get("start_offset", 0)), landed):
                    rows.append(response)
                    held += len(response["body"] or "")
                    if held > _BATCH_CHARS:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
        if rows:
            yield pd.DataFrame(rows)

    return places.mapInPandas(run, LANDED_SCHEMA)


def land(fetched: DataFrame, path: str) -> None:
    """Append fetched responses to the landing table, partitioned by plan year and state."""
    fetched.write.mode("append").partitionBy("year", "state").parquet(path)
