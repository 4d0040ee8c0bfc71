"""DuckDB SQL that restates the response rules, used to check the jobs.

These strings are test oracles: each job module builds its checking query
from them, and the test suite runs that query in DuckDB over the same
Parquet tables (registered as views under their table names) and compares
the rows with the Spark job. DuckDB reads the raw JSON text itself and never
sees Spark's parsing.
"""
from __future__ import annotations

NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def num(obj: str, key: str) -> str:
    """A JSON number at ``obj.key`` as DOUBLE, else NULL."""
    return (f"CASE WHEN json_type({obj}, '$.\"{key}\"') IN {NUMBER_TYPES} "
            f"THEN CAST(json_extract({obj}, '$.\"{key}\"') AS DOUBLE) END")


def whole(obj: str, key: str) -> str:
    return (f"CASE WHEN json_type({obj}, '$.\"{key}\"') IN {NUMBER_TYPES} "
            f"THEN CAST(CAST(json_extract({obj}, '$.\"{key}\"') AS DOUBLE) AS BIGINT) END")


def text(obj: str, key: str) -> str:
    return (f"CASE WHEN json_type({obj}, '$.\"{key}\"') = 'VARCHAR' "
            f"THEN json_extract_string({obj}, '$.\"{key}\"') END")


def flag(obj: str, key: str) -> str:
    return (f"CASE WHEN json_type({obj}, '$.\"{key}\"') = 'BOOLEAN' "
            f"THEN CAST(json_extract({obj}, '$.\"{key}\"') AS BOOLEAN) END")


def has(obj: str, key: str) -> str:
    return f"list_contains(json_keys({obj}), '{key}')"


def arr(obj: str, key: str) -> str:
    """Elements of an array at ``obj.key`` (empty or NULL when it is not one)."""
    return (f"CASE WHEN json_type({obj}, '$.\"{key}\"') = 'ARRAY' "
            f"THEN json_extract({obj}, '$.\"{key}\"[*]') END")


# Distinct responses with their outcome; then good ones; then chosen pages.
RESPONSES_CTE = """
resp AS (
  SELECT * FROM plan_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), classified AS (
  SELECT *, CASE
      WHEN status <> 200 THEN 'http_error'
      WHEN body IS NULL THEN 'invalid_json'
      WHEN NOT json_valid(body) THEN 'invalid_json'
      WHEN json_type(body) <> 'OBJECT' THEN 'invalid_json'
      WHEN list_contains(json_keys(body), 'error') THEN 'error_body'
      ELSE 'ok' END AS outcome
  FROM resp
), good AS (
  SELECT * FROM classified WHERE outcome = 'ok'
), pages AS (
  SELECT * FROM good QUALIFY row_number() OVER (
    PARTITION BY run_id, countyfips, state, zipcode, year, page_offset
    ORDER BY attempt DESC, response_id DESC) = 1
)"""


def plan_rows_cte(source: str, name: str) -> str:
    """Plan rows (``plan`` JSON, ``position``) of every response in ``source``."""
    arr_expr = arr("s.body", "plans")
    return f"""
{name} AS (
  SELECT s.* EXCLUDE (body), u.plan, s.page_offset + u.idx - 1 AS position
  FROM {source} s, LATERAL (
    SELECT unnest({arr_expr}) AS plan, generate_subscripts({arr_expr}, 1) AS idx) u
)"""


PAGE_PLANS_CTE = plan_rows_cte("pages", "page_plans")
GOOD_PLANS_CTE = plan_rows_cte("good", "good_plans")


def latest_cte(source: str, name: str, keys: str) -> str:
    """Latest version per ``keys``: greatest fetched_at, then response_id, then lowest position."""
    return f"""
{name} AS (
  SELECT * FROM {source} QUALIFY row_number() OVER (
    PARTITION BY {keys} ORDER BY fetched_at DESC, response_id DESC, position ASC) = 1
)"""


def children_cte(source: str, name: str, parent: str, key: str, child: str) -> str:
    """One row per element ``child`` of the array ``parent.key`` for each row of ``source``."""
    a = arr(f"s.{parent}", key)
    return f"""
{name} AS (
  SELECT s.*, u.{child}, u.{child}_idx FROM {source} s, LATERAL (
    SELECT unnest({a}) AS {child}, generate_subscripts({a}, 1) - 1 AS {child}_idx) u
)"""


def on(a: str, b: str, cols) -> str:
    """Null-safe equality of ``cols`` between aliases ``a`` and ``b``."""
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


COLLECTION_COLS = ["run_id", "countyfips", "state", "zipcode", "year"]
PAGE_COLS = [*COLLECTION_COLS, "page_offset"]
PLACE_COLS = ["countyfips", "state", "zipcode", "year"]
COLL = ", ".join(COLLECTION_COLS)
PAGEK = ", ".join(PAGE_COLS)
PLACEK = ", ".join(PLACE_COLS)

N_PLANS = f"CASE WHEN json_type(body, '$.\"plans\"') = 'ARRAY' THEN json_array_length(body, '$.\"plans\"') ELSE 0 END"

# Per collection: pages, plans, distinct ids, last total, failed offsets, complete.
COLLECTION_SUMMARY_CTE = f"""
coll AS (SELECT DISTINCT {COLL} FROM classified),
page_keys AS (SELECT DISTINCT {PAGEK} FROM classified),
pg AS (SELECT {PAGEK}, {N_PLANS} AS n_plans, coalesce({whole('body', 'total')}, 0) AS total FROM pages),
agg_pages AS (SELECT {COLL}, count(*) AS n_pages, sum(n_plans) AS n_plans,
                     arg_max(total, page_offset) AS last_total FROM pg GROUP BY ALL),
failed AS (SELECT {', '.join('k.' + c for c in COLLECTION_COLS)}, count(*) AS failed_offsets FROM page_keys k
           WHERE NOT EXISTS (SELECT 1 FROM pg WHERE {on('pg', 'k', PAGE_COLS)}) GROUP BY ALL),
dist AS (SELECT {COLL}, count(DISTINCT pid) AS n_distinct FROM (
           SELECT {COLL}, {text('plan', 'id')} AS pid FROM page_plans) WHERE pid IS NOT NULL GROUP BY ALL),
summary AS (
  SELECT {', '.join('c.' + x for x in COLLECTION_COLS)},
         CAST(coalesce(a.n_pages, 0) AS INTEGER) AS n_pages, CAST(coalesce(a.n_plans, 0) AS BIGINT) AS n_plans,
         CAST(coalesce(d.n_distinct, 0) AS BIGINT) AS n_distinct_plans, CAST(a.last_total AS BIGINT) AS last_total,
         CAST(coalesce(f.failed_offsets, 0) AS INTEGER) AS failed_offsets,
         coalesce(coalesce(f.failed_offsets, 0) = 0 AND coalesce(a.n_plans, 0) = a.last_total, false) AS complete
  FROM coll c LEFT JOIN agg_pages a ON {on('a', 'c', COLLECTION_COLS)}
              LEFT JOIN failed f ON {on('f', 'c', COLLECTION_COLS)}
              LEFT JOIN dist d ON {on('d', 'c', COLLECTION_COLS)}
)"""
