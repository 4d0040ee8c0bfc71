import pytest

from helpers import assert_same, duck, rows_of, sf_dir
from planscope.plans import pipeline, tables
from planscope.sources.csv_tables import read_csv, write_csv


def test_collect_keep_mode_returns_benefits_once_and_writes_tables(spark, scratch_dir):
    d = sf_dir("odd")
    got = pipeline.collect_plan_tables(spark, d, out_dir=scratch_dir, on_error="keep")
    assert_same(got, duck(d), tables.BENEFIT_ROWS_SQL)
    for folder in ("benefit_info", "deductibles_df", "plans_df", "failed_pages", "collection_summary"):
        assert spark.read.option("header", "true").csv(f"{scratch_dir}/{folder}").columns


def test_collect_fail_mode_writes_nothing(spark, scratch_dir):
    with pytest.raises(pipeline.FailedPages):
        pipeline.collect_plan_tables(spark, sf_dir("odd"), out_dir=f"{scratch_dir}/out", on_error="fail")
    import os
    assert not os.path.exists(f"{scratch_dir}/out")


def test_collect_fail_mode_passes_on_clean_runs(spark, scratch_dir):
    from planscope.sources.tables import plan_responses
    resp = plan_responses(spark, sf_dir("sf0.01"))
    failed_runs = {r.run_id for r in pipeline.failed_pages(resp).select("run_id").distinct().collect()}
    clean = sorted({r.run_id for r in resp.select("run_id").distinct().collect()} - failed_runs)
    if not clean:
        pytest.skip("every run has a failed page")
    out = pipeline.collect_plan_tables(spark, sf_dir("sf0.01"), out_dir=scratch_dir, run_ids=clean, on_error="fail")
    assert out.count() >= 0


def test_csv_round_trip_is_exact(spark, scratch_dir):
    d = sf_dir("odd")
    out = pipeline.export_csv_tables(spark, d, out_dir=scratch_dir)
    got = {r.table: (r.n_rows, r.n_columns) for r in out.collect()}
    from planscope.sources.tables import plan_responses
    resp = plan_responses(spark, d)
    for folder, df in (("benefit_info", tables.benefits_table(resp)), ("deductibles_df", tables.deductibles_table(resp)),
                       ("plans_df", tables.plans_wide(resp))):
        back = read_csv(spark, f"{scratch_dir}/{folder}", df.schema)
        assert rows_of(back) == rows_of(df)
        assert got[folder] == (df.count(), len(df.columns))


def test_csv_keeps_awkward_text(spark, scratch_dir):
    # Made-up values with commas, quotes, newlines, edge spaces, empty text and nulls.
    rows = [("a, b", ' "quoted" ', "line1\nline2"), ("", None, "  "), (None, "x", "\\"), ("\\N", "\\\\N", "N")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df, f"{scratch_dir}/t")
    assert rows_of(read_csv(spark, f"{scratch_dir}/t", df.schema)) == rows_of(df)


def test_every_plan_key_is_exported(spark, scratch_dir):
    """Made-up plans with keys that paths can't name, that differ only in case, or that are named like other columns."""
    import json
    from datetime import datetime
    from planscope.sources.fetch import LANDED_SCHEMA
    plan = {"id": "a", "it's": 1, 'say "x"': "\\N", "why?": True, "": "empty", "premium": 2, "Premium": 3, "state": "TX", "plan_state": "s", "a.b": [1]}
    row = (1, 1, "00001", "TX", "00100", 2025, 0, 25, 1, 200, json.dumps({"total": 1, "plans": [plan]}), datetime(2025, 1, 1), datetime(2025, 1, 1))
    responses = spark.createDataFrame([row], LANDED_SCHEMA)
    table = pipeline.run_collection(spark, responses, scratch_dir)["plans"]
    assert table.columns[6:] == ["id", "premium", "plan_state_", "", "Premium", "a.b", "it's", "plan_state", 'say "x"', "why?"]
    expected = ["a", 2.0, "TX", "empty", 3.0, "[1]", 1.0, "s", "\\N", True]
    assert list(table.first())[6:] == list(read_csv(spark, f"{scratch_dir}/plans_df", table.schema).first())[6:] == expected


def test_csv_files_hold_few_rows(spark, scratch_dir):
    import glob
    df = spark.range(5).selectExpr("CAST(id AS string) AS a").coalesce(1)
    write_csv(df, f"{scratch_dir}/t", rows_per_file=2)
    assert len(glob.glob(f"{scratch_dir}/t/part-*")) == 3
    assert rows_of(read_csv(spark, f"{scratch_dir}/t", df.schema)) == rows_of(df)


def test_csv_files_are_compressed(spark, scratch_dir):
    import glob
    import os
    write_csv(spark.range(1000).selectExpr("repeat('text', 100) AS a"), f"{scratch_dir}/t")
    files = glob.glob(f"{scratch_dir}/t/part-*")
    assert all(f.endswith(".csv.gz") for f in files) and sum(map(os.path.getsize, files)) < 40_000
