"""Quality report, dashboard export, refresh, SQL views and stage-history expansion."""

import os

import pytest
from pyspark.sql import functions as F

from leadflow import jobs
from leadflow.operators import audits, cleaning, funnel
from leadflow.plans import dashboard, quality
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_quality_report_counts_match_details(spark, tables, scratch):
    raw = spark.read.parquet(os.path.join(tables, "raw_leads.parquet"))
    history = spark.read.parquet(os.path.join(tables, "stage_history.parquet"))
    report = {r.check_name: r.findings for r in quality.data_quality_report(spark, raw, history, scratch).collect()}
    assert list(report) == list(quality.CHECKS)
    assert report["duplicate_leads"] == audits.duplicate_leads(raw).count()
    assert report["orphan_history"] == audits.orphan_history(history, raw).count()
    assert report["constraint_violations"] == sum(
        r.violations for r in audits.constraint_violations(raw, history).collect()
    )
    assert report["null_audit"] == sum(v or 0 for v in audits.null_audit(raw).collect()[0])
    assert report["funnel_monotonicity"] == funnel.funnel_monotonicity(history).where(~F.col("is_valid")).count()
    # The report derives these two from other audits' tables; alone, they read the leads themselves.
    for name, alone in (("null_audit", audits.null_audit(raw)), ("constraint_violations", audits.constraint_violations(raw, history))):
        stored = spark.read.parquet(os.path.join(scratch, "audits", name))
        assert spark_rows(stored) == spark_rows(alone) and stored.dtypes == alone.dtypes
    kept = spark.read.parquet(os.path.join(scratch, "audits", "stage_date_violations")).count()
    assert kept == report["stage_date_violations"]


def test_export_round_trip_keeps_labels(spark, tables, scratch):
    raw = spark.read.parquet(os.path.join(tables, "raw_leads.parquet"))
    history = spark.read.parquet(os.path.join(tables, "stage_history.parquet"))
    leads = cleaning.clean_leads(raw)
    manifest = {r.dataset: r.row_count for r in dashboard.export_dashboard_datasets(spark, leads, history, scratch).collect()}
    assert set(manifest) == set(dashboard.DATASETS)
    for name, build in dashboard.DATASETS.items():
        expected = build(leads, history)
        back = spark.read.parquet(os.path.join(scratch, name))
        assert manifest[name] == expected.count() == back.count()
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in expected.schema]
        assert spark_rows(back) == spark_rows(expected)
    labels = {r.response_bucket for r in spark.read.parquet(os.path.join(scratch, "response_time")).collect()}
    assert "0–1 hr" in labels
    speeds = {r.response_speed for r in spark.read.parquet(os.path.join(scratch, "lead_detail")).collect()}
    assert speeds == {"Fast (≤1hr)", "Slow (>1hr)"}


def test_refresh_rerun_gives_same_manifest(spark, scratch):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw, hist = [os.path.join(small, "raw_leads.parquet")], [os.path.join(small, "stage_history.parquet")]
    first = sorted(map(tuple, dashboard.refresh_dashboard(spark, raw, hist, scratch).collect()))
    second = sorted(map(tuple, dashboard.refresh_dashboard(spark, raw, hist, scratch).collect()))
    assert first == second and len(first) == 7


@pytest.mark.parametrize("step", ["load_stage_history", "write_clean_leads", "data_quality_report", "export_dashboard_datasets", "_point_to"])
def test_stopped_refresh_leaves_the_old_release_whole(spark, scratch, monkeypatch, step):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    history = spark.read.parquet(os.path.join(small, "stage_history.parquet"))
    raw = spark.read.parquet(os.path.join(small, "raw_leads.parquet"))
    old, new = ([os.path.join(scratch, f"{name}-{k}") for name in ("raw", "history")] for k in (1, 2))
    for k, paths in enumerate((old, new)):
        raw.where(f"lead_id < 'L00000{k + 1}'").write.parquet(paths[0])
        history.where(f"lead_id < 'L00000{k + 1}'").write.parquet(paths[1])
    out = os.path.join(scratch, "out")

    def contents():
        release = dashboard.current_release(spark, out)
        folders = ["loaded/raw_leads", "clean/leads", *(f"dashboard/{name}" for name in dashboard.DATASETS)]
        return {folder: spark_rows(spark.read.parquet(os.path.join(release, folder))) for folder in folders}

    assert dashboard.current_release(spark, out) is None
    dashboard.refresh_dashboard(spark, [old[0]], [old[1]], out)
    before = contents()

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(dashboard, step, stop)
        dashboard.refresh_dashboard(spark, [new[0]], [new[1]], out)
    assert contents() == before
    dashboard.refresh_dashboard(spark, [new[0]], [new[1]], out)
    after = contents()
    assert after != before
    out = os.path.join(scratch, "uninterrupted")
    dashboard.refresh_dashboard(spark, [new[0]], [new[1]], out)
    assert contents() == after


def test_sql_views_are_queryable(spark, tables):
    counts = {r.view_name: r.row_count for r in jobs.register_sql_views(spark, tables).collect()}
    assert set(counts) == set(dashboard.VIEW_NAMES)
    assert spark.sql("SELECT sum(total_leads) AS n FROM vw_source_performance").collect()[0].n == counts["sales_leads"]


def test_expand_stage_history(spark):
    leads = spark.createDataFrame(
        [("A", "Deal Closed", None, None), ("B", "Sales Meeting", None, None), ("C", "Lost", None, None)],
        "lead_id string, sales_stage string, date_created date, first_contact_time date",
    )
    rows = funnel.expand_stage_history(leads).collect()
    assert sorted((r.lead_id, r.stage_order) for r in rows) == [("A", k) for k in range(1, 6)] + [("B", k) for k in range(1, 4)]
    assert len({r.history_id for r in rows}) == len(rows)
    again = funnel.expand_stage_history(leads).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_orphan_history_paths_agree(spark, tables, monkeypatch):
    raw = spark.read.parquet(os.path.join(tables, "raw_leads.parquet"))
    history = spark.read.parquet(os.path.join(tables, "stage_history.parquet"))
    broadcast_path = spark_rows(audits.orphan_history(history, raw))
    monkeypatch.setattr(audits, "MAX_BROADCAST_ORPHANS", 0)
    assert spark_rows(audits.orphan_history(history, raw)) == broadcast_path
    assert len(broadcast_path) > 0
