"""Versions, monthly standing, owners and closing times on small hand-built inputs with known answers."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from leadflow import jobs
from leadflow.operators import audits, closing, funnel, lifecycle
from leadflow.schema import FUNNEL_STAGES
from tests.compare import duck
from tests.conftest import data_root
from tests.fixtures import history_df, raw_df

D, T = dt.date, dt.datetime


def entries(*rows):
    """History rows from (lead, stage number, date)."""
    return [(n, lead, FUNNEL_STAGES[k - 1], k, day, T(2024, 6, 1)) for n, (lead, k, day) in enumerate(rows)]


def leads_df(spark, *rows):
    schema = "lead_id string, lead_source string, date_created date, converted string, deal_value decimal(12,0), response_hours decimal(6,1)"
    return spark.createDataFrame([(i, s, c, v, None if d is None else Decimal(d), None if h is None else Decimal(h)) for i, s, c, v, d, h in rows], schema)


def test_a_state_that_returns_is_a_new_version(spark):
    def snapshot(day, stage, hours=None):
        return ("A", "Referral", D(2024, 1, 1), None, hours, stage, "No", None, T(2024, 1, day))

    rows = [snapshot(5, "x"), snapshot(2, "x"), snapshot(3, "y"), snapshot(2, "x"), snapshot(4, "y"), snapshot(6, "x", Decimal("1.0"))]
    found = lifecycle.lead_version_history(raw_df(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.sales_stage, r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshots) for r in found] == [
        (1, "x", 2, 3, 1), (2, "y", 3, 5, 2), (3, "x", 5, 6, 1), (4, "x", 6, None, 1),
    ]
    assert lifecycle.lead_version_history(raw_df(spark, [])).count() == 0


def test_standing_fills_months_and_counts_the_furthest_stage(spark):
    # B enters stage 2 before stage 1, and A enters two stages in one month.
    rows = entries(("A", 1, D(2024, 1, 31)), ("A", 2, D(2024, 3, 1)), ("A", 3, D(2024, 3, 31)), ("B", 2, D(2024, 1, 2)), ("B", 1, D(2024, 4, 1)))
    found = lifecycle.stage_standing_by_month(history_df(spark, rows)).orderBy("month_end", "stage_order").collect()
    assert [(r.month_end.month, r.stage_order, r.leads) for r in found] == [
        (1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1), (3, 3, 1), (4, 2, 1), (4, 3, 1),
    ]
    assert lifecycle.stage_standing_by_month(history_df(spark, [])).count() == 0


def test_the_latest_assignment_owns_a_lead(spark):
    day = D(2024, 1, 1)
    leads = leads_df(spark, ("A", "s", day, "Yes", None, "1.0"), ("B", "s", day, "No", None, "2.1"), ("C", "s", day, "No", None, "1.6"), ("D", "s", day, "No", None, None), ("E", "s", day, "No", None, "9.0"))
    owners = [(1, "A", 7, T(2024, 1, 1)), (2, "B", 8, T(2024, 1, 1)), (3, "B", 7, T(2024, 1, 1)), (4, "C", 8, T(2024, 1, 1)), (5, "D", 9, T(2024, 1, 1)), (6, "E", 9, T(2024, 1, 1)), (7, "E", None, T(2024, 1, 2))]
    owners = spark.createDataFrame(owners, "assignment_id long, lead_id string, rep_id long, assigned_at timestamp_ntz")
    reps = spark.createDataFrame([(7, "Ada"), (9, "Bo")], "rep_id long, rep_name string")
    found = lifecycle.lead_owner_response_ranking(leads, owners, reps).orderBy("rep_id").collect()
    assert [tuple(r) for r in found] == [(7, "Ada", 2, Decimal("1.6"), 50.0, 1), (8, None, 1, Decimal("1.6"), 0.0, 1), (9, "Bo", 1, None, 0.0, None)]


def test_open_leads_count_as_at_risk_until_the_last_entry(spark):
    day = D(2024, 1, 1)
    leads = leads_df(spark, *((i, "s", day, "Yes" if i in "AB" else "No", 100 if i == "A" else None, None) for i in "ABCD"))
    rows = entries(
        ("A", 1, day), ("A", 5, D(2024, 1, 11)), ("B", 1, day), ("B", 5, D(2024, 1, 31)), ("C", 1, day), ("D", 1, D(2024, 1, 16)), ("X", 1, D(2024, 1, 31)),
    )
    history = history_df(spark, rows)
    curve = closing.time_to_close_curve(leads, history).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.closed) for r in curve] == [(10, 4, 1), (30, 2, 1)]
    assert [r.closed_share for r in curve] == pytest.approx([0.25, 0.625])
    (found,) = closing.closing_forecast(leads, history, as_of=D(2024, 1, 31)).collect()
    # C has waited 30 days, past every closing; D has waited 15: (0.625 - 0.25) / 0.75.
    assert (found.open_leads, found.expected_closings, found.expected_revenue) == (2, pytest.approx(0.5), pytest.approx(50))


def test_backtest_knows_only_what_was_entered_by_each_month_end(spark):
    day = D(2024, 1, 1)
    leads = leads_df(spark, *((i, None if i == "E" else "s", day, "No", None, None) for i in "ABCDE"))
    rows = entries(
        ("A", 1, day), ("A", 5, D(2024, 1, 11)),  # closed by the end of January
        ("B", 1, day), ("B", 5, D(2024, 4, 30)), ("B", 5, D(2024, 4, 30)),  # closes 90 days after it
        ("C", 1, D(2024, 1, 31)), ("C", 5, D(2024, 5, 1)),  # a day too late
        ("D", 1, D(2024, 2, 1)), ("E", 1, day), ("X", 2, D(2024, 5, 29)),
    )
    found = closing.closing_forecast_backtest(leads, history_df(spark, rows)).orderBy("as_of", "lead_source").collect()
    assert [(r.as_of, r.lead_source, r.open_leads, r.actual_closings) for r in found] == [
        (D(2024, 1, 31), None, 1, 0), (D(2024, 1, 31), "s", 2, 1), (D(2024, 2, 29), None, 1, 0), (D(2024, 2, 29), "s", 3, 2),
    ]
    # January: of the two leads that waited 10 days, A closed. B is past that day, C has half a chance.
    assert [r.expected_closings for r in found] == pytest.approx([0, 0.5, 0, 0])
    assert closing.closing_forecast_backtest(leads, history_df(spark, [])).count() == 0


def test_backtest_repeats_the_forecast_of_the_day(spark, tables_small):
    leads, history = jobs.cleaned_leads(spark, tables_small), spark.read.parquet(f"{tables_small}/stage_history.parquet")
    tried = closing.closing_forecast_backtest(leads, history)
    day = tried.agg({"as_of": "max"}).first()[0]
    found = {r.lead_source: (r.open_leads, r.expected_closings) for r in tried.where(tried.as_of == day).collect()}
    want = {r.lead_source: (r.open_leads, r.expected_closings) for r in closing.closing_forecast(leads, history, as_of=day).collect()}
    assert found.keys() == want.keys() and all(found[s] == pytest.approx(want[s], rel=1e-9) for s in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, keys", [("closing_forecast", 1), ("closing_forecast_backtest", 2)])
def test_forecasts_match_sql(spark, name, keys, folder):
    tables_dir = os.path.join(data_root(), folder)
    want = duck(tables_dir).execute(getattr(closing, f"{name.upper()}_SQL")).fetchall()
    found = {r[:keys]: tuple(r[keys:]) for r in getattr(jobs, name)(spark, tables_dir).collect()}
    assert len(found) == len(want) > 0
    for row in want:
        got, values = found[row[:keys]], row[keys:]
        assert [v is None for v in got] == [v is None for v in values]
        assert [v or 0 for v in got] == pytest.approx([v or 0 for v in values], rel=1e-9, abs=1e-9)


def test_audit_of_no_leads_lists_every_column(spark):
    tables = os.path.join(data_root(), "sf0.001")
    leads = jobs.cleaned_leads(spark, tables).limit(0)
    lists = [spark.read.parquet(f"{tables}/{t}.parquet") for t in ("lead_sources", "funnel_stages", "response_buckets")]
    rows = audits.clean_leads_audit(leads, *lists).collect()
    assert len(rows) == 11 and {r[1:3] for r in rows} == {(0, 0)}
    assert {r.column_name for r in rows if r.unexpected_leads == 0} == set(audits.LISTED_COLUMNS)


def test_expanded_history_without_ids_has_the_same_rows(spark):
    leads = jobs.cleaned_leads(spark, os.path.join(data_root(), "sf0.001"))
    full, bare = funnel.expand_stage_history(leads), funnel.expand_stage_history(leads, with_id=False)
    assert bare.columns == full.columns[1:]
    assert sorted(map(tuple, bare.collect())) == sorted(r[1:] for r in full.collect())
    assert "rangepartitioning" not in bare._jdf.queryExecution().executedPlan().toString()
