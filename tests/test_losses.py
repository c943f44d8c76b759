"""Loss reasons, workload and conversion drivers on small made-up inputs with known answers."""

import datetime as dt

from leadflow.operators import losses, trends
from tests.fixtures import history_df
from tests.test_lead_lifecycle import entries, leads_df

D, T = dt.date, dt.datetime
LOSSES = "loss_id long, lead_id string, lost_on date, reason string"


def test_lost_leads_and_their_last_reason(spark):
    day = D(2024, 1, 1)
    leads = leads_df(spark, *((i, "s", day, "No", None, None) for i in "ABCDE"))
    history = history_df(spark, entries(*((i, 1, day) for i in "ABCDE"), ("C", 2, D(2024, 3, 1)), ("D", 5, D(2024, 3, 1))))
    marks = [(1, "A", D(2024, 2, 1), "Bad Timing"), (2, "A", D(2024, 2, 1), " no budget "), (3, "B", day, " "), (4, "C", D(2024, 2, 1), "x"), (5, "D", D(2024, 4, 1), "x")]
    found = losses.loss_reasons_by_stage(leads, history, spark.createDataFrame(marks, LOSSES)).collect()
    # C went on after its loss, D closed, and E was never marked lost.
    assert sorted(map(tuple, found), key=repr) == [("s", 1, "Initial Contact", "No Budget", 1, 50.0), ("s", 1, "Initial Contact", None, 1, 50.0)]


def test_workload_follows_losses_returns_and_new_owners(spark):
    history = history_df(spark, entries(("A", 1, D(2024, 1, 5)), ("A", 2, D(2024, 4, 2)), ("B", 1, D(2024, 2, 29)), ("B", 5, D(2024, 3, 31)), ("C", 1, D(2024, 5, 1))))
    lost = spark.createDataFrame([(1, "A", D(2024, 2, 1), None)], LOSSES)
    owners = [(1, "A", 7, T(2023, 12, 1)), (2, "A", 8, T(2024, 4, 30, 23, 59)), (3, "B", 7, T(2024, 2, 1)), (4, "C", 7, T(2024, 6, 1))]
    owners = spark.createDataFrame(owners, "assignment_id long, lead_id string, rep_id long, assigned_at timestamp_ntz")
    reps = spark.createDataFrame([(7, "Ada")], "rep_id long, rep_name string")
    found = losses.rep_workload_by_month(history, lost, owners, reps).orderBy("month_end", "rep_id").collect()
    assert [(r.month_end.month, r.rep_id, r.rep_name, r.open_leads, r.new_leads) for r in found] == [
        (1, 7, "Ada", 1, 1), (2, 7, "Ada", 1, 1), (4, 8, None, 1, 0), (5, None, None, 1, 1), (5, 8, None, 1, 0),
    ]


def test_drivers_split_a_month_into_mix_and_rest(spark):
    rows = [("a", 1, "Yes"), ("a", 1, "No"), ("a", 2, "Yes"), ("a", 2, "Yes"), ("b", 2, "No"), ("b", 2, "No")]
    leads = spark.createDataFrame([(s, D(2024, m, 1), m, c, "0") for s, m, c in rows], "lead_source string, date_created date, month_num byte, converted string, response_bucket string")
    found = trends.monthly_conversion_drivers(leads).orderBy("month_num").collect()
    assert [tuple(r) for r in found] == [(2024, 1, 2, 50.0, 75.0, 50.0), (2024, 2, 4, 50.0, 37.5, 50.0)]
