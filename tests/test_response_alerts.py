"""Alerts for missed contact targets: known answers, and the same table for any order and size of batches."""

import datetime
import itertools
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadflow import streaming
from leadflow.schema import RAW_LEADS
from leadflow.sources.sinks import merge_rows, read_current


def at(day, hour=0, minute=0):
    return datetime.datetime(2024, 3, day, hour, minute)


def lead(lead_id, exported_at, hours=None, created=1, contact=None):
    """A made-up snapshot of a lead."""
    created = datetime.date(2024, 3, created) if created else None
    return (lead_id, "Referral", created, contact, None if hours is None else Decimal(hours), "Initial Contact", "No", None, exported_at)


SNAPSHOTS = [
    lead("A", at(5), "1.1"), lead("A", at(3), "2.0"), lead("A", at(9), "0.5"), lead("A", at(1), "1.0"),
    lead("B", at(2, 1)), lead("B", at(2, 0, 59)), lead("B", at(8), "7.0"),
    lead("C", at(9), None, created=None), lead("D", at(9), None, contact=datetime.date(2024, 3, 9)), lead("E", at(4), "3.0"),
]
OWNERS = [
    (1, "A", 10, at(3)), (2, "A", 11, at(3)), (3, "A", 12, at(3, 0, 1)), (4, "B", 20, at(1)), (5, "B", None, at(2)), (6, "E", 30, at(5)),
]
WANTED = [
    ("A", at(3), "late", Decimal("2.0"), 11),
    ("B", at(2, 1), "uncontacted", None, None),
    ("E", at(4), "late", Decimal("3.0"), None),
]


@pytest.fixture
def owners(spark):
    return spark.createDataFrame(OWNERS, "assignment_id long, lead_id string, rep_id long, assigned_at timestamp_ntz")


def test_each_lead_is_alerted_once_at_its_first_breach(spark, owners, scratch):
    landing, alerts = os.path.join(scratch, "landing"), os.path.join(scratch, "alerts")
    for turn, part in enumerate([SNAPSHOTS[::3], SNAPSHOTS[1::3], SNAPSHOTS[::2], SNAPSHOTS[2::3]]):
        spark.createDataFrame(part, RAW_LEADS).coalesce(1).write.parquet(os.path.join(landing, str(turn)))
        if turn % 2:  # two files at a time, then a restart from the checkpoint
            leads = streaming.read_leads_stream(spark, landing, 1)
            streaming.run_until_caught_up(streaming.start_response_alerts(leads, owners, alerts, os.path.join(scratch, "ckpt")))
    assert sorted(map(tuple, read_current(spark, alerts).select("lead_id", "alerted_at", "reason", "response_hours", "rep_id").collect())) == WANTED


def test_order_and_repeats_of_batches_make_no_difference(spark, owners, scratch):
    breaches = streaming.response_breaches(spark.createDataFrame(SNAPSHOTS, RAW_LEADS)).where("lead_id = 'A'")
    days = [breaches.where(F.dayofmonth("alerted_at") == d) for d in (3, 5)]
    for n, order in enumerate(itertools.permutations([*days, days[0]])):
        root = os.path.join(scratch, str(n))
        for batch in order:
            merge_rows(spark, root, streaming.with_owner(batch, owners), "lead_id", "alerted_at", latest=False)
        assert [(r["alerted_at"], r["rep_id"]) for r in read_current(spark, root).collect()] == [(at(3), 11)]
