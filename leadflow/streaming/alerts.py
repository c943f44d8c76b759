"""Alerts for leads that weren't contacted in time, one per lead, kept from a stream of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from leadflow.schema import FAST_RESPONSE_HOURS
from leadflow.sources.sinks import merge_rows


def response_breaches(leads: DataFrame) -> DataFrame:
    """Every snapshot that shows a missed contact target: ``lead_id``, ``alerted_at``, ``reason``, ``response_hours``.

    A snapshot is ``late`` if the first contact took more than an hour. It is
    ``uncontacted`` if no contact is recorded an hour after the end of the creation day
    (leads are dated by day, so the target is surely missed by then).
    """
    # Added in hours of local time without a zone, which has no clock changes.
    deadline = F.col("date_created").cast("timestamp_ntz") + F.expr("INTERVAL 25 HOURS")
    waiting = F.col("response_hours").isNull() & F.col("first_contact_time").isNull() & (F.col("exported_at") >= deadline)
    reason = F.when(F.col("response_hours") > FAST_RESPONSE_HOURS, "late").when(waiting, "uncontacted")
    return leads.select("lead_id", F.col("exported_at").alias("alerted_at"), reason.alias("reason"), "response_hours").where("reason IS NOT NULL")


def with_owner(alerts: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``rep_id``: the sales rep who owned each alert's lead at the moment of the alert, null if none did.

    ``alerts`` has one row per lead. Among assignments of the same second, the one with
    the greatest id counts.
    """
    given = owners.select(F.col("lead_id").alias("_lead"), "rep_id", "assigned_at", "assignment_id")
    earlier = (F.col("lead_id") == F.col("_lead")) & (F.col("assigned_at") <= F.col("alerted_at"))
    held = alerts.select("lead_id", "alerted_at").join(given, earlier)
    last = held.groupBy("lead_id").agg(F.max_by("rep_id", F.struct("assigned_at", "assignment_id")).alias("rep_id"))
    return alerts.join(last, "lead_id", "left")


def start_response_alerts(leads: DataFrame, owners: DataFrame, alerts_root: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the table of alerts at ``alerts_root`` current; read it with ``read_current``.

    Each lead has at most one alert, that of its earliest snapshot in breach. One that
    arrives late replaces a later one, and nothing withdraws an alert, so neither the order
    nor the size of batches matters, and a replayed batch changes nothing. ``owners`` is
    read anew for every batch.
    """
    spark = leads.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        breaches = response_breaches(batch)
        first = breaches.groupBy("lead_id").agg(F.min_by(F.struct(*breaches.columns), "alerted_at").alias("row")).select("row.*")
        # The merge reads the alerts several times: for their buckets, their keys and their rows.
        alerts = with_owner(first, owners).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_rows(spark, alerts_root, alerts, "lead_id", "alerted_at", latest=False)
        finally:
            alerts.unpersist()

    return leads.writeStream.queryName("response_alerts").option("checkpointLocation", checkpoint_dir).foreachBatch(merge).start()
