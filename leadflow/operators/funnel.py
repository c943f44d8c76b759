"""Funnel analysis over the stage history.

The history is the largest table and one lead may hold a tenth of its rows, so
every operator first reduces it with an aggregation whose partial step runs on
each task before the shuffle: per (stage, lead) for distinct counts, or per lead
for the stage profile below. Only those reduced rows are shuffled or joined to
the leads, never raw history rows. In place of the history, operators also take
stored profiles (``leadflow.plans.stage_profiles``), which need no such reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.labels import canonical_stage
from leadflow.functions.measures import exact_ratio
from leadflow.operators.ranking import global_rank
from leadflow.schema import FUNNEL_STAGES
from leadflow.functions import sqltext as _q

def _n():
    return F.count(F.lit(1))


def first_entry_col(k: int) -> str:
    """Name of the lead profile column holding the earliest entry at funnel stage k."""
    return f"first_entry_{k}"


def lead_stage_profile(history: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """One row per lead_id in the history with its stage profile.

    Columns: ``first_entry_<k>`` (earliest entry at funnel stage k, NULL if never
    reached) and ``last_entry_<k>`` for each stage, ``max_stage_order``,
    ``stage_set`` (sorted distinct stage orders), ``history_rows``,
    ``first_entry_date`` and ``last_entry_date``. A single aggregation keyed by
    lead; unused columns are pruned by the optimizer. Profiles are returned as they are.
    """
    if first_entry_col(1) in history.columns:
        return history
    so = F.col("stage_order")
    d = F.col("entry_date")
    aggs = []
    for k in range(1, len(stages) + 1):
        aggs.append(F.min(F.when(so == k, d)).alias(first_entry_col(k)))
        aggs.append(F.max(F.when(so == k, d)).alias(f"last_entry_{k}"))
    aggs += [
        F.max(so).alias("max_stage_order"),
        F.array_sort(F.collect_set(so)).alias("stage_set"),
        _n().alias("history_rows"),
        F.min(d).alias("first_entry_date"),
        F.max(d).alias("last_entry_date"),
    ]
    return history.groupBy("lead_id").agg(*aggs)


def first_stage_entries(history: DataFrame) -> DataFrame:
    """One row per (lead, stage_order): earliest and latest entry and the number of rows."""
    return history.groupBy("lead_id", "stage_order").agg(
        F.min("entry_date").alias("first_entry_date"),
        F.max("entry_date").alias("last_entry_date"),
        _n().alias("entries"),
    ).select(
        "lead_id", "stage_order", canonical_stage("stage_order").alias("stage"),
        "first_entry_date", "last_entry_date", "entries",
    )


def stage_counts(history: DataFrame) -> DataFrame:
    """Distinct leads per stage_order present (two-phase distinct aggregation). Such counts are returned as they are."""
    if "leads_reached" in history.columns:
        return history
    if "stage_set" in history.columns:  # stored profiles have one row per lead
        reached = history.select("lead_id", F.explode("stage_set").alias("stage_order"))
        return reached.groupBy("stage_order").agg(F.count("lead_id").alias("leads_reached"))
    return history.groupBy("stage_order").agg(F.count_distinct("lead_id").alias("leads_reached"))


def funnel_reach(history: DataFrame) -> DataFrame:
    """Distinct leads reaching each stage present, in stage order."""
    return (
        stage_counts(history)
        .select(canonical_stage("stage_order").alias("stage"), "stage_order", "leads_reached")
        .orderBy("stage_order")
    )


def with_previous_stage(counts: DataFrame) -> DataFrame:
    """Add ``_prev``: leads_reached of the nearest lower stage present.

    At most one row per stage, so a single-partition window is the right tool.
    """
    return counts.withColumn("_prev", F.lag("leads_reached").over(Window.orderBy("stage_order")))


def funnel_dropoff(history: DataFrame) -> DataFrame:
    """Leads lost against the nearest lower stage present; the first row has no rate."""
    prev = with_previous_stage(stage_counts(history))
    return prev.select(
        canonical_stage("stage_order").alias("stage"),
        "stage_order",
        "leads_reached",
        F.coalesce(F.col("_prev") - F.col("leads_reached"), F.lit(0)).cast("long").alias("leads_dropped"),
        exact_ratio(F.col("_prev") - F.col("leads_reached"), "_prev", 1, 100).alias("drop_off_rate_pct"),
    ).orderBy("stage_order")


def funnel_monotonicity(history: DataFrame) -> DataFrame:
    """Flags a stage reached by more leads than the stage before it (equal counts pass)."""
    prev = with_previous_stage(stage_counts(history))
    return prev.select(
        canonical_stage("stage_order").alias("stage"),
        "stage_order",
        "leads_reached",
        F.col("_prev").alias("prev_stage_leads"),
        (F.col("_prev").isNull() | (F.col("leads_reached") <= F.col("_prev"))).alias("is_valid"),
    ).orderBy("stage_order")


def stage_to_close_rate(history: DataFrame) -> DataFrame:
    """Of the leads reaching each stage, the share that also reached the last stage."""
    last = len(FUNNEL_STAGES)
    per_lead = lead_stage_profile(history).select(
        F.explode("stage_set").alias("stage_order"),
        F.array_contains("stage_set", F.lit(last).cast("tinyint")).alias("closed"),
    )
    closed = F.sum(F.col("closed").cast("long"))
    return per_lead.groupBy("stage_order").agg(
        _n().alias("leads_reached"), closed.alias("closed"),
        exact_ratio(closed, _n(), 1, 100).alias("close_rate_pct"),
    ).select(
        canonical_stage("stage_order").alias("stage"),
        "stage_order", "leads_reached", "closed", "close_rate_pct",
    )


def lead_journey_summary(history: DataFrame) -> DataFrame:
    """One row per lead in the history: furthest stage, stages seen, rows and entry span."""
    return lead_stage_profile(history).select(
        "lead_id",
        F.col("max_stage_order").alias("furthest_stage_order"),
        F.size("stage_set").cast("long").alias("stages_reached"),
        "history_rows",
        "first_entry_date",
        "last_entry_date",
        F.datediff("last_entry_date", "first_entry_date").alias("days_in_funnel"),
    )


def _stage_durations(profile: DataFrame, keys: list[str], stages=FUNNEL_STAGES) -> DataFrame:
    """Unpivot a lead profile into (keys..., stage_order, days to next stage or NULL)."""
    n = len(stages)
    rows = []
    for k in range(1, n + 1):
        later = [F.col(first_entry_col(j)) for j in range(k + 1, n + 1)]
        nxt = F.coalesce(*later) if later else F.lit(None).cast("date")
        rows.append(
            F.struct(
                F.lit(k).cast("tinyint").alias("stage_order"),
                F.col(first_entry_col(k)).alias("entered"),
                F.datediff(nxt, F.col(first_entry_col(k))).alias("days"),
            )
        )
    return (
        profile.select(*keys, F.explode(F.array(*rows)).alias("_s"))
        .where(F.col("_s.entered").isNotNull())
        .select(*keys, "_s.stage_order", "_s.days")
    )


def _velocity(durations: DataFrame, keys: list[str]) -> DataFrame:
    days = F.col("days")
    return durations.groupBy(*keys, "stage_order").agg(
        _n().alias("leads_reached"),
        F.count(days).alias("leads_advanced"),
        exact_ratio(F.sum(days), F.count(days), 1).alias("avg_days_in_stage"),
    )


def time_in_stage(history: DataFrame) -> DataFrame:
    """Mean days from entering each stage to entering the lead's next higher stage."""
    durations = _stage_durations(lead_stage_profile(history), [])
    return _velocity(durations, []).select(
        canonical_stage("stage_order").alias("stage"),
        "stage_order", "leads_reached", "leads_advanced", "avg_days_in_stage",
    ).orderBy("stage_order")


def stage_velocity_by_source(leads: DataFrame, history: DataFrame) -> DataFrame:
    """time_in_stage for history of cleaned leads, split by their source."""
    profile = lead_stage_profile(history).join(leads.select("lead_id", "lead_source"), "lead_id")
    return _velocity(_stage_durations(profile, ["lead_source"]), ["lead_source"])


def funnel_by_source(leads: DataFrame, history: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Distinct leads per source reaching each stage, one column per stage."""
    profile = lead_stage_profile(history).join(leads.select("lead_id", "lead_source"), "lead_id")
    cols = [
        F.count(F.col(first_entry_col(k))).alias(name.lower().replace(" ", "_"))
        for k, name in enumerate(stages, start=1)
    ]
    last = stages[-1].lower().replace(" ", "_")
    return (
        profile.groupBy("lead_source")
        .agg(*cols, _n().alias("total_leads"))
        .orderBy(F.col(last).desc(), F.col("lead_source").asc_nulls_first())
    )


def days_to_close_by_source(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Days from first stage-1 entry to first closing entry, per source of closed leads."""
    last = len(FUNNEL_STAGES)
    profile = lead_stage_profile(history).join(leads.select("lead_id", "lead_source"), "lead_id")
    days = F.datediff(F.col(first_entry_col(last)), F.col(first_entry_col(1)))
    closed = profile.where(F.col(first_entry_col(1)).isNotNull() & F.col(first_entry_col(last)).isNotNull())
    return closed.withColumn("days", days).groupBy("lead_source").agg(
        _n().alias("closed_leads"),
        exact_ratio(F.sum("days"), _n(), 1).alias("avg_days_to_close"),
        F.min("days").alias("min_days_to_close"),
        F.max("days").alias("max_days_to_close"),
    )


def stage_reach_by_response_bucket(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Per response band: how many of its leads with history reached each stage."""
    profile = lead_stage_profile(history).join(leads.select("lead_id", "response_bucket"), "lead_id")
    # Stage 0 marks "any stage", so one aggregation yields both the band totals and the reach.
    exploded = profile.select(
        "response_bucket",
        F.explode(F.array_union(F.array(F.lit(0).cast("tinyint")), F.col("stage_set"))).alias("stage_order"),
    )
    counts = exploded.groupBy("response_bucket", "stage_order").agg(_n().alias("leads_reached"))
    bucket_leads = F.max(F.when(F.col("stage_order") == 0, F.col("leads_reached"))).over(
        Window.partitionBy("response_bucket")
    )
    return (
        counts.withColumn("bucket_leads", bucket_leads)
        .where(F.col("stage_order") != 0)
        .select(
            "response_bucket", "stage_order", "bucket_leads", "leads_reached",
            exact_ratio("leads_reached", "bucket_leads", 1, 100).alias("reach_pct"),
        )
    )


def cohort_funnel_by_month(leads: DataFrame, history: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Per monthly cohort of new leads: how many reached each stage and the close rate."""
    n = len(stages)
    profile = lead_stage_profile(history).select("lead_id", *[first_entry_col(k) for k in range(1, n + 1)])
    cohort = leads.where(F.col("date_created").isNotNull()).select(
        "lead_id", F.year("date_created").alias("year"), "month_num"
    )
    joined = cohort.join(profile, "lead_id", "left")
    reached = [F.count(F.col(first_entry_col(k))).alias(f"reached_{k}") for k in range(1, n + 1)]
    return joined.groupBy("year", "month_num").agg(_n().alias("cohort_leads"), *reached).withColumn(
        "close_rate_pct", exact_ratio(f"reached_{n}", "cohort_leads", 1, 100)
    )


def expand_stage_history(leads: DataFrame, entry_date=None, stages=FUNNEL_STAGES, with_id: bool = True) -> DataFrame:
    """Stage-history rows derived from leads alone: one per stage up to the final stage.

    ``entry_date`` is a function ``(stage_order Column) -> Column`` giving the entry
    date from lead columns; by default every stage is dated at first contact, or at
    creation when contact is unknown, since a lead row carries no per-stage dates.
    Leads whose final stage is outside the funnel yield no rows. history_id is
    ``lead rank * stage count + stage_order``, with the lead rank from a distributed
    global sort on lead_id, so ids are distinct and identical on every run. Without
    ``with_id`` there is no such column, and nothing is sorted or shuffled.
    """
    names = F.array(*[F.lit(s) for s in stages])
    position = F.coalesce(F.array_position(names, F.col("sales_stage")).cast("int"), F.lit(0))
    base = leads.select("lead_id", "date_created", "first_contact_time", position.alias("_final"))
    ranked = global_rank(base, ["lead_id"], "_lead_rank") if with_id else base
    if entry_date is None:
        def entry_date(_so):
            return F.coalesce(F.col("first_contact_time"), F.col("date_created"))
    stage_numbers = F.when(F.col("_final") >= 1, F.sequence(F.lit(1), F.col("_final"))).otherwise(
        F.array().cast("array<int>")
    )
    exploded = ranked.select("*", F.explode(stage_numbers).alias("_so"))
    so = F.col("_so")
    ids = [((F.col("_lead_rank") - 1) * len(stages) + so).cast("long").alias("history_id")] if with_id else []
    return exploded.select(
        *ids,
        "lead_id",
        F.element_at(names, so).alias("stage"),
        so.cast("tinyint").alias("stage_order"),
        entry_date(so).alias("entry_date"),
    )


def stage_conversion_matrix(history: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """For each pair of funnel stages (from lower to higher): leads at the first, how many
    of them also reached the second, that share, and the mean days between the
    earliest entries (exact, one decimal). Pairs whose first stage nobody reached
    are absent. Built from the per-lead stage profile, so one lead is at most
    ten pair rows however long its history.
    """
    n = len(stages)
    pairs = []
    for i in range(1, n + 1):
        for j in range(i + 1, n + 1):
            pairs.append(
                F.struct(
                    F.lit(i).cast("tinyint").alias("from_stage_order"),
                    F.lit(j).cast("tinyint").alias("to_stage_order"),
                    F.col(first_entry_col(i)).alias("_from"),
                    F.col(first_entry_col(j)).alias("_to"),
                )
            )
    exploded = (
        lead_stage_profile(history, stages)
        .select(F.explode(F.array(*pairs)).alias("_p"))
        .select("_p.*")
        .where(F.col("_from").isNotNull())
    )
    days = F.datediff("_to", "_from")
    reached = F.count("_to")
    return exploded.groupBy("from_stage_order", "to_stage_order").agg(
        _n().alias("leads_at_from"),
        reached.alias("leads_reaching_to"),
        exact_ratio(reached, _n(), 1, 100).alias("conversion_pct"),
        exact_ratio(F.sum(days), reached, 1).alias("avg_days_between"),
    ).select(
        "from_stage_order",
        canonical_stage("from_stage_order").alias("from_stage"),
        "to_stage_order",
        canonical_stage("to_stage_order").alias("to_stage"),
        "leads_at_from",
        "leads_reaching_to",
        "conversion_pct",
        "avg_days_between",
    )


# Age bands of open leads: (label, inclusive upper bound in days); the last is open.
AGE_BANDS = (("0-30 days", 30), ("31-90 days", 90), ("91-180 days", 180), ("181+ days", None))


def open_lead_aging(leads: DataFrame, bands=AGE_BANDS, stages=FUNNEL_STAGES) -> DataFrame:
    """Open leads (not converted and not at the last stage) by source, stage and age band.

    Age is counted in days from creation to the latest creation date in the data,
    the as-of day of the export. Per (lead_source, sales_stage, age_band): leads,
    their mean age (exact, one decimal) and the oldest creation date.
    """
    dated = leads.where(F.col("date_created").isNotNull())
    as_of = dated.agg(F.max("date_created").alias("_as_of"))  # one row
    is_open = ~F.coalesce(F.col("converted") == "Yes", F.lit(False)) & ~F.coalesce(
        F.col("sales_stage") == stages[-1], F.lit(False)
    )
    age = F.datediff(F.col("_as_of"), F.col("date_created"))
    band = None
    for label, upper in bands:
        if upper is None:
            band = band.otherwise(F.lit(label))
        elif band is None:
            band = F.when(age <= upper, F.lit(label))
        else:
            band = band.when(age <= upper, F.lit(label))
    # Attach the one-row as-of date through a broadcast join on a constant key.
    aged = dated.where(is_open).withColumn("_k", F.lit(1)).join(
        F.broadcast(as_of.withColumn("_k", F.lit(1))), "_k"
    ).select(
        "lead_source", "sales_stage", "date_created", age.alias("age_days"), band.alias("age_band")
    )
    return aged.groupBy("lead_source", "sales_stage", "age_band").agg(
        _n().alias("leads"),
        exact_ratio(F.sum("age_days"), _n(), 1).alias("avg_age_days"),
        F.min("date_created").alias("oldest_created"),
    )


# Plain-SQL restatements (DuckDB dialect) ------------------------------------

_REACH = "(SELECT stage_order, count(DISTINCT lead_id) AS leads_reached FROM stage_history GROUP BY stage_order)"

FIRST_STAGE_ENTRIES_SQL = f"""
SELECT lead_id, stage_order, {_q.stage_name('stage_order')} AS stage, min(entry_date) AS first_entry_date,
       max(entry_date) AS last_entry_date, count(*) AS entries
FROM stage_history GROUP BY lead_id, stage_order"""

STAGE_PROFILES_SQL = f"""
SELECT lead_id,
       {', '.join(f"{f}(entry_date) FILTER (stage_order = {k}) AS {name}_entry_{k}" for k in range(1, 6) for f, name in (('min', 'first'), ('max', 'last')))},
       max(stage_order) AS max_stage_order, list_sort(list(DISTINCT stage_order)) AS stage_set,
       min(entry_date) AS first_entry_date, max(entry_date) AS last_entry_date, max(recorded_at) AS recorded_until
FROM stage_history GROUP BY lead_id"""

FUNNEL_REACH_SQL = f"""
SELECT {_q.stage_name('stage_order')} AS stage, stage_order, leads_reached FROM {_REACH}"""

FUNNEL_DROPOFF_SQL = f"""
SELECT {_q.stage_name('stage_order')} AS stage, stage_order, leads_reached,
       coalesce(prev - leads_reached, 0) AS leads_dropped,
       {_q.ratio('prev - leads_reached', 'prev', 1, 100)} AS drop_off_rate_pct
FROM (SELECT *, lag(leads_reached) OVER (ORDER BY stage_order) AS prev FROM {_REACH})"""

FUNNEL_MONOTONICITY_SQL = f"""
SELECT {_q.stage_name('stage_order')} AS stage, stage_order, leads_reached, prev AS prev_stage_leads,
       (prev IS NULL OR leads_reached <= prev) AS is_valid
FROM (SELECT *, lag(leads_reached) OVER (ORDER BY stage_order) AS prev FROM {_REACH})"""

STAGE_TO_CLOSE_RATE_SQL = f"""
WITH p AS (SELECT DISTINCT lead_id, stage_order FROM stage_history),
     c AS (SELECT DISTINCT lead_id FROM stage_history WHERE stage_order = 5)
SELECT {_q.stage_name('p.stage_order')} AS stage, p.stage_order, count(*) AS leads_reached,
       count(c.lead_id) AS closed, {_q.ratio('count(c.lead_id)', 'count(*)', 1, 100)} AS close_rate_pct
FROM p LEFT JOIN c ON p.lead_id = c.lead_id GROUP BY p.stage_order"""

LEAD_JOURNEY_SUMMARY_SQL = """
SELECT lead_id, max(stage_order) AS furthest_stage_order, count(DISTINCT stage_order) AS stages_reached,
       count(*) AS history_rows, min(entry_date) AS first_entry_date, max(entry_date) AS last_entry_date,
       CAST(max(entry_date) - min(entry_date) AS INTEGER) AS days_in_funnel
FROM stage_history GROUP BY lead_id"""

_NEXT_STAGE = """
_firsts AS (SELECT lead_id, stage_order, min(entry_date) AS d FROM stage_history GROUP BY lead_id, stage_order),
_steps AS (SELECT *, lead(d) OVER (PARTITION BY lead_id ORDER BY stage_order) AS nd FROM _firsts)"""

TIME_IN_STAGE_SQL = f"""
WITH {_NEXT_STAGE}
SELECT {_q.stage_name('stage_order')} AS stage, stage_order, count(*) AS leads_reached,
       count(nd) AS leads_advanced, {_q.ratio('sum(nd - d)', 'count(nd)', 1)} AS avg_days_in_stage
FROM _steps GROUP BY stage_order"""

STAGE_VELOCITY_BY_SOURCE_SQL = _q.with_clean_leads(f"""
SELECT c.lead_source, s.stage_order, count(*) AS leads_reached, count(nd) AS leads_advanced,
       {_q.ratio('sum(nd - d)', 'count(nd)', 1)} AS avg_days_in_stage
FROM _steps s JOIN clean_leads c ON s.lead_id = c.lead_id GROUP BY 1, 2""", _NEXT_STAGE)

FUNNEL_BY_SOURCE_SQL = _q.with_clean_leads("""
SELECT lead_source,
       count(DISTINCT CASE WHEN stage_order = 1 THEN lead_id END) AS initial_contact,
       count(DISTINCT CASE WHEN stage_order = 2 THEN lead_id END) AS qualified_lead,
       count(DISTINCT CASE WHEN stage_order = 3 THEN lead_id END) AS sales_meeting,
       count(DISTINCT CASE WHEN stage_order = 4 THEN lead_id END) AS proposal_sent,
       count(DISTINCT CASE WHEN stage_order = 5 THEN lead_id END) AS deal_closed,
       count(DISTINCT lead_id) AS total_leads
FROM (SELECT c.lead_source, c.lead_id, h.stage_order FROM clean_leads c JOIN stage_history h ON c.lead_id = h.lead_id)
GROUP BY lead_source""")

DAYS_TO_CLOSE_BY_SOURCE_SQL = _q.with_clean_leads(f"""
SELECT lead_source, count(*) AS closed_leads, {_q.ratio('sum(days)', 'count(*)', 1)} AS avg_days_to_close,
       CAST(min(days) AS INTEGER) AS min_days_to_close, CAST(max(days) AS INTEGER) AS max_days_to_close
FROM (SELECT c.lead_source, f.s5 - f.s1 AS days
      FROM clean_leads c
      JOIN (SELECT lead_id, min(CASE WHEN stage_order = 1 THEN entry_date END) AS s1,
                   min(CASE WHEN stage_order = 5 THEN entry_date END) AS s5
            FROM stage_history GROUP BY lead_id) f ON c.lead_id = f.lead_id
      WHERE f.s1 IS NOT NULL AND f.s5 IS NOT NULL)
GROUP BY lead_source""")

STAGE_REACH_BY_RESPONSE_BUCKET_SQL = _q.with_clean_leads(f"""
SELECT s.response_bucket, s.stage_order, b.bucket_leads, s.leads_reached,
       {_q.ratio('s.leads_reached', 'b.bucket_leads', 1, 100)} AS reach_pct
FROM (SELECT response_bucket, stage_order, count(DISTINCT lead_id) AS leads_reached FROM j GROUP BY 1, 2) s
JOIN (SELECT response_bucket, count(DISTINCT lead_id) AS bucket_leads FROM j GROUP BY 1) b
  ON s.response_bucket IS NOT DISTINCT FROM b.response_bucket""",
"""j AS (SELECT c.lead_id, c.response_bucket, h.stage_order
        FROM clean_leads c JOIN stage_history h ON c.lead_id = h.lead_id)""")

COHORT_FUNNEL_BY_MONTH_SQL = _q.with_clean_leads(f"""
SELECT {_q.YEAR} AS year, month_num, count(*) AS cohort_leads,
       count(r1) AS reached_1, count(r2) AS reached_2, count(r3) AS reached_3, count(r4) AS reached_4,
       count(r5) AS reached_5, {_q.ratio('count(r5)', 'count(*)', 1, 100)} AS close_rate_pct
FROM clean_leads c LEFT JOIN (
  SELECT lead_id, max(CASE WHEN stage_order = 1 THEN 1 END) AS r1, max(CASE WHEN stage_order = 2 THEN 1 END) AS r2,
         max(CASE WHEN stage_order = 3 THEN 1 END) AS r3, max(CASE WHEN stage_order = 4 THEN 1 END) AS r4,
         max(CASE WHEN stage_order = 5 THEN 1 END) AS r5
  FROM stage_history GROUP BY lead_id) f ON c.lead_id = f.lead_id
WHERE c.date_created IS NOT NULL GROUP BY 1, 2""")

OPEN_LEAD_AGING_SQL = _q.with_clean_leads(f"""
SELECT lead_source, sales_stage, age_band, count(*) AS leads,
       {_q.ratio('sum(age_days)', 'count(*)', 1)} AS avg_age_days, min(date_created) AS oldest_created
FROM (SELECT c.lead_source, c.sales_stage, c.date_created, CAST(a.as_of - c.date_created AS INTEGER) AS age_days,
             CASE WHEN a.as_of - c.date_created <= 30 THEN '0-30 days'
                  WHEN a.as_of - c.date_created <= 90 THEN '31-90 days'
                  WHEN a.as_of - c.date_created <= 180 THEN '91-180 days'
                  ELSE '181+ days' END AS age_band
      FROM clean_leads c, (SELECT max(date_created) AS as_of FROM clean_leads) a
      WHERE c.date_created IS NOT NULL AND c.converted IS DISTINCT FROM 'Yes'
        AND c.sales_stage IS DISTINCT FROM 'Deal Closed')
GROUP BY 1, 2, 3""")

STAGE_CONVERSION_MATRIX_SQL = f"""
WITH f AS (SELECT lead_id, stage_order, min(entry_date) AS d FROM stage_history GROUP BY lead_id, stage_order),
     p AS (SELECT a.x AS i, b.x AS j FROM range(1, 6) a(x), range(1, 6) b(x) WHERE a.x < b.x)
SELECT CAST(p.i AS TINYINT) AS from_stage_order, {_q.stage_name('p.i')} AS from_stage,
       CAST(p.j AS TINYINT) AS to_stage_order, {_q.stage_name('p.j')} AS to_stage,
       count(*) AS leads_at_from, count(t.lead_id) AS leads_reaching_to,
       {_q.ratio('count(t.lead_id)', 'count(*)', 1, 100)} AS conversion_pct,
       {_q.ratio('sum(t.d - s.d)', 'count(t.lead_id)', 1)} AS avg_days_between
FROM p JOIN f s ON s.stage_order = p.i
LEFT JOIN f t ON t.lead_id = s.lead_id AND t.stage_order = p.j
GROUP BY p.i, p.j"""
