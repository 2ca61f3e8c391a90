"""How stored studies change over time: statuses after each run, changed fields, and how complete runs are.

Each job parses every snapshot once, in the scan, and moves only the cleaned
fields it compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.functions.text import clean_code
from trialframe.operators import silver as S
from trialframe.operators.sequences import scan_by_key
from trialframe.operators.snapshots import LOAD_ORDER, current_rank, with_update_date

COMPARED_FIELDS = [
    "brief_title",
    "overall_status",
    "study_type",
    "start_date",
    "primary_completion_date",
    "completion_date",
    "lead_sponsor_name",
    "lead_sponsor_class",
    "enrollment",
    "has_results",
]
MONITORED_FIELDS = [*COMPARED_FIELDS[:6], "last_update_date", *COMPARED_FIELDS[6:]]
# A run raises an alarm when a field is missing this many standard errors more often than before, in this many rows.
ALARM_Z, ALARM_ROWS = 3, 5


def _cleaned(raw: DataFrame) -> DataFrame:
    """Snapshots with the cleaned fields of their own payload instead of the payload."""
    parsed = with_update_date(raw).withColumn("doc", J.parse(F.col("source_payload")))
    return parsed.select(*LOAD_ORDER, "nct_id", F.col("update_date").alias("last_update_date"), *[
        value.alias(name) for name, value in S.silver_fields(F.col("doc")).items() if name in COMPARED_FIELDS
    ])


def status_timeline(raw: DataFrame) -> DataFrame:
    """(run_id, overall_status, studies): how many studies stood in each status right after every run.

    A study counts under the status of its current snapshot among those stored
    by then. Instead of replaying each run, a study adds 1 to its new status
    and takes 1 from its old one in the runs where its status changes; running
    sums of these give the figures. A study has at most one row per run in
    its window, however many snapshots it has.
    """
    status = clean_code(J.string_at(J.parse(F.col("source_payload")), S.STATUS)).alias("status")
    ranked = with_update_date(raw).select("nct_id", F.col("ingestion_run_id").alias("run_id"), F.struct(current_rank(), status).alias("row"))
    by_run = Window.partitionBy("nct_id").orderBy("run_id")
    newest = ranked.groupBy("nct_id", "run_id").agg(F.max("row").alias("row"))
    newest = newest.withColumn("now", F.max("row").over(by_run)).withColumn("before", F.lag("now").over(by_run))

    def event(row: str, change: int) -> Column:
        return F.struct(F.col(row)["status"].alias("overall_status"), F.lit(change).alias("change"))

    moved = F.when(F.col("before").isNull(), F.array(event("now", 1))).when(
        ~F.col("now")["status"].eqNullSafe(F.col("before")["status"]), F.array(event("now", 1), event("before", -1))
    )
    changes = newest.select("run_id", F.inline(moved)).groupBy("run_id", "overall_status").agg(F.sum("change").alias("change"))

    # From here on there is one row per run, or per run and status.
    runs = raw.select(F.col("ingestion_run_id").alias("run_id")).distinct()
    runs = runs.withColumns({"place": F.row_number().over(Window.orderBy("run_id")), "last": F.count(F.lit(1)).over(Window.partitionBy())})
    by_status = Window.partitionBy("overall_status").orderBy("place")
    spans = changes.join(runs, "run_id").withColumns(
        {"studies": F.sum("change").over(by_status), "next": F.lead("place").over(by_status)}
    )
    until = F.coalesce(F.col("next") - 1, F.col("last").cast("int"))
    filled = spans.where("studies > 0").select("overall_status", "studies", F.explode(F.sequence("place", until)).alias("place"))
    return filled.join(runs, "place").select("run_id", "overall_status", "studies")


def study_change_log(raw: DataFrame) -> DataFrame:
    """One row per cleaned field that differs from the study's previous snapshot in load order, with both values as text.

    Columns: nct_id, record_id, ingestion_run_id, field, old_value, new_value.
    A study's first snapshot gives no row; a value that appears or goes does.
    """
    values = F.array(*[F.col(name).cast("string") for name in COMPARED_FIELDS]).alias("fields")
    rows = scan_by_key(_cleaned(raw).select("nct_id", *LOAD_ORDER, values), "nct_id", LOAD_ORDER, lags=["fields"])
    pairs = F.array(*[
        F.struct(F.lit(name).alias("field"), F.get("prev_fields", F.lit(n)).alias("old_value"), F.get("fields", F.lit(n)).alias("new_value"))
        for n, name in enumerate(COMPARED_FIELDS)
    ])
    changed = F.filter(pairs, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"]))
    return rows.where(F.col("prev_fields").isNotNull()).select("nct_id", "record_id", "ingestion_run_id", F.inline(changed))


def field_completeness(raw: DataFrame) -> DataFrame:
    """Per run and field, how many rows lack it, and an alarm when that is far more often than in earlier runs.

    ``z`` compares the run's share of missing values with that of all earlier
    rows, in standard errors; it is null for the first run and where both
    shares are 0 or 1.
    """
    missing = [F.count_if(F.col(name).isNull()).alias(name) for name in MONITORED_FIELDS]
    per_run = _cleaned(raw).groupBy(F.col("ingestion_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("rows"), *missing)
    rows = per_run.unpivot(["run_id", "rows"], MONITORED_FIELDS, "field", "missing")
    earlier = Window.partitionBy("field").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"rows_before": F.sum("rows").over(earlier), "missing_before": F.sum("missing").over(earlier)})
    share = (F.col("missing") + F.col("missing_before")) / (F.col("rows") + F.col("rows_before"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("rows") + 1 / F.col("rows_before")))
    gap = F.col("missing") / F.col("rows") - F.col("missing_before") / F.col("rows_before")
    z = F.when((share > 0) & (share < 1), gap / error)
    alarm = F.coalesce((F.col("z") > ALARM_Z) & (F.col("missing") >= ALARM_ROWS), F.lit(False))
    return rows.withColumn("z", z).select("run_id", "field", "rows", "missing", "z", alarm.alias("alarm"))
