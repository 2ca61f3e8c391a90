"""What the fetches of each search term covered: unanswered requests, studies only one term brings, studies gone missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import json as J
from trialframe.sources import pages as P


def page_coverage(pages: DataFrame) -> DataFrame:
    """One narrow row per distinct page: run, term, request, whether it is usable and the term's last, and its study ids.

    The jobs below read this table more than once; write it first, so that
    page bodies are parsed once.
    """
    token = J.at(F.col("doc"), "$.nextPageToken")
    usable = F.col("reason").isNull()
    no_token = token.isNull() | F.is_variant_null(token) | F.coalesce(J.as_string(token) == "", F.lit(False))
    ids = F.array_distinct(F.filter(F.transform("studies_array", P.study_id), P.has_usable_id))
    return P.inspect_pages(pages).select(
        "page_id",
        "run_id",
        "term",
        "request_url",
        usable.alias("usable"),
        (usable & no_token).alias("ends_list"),
        F.when(usable, ids).alias("ids"),
    ).dropDuplicates(["page_id"])


def _fetches(coverage: DataFrame) -> DataFrame:
    """Per run and term: requests, those without any usable page, and whether the end of the list was reached."""
    requests = coverage.groupBy("run_id", "term", "request_url").agg(
        F.max("usable").alias("answered"), F.max("ends_list").alias("ends_list")
    )
    return requests.groupBy("run_id", "term").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("answered")).alias("unanswered"),
        F.max("ends_list").alias("end_reached"),
    )


def fetch_coverage(coverage: DataFrame, active_terms: list[str]) -> DataFrame:
    """Per run and term: requests, unanswered ones, whether the list's end was reached, studies, and those no other term brought.

    ``coverage`` comes from :func:`page_coverage`. Every run has a row for each
    active term, with zeros where nothing was fetched, and for any other term
    it has pages of.
    """
    per_study = coverage.select("run_id", "term", F.explode("ids").alias("nct_id")).groupBy("run_id", "nct_id")
    per_study = per_study.agg(F.collect_set("term").alias("terms"))
    studies = per_study.select("run_id", F.explode("terms").alias("term"), (F.size("terms") == 1).alias("only")).groupBy("run_id", "term")
    studies = studies.agg(F.count(F.lit(1)).alias("studies"), F.count_if("only").alias("exclusive_studies"))

    expected = F.array(*map(F.lit, sorted(set(active_terms)))).cast("array<string>")
    wanted = coverage.groupBy("run_id").agg(F.collect_set("term").alias("terms"))
    wanted = wanted.select("run_id", F.explode(F.array_union("terms", expected)).alias("term"))
    found = wanted.join(_fetches(coverage), ["run_id", "term"], "left").join(studies, ["run_id", "term"], "left")
    counts = {name: F.coalesce(name, F.lit(0)) for name in ("requests", "unanswered", "studies", "exclusive_studies")}
    return found.withColumns(counts | {"end_reached": F.coalesce("end_reached", F.lit(False))}).select(
        "run_id", "term", "requests", "unanswered", "end_reached", "studies", "exclusive_studies"
    )


def delisted_studies(coverage: DataFrame) -> DataFrame:
    """Studies that a term listed once and that its next complete fetch, and all since, no longer did.

    Columns: term, nct_id, last_run (the last to list it), missing_since (the
    first complete fetch after that) and elsewhere (whether another term lists
    the study in ``missing_since`` or later). Incomplete fetches prove nothing.
    """
    complete = _fetches(coverage).where("unanswered = 0 and end_reached").groupBy("term")
    complete = complete.agg(F.array_sort(F.collect_list("run_id")).alias("complete"))
    listed = coverage.select("run_id", "term", F.explode("ids").alias("nct_id")).groupBy("nct_id", "term")
    listed = listed.agg(F.max("run_id").alias("last_run")).groupBy("nct_id").agg(F.collect_list(F.struct("term", "last_run")).alias("lists"))
    each = listed.select("nct_id", "lists", F.inline("lists")).join(complete, "term")
    later = F.filter("complete", lambda run: run > F.col("last_run"))
    gone = each.withColumn("missing_since", F.get(later, F.lit(0))).where("missing_since is not null")
    # The term's own last run lies before missing_since, so any list that reaches it is another term's.
    elsewhere = F.exists("lists", lambda seen: seen["last_run"] >= F.col("missing_since"))
    return gone.select("term", "nct_id", "last_run", "missing_since", elsewhere.alias("elsewhere"))
