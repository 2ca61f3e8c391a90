"""Approximate aggregates within their error bounds; components and name clusters against brute force."""

from tests.conftest import raw_df, snapshot, study
from trialframe.functions import json as J
from trialframe.operators import approx as A
from trialframe.operators import gold as G
from trialframe.operators import graphs as GR
from trialframe.operators import names as NM
from trialframe.operators import network as NW
from trialframe.operators import snapshots as H
from trialframe.operators import silver as S
from trialframe.sources.tables import raw_studies


def test_country_reach_within_bound(spark, data_root):
    raw = raw_studies(spark, f"{data_root}/sf0.1")
    exact = {}
    docs = raw.withColumn("doc", J.parse("source_payload"))
    for r in docs.select("nct_id", G.countries().alias("c")).collect():
        for country in r["c"] or []:
            exact.setdefault(country, set()).add(r["nct_id"])
    got = {r["country"]: r["reach"] for r in A.approx_country_reach(raw).collect()}
    assert set(got) == set(exact)
    for country, ids in exact.items():
        assert abs(got[country] - len(ids)) <= 0.03 * len(ids) + 3


def test_duration_quantiles_within_rank_bound(spark, data_root):
    docs = H.current_documents(raw_studies(spark, f"{data_root}/sf0.1"))
    days = sorted(r["d"] for r in docs.select(G.duration_days().alias("d")).collect() if r["d"] is not None)
    n = len(days)
    row = A.approx_duration_quantiles(docs).first()
    assert row["studies"] == n
    for column, p in [("p25_days", 0.25), ("median_days", 0.5), ("p75_days", 0.75)]:
        value = row[column]
        ranks = [i for i, d in enumerate(days) if d == value]
        assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n


def test_heavy_hitters(spark, data_root):
    docs = H.current_documents(raw_studies(spark, f"{data_root}/sf0.1"))
    counts = {}
    for r in docs.select(G.lead_sponsor().alias("s")).collect():
        if r["s"] is not None:
            counts[r["s"]] = counts.get(r["s"], 0) + 1
    n = sum(counts.values())
    got = {r["sponsor_name"]: r["studies"] for r in A.approx_top_sponsors(docs).collect()}
    for name, count in counts.items():
        if count >= 0.01 * n:
            assert name in got
        if count < 0.009 * n:
            assert name not in got
    for name, estimate in got.items():
        assert abs(estimate - counts[name]) <= 0.001 * n


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_chain(spark):
    names = [f"s{i:03d}" for i in range(40)]
    edges = [(names[i], names[i + 1]) for i in range(39)] + [("x", "y")]
    nodes = spark.createDataFrame([(n,) for n in names + ["x", "y", "z"]], "node string")
    edge_df = spark.createDataFrame(edges + [(b, a) for a, b in edges], "a string, b string")
    got = {r["node"]: r["label"] for r in GR.connected_components(nodes, edge_df).collect()}
    expected = _union_find(edges, names + ["x", "y", "z"])
    assert got == {n: root for n, (root, _) in expected.items()}


def test_components_of_a_chain_in_the_worst_order(spark, monkeypatch):
    # The two smallest names stand at opposite ends, so a label must cross the whole chain.
    names = ["a", *(f"m{i:03d}" for i in range(298)), "b"]
    edges = list(zip(names, names[1:]))
    rounds = []
    large_star = GR._large_star
    monkeypatch.setattr(GR, "_large_star", lambda edges: rounds.append(1) or large_star(edges))
    found = GR.component_roots(spark.createDataFrame(edges, "a string, b string")).collect()
    assert {r["node"]: r["root"] for r in found} == {name: "a" for name in names[1:]}
    assert len(rounds) < 20


def test_sponsor_components_against_union_find(spark, sf001):
    docs = H.current_documents(raw_studies(spark, sf001))
    sponsors = S.study_sponsors(docs).collect()
    leads = {r["nct_id"]: r["sponsor_name"] for r in sponsors if r["role"] == "lead" and r["sponsor_name"]}
    nodes = {r["sponsor_name"] for r in sponsors if r["sponsor_name"]}
    edges = [
        (leads[r["nct_id"]], r["sponsor_name"])
        for r in sponsors
        if r["role"] == "collaborator" and r["sponsor_name"] and r["nct_id"] in leads
    ]
    expected = _union_find(edges, nodes)
    got = {r["sponsor_name"]: (r["component"], r["component_size"]) for r in NW.sponsor_collaboration_components(docs).collect()}
    assert got == expected


def test_name_clusters_merge_spelling_variants(spark):
    docs = H.current_documents(
        raw_df(
            spark,
            [
                snapshot(1, "A", study("A", sponsorCollaboratorsModule={"leadSponsor": {"name": "Hôpital Régional, Inc."}}), "r1"),
                snapshot(2, "B", study("B", sponsorCollaboratorsModule={"leadSponsor": {"name": "HOPITAL REGIONAL"}}), "r1"),
                snapshot(3, "C", study("C", sponsorCollaboratorsModule={"leadSponsor": {"name": "Hôpital Régional, Inc."}}), "r1"),
                snapshot(
                    4,
                    "D",
                    study("D", contactsLocationsModule={"locations": [{"facility": "Hopital Regional Site 12"}, {"facility": "Other Clinic"}]}),
                    "r1",
                ),
            ],
        )
    )
    got = {r["name"]: (r["canonical_name"], r["cluster_key"], r["variants"]) for r in NM.sponsor_name_clusters(docs).collect()}
    assert got["HOPITAL REGIONAL"] == ("Hôpital Régional, Inc.", "hopital regional", 3)
    assert got["Hopital Regional Site 12"][1] == "hopital regional"
    assert got["Other Clinic"] == ("Other Clinic", "other clinic", 1)
