"""The registry API source: one partition per active term, page tokens followed, throttled calls retried."""

import datetime as dt

from trialframe.sources.registry_api import fetch_registry_pages, request_url


def test_fetch_follows_tokens_and_retries(spark):
    terms = spark.createDataFrame(
        [
            (1, "lymphoma", "cond", 20, True, dt.datetime(2023, 1, 2)),
            (2, "PET/CT", "term", 25, True, dt.datetime(2023, 6, 12)),
            (3, "leukemia", "cond", 20, False, dt.datetime(2025, 1, 15)),
        ],
        "term_id bigint, term string, field string, page_size int, active boolean, added_at timestamp",
    )
    rows = fetch_registry_pages(
        spark,
        terms,
        "20261201T000000Z",
        base_url="https://registry.example.invalid/api/v2/studies",
        transport="tests.fake_registry:fake_transport",
        transport_config={"throttle": ["PET/CT"]},
    ).collect()
    got = sorted((r["page_id"], r["term"], r["http_status"]) for r in rows)
    assert got == [
        ("20261201T000000Z-001-000001", "lymphoma", 200),
        ("20261201T000000Z-001-000002", "lymphoma", 200),
        ("20261201T000000Z-002-000001", "PET/CT", 200),
        ("20261201T000000Z-002-000002", "PET/CT", 200),
    ]
    urls = {r["page_id"]: r["request_url"] for r in rows}
    assert urls["20261201T000000Z-002-000001"].endswith("query.term=PET%2FCT&pageSize=25&format=json")
    assert urls["20261201T000000Z-001-000002"].endswith("&pageToken=lymphoma-next")


def test_request_url_shape():
    url = request_url("https://h/api/v2/studies", "cond", "Hodgkin lymphoma", 20, None)
    assert url == "https://h/api/v2/studies?query.cond=Hodgkin+lymphoma&pageSize=20&format=json"
