"""A made-up registry API for tests: two pages per term, a rate-limit reply first for one term."""

import json
from urllib.parse import parse_qs, urlparse


def fake_transport(config: dict):
    throttled = set(config.get("throttle", []))
    calls: dict[str, int] = {}

    def get(url: str) -> tuple[int, str]:
        query = parse_qs(urlparse(url).query)
        term = next(values[0] for key, values in query.items() if key.startswith("query."))
        calls[url] = calls.get(url, 0) + 1
        if term in throttled and calls[url] == 1:
            return 429, '{"message": "Too many requests"}'
        token = query.get("pageToken", [None])[0]
        # Invented studies, not real registry records.
        if token is None:
            return 200, json.dumps({"studies": [{"protocolSection": {"identificationModule": {"nctId": f"{term}-1"}}}], "nextPageToken": f"{term}-next"})
        return 200, json.dumps({"studies": [{"protocolSection": {"identificationModule": {"nctId": f"{term}-2"}}}]})

    return get
