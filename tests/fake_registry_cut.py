"""A made-up registry API for tests whose second page breaks off twice before it arrives whole."""

from http.client import IncompleteRead

from tests.fake_registry import fake_transport


def cut_transport(config: dict):
    whole, calls = fake_transport(config), []

    def get(url: str) -> tuple[int, str]:
        if "pageToken" in url:
            calls.append(url)
            if len(calls) == 1:
                raise IncompleteRead(b'{"studies": [')
            if len(calls) == 2:
                return 200, whole(url)[1][:20]
        return whole(url)

    return get
