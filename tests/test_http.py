"""Tests for calling a remote endpoint, using stubbed HTTP responses."""

import io
import json
import urllib.request
from urllib.error import HTTPError

import pytest
from scoreflow.sources.http import HttpResponder
from tests.made_up import GOOD, record

# Dummy URL and token, used only in tests.
URL = "https://models.invalid/wine/invocations"
TOKEN = "made-up-token"
RESPONSE_BODY = '{"predictions":[true]}'


def make_http_error(status: int) -> HTTPError:
    return HTTPError(URL, status, "refused", {}, None)


class FakeNetwork:
    """Network stub that returns or raises ``outcomes`` in order and records requests and retry delays."""

    def __init__(self, monkeypatch, *outcomes) -> None:
        self.outcomes = iter(outcomes)
        self.requests = []
        self.pauses = []
        monkeypatch.setattr(urllib.request, "urlopen", self.open)
        monkeypatch.setattr("scoreflow.sources.http.time", self)

    def open(self, request, timeout):
        self.requests.append(request)
        outcome = next(self.outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return io.BytesIO(outcome.encode())

    def sleep(self, seconds: float) -> None:
        self.pauses.append(seconds)


def test_posts_request_with_optional_envelope_and_bearer_token(monkeypatch):
    network = FakeNetwork(monkeypatch, RESPONSE_BODY, RESPONSE_BODY)
    assert HttpResponder(URL, TOKEN)('{"data":[[1]]}') == RESPONSE_BODY
    assert HttpResponder(URL, envelope=None)('{"data":[[1]]}') == RESPONSE_BODY
    wrapped, unwrapped = network.requests
    assert (wrapped.get_method(), wrapped.full_url) == ("POST", URL)
    assert json.loads(wrapped.data) == {"dataframe_split": json.loads(unwrapped.data)}
    assert [
        request.get_header("Authorization") for request in (wrapped, unwrapped)
    ] == [f"Bearer {TOKEN}", None]


def test_transient_failures_are_retried_with_exponential_backoff(monkeypatch):
    network = FakeNetwork(
        monkeypatch,
        make_http_error(503),
        TimeoutError(),
        make_http_error(429),
        RESPONSE_BODY,
    )
    assert HttpResponder(URL)("{}") == RESPONSE_BODY and network.pauses == [1, 2, 4]


@pytest.mark.parametrize(("status", "attempts"), [(401, 1), (503, 3)])
def test_raises_on_non_retryable_error_or_exhausted_retries(
    monkeypatch, status, attempts
):
    network = FakeNetwork(monkeypatch, *[make_http_error(status)] * 5)
    with pytest.raises(HTTPError):
        HttpResponder(URL, retries=2)("{}")
    assert len(network.requests) == attempts


def test_repr_omits_token():
    assert TOKEN not in repr(HttpResponder(URL, TOKEN))
