"""HTTP client for an external model serving endpoint."""

from __future__ import annotations

import json
import time
import urllib.request
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib.error import HTTPError

_RETRYABLE_STATUSES = (
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
)


@dataclass(frozen=True)
class HttpResponder:
    """Posts a scoring request to ``url`` and returns the response body; runs on the executors.

    The request is wrapped in a JSON object under the key ``envelope``, unless that is ``None``.
    Timeouts, connection errors and HTTP 429, 502, 503 and 504 are retried with exponential backoff.
    The task fails on any other error, or once the retries are exhausted.
    """

    url: str
    token: str | None = field(default=None, repr=False)
    envelope: str | None = "dataframe_split"
    timeout_seconds: float = 60
    retries: int = 5
    first_pause_seconds: float = 1

    def __call__(self, request_text: str) -> str:
        if self.envelope is not None:
            request_text = f"{{{json.dumps(self.envelope)}:{request_text}}}"
        for attempt in range(self.retries):
            try:
                return self._post(request_text)
            except OSError as exc:
                if isinstance(exc, HTTPError) and exc.code not in _RETRYABLE_STATUSES:
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._post(request_text)

    def _post(self, body: str) -> str:
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if self.token is not None:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()
