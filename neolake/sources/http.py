"""Executor-side HTTP requests. This module is pickled by value with each task, so it imports nothing from neolake."""

import sys
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Response = tuple[int | None, str | None]


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request and return ``(status, body)``, or ``(None, None)`` if no response is received."""
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """API connection and retry settings. The API key is omitted from ``repr`` and redacted from response bodies."""

    base_url: str
    key: str = field(repr=False)
    timeout: float = 60.0
    attempts: int = 3
    pause: float = 2.0
    get: Callable[[str, float], Response] = http_get

    def request(self, path: str, query_params: Mapping[str, object]) -> Response:
        """Send a request, retrying with exponential backoff on connection failures, rate limiting and server errors."""
        url = f"{self.base_url.rstrip('/')}/{path}?{urlencode({**query_params, 'api_key': self.key})}"
        status, body = self.get(url, self.timeout)
        for retry in range(self.attempts - 1):
            if not _is_retryable(status):
                break
            time.sleep(self.pause * 2**retry)
            status, body = self.get(url, self.timeout)
        # Redact the API key, since links in the response echo the request URL.
        return status, body and body.replace(
            f"api_key={quote_plus(self.key)}", "api_key=REDACTED"
        )


def _is_retryable(status: int | None) -> bool:
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
