"""HTTP client that sends feed service requests from the executors."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

from tremorlake.schemas import RESPONSE_SCHEMA, WINDOW_KEY
from tremorlake.workspace import materialize

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[str], HttpResponse]

TIMEOUT_SECONDS = 120

# A response ID is the request ID shifted left by this many bits, plus the attempt number.
ATTEMPT_BITS = 4

_HTTP_TOO_MANY_REQUESTS = 429


def http_get(url: str) -> HttpResponse:
    """Return the status and body of a GET request. Both are None if no complete response arrives."""
    try:
        try:
            response = urlopen(url, timeout=TIMEOUT_SECONDS)
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.status or 200, _decode_body(response.read())
    except (OSError, HTTPException):
        return None, None


def _decode_body(body: bytes) -> str:
    """Decode a body. Invalid UTF-8 cannot be archived unchanged, so it is marked to force quarantine."""
    try:
        return body.decode()
    except UnicodeDecodeError:
        return "Not UTF-8: " + body.decode(errors="backslashreplace")


@dataclass(frozen=True)
class FeedClient:
    """A feed service client with bounded concurrency and exponential backoff.

    Attributes:
        transport: The function that sends a single request.
        connections: The maximum number of concurrent requests.
        attempts: The maximum attempts per request. Retries on no response, HTTP 429 or HTTP 5xx.
        pause_seconds: The delay before the first retry. It doubles with each subsequent retry.
    """

    transport: Transport = http_get
    connections: int = 8
    attempts: int = 2
    pause_seconds: float = 30.0

    def __post_init__(self) -> None:
        if not 1 <= self.attempts <= 2**ATTEMPT_BITS:
            raise ValueError(f"attempts must be from 1 to {2**ATTEMPT_BITS}")

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each `request_url` and return one response row per attempt.

        The responses are materialized so that later actions do not resend the requests.
        """
        partitioned_df = (
            requests_df.select("request_id", *WINDOW_KEY, "request_url")
            .repartition(self.connections, "request_id")
            .sortWithinPartitions("request_url")
        )
        return materialize(partitioned_df.mapInPandas(self._work_off, RESPONSE_SCHEMA))

    def _work_off(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield a separate batch of responses for each request, since a body can be very large."""
        for batch in batches:
            for request in batch.to_dict("records"):
                yield pd.DataFrame(
                    self._responses_to(request), columns=RESPONSE_SCHEMA.names
                )

    def _responses_to(self, request: dict) -> list[dict]:
        responses = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            status, body = self.transport(request["request_url"])
            responses.append(
                {
                    **request,
                    "response_id": (request["request_id"] << ATTEMPT_BITS) + attempt,
                    "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                    "http_status": status,
                    "body": body,
                }
            )
            if (
                status is not None
                and status < 500
                and status != _HTTP_TOO_MANY_REQUESTS
            ):
                break
        return responses
