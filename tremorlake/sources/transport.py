"""Transport layer for individual requests. This is the only code that calls the service, and it runs on executors."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

from tremorlake.session import register_module_by_value

register_module_by_value(__name__)

TIMEOUT_SECONDS = 30


class Reply(NamedTuple):
    """The result of a request. If no response was received, only `error` is set."""

    http_status: int | None = None
    content_type: str | None = None
    body: str | None = None
    error: str | None = None


# Called with a request row, whose `request` field holds the path and query, and a timeout in seconds.
Transport = Callable[[Mapping[str, Any], float], Reply]


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends each request as an HTTP GET relative to `base_url`."""

    base_url: str

    def __call__(self, request: Mapping[str, Any], timeout: float) -> Reply:
        try:
            response = urlopen(
                f"{self.base_url.rstrip('/')}/{request['request']}", timeout=timeout
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
            return Reply(
                response.status,
                response.headers.get("Content-Type"),
                body.removeprefix("\ufeff"),
            )


def recorded_transport(request: Mapping[str, Any], timeout: float) -> Reply:
    """Return the reply stored in the request row's `recorded` field, so a scan can be replayed offline."""
    return (
        Reply(**request["recorded"])
        if request["recorded"]
        else Reply(error="not recorded")
    )


def send_request(
    transport: Transport, request: Mapping[str, Any], timeout: float
) -> dict[str, Any]:
    """Send a request without retrying and return a response row. Exceptions are captured in its `error` field."""
    start_time = time.monotonic()
    try:
        reply = transport(request, timeout)
    except Exception as exc:
        reply = Reply(error=_format_error(exc))
    return {
        **request,
        "elapsed_ms": int((time.monotonic() - start_time) * 1000),
        **reply._asdict(),
    }


def _format_error(exc: Exception) -> str:
    cause = exc.reason if isinstance(exc, URLError) else exc
    if isinstance(cause, TimeoutError):
        return "timeout"
    if isinstance(cause, ConnectionRefusedError):
        return "connection refused"
    return f"{type(exc).__name__}: {cause}"
