"""Sending one request to a provider over HTTP, from inside a task."""

import json
import os
import ssl
import sys
from collections.abc import Mapping
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from pathlib import Path
from typing import NamedTuple, Protocol
from urllib.parse import quote, urlencode, urlsplit

from pyspark import cloudpickle

# Tasks carry this module with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A header that HTTP cannot carry raises ValueError halfway through a request, which spoils the connection too.
TRANSPORT_ERRORS = (OSError, HTTPException, ValueError)


class ProviderRequest(NamedTuple):
    """An outbox row on its way out. ``path``, ``query`` and ``headers`` are not yet encoded."""

    request_id: int
    provider: str
    method: str
    path: str
    query: list[tuple[str, str]]
    body: str | None
    headers: tuple[tuple[str, str], ...] = ()


class Transport(Protocol):
    """Carries calls to the providers. Each task works with a copy of its own."""

    def send(self, call: ProviderRequest) -> tuple[int, str]:
        """Return the reply's status and body, or raise: ``TimeoutError`` if none came in time."""

    def close(self) -> None:
        """Let go of any open connections."""


@dataclass
class HttpTransport:
    """Calls each provider at its base URL, over one connection that is kept open.

    Secrets stay on the executors and out of the job: ``authorization_variables`` names, for each
    provider, the environment variable that holds its Authorization header, and
    ``client_certificate`` is the path of a PEM file for mutual TLS.
    """

    base_urls: Mapping[str, str]
    authorization_variables: Mapping[str, str] = field(default_factory=dict)
    client_certificate: str | None = None
    timeout_seconds: float = 60.0
    _connections: dict[str, HTTPConnection] = field(
        default_factory=dict, init=False, repr=False
    )

    def send(self, call: ProviderRequest) -> tuple[int, str]:
        """Make the call, with its request id as the idempotency key."""
        headers = {name: value.encode() for name, value in call.headers} | {
            "Idempotency-Key": str(call.request_id)
        }
        if call.body is not None:
            headers["Content-Type"] = "application/json"
        if call.provider in self.authorization_variables:
            headers["Authorization"] = os.environ[
                self.authorization_variables[call.provider]
            ]
        target = self._target(call)
        if call.provider not in self._connections:
            self._connections[call.provider] = self.connect(
                self.base_urls[call.provider]
            )
        connection = self._connections[call.provider]
        try:
            connection.request(
                call.method,
                target,
                None if call.body is None else call.body.encode(),
                headers,
            )
            response = connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except TRANSPORT_ERRORS:
            self._connections.pop(call.provider).close()
            raise

    def connect(self, base_url: str) -> HTTPConnection:
        """Prepare a connection to the host of a base URL."""
        address = urlsplit(base_url)
        if address.scheme == "http":
            return HTTPConnection(address.netloc, timeout=self.timeout_seconds)
        context = ssl.create_default_context()
        if self.client_certificate is not None:
            context.load_cert_chain(self.client_certificate)
        return HTTPSConnection(
            address.netloc, timeout=self.timeout_seconds, context=context
        )

    def close(self) -> None:
        """Close the open connections."""
        while self._connections:
            self._connections.popitem()[1].close()

    def _target(self, call: ProviderRequest) -> str:
        # Paths hold text that callers typed, which must not climb out of the provider's base path.
        if ".." in call.path.split("/"):
            raise HTTPException("The path leaves the provider's base path")
        path = urlsplit(self.base_urls[call.provider]).path.rstrip("/") + quote(
            call.path
        )
        return f"{path}?{urlencode(call.query)}" if call.query else path


def load_transport(file: str | Path) -> HttpTransport:
    """Read a transport from a JSON file that holds an object with the keys of ``HttpTransport``."""
    return HttpTransport(**json.loads(Path(file).read_text(encoding="utf-8")))
