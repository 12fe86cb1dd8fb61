"""Requesting quotes over HTTP."""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

from quotelake.sources.fetch import Transport

#: Sends a GET request for a URL within some seconds; returns the status and the body.
Send = Callable[[str, float], tuple[int, str | None]]


def send_request(url: str, timeout: float) -> tuple[int, str | None]:
    """GET a URL. An error status is returned like any other; a failed connection raises."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        with err:
            return err.code, err.read().decode("utf-8", "replace")


def http_transport(url: str, api_token: str, timeout: float = 30.0, send: Send = send_request) -> Transport:
    """A transport that asks the quote endpoint at ``url`` for one group of symbols.

    Symbols and token travel as the query parameters ``symbols`` and
    ``api_token``. ``send`` replaces the network, for example by a recording.
    """

    def request(symbols: str) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({"symbols": symbols, "api_token": api_token})
        return send(f"{url}?{query}", timeout)

    return request
