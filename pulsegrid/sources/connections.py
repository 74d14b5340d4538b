"""HTTP(S) keep-alive connection pooling, so tasks avoid a new handshake for every range request."""

from __future__ import annotations

import http.client
import ssl
import urllib.parse
import urllib.request
from collections import deque
from functools import cached_property
from typing import Any


class KeepAliveOpener:
    """A connection-pooling equivalent of ``urlopen``, with the same redirect, error and proxy handling.

    The opener is thread-safe, and the pool size per host never exceeds the peak number of concurrent requests.
    A copy serialized to a task starts with an empty pool. Proxied requests are not pooled.
    """

    def __call__(
        self, request: urllib.request.Request, timeout: float
    ) -> http.client.HTTPResponse:
        return self._director.open(request, timeout=timeout)

    def __reduce__(self) -> tuple:
        return type(self), ()

    @cached_property
    def _director(self) -> urllib.request.OpenerDirector:
        return urllib.request.build_opener(_PoolingHandler())


class _PoolingHandler(urllib.request.HTTPSHandler, urllib.request.HTTPHandler):
    def __init__(self) -> None:
        super().__init__()
        self._idle: dict[tuple, deque[http.client.HTTPConnection]] = {}

    def do_open(
        self, kind: type, request: urllib.request.Request, **options: Any
    ) -> http.client.HTTPResponse:
        """Send a request, retrying on another connection if the server has closed an idle pooled one."""
        if request.host != urllib.parse.urlsplit(request.full_url).netloc:
            return super().do_open(kind, request, **options)
        pool = self._idle.setdefault((kind, request.host, request.timeout), deque())
        while True:
            try:
                connection = pool.pop()
            except IndexError:
                return _exchange(
                    kind(request.host, timeout=request.timeout, **options),
                    request,
                    pool,
                )
            try:
                return _exchange(connection, request, pool)
            except (ConnectionError, ssl.SSLError):
                continue


class _PooledResponse(http.client.HTTPResponse):
    """A response that returns its keep-alive connection to the pool on close, provided the body was fully read."""

    lease: tuple[http.client.HTTPConnection, deque] | None = None

    def close(self) -> None:
        super().close()
        if self.lease:
            (connection, pool), self.lease = self.lease, None
            if self.length == 0 and not self.will_close:
                pool.append(connection)
            else:
                connection.close()


def _exchange(
    connection: http.client.HTTPConnection, request: urllib.request.Request, pool: deque
) -> _PooledResponse:
    connection.response_class = _PooledResponse
    try:
        connection.request(
            request.get_method(),
            request.selector,
            request.data,
            dict(request.header_items()),
        )
        response = connection.getresponse()
    except BaseException:
        connection.close()
        raise
    response.url, response.msg, response.lease = (
        request.full_url,
        response.reason,
        (connection, pool),
    )
    return response
