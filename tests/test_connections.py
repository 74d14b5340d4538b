"""Tests for HTTP connection pooling, using fake sockets that respond in memory without opening a port."""

import io
import pickle
import re
from collections.abc import Iterator
from unittest import mock

import pytest
from pyspark import cloudpickle

from pulsegrid.sources.filesystem import Location
from pulsegrid.sources.remote import REQUESTS_IN_FLIGHT, Remote, map_concurrently

CONTENT = bytes(range(200))


class FakeSocket:
    """In-memory socket whose HTTP response is determined by the request path."""

    def __init__(self) -> None:
        self.closed = self.dropped_by_site = False
        self.setsockopt = mock.Mock()

    def sendall(self, request: bytes) -> None:
        method, path = request.decode().split()[:2]
        status = "200 OK"
        headers = 'ETag: "one"\r\n'
        body = CONTENT
        if path == "/absent":
            status, body = "404 Not Found", b"no such file"
        elif path == "/moved":
            status = "302 Found"
            headers = "Location: /plain\r\n"
            body = b""
        elif path != "/rangeless" and (
            range_match := re.search(rb"bytes=(\d+)-(\d+)", request)
        ):
            first, last = map(int, range_match.groups())
            status = "206 Partial Content"
            body = CONTENT[first : last + 1]
            headers += f"Content-Range: bytes {first}-{last}/{len(CONTENT)}\r\n"
        headers += f"Content-Length: {len(body)}\r\n" + "Connection: close\r\n" * (
            path == "/closing"
        )
        body = b"" if method == "HEAD" else body[:-1] if path == "/cut" else body
        self._answer = (
            b""
            if self.dropped_by_site
            else f"HTTP/1.1 {status}\r\n{headers}\r\n".encode() + body
        )

    def makefile(self, mode: str) -> io.BufferedReader:
        return io.BufferedReader(io.BytesIO(self._answer))

    def close(self) -> None:
        self.closed = True


@pytest.fixture
def sockets() -> Iterator[list[FakeSocket]]:
    opened_sockets = []

    def connect(*address: object) -> FakeSocket:
        opened_sockets.append(socket := FakeSocket())
        return socket

    with (
        mock.patch("socket.create_connection", connect),
        mock.patch(
            "ssl.SSLContext.wrap_socket",
            lambda context, socket, server_hostname: socket,
        ),
        mock.patch("urllib.request.getproxies", dict),
    ):
        yield opened_sockets


@pytest.fixture(params=["http", "https"])
def remote(request) -> Remote:
    return Remote(Location(f"{request.param}://store.example"), attempts=1)


def test_requests_and_redirects_reuse_one_connection(remote, sockets):
    assert remote.state("plain") == (len(CONTENT), '"one"')
    assert (
        b"".join(remote.read("plain", start, start + 10) for start in range(0, 200, 10))
        == CONTENT
    )
    assert remote.read("moved", 3, 7) == CONTENT[3:7]
    assert [socket.closed for socket in sockets] == [False]


def test_stale_connection_does_not_count_against_retry_limit(remote, sockets):
    remote.read("plain", 0, 1)
    sockets[0].dropped_by_site = True
    assert remote.read("plain", 5, 9) == CONTENT[5:9]
    assert [socket.closed for socket in sockets] == [True, False]


def test_connection_with_unread_bytes_is_not_reused(remote, sockets):
    assert (
        remote.read("rangeless", 5, 9) == remote.read("closing", 5, 9) == CONTENT[5:9]
    )
    for name, error in {"absent": FileNotFoundError, "cut": OSError}.items():
        with pytest.raises(error):
            remote.read(name, 5, 9)
    assert remote.read("plain", 5, 9) == CONTENT[5:9]
    assert [socket.closed for socket in sockets] == [True] * 4 + [False]


def test_connection_pool_is_bounded_across_threads_and_not_pickled(remote, sockets):
    remote.state("plain")
    assert (
        b"".join(
            map_concurrently(
                lambda start: remote.read("plain", start, start + 1), range(200)
            )
        )
        == CONTENT
    )
    assert (n_opened := len(sockets)) <= REQUESTS_IN_FLIGHT
    assert pickle.loads(cloudpickle.dumps(remote)).read("plain", 1, 3) == CONTENT[1:3]
    assert len(sockets) == n_opened + 1
