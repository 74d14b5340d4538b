"""Byte-range reads of files under a base URI on HTTP(S), S3 or any other filesystem."""

from __future__ import annotations

import http.client
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple, TypeVar

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from pulsegrid.sources.connections import KeepAliveOpener
from pulsegrid.sources.filesystem import Location, S3Access

TIMEOUT_SECONDS = 500.0
REQUESTS_IN_FLIGHT = 8

# A callable compatible with ``urllib.request.urlopen``. A custom opener can add authentication or a proxy.
Opener = Callable[..., Any]

_Result = TypeVar("_Result")
_HTTP_URL_PATTERN = re.compile("https?://")
_CONTENT_RANGE = re.compile(r"bytes (?P<first>\d+)-\d*/?(?P<size>\d+)?")
_READ_CHUNK_BYTES = 2**20
_NON_RETRYABLE_ERRORS = {
    401: PermissionError,
    403: PermissionError,
    404: FileNotFoundError,
    410: FileNotFoundError,
}


class FileState(NamedTuple):
    """A file's size and, if the server provides one, a version ``tag`` that changes with its content."""

    size: int | None
    tag: str | None


@dataclass(frozen=True)
class Remote:
    """Client for files under a base location. It is serialized to tasks so that all reads use the same settings.

    Requests time out after ``timeout`` seconds, and failures are retried with exponential backoff.
    An ``OSError`` is raised once ``attempts`` is exhausted; reads never return partial data.
    """

    base: Location
    timeout: float = TIMEOUT_SECONDS
    attempts: int = 3
    first_pause: float = 1.0
    opener: Opener = field(default_factory=KeepAliveOpener, compare=False)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        base_url: str,
        s3: S3Access | None = None,
        **options: Any,
    ) -> Remote:
        """Create a client for ``base_url``. For a bucket, ``s3`` overrides the session's endpoint and credentials."""
        base = (
            Location(base_url.rstrip("/"))
            if is_http_url(base_url)
            else Location.of(spark, base_url, s3)
        )
        return cls(base, **options)

    def state(self, name: str) -> FileState:
        """Return the file's size and version tag, or raise ``FileNotFoundError`` if it does not exist."""
        return self._persist(
            self._web_state if is_http_url(self.base.uri) else self._file_state, name
        )

    def read(self, name: str, start: int, stop: int) -> bytes:
        """Read exactly the byte range ``[start, stop)``."""
        return self.read_with_state(name, start, stop)[0] if start < stop else b""

    def read_with_state(
        self, name: str, start: int, stop: int
    ) -> tuple[bytes, FileState]:
        """Return a byte range and the file state from the same response, without an extra request."""
        return self._persist(self._read_once, name, start, stop)

    def _persist(
        self, request_fn: Callable[..., _Result], name: str, *args: int
    ) -> _Result:
        name = name.removeprefix("/")
        for attempt in range(self.attempts - 1):
            try:
                return self._attempt(request_fn, name, *args)
            except (FileNotFoundError, PermissionError):
                raise
            except OSError:
                time.sleep(self.first_pause * 2**attempt)
        return self._attempt(request_fn, name, *args)

    def _attempt(
        self, request_fn: Callable[..., _Result], name: str, *args: int
    ) -> _Result:
        """Make one request, re-raising failures as the matching built-in exception with the file's URI."""
        try:
            return request_fn(name, *args)
        except urllib.error.HTTPError as error:
            error.close()
            raise _NON_RETRYABLE_ERRORS.get(error.code, OSError)(
                f"{self.base.uri}/{name}: {error}"
            ) from error
        except (OSError, http.client.HTTPException) as error:
            raise _classify_error(error)(f"{self.base.uri}/{name}: {error}") from error

    def _read_once(self, name: str, start: int, stop: int) -> tuple[bytes, FileState]:
        if is_http_url(self.base.uri):
            content, state = self._download(name, start, stop)
        else:
            fs, root_path = self._files
            with fs.open_input_file(f"{root_path}/{name}") as file:
                content, etag = file.read_at(stop - start, start), file.metadata().get(
                    "ETag"
                )
                state = FileState(file.size(), etag and etag.decode())
        if len(content) != stop - start:
            raise OSError(
                f"Got {len(content)} of the {stop - start} bytes from offset {start}."
            )
        return content, state

    def _download(self, name: str, start: int, stop: int) -> tuple[bytes, FileState]:
        """Download a byte range. If the server ignores ``Range`` and sends the whole file, skip to ``start``."""
        deadline = time.monotonic() + self.timeout
        chunks = []
        with self._send(name, "GET", Range=f"bytes={start}-{stop - 1}") as response:
            headers = response.headers
            range_match = _CONTENT_RANGE.match(headers.get("Content-Range", ""))
            position, size = (
                (int(range_match["first"]), range_match["size"])
                if range_match
                else (0, headers.get("Content-Length"))
            )
            while position < stop and (
                chunk := response.read1(min(_READ_CHUNK_BYTES, stop - position))
            ):
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"The transfer took more than {self.timeout} seconds."
                    )
                chunks.append(chunk[max(start - position, 0) :])
                position += len(chunk)
        return b"".join(chunks), FileState(
            size and int(size), _get_version_tag(headers)
        )

    def _web_state(self, name: str) -> FileState:
        with self._send(name, "HEAD") as response:
            headers = response.headers
        if headers.get("Content-Length") is None:
            raise OSError("The site doesn't state the file's length.")
        return FileState(int(headers["Content-Length"]), _get_version_tag(headers))

    def _file_state(self, name: str) -> FileState:
        fs, root_path = self._files
        info = fs.get_file_info(f"{root_path}/{name}")
        if not info.is_file:
            raise FileNotFoundError("There is no such file.")
        return FileState(
            info.size, None if info.mtime_ns is None else str(info.mtime_ns)
        )

    def _send(self, name: str, method: str, **headers: str) -> http.client.HTTPResponse:
        url = f"{self.base.uri}/{urllib.parse.quote(name, safe='/=')}"
        return self.opener(
            urllib.request.Request(url, headers=headers, method=method),
            timeout=self.timeout,
        )

    @cached_property
    def _files(self) -> tuple[pafs.FileSystem, str]:
        return self.base.open(self.timeout)


def map_concurrently(
    request_fn: Callable, items: Iterable, max_workers: int = REQUESTS_IN_FLIGHT
) -> list:
    """Apply ``request_fn`` to each item in a thread pool, since small requests are I/O-bound."""
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(request_fn, items))


def is_http_url(url: str) -> bool:
    return bool(_HTTP_URL_PATTERN.match(url))


def _get_version_tag(headers: http.client.HTTPMessage) -> str | None:
    return headers.get("ETag") or headers.get("Last-Modified")


def _classify_error(error: Exception) -> type[OSError]:
    """Map an error to a built-in type. ``urllib`` wraps connection errors; Arrow flags S3 timeouts only by message."""
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    if re.search("curlCode: 28|REQUEST_TIMEOUT", str(cause)):
        return TimeoutError
    return (
        type(cause)
        if isinstance(cause, (FileNotFoundError, PermissionError, TimeoutError))
        else OSError
    )
