"""A fake HTTPS server that serves a local directory in-process, without opening a port."""

from __future__ import annotations

import io
import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import cloudpickle

from pulsegrid.sources.filesystem import Location
from pulsegrid.sources.remote import Remote

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_URL = "https://store.example/points"


@dataclass
class FakeHttpServer:
    """Fake URL opener. ``faults`` maps (file name, start offset) to an HTTP error code, ``timeout`` or ``short``."""

    folder: Path
    faults: dict[tuple[str, int], int | str] = field(default_factory=dict)
    honours_ranges: bool = True

    def __call__(self, request: urllib.request.Request, timeout: float) -> io.BytesIO:
        name = urllib.parse.unquote(request.full_url.removeprefix(f"{BASE_URL}/"))
        if not (path := self.folder / name).is_file():
            raise urllib.error.HTTPError(request.full_url, 404, "Not Found", None, None)
        content = b""
        headers = {
            "Content-Length": str(path.stat().st_size),
            "ETag": str(path.stat().st_mtime_ns),
        }
        if request.method == "GET":
            first_byte, last_byte = map(
                int, request.headers["Range"].removeprefix("bytes=").split("-")
            )
            with self._log.open("a") as log:
                log.write(json.dumps([name, first_byte, last_byte + 1]) + "\n")
            content = path.read_bytes()
            fault = self.faults.get((name, first_byte))
            if fault == "timeout":
                raise urllib.error.URLError(TimeoutError("timed out"))
            if isinstance(fault, int):
                raise urllib.error.HTTPError(
                    request.full_url, fault, "Refused", None, None
                )
            if self.honours_ranges:
                content = content[first_byte : last_byte + (fault != "short")]
                headers["Content-Range"] = (
                    f"bytes {first_byte}-{last_byte}/{headers.pop('Content-Length')}"
                )
        response = io.BytesIO(content)
        response.headers = headers
        return response

    def remote(self, **options) -> Remote:
        return Remote(Location(BASE_URL), first_pause=0, opener=self, **options)

    def put(self, name: str, content: bytes) -> None:
        (self.folder / name).parent.mkdir(parents=True, exist_ok=True)
        (self.folder / name).write_bytes(content)

    def fetched(self) -> dict[str, list[range]]:
        """Return the byte ranges requested per file since the last call, and clear the request log."""
        ranges = defaultdict(list)
        with self._log.open("a+") as log:
            log.seek(0)
            for name, start, stop in sorted(map(json.loads, log)):
                ranges[name].append(range(start, stop))
            log.truncate(0)
        return dict(ranges)

    @property
    def _log(self) -> Path:
        return self.folder.with_name(f"{self.folder.name}.log")
