"""Single-file I/O for markers and documents stored alongside tables, and for named files written by tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

_S3_URI_PATTERN = re.compile(r"s3[an]?://(?P<path>(?P<bucket>[^/]+).*)", re.DOTALL)


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def names(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it doesn't exist."""
        hadoop_path = self._path(subdir)
        if not self._files.exists(hadoop_path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(hadoop_path)
        ]

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def create(self, name: str, text: str = "") -> None:
        """Write a small text file. Fails if it already exists."""
        stream = self._files.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")


@dataclass(frozen=True)
class S3Access:
    """S3 connection settings. Without keys or ``anonymous``, each node uses its default credentials."""

    endpoint: str | None = None
    region: str | None = None
    anonymous: bool = False
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)

    @classmethod
    def of_session(cls, spark: SparkSession, bucket: str) -> S3Access:
        """Load the session's ``fs.s3a`` settings so that tasks use the same object store as Spark's readers."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

        def get_setting(name: str) -> str | None:
            return (
                hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}")
                or hadoop_conf.get(f"fs.s3a.{name}")
                or None
            )

        endpoint = get_setting("endpoint")
        if (
            endpoint
            and "://" not in endpoint
            and get_setting("connection.ssl.enabled") == "false"
        ):
            endpoint = f"http://{endpoint}"
        credentials = (
            get_setting("access.key"),
            get_setting("secret.key"),
            get_setting("session.token"),
        )
        first_provider, *fallbacks = (
            get_setting("aws.credentials.provider") or ""
        ).split(",")
        if (
            "Anonymous" in first_provider
            or not credentials[0]
            and any("Anonymous" in name for name in fallbacks)
        ):
            return cls(endpoint, get_setting("endpoint.region"), anonymous=True)
        return cls(endpoint, get_setting("endpoint.region"), False, *credentials)

    def connect(self, bucket: str, timeout: float | None = None) -> pafs.FileSystem:
        scheme, _, host = (self.endpoint or "").rpartition("://")
        return pafs.S3FileSystem(
            endpoint_override=host.rstrip("/") or None,
            scheme=scheme or "https",
            region=self.region or (None if host else pafs.resolve_s3_region(bucket)),
            anonymous=self.anonymous,
            access_key=self.access_key,
            secret_key=self.secret_key,
            session_token=self.session_token,
            connect_timeout=timeout,
            request_timeout=timeout,
        )


@dataclass(frozen=True)
class Location:
    """A file or directory that Python tasks access through Arrow. Unlike ``Folder``, it is serializable."""

    uri: str
    s3: S3Access = S3Access()

    @classmethod
    def of(cls, spark: SparkSession, path: str, s3: S3Access | None = None) -> Location:
        """Resolve a path using the session's configuration. For S3 paths, ``s3`` overrides the session's settings."""
        if s3_match := _S3_URI_PATTERN.fullmatch(path):
            return cls(
                path.rstrip("/"), s3 or S3Access.of_session(spark, s3_match["bucket"])
            )
        return cls(Folder(spark, path).uri)

    def open(self, timeout: float | None = None) -> tuple[pafs.FileSystem, str]:
        """Return the Arrow file system and the path within it."""
        if self.uri.startswith("file:"):
            return pafs.LocalFileSystem(), re.sub(r"^file:(//)?", "", self.uri)
        if s3_match := _S3_URI_PATTERN.fullmatch(self.uri):
            return self.s3.connect(s3_match["bucket"], timeout), s3_match["path"]
        return pafs.FileSystem.from_uri(self.uri)


@contextmanager
def whole_file(files: pafs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by writing to a hidden temporary file and renaming it on success.

    A failed task leaves no output visible to readers, and task retries are idempotent.
    """
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
    files.create_dir(parent)
    stream = files.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        files.delete_file(temp_path)
        raise
    files.move(temp_path, path)
