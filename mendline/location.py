"""Paths to files and directories on shared storage that work on both the driver and the executors."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?P<authority>[^/]*)(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_WRITE_BUFFER_BYTES = 1 << 16
_RENAME_THREADS = 32
_ENTRIES_PER_CHUNK = 10_000
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


@dataclass(frozen=True)
class Location:
    """An absolute path on a mounted file system, or a URI such as ``hdfs://...`` or ``s3a://...``."""

    uri: str

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, relative_path: str) -> Location:
        """Append ``relative_path``. Names often come from data, so path traversal is rejected."""
        segments = relative_path.lstrip("/").split("/")
        if ".." in segments or segments[-1] in ("", ".") or "\0" in relative_path:
            raise ValueError(f"{relative_path!r} names nothing under {self.uri}")
        return Location("/".join([self.uri.rstrip("/"), *segments]))

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.uri.rpartition("/")[0] or "/")

    @property
    def is_mounted(self) -> bool:
        """Whether this path is on a local or mounted file system, which supports random-access writes."""
        return self.uri.startswith("/")

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        uri_match = _URI_PATTERN.fullmatch(self.uri)
        if uri_match is None:
            return fs.LocalFileSystem(), self.uri
        root = f"{_ARROW_SCHEMES.get(uri_match['scheme'], uri_match['scheme'])}://{uri_match['authority']}/"
        if root not in _filesystem_cache:
            _filesystem_cache[root] = fs.FileSystem.from_uri(root)
        filesystem, base_path = _filesystem_cache[root]
        return filesystem, base_path.rstrip("/") + uri_match["path"]

    def info(self) -> fs.FileInfo:
        filesystem, path = self._resolve()
        return filesystem.get_file_info(path)

    def exists(self) -> bool:
        return self.info().type != fs.FileType.NotFound

    def entries(self) -> list[fs.FileInfo]:
        """List direct children by name, including hidden and empty files. A missing directory gives an empty list."""
        filesystem, path = self._resolve()
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        return sorted(file_infos, key=lambda entry: entry.base_name)

    def scan(self) -> Iterator[list[fs.FileInfo]]:
        """Yield lists of direct children, unsorted. Mounted file systems are listed in chunks to bound memory use."""
        filesystem, path = self._resolve()
        if not self.is_mounted:
            yield filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
            return
        with suppress(FileNotFoundError), os.scandir(path) as entries:
            while paths := [
                entry.path for entry in islice(entries, _ENTRIES_PER_CHUNK)
            ]:
                yield [
                    info
                    for info in filesystem.get_file_info(paths)
                    if info.type != fs.FileType.NotFound
                ]

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.create_dir(path)

    def open_input(self) -> pa.NativeFile:
        filesystem, path = self._resolve()
        return filesystem.open_input_stream(path, compression=None)

    def open_output(self) -> pa.NativeFile:
        filesystem, path = self._resolve()
        return filesystem.open_output_stream(
            path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        )

    def publish_as(self, target: Location) -> None:
        """Rename a fully written staged file to ``target``, so that readers never see a partial file."""
        filesystem, path = self._resolve()
        _, target_path = target._resolve()
        try:
            filesystem.move(path, target_path)
        except OSError:
            # The parent directory usually exists, so creating it only on failure saves a request.
            target.parent.make_folder()
            filesystem.move(path, target_path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically."""
        self.parent.make_folder()
        staged_file = self.parent / f".{uuid.uuid4().hex}.draft" if content else self
        with staged_file.open_output() as output:
            output.write(content)
        if staged_file != self:
            staged_file.publish_as(self)

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def read_json(self) -> Any:
        with self.open_input() as source:
            return json.loads(source.read())


PathLike = str | os.PathLike | Location


def resolve_location(spark: SparkSession, path: PathLike) -> Location:
    """Resolve ``path`` as Spark would: a path without a scheme refers to the cluster's default file system."""
    if isinstance(path, Location):
        return path
    hadoop_fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return Location(
        hadoop_fs.makeQualified(hadoop_path).toString().removeprefix("file:")
    )


def get_hadoop_fs_and_path(spark: SparkSession, path: PathLike) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, for operations that require the Hadoop API. Driver only."""
    path_str = (
        (f"file:{path}" if path.is_mounted else path.uri)
        if isinstance(path, Location)
        else os.fspath(path)
    )
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path_str)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def create_json_exclusively(spark: SparkSession, target: Location, value: Any) -> None:
    """Atomically create a small JSON file. All but one of several concurrent writers get ``FileExistsError``.

    The existence check is atomic on mounted file systems and HDFS. Object store clients may check and then write,
    which leaves a race condition.
    """
    with staging_directory(target) as staging_dir:
        staged_file = staging_dir / target.name
        staged_file.write_json(value)
        if target.uri.removeprefix("file://").startswith("/"):
            os.link(
                staged_file.uri.removeprefix("file://"),
                target.uri.removeprefix("file://"),
            )
            return
        hadoop_fs, source = get_hadoop_fs_and_path(spark, staged_file)
        if target.exists() or not hadoop_fs.rename(
            source, get_hadoop_fs_and_path(spark, target)[1]
        ):
            raise FileExistsError(target.uri)


def commit_staged_files(
    staged_files: Iterable[Location], targets: Iterable[Location]
) -> None:
    """Rename the files staged by a job's tasks to their targets, concurrently since each is a storage request."""
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(Location.publish_as, staged_files, targets))


@contextmanager
def temporary_folder(parent: Location, label: str) -> Iterator[Location]:
    """Create a uniquely named directory and delete it on exit. The library never deletes anything else."""
    temp_dir = parent / f"{label}-{uuid.uuid4().hex}"
    temp_dir.make_folder()
    try:
        yield temp_dir
    finally:
        filesystem, path = temp_dir._resolve()
        # A cancelled task may still be writing here; a cleanup failure must not mask the block's own outcome.
        with suppress(OSError):
            filesystem.delete_dir(path)


def staging_directory(target: Location) -> AbstractContextManager[Location]:
    """Create a hidden temporary directory next to ``target``, so staged files can be renamed into place."""
    return temporary_folder(target.parent, ".drafts")
