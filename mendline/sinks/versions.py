"""Versioned Parquet tables with atomic commits.

Spark writes each version's data to a new folder under ``data/``. A small commit file under ``versions/`` then makes
it current, so an interrupted write leaves either the old or the new version intact. Concurrency is optimistic: if two
writers start from the same version, one commits and the other gets an error.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mendline.location import (
    Location,
    PathLike,
    create_json_exclusively,
    resolve_location,
)
from mendline.scratch import write_measured

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """Metadata for a table version. ``measured`` holds the number of ``rows`` written and any requested metrics."""

    number: int
    tag: str
    folders: list[str]
    schema: dict[str, Any]
    measured: dict[str, Any]


class VersionedTable:
    """A versioned table at ``path``. Reads return ``initial`` until the first version is committed.

    A version's tag identifies the step that wrote it, which lets a restarted job skip completed steps.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, initial: DataFrame | None = None
    ):
        self.spark = spark
        self.root = resolve_location(spark, path)
        self.initial = initial

    def newest(self, tag: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by ``tag``, or ``None`` if there is none."""
        for entry in reversed(self._index(tag).entries()):
            commit_file = self._index() / entry.base_name
            if entry.base_name.endswith(".json") and commit_file.exists():
                version = Version(**commit_file.read_json())
                if tag in (None, version.tag):
                    return version
        return None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read ``version``, defaulting to the latest. Later writes don't affect the returned DataFrame."""
        version = version or self.newest()
        if version is not None:
            reader = self.spark.read.schema(StructType.fromJson(version.schema))
            return reader.parquet(
                *((self.root / folder).uri for folder in version.folders)
            )
        if self.initial is None:
            raise FileNotFoundError(f"No table has been written to {self.root}")
        return self.initial

    def prepare(self, rows: DataFrame, tag: str = "", **measures: Column) -> Version:
        """Write ``rows`` as the next version without committing it."""
        previous = self.newest()
        version_number = previous.number + 1 if previous else 1
        folder = f"data/{version_number:08d}-{uuid4().hex}"
        metrics = write_measured(rows, self.root / folder, **measures)
        return Version(version_number, tag, [folder], rows.schema.jsonValue(), metrics)

    def commit(self, version: Version) -> Version:
        """Commit a prepared version. Raise ``RuntimeError`` if another writer has already committed its number."""
        file_name = f"{version.number:08d}.json"
        if version.tag:
            (self._index(version.tag) / file_name).write_bytes(b"")
        try:
            create_json_exclusively(
                self.spark, self._index() / file_name, asdict(version)
            )
        except FileExistsError:
            raise RuntimeError(
                f"Another job has written version {version.number} of {self.root} meanwhile"
            ) from None
        logger.info(
            "Wrote version %d of %s: %s", version.number, self.root, version.measured
        )
        return version

    def write(self, rows: DataFrame, tag: str = "", **measures: Column) -> Version:
        """Commit ``rows`` as a new version that replaces the table's contents."""
        return self.commit(self.prepare(rows, tag, **measures))

    def write_once(
        self, tag: str, build_df: Callable[[], DataFrame], **measures: Column
    ) -> Version:
        """Return the version with ``tag``, building and writing it only if it does not exist yet."""
        return self.newest(tag) or self.write(build_df(), tag, **measures)

    def _index(self, tag: str | None = None) -> Location:
        """Return the folder of commit files or, given ``tag``, the folder of empty marker files for its versions."""
        return self.root / (
            f"tags/{sha256(tag.encode()).hexdigest()[:24]}" if tag else "versions"
        )
