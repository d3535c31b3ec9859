"""Versioned outputs with atomic, non-destructive overwrites.

Each write goes to a new numbered directory under the output path and is committed by creating a marker file.
Readers use the latest committed version. A rerun therefore replaces the output atomically, an interrupted
run leaves the previous version intact, and a mistyped path cannot destroy data.

Commit markers are numbered consecutively, so the latest is found by binary search. Only a full read lists them all.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from textvane.sources.filesystem import Location

_MARKERS, _CLAIMS = "_published", "_labels"


class Version(NamedTuple):
    """A committed version's directory and writer-assigned label."""

    path: str
    label: str


class VersionedOutput:
    """The committed versions under an output path. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Location(spark, str(path))

    def newest_first(self) -> Iterator[Version]:
        """Lazily iterate over the committed versions, newest first."""
        return map(self._version, range(self._count(), 0, -1))

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next((version.path for version in self.newest_first()), None)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        candidates = (
            self._version(int(number)) for number in self._claims(label).children()
        )
        return any(version and version.label == label for version in candidates)

    @contextmanager
    def publish(self, label: str = "") -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an error."""
        number = f"{self._count() + 1:08d}"
        dir_name = f"{number}-{uuid.uuid4().hex[:8]}"
        yield (self.root / dir_name).path
        if label and not (self._claims(label) / number).exists():
            (self._claims(label) / number).write_text("")
        (
            self.root / _MARKERS / number / f"{dir_name}_{quote(label, safe='')}"
        ).write_text("")

    def _claims(self, label: str) -> Location:
        """Return the directory that records the version numbers of attempted commits with this label."""
        return self.root / _CLAIMS / quote(label, safe="")

    def _version(self, number: int) -> Version | None:
        markers = (
            name.partition("_")
            for name in (self.root / _MARKERS / f"{number:08d}").children()
        )
        return next(
            (
                Version((self.root / dir_name).path, unquote(label))
                for dir_name, _, label in markers
            ),
            None,
        )

    def _count(self) -> int:
        if self.root.is_file():
            return 0
        upper = 1
        while self._version(upper):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            lo=upper // 2,
            key=lambda number: not self._version(number),
        )


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned output to the path of its latest version. Any other path is returned unchanged."""
    return VersionedOutput(spark, path).latest() or str(path)


def publish_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> str:
    """Write ``df`` as a new version of the output at ``path``, and return that version's path."""
    with VersionedOutput(df.sparkSession, path).publish() as version_path:
        df.write.save(version_path, file_format, partitionBy=partition_by)
    return version_path
