"""Numbered versions of a model bundle, one of which is current.

Layout::

    <root>/claimed/<n>     empty file: number n is taken
    <root>/versions/<n>/   the bundle
    <root>/promoted/<n>    empty file: version n was made current

The current version is the highest one promoted.  Creating the empty file is the only step that changes it, so
a job that stops before that leaves the old bundle in use, and readers never see half a version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from textsift.sources.bundle import PARTS, BundleError


class BundleStore:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, folder: str) -> list[int]:
        path = self._path(f"{self.root}/{folder}")
        return sorted(int(f.getPath().getName()) for f in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def path(self, version: int) -> str:
        return f"{self.root}/versions/{version:06}"

    def add(self, save: Callable[[str], object]) -> int:
        """Save a bundle, by a function of its path, under the next free number.  It isn't current yet."""
        version = max(self._numbers("claimed"), default=0) + 1
        while not self._fs.createNewFile(self._path(f"{self.root}/claimed/{version:06}")):
            version += 1  # another job took it
        save(self.path(version))
        return version

    def promote(self, version: int) -> None:
        """Make a version current.  Only newer ones can follow it; to go back, add the old bundle again."""
        for part in PARTS:
            if not self._fs.exists(self._path(f"{self.path(version)}/{part}")):
                raise BundleError(f"version {version} in {self.root} lacks its part '{part}'")
        if version < (self.current() or 0):
            raise BundleError(f"version {version} in {self.root} is older than the current one")
        self._fs.createNewFile(self._path(f"{self.root}/promoted/{version:06}"))

    def current(self) -> int | None:
        """The current version, if any was promoted."""
        return max(self._numbers("promoted"), default=None)
