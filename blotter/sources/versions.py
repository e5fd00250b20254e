"""A commit log of numbered manifests that list the directories of a table or model."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from blotter.errors import ConcurrentWriteError
from blotter.sources.files import HadoopPath


class VersionLog:
    """The manifest files under ``<path>/_versions``, numbered consecutively from 1.

    Spark writes data to a new directory before the manifest is committed, so readers never see a
    partial write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = HadoopPath(spark, f"{path}/_versions")

    def _is_free(self, version: int) -> bool:
        return not self._folder.has(f"{version}.json")

    def latest(self) -> int:
        """Return the latest version, or 0 if none. Binary search avoids listing the directory."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def read(self, version: int) -> dict:
        """Read the manifest for ``version``."""
        return json.loads(self._folder.read_text(f"{version}.json"))

    def publish(self, version: int, manifest: dict) -> None:
        """Commit a manifest, raising ``ConcurrentWriteError`` if the version already exists."""
        if not self._folder.publish(f"{version}.json", json.dumps(manifest).encode()):
            raise ConcurrentWriteError(
                f"Version {version} of {self.path} exists already"
            )
