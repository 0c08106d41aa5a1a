"""A commit log of numbered version folders, each holding one commit's data files and the resulting table state."""

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from playmart.sources.paths import file_system, hadoop_path

_STATE_FILE = "_state.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the table between this job's read and its commit."""


class VersionLog:
    """The commit log of one table, stored in ``folder``. Requires a file system with atomic folder renames."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._spark = spark
        self._fs = file_system(spark, folder)

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and state, or ``(0, {})`` before the first commit."""
        # Versions are contiguous, so an exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if self._fs.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return 0, {}
        stream = self._fs.open(self._path(f"{version}/{_STATE_FILE}"))
        try:
            return version, json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def new_draft(self) -> str:
        """Return a unique staging path, not visible to readers, for the next version's files."""
        return f"{self.folder}-drafts/{uuid.uuid4().hex}"

    def commit(self, version: int, state: dict, staging_dir: str | None = None) -> None:
        """Publish ``staging_dir`` as ``version`` with an atomic rename, so readers never see a partial commit."""
        staging_dir = staging_dir or self.new_draft()
        target = self._path(version)
        stream = self._fs.create(
            hadoop_path(self._spark, f"{staging_dir}/{_STATE_FILE}"), False
        )
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(
            hadoop_path(self._spark, staging_dir), target
        ):
            raise ConcurrentWriteError(
                f"{target.toString()} was committed by another job."
            )

    def _path(self, name: int | str) -> JavaObject:
        return hadoop_path(self._spark, f"{self.folder}/{name}")
