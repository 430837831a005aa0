"""The warehouse manifest: a small JSON file that lists the data directories of each table."""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession


class CommitConflict(RuntimeError):
    """Another job committed to the warehouse since this one read it."""


@dataclass(frozen=True)
class Part:
    """One data directory of a table. ``newest`` is its maximum event time, if tracked."""

    path: str
    is_upsert: bool = False
    newest: str | None = None


@dataclass(frozen=True)
class Table:
    """Table metadata: DDL schema, parts from oldest to newest, upsert key and, for logs, the event time column."""

    schema: str
    parts: list[Part]
    key: list[str] = field(default_factory=list)
    time_column: str | None = None


@dataclass(frozen=True)
class Manifest:
    """A versioned snapshot of a warehouse. Unlisted tables are read from the ``landing`` directory."""

    landing: str
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    file_sets: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        data = json.loads(text)
        tables = {
            name: Table(**table | {"parts": [Part(**part) for part in table["parts"]]})
            for name, table in data.pop("tables").items()
        }
        return cls(tables=tables, **data)


class Folder:
    """A directory on any Hadoop-compatible file system, used for small files that aren't table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._child(name))


def _manifest_path(version: int) -> str:
    return f"_manifests/{version:012d}.json"


def load_manifest(root: Folder) -> Manifest | None:
    """Load the latest manifest under ``root``, or return None if it isn't a warehouse.

    Versions are contiguous, so an exponential search finds the latest without listing the full history.
    """
    version, step = 0, 1
    while step:
        if root.has(_manifest_path(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return Manifest.from_json(root.read(_manifest_path(version))) if version else None


def save_manifest(root: Folder, manifest: Manifest) -> None:
    """Commit ``manifest`` as the warehouse's next version."""
    if not root.publish(
        _manifest_path(manifest.version), json.dumps(asdict(manifest), indent=1)
    ):
        raise CommitConflict(
            f"Version {manifest.version} of {root.path} exists already; run the job again."
        )
