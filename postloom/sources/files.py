"""Utilities for folders and small files on any Hadoop file system."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on the cluster's storage. ``location / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: "str | Location"):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).depth()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        fs, path = self.hadoop()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"could not rename {self} to {target}")

    def publish(self, write_fn: Callable[["Location"], object]) -> None:
        """Create this folder atomically.

        ``write_fn`` writes to a hidden sibling staging folder, and its output is then renamed into
        place. Partial output from an interrupted run stays hidden from readers, so the folder is
        complete whenever it exists.
        """
        if self.exists():
            raise FileExistsError(self.path)
        fs, path = self.hadoop()
        parent = Location(self.spark, fs.makeQualified(path).getParent().toString())
        staging_dir = parent / f"_unfinished-{uuid.uuid4().hex}"
        write_fn(staging_dir / "content")
        (staging_dir / "content").move_to(self)
        fs.delete(staging_dir.hadoop()[1], False)

    def write_json(self, value: Any) -> None:
        fs, path = self.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
