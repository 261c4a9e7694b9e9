"""Directory utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on cluster storage. Use ``folder / "name"`` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        filesystem, path = self._open()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        filesystem, path = self._open()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def has_any(self, pattern: str) -> bool:
        """Return whether the name of any direct child matches the glob ``pattern``."""
        filesystem, path = self._open()
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return (
            filesystem.exists(path)
            and len(filesystem.listStatus(path, glob_filter)) > 0
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        filesystem, path = self._open()
        return filesystem.getContentSummary(path).getLength()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, resolved against the default file system."""
        filesystem, path = self._open()
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        filesystem, path = (self / name)._open()
        filesystem.create(path).close()

    def has(self, name: str) -> bool:
        return (self / name).exists()


@dataclass(frozen=True)
class TempFolder(Folder):
    """A temporary folder with a unique random name. Unlike a plain ``Folder``, it supports deletion."""

    @classmethod
    def inside(cls, parent: Folder, prefix: str) -> TempFolder:
        return cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def unmark(self, name: str) -> None:
        filesystem, path = (self / name)._open()
        filesystem.delete(path, False)

    def hand_over(self, name: str, target: Folder) -> None:
        """Move the child ``name`` to ``target``."""
        (filesystem, source_path), (_, target_path) = (
            self / name
        )._open(), target._open()
        if not (
            filesystem.mkdirs(target_path.getParent())
            and filesystem.rename(source_path, target_path)
        ):
            raise OSError(f"cannot move {name} to {target.path}")

    def remove(self) -> None:
        filesystem, path = self._open()
        filesystem.delete(path, True)
