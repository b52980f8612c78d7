"""Metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


def _is_visible(relative_path: str) -> bool:
    """Return False for marker files such as ``_SUCCESS`` and for anything in a hidden directory."""
    return not any(
        segment.startswith(("_", ".")) for segment in relative_path.split("/")
    )


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store. Metadata operations only."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _hadoop_path(self):
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, as accepted by Spark readers."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def name(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).getName()

    @property
    def parent(self) -> Location:
        """The parent directory. A root is its own parent."""
        parent_path = self._file_system.makeQualified(self._hadoop_path).getParent()
        return (
            self
            if parent_path is None
            else Location(self.spark, parent_path.toString())
        )

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI with mounts resolved. The path must exist."""
        return self._file_system.resolvePath(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_empty_folder(self) -> bool:
        return len(self._file_system.listStatus(self._hadoop_path)) == 0

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        return bool(
            self._file_system.globStatus(self._hadoop_path.suffix(f"/{pattern}"))
        )

    def children(self, depth: int = 1) -> list[str]:
        """List sorted, non-hidden relative paths at ``depth``; empty if this path is missing."""
        if not self.exists():
            return []
        paths = root = self._file_system.makeQualified(self._hadoop_path)
        for _ in range(depth):
            paths = self._hadoop_class("FileUtil").stat2Paths(
                self._file_system.listStatus(paths)
            )
        prefix = f"{root.toString().rstrip('/')}/"
        return sorted(
            filter(
                _is_visible, (path.toString().removeprefix(prefix) for path in paths)
            )
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty marker file and its parent directories, unless it already exists."""
        self._file_system.createNewFile(self._hadoop_path)

    def rename_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if not self._file_system.exists(parent_path := target._hadoop_path.getParent()):
            self._file_system.mkdirs(parent_path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def move_into(self, target: Location, relative_paths: Collection[str]) -> None:
        """Move files from this directory to the same relative paths under ``target``."""

        def create_target_dir(name: str) -> None:
            self._file_system.mkdirs(target._hadoop_path.suffix(f"/{name}"))

        def move_file(name: str) -> None:
            src, dst = (
                folder._hadoop_path.suffix(f"/{name}") for folder in (self, target)
            )
            if not self._file_system.rename(src, dst):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )

        missing_dirs = set(map(posixpath.dirname, relative_paths)).difference(
            target.children()
        )
        with ThreadPoolExecutor() as pool:
            list(pool.map(create_target_dir, missing_dirs))
            list(pool.map(move_file, relative_paths))

    def new_subfolder(self, name: str) -> Location:
        """Create a subdirectory that is deleted at application exit. It must not already exist."""
        folder = self / name
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.make_folder()
        self._file_system.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def temporary_subfolder(self, name: str) -> Iterator[Location]:
        """Like :meth:`new_subfolder`, but delete the directory when the block exits."""
        folder = self.new_subfolder(name)
        try:
            yield folder
        finally:
            self._file_system.delete(folder._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(folder._hadoop_path)
