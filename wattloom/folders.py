"""Directory operations for local, HDFS and object store paths."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

_RENAMES_AT_ONCE = 16


def is_remote(spark: SparkSession) -> bool:
    """Return whether ``spark`` is a Spark Connect session, which has neither a JVM nor a ``SparkContext``."""
    return type(spark).__module__.startswith("pyspark.sql.connect")


class Folder:
    """A path on a file system that Spark can access: local, HDFS or an object store.

    A Spark Connect client accesses it directly through PyArrow, so the path must resolve to the same
    location on the client and the cluster.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._files = (
            _ArrowFileSystem(self.path)
            if is_remote(spark)
            else _HadoopFiles(spark, self.path)
        )

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def parent(self) -> Folder:
        parent = copy(self)
        parent.path = self.path.rpartition("/")[0]
        return parent

    def uri(self) -> str:
        """Return the fully qualified URI, which does not depend on a machine's default file system."""
        return self._files.uri(self.path)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def is_file(self) -> bool:
        return self._files.is_file(self.path)

    def size(self) -> int:
        """Return the total size of this path in bytes, including subdirectories."""
        return self._files.size(self.path)

    def names(self) -> list[str]:
        """List the entries Spark would read, skipping dot- or underscore-prefixed names and in-progress copies."""
        return sorted(self._visible())

    def any_name(self) -> str | None:
        """Return any one entry from ``names`` without iterating over all of them, or None if there are none."""
        return next(self._visible(), None)

    def file_names(self) -> list[str]:
        """Recursively list the files Spark would read, as paths relative to this folder."""
        paths = []
        for name in self.names():
            paths += (
                [name]
                if (self / name).is_file()
                else [f"{name}/{subpath}" for subpath in (self / name).file_names()]
            )
        return paths

    def create(self) -> None:
        if not self._files.create(self.path):
            raise OSError(f"cannot create {self.path}")

    def rename(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self.path, target.path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def delete(self) -> None:
        self._files.delete(self.path)

    def _visible(self) -> Iterator[str]:
        entries = self._files.entries(self.path) if self.exists() else []
        return (
            name
            for name in entries
            if not (name.startswith((".", "_")) or name.endswith("._COPYING_"))
        )


def rename_all(moves: Iterable[tuple[Folder, Folder]]) -> None:
    """Rename each source to its target concurrently, since object stores implement rename as a copy."""
    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        for future in [pool.submit(source.rename, target) for source, target in moves]:
            future.result()


class _HadoopFiles:
    """Hadoop ``FileSystem`` adapter that uses the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._at = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self, path: str) -> str:
        return self._system.makeQualified(self._at(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._at(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._at(path))

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._at(path)).getLength()

    def entries(self, path: str) -> Iterable[str]:
        return (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(path))
        )

    def create(self, path: str) -> bool:
        return self._system.mkdirs(self._at(path))

    def rename(self, path: str, target: str) -> bool:
        return self._system.rename(self._at(path), self._at(target))

    def delete(self, path: str) -> None:
        self._system.delete(self._at(path), True)


class _ArrowFileSystem:
    def __init__(self, root: str) -> None:
        self._system = fs.FileSystem.from_uri(self.uri(root))[0]

    def uri(self, path: str) -> str:
        return quote(
            path if urlsplit(path).scheme else f"file://{os.path.abspath(path)}",
            safe=":/@=",
        )

    def exists(self, path: str) -> bool:
        return self._info(path).type != fs.FileType.NotFound

    def is_file(self, path: str) -> bool:
        return self._info(path).is_file

    def size(self, path: str) -> int:
        file_infos = (
            [self._info(path)]
            if self.is_file(path)
            else self._listing(path, recursive=True)
        )
        return sum(info.size for info in file_infos if info.is_file)

    def entries(self, path: str) -> list[str]:
        return [info.base_name for info in self._listing(path, recursive=False)]

    def create(self, path: str) -> bool:
        self._system.create_dir(self._at(path))
        return True

    def rename(self, path: str, target: str) -> bool:
        self._system.move(self._at(path), self._at(target))
        return True

    def delete(self, path: str) -> None:
        if self.exists(path):
            self._system.delete_dir(self._at(path))

    def _at(self, path: str) -> str:
        return fs.FileSystem.from_uri(self.uri(path))[1]

    def _info(self, path: str) -> fs.FileInfo:
        return self._system.get_file_info(self._at(path))

    def _listing(self, path: str, recursive: bool) -> list[fs.FileInfo]:
        return self._system.get_file_info(
            fs.FileSelector(self._at(path), recursive=recursive)
        )
