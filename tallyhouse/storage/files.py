"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Object stores where renaming a directory copies its files one by one.
NO_ATOMIC_RENAME = (
    "cos",
    "cosn",
    "gs",
    "obs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
)


class Folder:
    """A directory on any Hadoop file system. Names are paths relative to it.

    An instance only deletes subdirectories whose names it generated with ``new_name``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_names: set[str] = set()
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def make(self, name: str = ".") -> None:
        self._fs.mkdirs(self._at(name))

    def list(self, name: str = ".") -> list[str]:
        """List a subdirectory's non-hidden entries in sorted order; empty if it doesn't exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def modified_at(self, name: str) -> datetime:
        millis = self._fs.getFileStatus(self._at(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it as owned by this instance."""
        name = prefix + uuid.uuid4().hex
        self._own_names.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Check whether ``name`` or its direct parent came from this instance's ``new_name``."""
        return (
            not self._own_names.isdisjoint((name, name.rpartition("/")[0]))
            and ".." not in name
        )

    def discard(self, name: str) -> None:
        """Recursively delete a path owned by this instance."""
        self._fs.delete(self._own(name), True)

    def discard_on_exit(self, name: str) -> None:
        """Mark a path owned by this instance for deletion when the application exits."""
        self._fs.deleteOnExit(self._own(name))

    def move(self, source: str, target: str) -> None:
        """Rename a subdirectory. The target must not already exist."""
        self.make(target.rpartition("/")[0] or ".")
        if self.exists(target) or not self._rename(source, target):
            raise FileExistsError(f"could not move {self / source} to {self / target}")

    def claim(self, directory: str, filename: str, text: str) -> bool:
        """Atomically write ``text`` to ``directory/filename`` unless the directory already exists.

        The file is written to a staging directory, which is then renamed. A rename never overwrites
        a non-empty directory, so exactly one of several concurrent writers reads back its own
        text, and readers never see a partial file.
        """
        staging_dir = self.new_name("_drafts/")
        with closing(
            self._fs.create(self._at(f"{staging_dir}/{filename}"), False)
        ) as stream:
            stream.write(text.encode())
        if not self.exists(directory):
            self._rename(staging_dir, directory)
        self.discard(staging_dir)
        return self.read_text(f"{directory}/{filename}") == text

    def _rename(self, source: str, target: str) -> bool:
        if self.path.partition(":")[0] in NO_ATOMIC_RENAME:
            raise OSError(
                f"nothing can be published in {self.path}: renames there aren't atomic"
            )
        return self._fs.rename(self._at(source), self._at(target))

    def _at(self, name: str) -> JavaObject:
        return self._to_path(self.path if name == "." else self / name)

    def _own(self, name: str) -> JavaObject:
        if not self.owns(name):
            raise PermissionError(f"{self / name} was not made by this run")
        return self._at(name)
