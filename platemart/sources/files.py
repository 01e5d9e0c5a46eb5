"""File operations that Spark's readers and writers do not provide, for any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from functools import cache

import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession

# File streams ignore files more than a week older than the newest file unless maxFileAge is increased.
UNLIMITED_FILE_AGE = "36500d"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def arrow_location(hadoop_uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use in Python tasks."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", hadoop_uri, re.DOTALL
    ).groups("")
    file_system, root = _arrow_root(scheme, authority)
    return file_system, root.rstrip("/") + path


@cache
def _arrow_root(scheme: str, authority: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = (
            self._fs.makeQualified(self._path(location)).toString().rstrip("/")
        )
        self.parent, _, self.name = self.uri.rpartition("/")

    def child(self, name: str) -> str:
        """Return the URI of ``name`` in this folder."""
        return f"{self.uri}/{name}"

    def sibling(self, name: str) -> str:
        """Return the URI of ``name`` in the parent folder."""
        return f"{self.parent}/{name}"

    def encloses(self, other: Folder) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return other.child("").startswith(self.child(""))

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path(self.uri))

    def is_file(self) -> bool:
        """Return whether this path points to a file."""
        return self._fs.isFile(self._path(self.uri))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path(self.child(name)))) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if a name conflict is detected."""
        temp_path = self._path(self.child(f"_draft-{uuid.uuid4().hex}"))
        target = self._path(self.child(name))
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(self.child(name))

    def move_to(self, location: str) -> None:
        """Move the folder and its contents to a path on the same file system. The destination must not exist."""
        target = self._path(location)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(self.uri), target):
            raise OSError(f"{self.uri} cannot be moved to {location}.")

    def extend(self, name: str, parts: Sequence[str]) -> None:
        """Append ``parts``, in order, to a small file on the same file system. The part files may be removed.

        HDFS concatenates them by reassigning their blocks. Other file systems fall back to copying the raw bytes.
        """
        target = self._path(self.child(name))
        existing_content = self.read(name)
        sources = [
            path
            for path in map(self._path, parts)
            if self._fs.getFileStatus(path).getLen()
        ]
        # Not every file system preserves the target's content on concat, so only use it when the target is empty.
        if (
            sources
            and not existing_content
            and self._fs.hasPathCapability(target, "fs.capability.paths.concat")
        ):
            sibling_paths = self._context._gateway.new_array(self._path, len(sources))
            for i, source in enumerate(sources):
                sibling_paths[i] = self._path(self.child(f"_{source.getName()}"))
                self._fs.rename(source, sibling_paths[i])
            self._fs.concat(target, sibling_paths)
            return
        with closing(self._fs.create(target, True)) as output:
            output.write(existing_content)
            for source in sources:
                with closing(self._fs.open(source)) as part:
                    part.transferTo(output)

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._path(f"{escape_glob(self.uri)}/{pattern}")) or []
        )


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path(self.uri))
        self._fs.deleteOnExit(self._path(self.uri))

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path(self.uri), True)
        self._fs.cancelDeleteOnExit(self._path(self.uri))
