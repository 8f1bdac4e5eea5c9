"""File listing and small control-file I/O on any file system that Spark can access.

No operation in this module overwrites or deletes data.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

COMPLETE_MARKER = "_SUCCESS"
READ_BUFFER_BYTES = 1 << 16

# A file stream ignores files this much older than the newest it has seen. Set high so late-arriving files always load.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StoredObject:
    """A file in a :class:`Bucket`. ``uri`` is spelled as in Spark's ``_metadata.file_path``; the time is UTC."""

    key: str
    uri: str
    size_bytes: int
    modified_at: datetime


class Bucket:
    """A root directory whose files are addressed by key, i.e. by path relative to the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = (
            self._files.makeQualified(self._hadoop_path(root)).toString().rstrip("/")
        )

    def path(self, key: str) -> str:
        """Return the full path for a key. A fully qualified URI is returned unchanged."""
        return key if re.match(r"[a-z][a-z0-9+.-]*:/", key) else f"{self.root}/{key}"

    def read_path(self, key: str) -> str:
        """Return the full path with glob characters escaped, for use with a Spark reader."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path(key))

    def exists(self, key: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path(key)))

    def list(
        self, folder: str, sealed: Callable[[str], bool] | None = None
    ) -> Iterator[StoredObject]:
        """List files recursively, with one call per subdirectory. Unlike Spark, this includes empty and hidden files.

        Directories whose key satisfies ``sealed`` are not traversed. One glob per parent finds their success markers.
        """
        if not self.exists(folder):
            return
        base_path = self._hadoop_path(self.path(folder))
        prefix_length = len(base_path.toString())

        def get_key(status) -> str:
            return folder.rstrip("/") + status.getPath().toString()[prefix_length:]

        pending_dirs = [folder.rstrip("/")]
        while pending_dirs:
            parent, markers = pending_dirs.pop(), set()
            for status in self._files.listStatus(self._hadoop_path(self.path(parent))):
                key = get_key(status)
                if not status.isDirectory():
                    yield self._stored(key, status)
                elif sealed and sealed(key):
                    markers.add(f"{key}/{COMPLETE_MARKER}")
                else:
                    pending_dirs.append(key)
            if markers:
                matches = self._files.globStatus(
                    self._hadoop_path(f"{self.read_path(parent)}/*/{COMPLETE_MARKER}")
                )
                yield from (
                    self._stored(key, status)
                    for status in matches
                    if (key := get_key(status)) in markers
                )

    def names(self, folder: str, pattern: str) -> set[str]:
        """Return the directory entries matching a regex. Fetched as one string to avoid a Py4J call per entry."""
        if not self.exists(folder):
            return set()
        apache = self.spark._jvm.org.apache
        listing = self._files.listStatus(self._hadoop_path(self.path(folder)))
        paths = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(listing)
        )
        return set(re.findall(rf"/({pattern})(?=,|}}\Z)", paths))

    def read(self, key: str, offset: int = 0, size: int = READ_BUFFER_BYTES) -> bytes:
        """Read up to ``size`` bytes of an object, starting at ``offset``."""
        stream = self._files.open(self._hadoop_path(self.path(key)))
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def publish(self, staging_key: str, key: str) -> None:
        """Rename a newly written staging directory to its final key, which must not already exist."""
        if self.exists(key) or not self._files.rename(
            *(self._hadoop_path(self.path(k)) for k in (staging_key, key))
        ):
            raise OSError(f"{staging_key} could not be published as {key}")

    def create(self, key: str, content: str | bytes) -> bool:
        """Write a small object if the key does not exist, and return whether it was written."""
        try:
            stream = self._files.create(self._hadoop_path(self.path(key)), False)
        except Py4JJavaError:
            if self.exists(key):
                return False
            raise
        try:
            stream.write(
                content.encode("utf-8", "replace")
                if isinstance(content, str)
                else content
            )
        finally:
            stream.close()
        return True

    def _stored(self, key: str, status) -> StoredObject:
        return StoredObject(
            key=key,
            uri=self._hadoop_path(self.path(key)).toUri().toString(),
            size_bytes=status.getLen(),
            modified_at=datetime(1970, 1, 1)
            + timedelta(milliseconds=status.getModificationTime()),
        )
