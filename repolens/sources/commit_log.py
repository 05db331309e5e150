"""Numbered entries that exactly one of several racing writers can add.

An entry is a small file whose name is its number. Creating it fails if it is
there already, so of two writers that saw the same last entry one gets the next
number, and the other learns that it worked from old data and has to look again.
Nobody holds a lock, so a writer that dies blocks no one.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

EXISTS = "FileAlreadyExistsException"
#: File systems that show a new file only when it is complete, and may replace one when renaming.
OBJECT_STORES = "s3a", "gs"


class CommitLog:
    """The entries ``<prefix><number>`` of a folder on any file system that Spark can write."""

    def __init__(self, spark: SparkSession, root: str, prefix: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._root, self._prefix = root, prefix
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}" if name else self._root)

    def _read(self, path) -> str:
        stream = self._fs.open(path)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def entries(self) -> list[tuple[int, str]]:
        """Number and text of each entry, in order."""
        if not self._fs.exists(self._path("")):
            return []
        found = []
        for status in self._fs.listStatus(self._path("")):
            number = status.getPath().getName().removeprefix(self._prefix)
            if status.getPath().getName().startswith(self._prefix) and number.isdigit():
                found.append((int(number), self._read(status.getPath())))
        return sorted(found)

    def _write(self, path, text: str) -> None:
        out = self._fs.create(path, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def add(self, number: int, text: str) -> bool:
        """Add an entry of one line; False if there is one with that number."""
        target = self._path(f"{self._prefix}{number:012d}")
        scheme = self._fs.getUri().getScheme()
        try:
            if scheme in OBJECT_STORES:
                self._write(target, text)
                return True
            pending = self._path(f".pending-{uuid.uuid4().hex}")
            self._write(pending, text)
            if scheme != "file":
                if self._fs.rename(pending, target):
                    return True
                self._fs.delete(pending, False)
                return False
            # Renaming a local file replaces what is there; a link is made or refused.
            try:
                link, existing = (self._jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, pending))
                self._jvm.java.nio.file.Files.createLink(link, existing)
            finally:
                self._fs.delete(pending, False)
            return True
        except Py4JJavaError as error:
            if EXISTS in error.java_exception.getClass().getName():
                return False
            raise
