"""Write-once folders published behind a completion marker.

Each write goes to a fresh version folder; only after it has fully
succeeded is a small marker file naming the version created (under a
temporary name, then renamed into place).  Readers follow the marker, so
they never see a half-written result, and a stopped write is simply redone
into a new version.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class PublishedFolders:
    """Named, write-once results under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        return self._path(self.base).getFileSystem(self._conf)

    def _marker(self, name: str) -> str:
        return f"{self.base}/_published/{name}"

    def write_text(self, path: str, text: str) -> None:
        """Creates a small text file (failing if it exists)."""
        out = self._fs().create(self._path(path), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        fs, p = self._fs(), self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def lookup(self, name: str) -> str | None:
        """Folder of the published version of ``name``, or None."""
        fs, marker = self._fs(), self._path(self._marker(name))
        if not fs.exists(marker):
            return None
        stream = fs.open(marker)
        try:
            version = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
        finally:
            stream.close()
        return f"{self.base}/{name}/{version}"

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Runs ``write(folder)`` into a new version folder, then publishes it."""
        version = f"v-{uuid.uuid4().hex[:12]}"
        folder = f"{self.base}/{name}/{version}"
        write(folder)
        fs = self._fs()
        fs.mkdirs(self._path(f"{self.base}/_published"))
        pending = self._path(f"{self._marker(name)}.{version}")
        out = fs.create(pending, False)
        try:
            out.write(bytearray(version.encode()))
        finally:
            out.close()
        if not fs.rename(pending, self._path(self._marker(name))):
            raise RuntimeError(f"could not publish {name}")
        return folder

    def get_or_publish(self, name: str, write: Callable[[str], None]) -> str:
        return self.lookup(name) or self.publish(name, write)

    def published(self) -> dict[str, str]:
        """Every published name with its folder."""
        fs, root = self._fs(), self._path(f"{self.base}/_published")
        if not fs.exists(root):
            return {}
        names = [st.getPath().getName() for st in fs.listStatus(root)]
        return {n: self.lookup(n) for n in names if ".v-" not in n}
