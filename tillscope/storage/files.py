"""Basic file operations on any file system Spark supports (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden files and ``_`` markers."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_file = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    @contextmanager
    def growing(self) -> Iterator[Callable[[str], None]]:
        """Create this file and yield a function that appends text and persists it before returning.

        Object stores do not expose a file until it is closed, so there each append rewrites the
        entire file. Use this for small files only.
        """
        checksum_fs_class = self._spark._jvm.org.apache.hadoop.fs.ChecksumFileSystem
        # Bypass local checksumming, which buffers writes until a checksum block is full.
        is_local = is_instance_of(
            self._spark.sparkContext._gateway, self._fs, checksum_fs_class
        )
        fs = self._fs.getRawFileSystem() if is_local else self._fs
        stream = fs.create(self._path, False)
        buffer = bytearray()

        def append(text: str) -> None:
            stream.write(text.encode())
            stream.hsync()

        def rewrite(text: str) -> None:
            buffer.extend(text.encode())
            with closing(fs.create(self._path, True)) as overwrite_stream:
                overwrite_stream.write(buffer)

        with closing(stream):
            if stream.hasCapability("hsync"):
                yield append
                return
        yield rewrite

    def move_to(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
