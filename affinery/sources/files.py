"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class FileSystemClient:
    """Wrapper around the Hadoop FileSystem for `base_path`."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(base_path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def _codecs(self):
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self._system.getConf())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme and host Spark resolves it to."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line of a plain or compressed text file, or None."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        raw_stream = self._system.open(hadoop_path)
        input_stream = codec.createInputStream(raw_stream) if codec else raw_stream
        with closing(
            getattr(self._jvm, "java.util.Scanner")(input_stream, "UTF-8")
        ) as scanner:
            while scanner.hasNextLine():
                if (line := scanner.nextLine()).strip():
                    return line
        return None

    def create_once(self, path: str, text: str) -> bool:
        """Atomically create a file containing `text` if absent, and return whether it was created.

        Concurrent callers are mutually exclusive only on file systems where a rename does not
        overwrite the destination, such as HDFS.
        """
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as output_stream:
            output_stream.write(text.encode())
        created = not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )
        if not created:
            self._system.delete(temp_path, False)
        return created

    def remove(self, path: str) -> None:
        """Recursively delete a directory created by the caller, if it exists."""
        self._system.delete(self._path(path), True)
