"""List folders and manage small control files through the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode

_SEPARATOR = "\0"


class Folder:
    """A folder that may not exist yet. Methods take names relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._hadoop("fs.Path")
        self._fs = self._child("").getFileSystem(self._conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Hadoop's default file system."""
        return (
            self._fs.makeQualified(self._child("")).toUri().toASCIIString().rstrip("/")
        )

    def names(self, subfolder: str = "") -> list[str]:
        """List sorted entry names in the folder or a subfolder, excluding those Spark ignores."""
        folder = self._child(subfolder)
        if not self._fs.exists(folder):
            return []
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        paths = self._hadoop("fs.FileUtil").stat2Paths(self._fs.listStatus(folder))
        joined_paths = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_SEPARATOR)
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split(_SEPARATOR))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def entry_of(self, file_uri: Column) -> Column:
        """Extract the path segment directly under this folder from a column of file URIs."""
        depth = (
            self._fs.makeQualified(self._child("")).toString().rstrip("/").count("/")
        )
        return substring_index(substring_index(file_uri, "/", depth + 2), "/", -1)

    def entry_name(self, file_uri: Column) -> Column:
        """Like ``entry_of``, but URL-decoded to match the output of ``names``."""
        # File URIs leave "+" unescaped, and URL decoding would turn it into a space.
        return url_decode(replace(self.entry_of(file_uri), lit("+"), lit("%2B")))

    def is_folder(self, name: str) -> bool:
        """Return whether the named entry is a folder."""
        return self._fs.getFileStatus(self._child(name)).isDirectory()

    def lines(self, name: str) -> Iterator[str]:
        """Lazily yield the lines of a text file, decompressing it if needed."""
        path = self._child(name)
        stream = self._fs.open(path)
        if codec := self._codecs.getCodec(path):
            stream = codec.createInputStream(stream)
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        with closing(
            getattr(self._jvm, "java.io.BufferedReader")(stream_reader)
        ) as reader:
            yield from iter(reader.readLine, None)

    def first_line(self, name: str) -> str | None:
        """Return the first line of a file, or None if it is empty."""
        with closing(self.lines(name)) as lines:
            return next(lines, None)

    def move_files(self, target: str, subfolder: str = "") -> None:
        """Move each data file to the same relative path under ``target``, one at a time."""
        for name in (f"{subfolder}/{name}" for name in self.names(subfolder)):
            destination = self._path_class(f"{target}{name}")
            if self.is_folder(name):
                self._fs.mkdirs(destination)
                self.move_files(target, name)
            elif not self._fs.exists(destination):
                if not self._fs.rename(self._child(name), destination):
                    raise OSError(f"could not move {self.path}{name} to {target}")

    def write_line(self, name: str, line: str) -> None:
        """Atomically create a single-line file."""
        temp_path = self._child(f"_{name}")
        with closing(self._fs.create(temp_path, True)) as stream:
            stream.write(bytearray(f"{line}\n".encode()))
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def temporary_child(self, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def remove_temporary(self, name: str) -> None:
        """Delete an entry from a ``temporary_child`` folder before the application exits."""
        self._fs.delete(self._child(name), True)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new staging folder path, deleted on success and retained on failure."""
        name = uuid.uuid4().hex
        yield f"{self.path}/{name}"
        self._fs.delete(self._child(name), True)

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._hadoop("io.compress.CompressionCodecFactory")(self._conf)

    def _hadoop(self, class_name: str) -> type:
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
