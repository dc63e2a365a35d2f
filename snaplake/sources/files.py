"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# The empty file that marks a directory as complete, and the option that disables it so the caller can write it.
SUCCESS_MARKER = "_SUCCESS"
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_HIDDEN_PREFIXES = ("_", ".")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def parent_path(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0]


def unique_name() -> str:
    return uuid.uuid4().hex


def glob_for_paths(folder: str, paths: list[str]) -> str:
    """Build a glob that matches exactly these paths under `folder`, or nothing if `paths` is empty."""
    escaped = [
        re.sub(r"([\\{}\[\]*?,])", r"\\\1", path.removeprefix(f"{folder}/"))
        for path in paths
    ]
    return f"{folder}/{{{','.join(escaped) or '_nothing'}}}"


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`.

    Output is written directly to its final location, because object stores have no atomic directory rename. It is
    committed by writing a small marker file last. Files are never overwritten, and only directories created by this
    instance can be deleted.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._java = spark._jvm
        self._classes: dict[str, JavaClass] = {}
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)
        self._own: set[str] = set()
        self.root = self.qualified(root)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        # Concatenate in the JVM so that the number of Py4J calls does not grow with the number of entries.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(path)
        )
        joined = self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            name
            for name in map(base_name, joined.split("\0"))
            if name and not name.startswith(_HIDDEN_PREFIXES)
        )

    def folders(self, folder: str) -> list[str]:
        """Return the sorted paths of a directory's non-hidden subdirectories."""
        return [
            path
            for name in self.names(folder)
            if self.is_folder(path := f"{folder}/{name}")
        ]

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def address(self, path: str) -> str:
        """Return the path as a URI, the form in which a file scan reports it."""
        return self._path(path).toUri().toString()

    def modified_at(self, path: str) -> datetime:
        """Return a file's modification time in UTC."""
        epoch_millis = self._system.getFileStatus(
            self._path(path)
        ).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each data file in a directory."""
        statuses = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        visible = (
            status
            for status in statuses
            if not status.getPath().getName().startswith(_HIDDEN_PREFIXES)
        )
        return [status.getLen() for status in visible if status.isFile()]

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return self._class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def first_line(self, path: str) -> bytes | None:
        """Return the first non-blank line of a plain or compressed text file, without reading the rest."""
        stream = self._system.open(self._path(path))
        try:
            stream = self._decompressed(stream, path)
            reader = self._class("org.apache.hadoop.util.LineReader")(stream)
            line_buffer, bom = (
                self._class("org.apache.hadoop.io.Text")(),
                _BYTE_ORDER_MARK,
            )
            while reader.readLine(line_buffer):
                line, bom = bytes(line_buffer.copyBytes()).removeprefix(bom), b""
                if line.strip(b" "):
                    return line
            return None
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Raises `FileExistsError` if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self, path: str, default: Any = None) -> Any:
        """Parse a JSON file, returning `default` if it is missing or partially written."""
        try:
            return json.loads(self.read_text(path)) if self.exists(path) else default
        except json.JSONDecodeError:
            return default
        except Py4JJavaError as error:
            # The local file system stores checksums in a sidecar file, which a partial write also leaves truncated.
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return default

    def write_json(self, path: str, value: list | dict) -> None:
        self.write_text(path, json.dumps(value, separators=(",", ":")))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist. Object stores do this file by file, not atomically."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(parent_path(target))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def new_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique directory path starting with `prefix`, and delete the directory if the block raises."""
        folder = prefix + unique_name()
        self._own.add(folder)
        try:
            yield folder
        except BaseException:
            self.discard(folder)
            raise

    def claim(self, folder: str, file_name: str, value: list | dict) -> None:
        """Create and own a directory by writing its first file. Raises `FileExistsError` if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.write_json(f"{folder}/{file_name}", value)
        self._own.add(folder)

    def discard(self, folder: str, subpath: str = "") -> None:
        """Delete a directory created by this instance, or only `subpath` within it. No-op for any other directory."""
        if folder in self._own:
            self._system.delete(self._path(f"{folder}/{subpath}"), True)
            if not subpath:
                self._own.remove(folder)

    def discard_at_exit(self, folder: str) -> None:
        """Like `discard`, but defer the deletion until the application exits."""
        if folder in self._own:
            self._system.deleteOnExit(self._path(folder))

    def _decompressed(self, stream: JavaObject, path: str) -> JavaObject:
        # Hadoop's Zstandard codec needs a native library that Spark's readers do not require.
        if path.endswith((".zst", ".zstd")):
            return self._class("com.github.luben.zstd.ZstdInputStream")(stream)
        codec = self._codecs.getCodec(self._path(path))
        return stream if codec is None else codec.createInputStream(stream)

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._class("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        )

    def _class(self, name: str) -> JavaClass:
        if name not in self._classes:
            self._classes[name] = getattr(self._java, name)
        return self._classes[name]
