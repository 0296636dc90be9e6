"""Manage small control files on any file system accessible to the Spark session."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str) -> JavaObject:
        return self._path_class(self._root, name)

    def _is_mounted(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._path(pattern)) or []
        )

    def has_any(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(pattern)))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def _draft(self, text: str) -> Iterator[JavaObject]:
        """Write `text` to a hidden temporary file, yield its path and delete it on exit."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        # Hadoop's local file system would add a checksum file, which a later link or rename leaves orphaned.
        fs = self._fs.getRawFileSystem() if self._is_mounted() else self._fs
        try:
            with closing(fs.create(temp_path)) as stream:
                stream.write(text.encode())
            yield temp_path
        finally:
            self._fs.delete(temp_path, False)

    def write_text(self, name: str, text: str) -> None:
        """Atomically write `text` to `name`. Readers see either the old or the new contents."""
        with self._draft(text) as temp_path:
            if self._is_mounted():
                os.replace(_to_local_path(temp_path), _to_local_path(self._path(name)))
                return
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(temp_path, self._path(name), options)

    def create_once(self, name: str, text: str) -> bool:
        """Atomically create `name` containing `text`. Return False if it already exists."""
        with self._draft(text) as temp_path:
            if not self._is_mounted():
                return not self.has(name) and self._fs.rename(
                    temp_path, self._path(name)
                )
            try:
                # A POSIX rename would overwrite a concurrent writer's file; a hard link fails instead.
                os.link(_to_local_path(temp_path), _to_local_path(self._path(name)))
            except FileExistsError:
                return False
            return True

    def move(self, name: str, destination: str) -> None:
        """Move an entry within this directory. `destination` must not exist."""
        self._fs.mkdirs(self._path(destination).getParent())
        if self.has(destination) or not self._fs.rename(
            self._path(name), self._path(destination)
        ):
            raise OSError(f"could not move {self._path(name)} to {destination}")

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Use only for uniquely named entries the caller created in this run."""
        self._fs.delete(self._path(name), True)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its name and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        try:
            yield name
        finally:
            self.discard(name)


def _to_local_path(path: JavaObject) -> str:
    return path.toUri().getPath()
