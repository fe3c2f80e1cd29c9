"""Executor-side helpers for listing, copying and comparing files."""

from __future__ import annotations

import os
import posixpath
import shutil
import sys
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlsplit

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

CHUNK_BYTES = 8 * 1024 * 1024
S3_SCHEMES = ("s3", "s3a", "s3n")

# File systems where writes are atomic and a rename requires a copy.
OBJECT_STORES = ("s3", "gcs", "abfs")

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Folder:
    """A folder identified by an absolute path or URI. Its methods take paths relative to it."""

    uri: str
    s3_options: dict

    @classmethod
    def at(cls, path: str | os.PathLike, s3_options: dict | None = None) -> Folder:
        """Create a Folder, resolving relative paths now as tasks use other working directories."""
        path = os.fspath(path)
        return cls(
            path if urlsplit(path).scheme else os.path.abspath(path), s3_options or {}
        )

    @cached_property
    def _mount(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if self.uri.startswith("/"):
            return fs.LocalFileSystem(), self.uri
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + path.lstrip("/")
        if scheme in S3_SCHEMES:
            return fs.S3FileSystem(**self.s3_options), path.lstrip("/")
        return fs.FileSystem.from_uri(self.uri)

    def _resolve(self, rel_path: str) -> tuple[fs.FileSystem, str]:
        filesystem, base_path = self._mount
        return filesystem, posixpath.join(base_path, rel_path).rstrip("/")

    def walk(self, rel_path: str, max_folders: int) -> Iterator[tuple[str, int | None]]:
        """Yield `(path, size)` for files under `rel_path`, listing at most `max_folders` folders.

        Traversal is breadth-first. Folders still queued are yielded last, with a size of None.
        """
        queue = deque([rel_path])
        while queue and max_folders:
            folder, max_folders = queue.popleft(), max_folders - 1
            for entry in self._entries(folder):
                if entry.is_file:
                    yield posixpath.join(folder, entry.base_name), entry.size
                elif entry.type == fs.FileType.Directory:
                    queue.append(posixpath.join(folder, entry.base_name))
        yield from ((folder, None) for folder in queue)

    def _entries(self, rel_path: str) -> Iterator[fs.FileInfo]:
        """Yield a folder's entries, lazily if local. PyArrow lists other file systems eagerly."""
        filesystem, path = self._resolve(rel_path)
        if filesystem.type_name != "local":
            yield from filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        elif os.path.isdir(path):
            with os.scandir(path) as entries:
                yield from (filesystem.get_file_info(entry.path) for entry in entries)

    def exists(self) -> bool:
        filesystem, path = self._resolve("")
        return filesystem.get_file_info(path).type == fs.FileType.Directory

    def make(self, rel_path: str = "") -> None:
        filesystem, path = self._resolve(rel_path)
        if filesystem.type_name not in OBJECT_STORES:
            filesystem.create_dir(path)

    def open(self, rel_path: str) -> NativeFile:
        filesystem, path = self._resolve(rel_path)
        return filesystem.open_input_stream(path, compression=None)

    @contextmanager
    def create(self, rel_path: str) -> Iterator[NativeFile]:
        """Write a file atomically so that a task can be retried safely."""
        filesystem, path = self._resolve(rel_path)
        temp_path = posixpath.join(
            posixpath.dirname(path), f".{uuid.uuid4().hex}.draft"
        )
        write_path = path if filesystem.type_name in OBJECT_STORES else temp_path
        self.make(posixpath.dirname(rel_path))
        with filesystem.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if write_path != path:
            filesystem.move(write_path, path)

    def copy_from(self, source: Folder, rel_path: str) -> None:
        with source.open(rel_path) as src, self.create(rel_path) as dst:
            shutil.copyfileobj(src, dst, CHUNK_BYTES)

    def has_same_bytes(self, source: Folder, rel_path: str) -> bool:
        try:
            with source.open(rel_path) as src, self.open(rel_path) as dst:
                while chunk := src.read(CHUNK_BYTES):
                    if chunk != dst.read(len(chunk)):
                        return False
                return not dst.read(1)
        except FileNotFoundError:
            return False
