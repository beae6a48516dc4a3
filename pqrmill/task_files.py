"""Files on shared storage as a task sees them."""

import functools
import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import NativeFile, fs


class TaskFolder:
    """A folder, given by its URI. Names are relative to it or absolute on its file system."""

    def __init__(self, uri: str):
        self.file_system, self.root = fs.FileSystem.from_uri(
            re.sub(r"\As3[an]:", "s3:", uri)
        )
        self._obstacle_at = functools.lru_cache(4096)(self._look_at_folder)

    def path(self, name: str) -> str:
        """The normalised path that a name stands for."""
        return posixpath.normpath(posixpath.join(self.root, name))

    def location(self, name: str) -> str:
        """What all names of one file have in common, links resolved. The file need not exist."""
        kind = self.file_system.type_name
        path = self.path(name)
        return f"{kind}:{os.path.realpath(path) if kind == 'local' else path}"

    def _scan(self, path: str) -> Iterator[fs.FileInfo]:
        with os.scandir(path) as entries:
            infos = (self.file_system.get_file_info(entry.path) for entry in entries)
            yield from (info for info in infos if info.type != fs.FileType.NotFound)

    def children(self, name: str) -> Iterable[fs.FileInfo]:
        """What lies directly in a folder. A mounted file system gives it one entry at a time."""
        path = self.path(name)
        if self.file_system.type_name != "local":
            return self.file_system.get_file_info(fs.FileSelector(path))
        # A folder is listed whole or not at all, so any fault must come before the first entry.
        for _ in self._scan(path):
            pass
        return self._scan(path)

    def _look_at_folder(self, path: str) -> str | None:
        found = self.file_system.get_file_info(path)
        parent = posixpath.dirname(path)
        is_local = self.file_system.type_name == "local"
        if found.type == fs.FileType.Directory:
            return (
                "read_only"
                if is_local and not os.access(path, os.W_OK | os.X_OK)
                else None
            )
        if found.type != fs.FileType.NotFound or (is_local and os.path.islink(path)):
            return "not_a_folder"
        return None if parent == path else self._obstacle_at(parent)

    def obstacle_above(self, name: str) -> str | None:
        """Why a file of this name could not be published, going by its nearest existing parent.

        That may be `not_a_folder` or, as far as a mounted file system tells, `read_only`.
        """
        return self._obstacle_at(posixpath.dirname(self.path(name)))

    def open(self, name: str) -> NativeFile:
        """A file to read at any position, byte for byte, whatever its extension suggests."""
        return self.file_system.open_input_file(self.path(name))

    def read(self, name: str) -> bytes:
        """The content of a file."""
        with self.open(name) as file:
            return file.read()

    def publish(self, name: str, blocks: Iterable[bytes]) -> str:
        """Write a file block by block and return its SHA-256 digest.

        The file gets its name only when it is complete, so a task that is run again does no harm.
        """
        parent = posixpath.dirname(self.path(name))
        unfinished = posixpath.join(parent, f".{uuid.uuid4().hex}.tmp")
        digest = hashlib.sha256()
        self.file_system.create_dir(parent)
        with self.file_system.open_output_stream(unfinished) as stream:
            for block in blocks:
                stream.write(block)
                digest.update(block)
        self.file_system.move(unfinished, self.path(name))
        return digest.hexdigest()
