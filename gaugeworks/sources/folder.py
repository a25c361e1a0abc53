"""A task's access to single files on shared mounts, HDFS, S3 and GCS, through Arrow."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs")
_BYTES_PER_COPY = 32 * 2**20
_MANY_FILES = 500


class Folder:
    """The files below ``root``, a Hadoop-style location that ends with a slash.

    Paths are relative to it. They come from data, so those that lead out of it are refused.

    Args:
        aside: the location for unfinished files; by default each file's own folder.
    """

    def __init__(self, root: str, aside: str | None = None):
        self._root = root
        self._aside = aside
        self._local = fs.LocalFileSystem()
        self._remote: dict[str, tuple[fs.FileSystem, str]] = {}
        self._last_made: str | None = None

    @classmethod
    @contextmanager
    def for_writing(
        cls, root: str, count: int, aside: str | None = None
    ) -> Iterator["Folder"]:
        """The folder, set up for a task that writes ``count`` files to it.

        A mounted folder is locked while a file is created in it, so tasks would wait for each
        other. Many files are therefore begun in a hidden subfolder that only this task uses.
        """
        if aside or count < _MANY_FILES or not root.startswith("file:"):
            yield cls(root, aside)
            return
        store = cls(root, f"{root}{_new_pending_name()}/")
        _, own = store._locate(store._aside)
        os.makedirs(own)
        try:
            yield store
        finally:
            with suppress(OSError):
                os.rmdir(own)

    def entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """The name of everything in a subfolder, and whether it is a folder itself."""
        files, path = self._locate(self._root + folder)
        if files.type_name == "local":
            with os.scandir(path) as entries:
                yield from (
                    (entry.name, entry.is_dir(follow_symlinks=False))
                    for entry in entries
                )
        else:
            for info in files.get_file_info(fs.FileSelector(path.rstrip("/"))):
                yield info.base_name, not info.is_file

    def size(self, relative: str | None) -> int | None:
        """A file's length, or None if there is no such file or could be none of that name."""
        if not _is_safe_relative_path(relative):
            return None
        try:
            files, path = self._locate(self._root + relative)
            if files.type_name == "local":
                return os.path.getsize(path) if os.path.isfile(path) else None
            info = files.get_file_info(path)
        except pa.ArrowInvalid:
            return None
        return info.size if info.is_file else None

    def read(self, relative: str | None) -> bytes | None:
        """A file's bytes, or None if there is no such file. A passing fault fails the task."""
        if self.size(relative) is None:
            return None
        files, path = self._locate(self._root + relative)
        with files.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def open(self, relative: str) -> pa.NativeFile:
        """A file that exists, for reading ranges of its bytes as they are."""
        if not _is_safe_relative_path(relative):
            raise ValueError(f"Not a path below {self._root}: {relative!r}")
        files, path = self._locate(self._root + relative)
        return files.open_input_file(path)

    def copy(
        self, relative: str, start: int, length: int, target: pa.NativeFile
    ) -> None:
        """Append a range of a file's bytes to a stream."""
        with self.open(relative) as source:
            for offset in range(0, length, _BYTES_PER_COPY):
                target.write(
                    source.read_at(
                        min(_BYTES_PER_COPY, length - offset), start + offset
                    )
                )

    def write(self, relative: str, content: bytes) -> None:
        with self.create(relative) as stream:
            stream.write(content)

    @contextmanager
    def create(self, relative: str) -> Iterator[pa.NativeFile]:
        """A stream to a file that is written aside and moved into place when it is complete."""
        if not _is_safe_relative_path(relative):
            raise ValueError(f"Not a path below {self._root}: {relative!r}")
        files, path = self._locate(self._root + relative)
        folder = posixpath.dirname(path)
        subfolder = posixpath.dirname(relative)
        if files.type_name not in _OBJECT_STORES and subfolder != self._last_made:
            files.create_dir(folder)
            self._last_made = subfolder
        aside = self._locate(self._aside)[1] if self._aside else folder
        unfinished = posixpath.join(aside, _new_pending_name())
        with files.open_output_stream(unfinished, compression=None) as stream:
            yield stream
        files.move(unfinished, path)

    def _locate(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = location.partition(":")
        if scheme == "file":
            return self._local, "/" + rest.lstrip("/")
        authority, _, path = rest.removeprefix("//").partition("/")
        address = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if address not in self._remote:
            self._remote[address] = fs.FileSystem.from_uri(address)
        files, base = self._remote[address]
        return files, f"{base.rstrip('/')}/{path}"


def _new_pending_name() -> str:
    return f".{uuid.uuid4().hex}.pending"


def _is_safe_relative_path(relative: str | None) -> bool:
    return bool(relative) and "\0" not in relative and ".." not in relative.split("/")
