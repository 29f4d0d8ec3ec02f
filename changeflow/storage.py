"""Path utilities for any file system that Spark can write to, built on the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from copy import copy
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

REPLACED_MARKER = ".replaced-"


class Location:
    """A file or folder path. Deletion is only available through `OwnedFolder`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._is_local = (
            file_system.getClass().getSimpleName().endswith("LocalFileSystem")
        )
        # Use the raw local file system to avoid writing checksum files next to the output.
        self._fs = file_system.getRawFileSystem() if self._is_local else file_system
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(self._new_path(f"{self}/{name}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return self._at(self._path.getParent())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the folder does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def opened(self) -> closing:
        """Open this file as a seekable Java stream, wrapped in a context manager."""
        return closing(self._fs.open(self._path))

    def read_text(self) -> str:
        with self.opened() as stream:
            return bytes(stream.readAllBytes()).decode()

    def is_framed_by(self, header: bytes, footer: bytes) -> bool:
        """Check whether the file starts with `header` and ends with `footer`, reading only those bytes."""
        size = self.size()
        if size < len(header) + len(footer):
            return False
        with self.opened() as stream:
            actual_header = bytes(stream.readNBytes(len(header)))
            stream.seek(size - len(footer))
            return (actual_header, bytes(stream.readAllBytes())) == (header, footer)

    def write_text(self, text: str) -> Location:
        return self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> Location:
        """Create this file with the given content. Never overwrites an existing file."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(content))
        return self

    def publish_text(self, text: str, *, replace: bool = False) -> None:
        """Write this file atomically by renaming a temporary file."""
        (self.parent / f".{uuid4().hex}.draft").write_text(text).move_to(
            self, replace=replace
        )

    def move_to(self, target: Location, *, replace: bool = False) -> None:
        """Rename this file atomically. Raises `FileExistsError` if the target exists and `replace` is false."""
        if target.exists() and not replace:
            raise FileExistsError(str(target))
        if self._renamed(target):
            return
        if not target.exists():
            raise OSError(f"cannot move {self} to {target}")
        if not replace:
            raise FileExistsError(str(target))
        self._move_over(target)

    def swap_in(self, replacement: Location) -> Location | None:
        """Replace this folder with a fully written one. Return the hidden backup of the old folder, if there was one."""
        backup = (
            self.parent / f".{self.name}{REPLACED_MARKER}{uuid4().hex}"
            if self.exists()
            else None
        )
        if backup:
            self.move_to(backup)
        try:
            replacement.move_to(self)
        except Exception:
            if backup:
                backup.move_to(self)
            raise
        return backup

    def behind_view(self) -> Location:
        """Resolve a ViewFS path to the underlying file system, creating the parent folder in the process.

        A file with a checksum file keeps its ViewFS path, because only writes through ViewFS update the checksum.
        """
        if (
            self._path.toUri().getScheme() != "viewfs"
            or (self.parent / f".{self.name}.crc").exists()
        ):
            return self
        self.parent.make_folder()
        return (
            Location(
                self._spark, self._fs.resolvePath(self._path.getParent()).toString()
            )
            / self.name
        )

    def mounted_path(self) -> str | None:
        """Return the OS path if this file is on a local or mounted disk, otherwise None."""
        return self._path.toUri().getPath() if self._is_local else None

    def can_link_blocks(self) -> bool:
        """Check whether the file system supports zero-copy concat, as HDFS does. The local one only emulates it."""
        return not self._is_local and self._fs.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        )

    def link_from(self, parts: Sequence[Location]) -> Location:
        """Create this file by natively concatenating part files in the same folder, which may consume them."""
        self.write_text("")
        self._fs.concat(
            self._path, self._java_array(self._new_path, [part._path for part in parts])
        )
        return self

    def _renamed(self, target: Location) -> bool:
        """Attempt a rename and return whether it succeeded.

        Some file systems overwrite an existing target. Others, such as HDFS and S3, return false or raise.
        """
        try:
            return self._fs.rename(self._path, target._path)
        except Py4JJavaError as error:
            if _get_java_exception_name(error) != "FileAlreadyExistsException":
                raise
            return False

    def _move_over(self, target: Location) -> None:
        """Overwrite the target using Hadoop's FileContext API. If unsupported, move it to a retained backup first."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        rename_option = getattr(hadoop_fs, "Options$Rename")
        try:
            file_context = hadoop_fs.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
        except Py4JJavaError as error:
            if _get_java_exception_name(error) != "UnsupportedFileSystemException":
                raise
            target.move_to(
                target.parent / f".{target.name}{REPLACED_MARKER}{uuid4().hex}"
            )
            self.move_to(target)
        else:
            file_context.rename(
                self._path,
                target._path,
                self._java_array(rename_option, [rename_option.OVERWRITE]),
            )

    def _java_array(self, element_class, elements: Sequence):
        array = self._spark.sparkContext._gateway.new_array(
            element_class, len(elements)
        )
        for index, element in enumerate(elements):
            array[index] = element
        return array

    def _at(self, path) -> Location:
        location = copy(self)
        location._path = path
        return location


class OwnedFolder:
    """A uniquely named folder that its creator can safely delete.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str = ""):
        self.location = parent / f"{prefix}{uuid4().hex}"
        self.is_removed = False

    def remove(self) -> None:
        self.location._fs.delete(self.location._path, True)
        self.is_removed = True

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *_) -> None:
        self.remove()


def _get_java_exception_name(error: Py4JJavaError) -> str:
    return error.java_exception.getClass().getSimpleName()
