"""File and directory operations on any Hadoop-compatible file system."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from posixpath import basename, dirname

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# File names that need no escaping, so they are identical in a path, a URI and a URL.
_PLAIN_NAME = re.compile(r"\w[\w.=-]*", re.ASCII)


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those Spark treats as hidden."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (uri.rpartition("/")[2] for uri in self._addresses(fs.listStatus(path)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs under this directory that match a glob such as ``*/part-*``."""
        fs, path = (self / pattern)._resolve()
        return self._addresses(fs.globStatus(path))

    def files(self, skip_folder: Callable[[str], bool]) -> Iterator[tuple[str, str]]:
        """Recursively yield the URI and :meth:`version` of each file at or under this path."""
        fs, path = self._resolve()
        pending_dirs = [path]
        while pending_dirs:
            statuses = fs.listStatus(pending_dirs.pop())
            entries = self._ask_all(
                statuses, "getPath", "isFile", "getLen", "getModificationTime"
            )
            for index, (uri, is_file, size, mtime) in enumerate(entries):
                if is_file == "true":
                    yield uri, _format_version(size, mtime)
                elif not skip_folder(uri.rpartition("/")[2]):
                    pending_dirs.append(statuses[index].getPath())

    def version(self) -> str | None:
        """Return a version string based on size and mtime, or None if the file does not exist."""
        return get_file_versions(self.spark, [self.path])[self.path]

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri().rstrip('/')}/")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def url(self) -> str:
        """Return the percent-encoded :meth:`uri`, as Spark reports a row's source file."""
        return Location(self.spark, self.uri())._resolve()[1].toUri().toString()

    def read_note(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return ""
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, text: str = "") -> None:
        fs, path = self._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def copy_to(self, target: "Location") -> None:
        file_util = self._java("org.apache.hadoop.fs.FileUtil")
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        file_util.copy(*self._resolve(), *target._resolve(), False, hadoop_conf)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def take_in(self, files: Mapping[str, "Location"]) -> None:
        """Move ``files``, keyed by relative target path, into this directory.

        The sources must be on the same file system, and the targets must not already exist.
        """
        fs, _ = self._resolve()
        path_class = self._java("org.apache.hadoop.fs.Path")
        for folder in set(map(dirname, files)):
            (self / folder).make_folder()
        for name, source in files.items():
            target = path_class((self / name).path)
            if fs.exists(target) or not fs.rename(path_class(source.path), target):
                raise OSError(f"could not move {source.path} to {(self / name).path}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only for scratch tables written by this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _addresses(self, statuses: JavaObject) -> list[str]:
        # Fetch all paths as one string to avoid two Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return _split_on_nul(
            self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        )

    def _ask_all(
        self, statuses: JavaObject, *getters: str
    ) -> Iterator[tuple[str, ...]]:
        """Return each status's getter values as strings, using a fixed number of Py4J calls."""
        commons = "org.apache.commons.collections4"
        iterators = self._java(f"{commons}.IteratorUtils")
        entries = iterators.toList(iterators.getIterator(statuses))
        invoke = self._java(f"{commons}.TransformerUtils").invokerTransformer
        collect = self._java(f"{commons}.CollectionUtils").collect
        join = self._java("org.apache.commons.lang3.StringUtils").join
        return zip(
            *[
                _split_on_nul(join(collect(entries, invoke(name)), "\0"))
                for name in getters
            ]
        )

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_file_versions(
    spark: SparkSession, files: Iterable[str]
) -> dict[str, str | None]:
    """Return the :meth:`Location.version` of each file without listing any directories."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs_by_folder, versions = {}, dict.fromkeys(files)
    for file in versions:
        folder, path = dirname(file), path_class(file)
        if folder not in fs_by_folder:
            fs_by_folder[folder] = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs_by_folder[folder].isFile(path):
            status = fs_by_folder[folder].getFileStatus(path)
            versions[file] = _format_version(
                status.getLen(), status.getModificationTime()
            )
    return versions


def format_file_paths(
    spark: SparkSession, files: Iterable[str], formatter: Callable[[Location], str]
) -> list[str]:
    """Format each file path with ``formatter``, either :meth:`Location.uri` or ``url``.

    For file names that need no escaping, the formatter is called only once per directory.
    """
    format_cached = cache(lambda path: formatter(Location(spark, path)))

    def format_path(file: str) -> str:
        if _PLAIN_NAME.fullmatch(name := basename(file)):
            return format_cached(f"{file.removesuffix(name)}_").removesuffix("_") + name
        return format_cached(file)

    return [format_path(file) for file in files]


def _format_version(size: int | str, mtime: int | str) -> str:
    return f"{size} bytes at {mtime}"


def _split_on_nul(joined: str) -> list[str]:
    return joined.split("\0") if joined else []
