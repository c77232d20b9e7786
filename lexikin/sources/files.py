"""File listing and small-file I/O on any file system that Spark is configured for."""

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from datetime import datetime, timezone
from fnmatch import fnmatchcase
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

from lexikin.session import Result, run_concurrently

FOLDERS_PER_TASK = 32

_WILDCARD_PATTERN = re.compile(r"[*?\[]")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def generate_folder_name(prefix: str) -> str:
    """Generate a unique folder name that sorts by creation time."""
    return (
        f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )


class HadoopFiles:
    """Hadoop FileSystem wrapper for metadata. Table I/O uses Spark's readers and writers."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._configuration = self._context._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        file_system, hadoop_path = self._resolve(folder)
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def data_files(self, path: str) -> list[str]:
        """List the data files for one literal path; see ``listings``."""
        return self.listings([path])[0]

    def listings(self, paths: Sequence[str], patterns: bool = False) -> list[list[str]]:
        """Recursively list the files at each path, as sorted, fully qualified paths.

        With ``patterns``, a path that does not exist literally is treated as a glob, whose
        wildcards match within one path segment. Names starting with "_" or "." are skipped.
        """
        expanded = run_concurrently(
            self._spark, lambda path: self._expanded(path, patterns), paths
        )
        folder_files = self._beneath(
            {path for matches in expanded for path in matches if matches[path]}
        )
        return [
            sorted(file for path in matches for file in folder_files.get(path, [path]))
            for matches in expanded
        ]

    def visit(
        self,
        paths: Sequence[str],
        paths_per_task: int,
        executor_fn: Callable[[FileSystem, str], Result],
        driver_fn: Callable[[str], Result],
    ) -> dict[str, Result]:
        """Apply ``executor_fn`` to each qualified path and return the results keyed by path.

        ``executor_fn`` receives an Arrow file system and the path within it. ``driver_fn`` is the
        fallback for file systems that require a Hadoop client.
        """

        def process_partition(partition: Iterable[str]) -> Iterator[tuple]:
            file_systems, unreachable = {}, set()
            for path in partition:
                root, subpath = re.fullmatch(
                    "(?s)([^/]*(?://[^/]*)?)(/.*)", path
                ).groups()
                try:
                    if root not in file_systems.keys() | unreachable:
                        file_systems[root] = FileSystem.from_uri(
                            re.sub("^s3a:", "s3:", root) + "/"
                        )
                    if root not in unreachable:
                        file_system, prefix = file_systems[root]
                        yield path, executor_fn(
                            file_system, prefix.rstrip("/") + subpath
                        )
                except (OSError, pa.ArrowException):
                    unreachable.add(root)

        if not paths:
            return {}
        paths_rdd = self._context.parallelize(paths, ceil(len(paths) / paths_per_task))
        results = dict(paths_rdd.mapPartitions(process_partition).collect())
        remaining = [path for path in paths if path not in results]
        return results | dict(
            zip(remaining, run_concurrently(self._spark, driver_fn, remaining))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def leading_bytes(self, path: str, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of a file."""
        file_system, hadoop_path = self._resolve(path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def move(self, path: str, new_path: str) -> None:
        """Move a file or folder, failing if the destination already exists."""
        file_system, hadoop_path = self._resolve(path)
        if self.exists(new_path):
            raise FileExistsError(f"{new_path} exists already")
        if not file_system.rename(hadoop_path, self._hadoop.Path(new_path)):
            raise OSError(f"Could not move {path} to {new_path}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        file_system, hadoop_path = self._resolve(path)
        return self.leading_bytes(
            path, file_system.getFileStatus(hadoop_path).getLen()
        ).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        file_system, hadoop_path = self._resolve(path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(f"{path} exists already")
        temp_path = self._hadoop.Path(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, hadoop_path):
            raise OSError(f"Could not publish {path}")

    def _expanded(self, path: str, patterns: bool) -> dict[str, bool]:
        """Expand a path or glob to ``{path: is_folder}``, excluding hidden files."""
        qualified_path = self.qualified(path)
        if not self.exists(qualified_path):
            return (
                self._matches(qualified_path)
                if patterns and _WILDCARD_PATTERN.search(path)
                else {}
            )
        file_system, hadoop_path = self._resolve(qualified_path)
        is_folder = file_system.getFileStatus(hadoop_path).isDirectory()
        return (
            {qualified_path: is_folder}
            if is_folder or not _is_hidden(qualified_path)
            else {}
        )

    def _beneath(self, folders: Collection[str]) -> dict[str, list[str]]:
        """Recursively list each folder's non-hidden files. Spark lists wide trees on executors."""
        files = {folder: [] for folder in folders}
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        for url in (
            reader.load(list(map(escape_glob, folders))).inputFiles() if folders else []
        ):
            file = parent = unquote(url).replace(":///", ":/", 1)
            while parent and not _is_hidden(parent):
                parent = parent.rpartition("/")[0]
                for folder in files.keys() & {parent, f"{parent}/"}:
                    files[folder].append(file)
        return {folder: sorted(set(paths)) for folder, paths in files.items()}

    def _matches(self, pattern: str) -> dict[str, bool]:
        """Expand a glob to ``{path: is_folder}``, running one Spark job per directory level."""
        prefix_end = (
            pattern.rindex("/", 0, _WILDCARD_PATTERN.search(pattern).start()) + 1
        )
        matches = self._expanded(pattern[:prefix_end], patterns=False)
        for segment in pattern[prefix_end:].split("/"):
            children_by_folder = self._children(
                list(filter(matches.get, matches)), segment
            )
            matches = {
                f"{folder.rstrip('/')}/{name}": is_folder
                for folder, children in children_by_folder.items()
                for name, is_folder in children.items()
                if not _is_hidden(name)
            }
        return matches

    def _children(
        self, folders: Sequence[str], pattern: str
    ) -> dict[str, dict[str, bool]]:
        """Return each folder's matches as ``{name: is_folder}``, filtering before the collect."""

        def filter_matches(children: Iterable[tuple[str, bool]]) -> dict[str, bool]:
            return {
                name: is_folder
                for name, is_folder in children
                if fnmatchcase(name, pattern)
            }

        def list_on_executor(file_system: FileSystem, folder: str) -> dict[str, bool]:
            entries = file_system.get_file_info(FileSelector(folder))
            return filter_matches(
                (info.base_name, info.type == FileType.Directory) for info in entries
            )

        def list_on_driver(folder: str) -> dict[str, bool]:
            return filter_matches(self._listed(folder))

        return self.visit(folders, FOLDERS_PER_TASK, list_on_executor, list_on_driver)

    def _listed(self, folder: str) -> list[tuple[str, bool]]:
        file_system, hadoop_path = self._resolve(folder)
        return [
            (s.getPath().getName(), s.isDirectory())
            for s in file_system.listStatus(hadoop_path)
        ]

    def _resolve(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class TemporaryFolder:
    """A uniquely named folder that is created on first write."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "lexikin"):
        self.name = generate_folder_name(prefix)
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = HadoopFiles(spark)._resolve(self.path)

    def remove_on_exit(self) -> None:
        """Create the folder now and mark it for deletion when the JVM exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def keep_only(self, retained_paths: Collection[str], prefix: str = "") -> None:
        """Delete the folder's contents, except hidden entries and the given relative paths."""
        hadoop_path = self._location.suffix(f"/{prefix}")
        exists = self._file_system.exists(hadoop_path)
        for status in self._file_system.listStatus(hadoop_path) if exists else []:
            name = prefix + status.getPath().getName()
            if any(path.startswith(f"{name}/") for path in retained_paths):
                self.keep_only(retained_paths, f"{name}/")
            elif name not in retained_paths and not _is_hidden(name):
                self._file_system.delete(status.getPath(), True)


def _is_hidden(path: str) -> bool:
    return path.rpartition("/")[2].startswith(("_", "."))
