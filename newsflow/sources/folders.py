"""A minimal Hadoop FileSystem wrapper for table operations on any storage configured in Spark."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme Spark resolves."""
        return self._files.makeQualified(self._location).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._location)

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._location)

    def file_count(self) -> int:
        """Count the files under this path, recursively."""
        return self._files.getContentSummary(self._location).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> Iterator[str]:
        """Yield the names of the folder's direct children."""
        if self.exists():
            for status in self._files.listStatus(self._location):
                yield status.getPath().getName()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called `name`."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file called `name` if it does not exist."""
        self._files.createNewFile(self._location.suffix(f"/{name}"))

    def write_note(self, name: str, value: Any) -> None:
        """Write a small value to a hidden JSON metadata file, overwriting any previous value."""
        with closing(
            self._files.create(self._location.suffix(f"/_{name}.json"), True)
        ) as file:
            file.write(f"{json.dumps(value)}\n".encode())

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file, returning None if it is missing or partially written."""
        if not self.has(f"_{name}.json"):
            return None
        with closing(self._files.open(self._location.suffix(f"/_{name}.json"))) as file:
            content = file.readAllBytes()
        return json.loads(content) if content.endswith(b"\n") else None

    def partitions(
        self, columns: Sequence[str], values: Iterable[Sequence[str]]
    ) -> list["Folder"]:
        """Return the subfolders Spark uses for the given partition column values."""
        catalog_utils = (
            self._spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        to_path_segment = catalog_utils.getPartitionPathString
        return [
            self / "/".join(map(to_path_segment, columns, partition))
            for partition in values
        ]

    @contextmanager
    def scratch(self, prefix: str) -> Iterator["Folder"]:
        """Yield a new subfolder `prefix.<random>`, deleted on success and kept on failure."""
        scratch_folder = ScratchFolder(self, prefix)
        yield scratch_folder
        scratch_folder.remove()


class ScratchFolder(Folder):
    """A temporary subfolder `prefix.<random>`. Only those created in this run can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent._spark, f"{parent.path}/{prefix}.{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)
