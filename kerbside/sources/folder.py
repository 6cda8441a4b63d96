"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the default file system if the path has no scheme."""
        return (
            self._files.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subfolder's sorted entry names, skipping hidden entries as Spark does."""
        if not self.contains(subfolder):
            return []
        statuses = self._files.listStatus(self._entry(subfolder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._entry(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.contains(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subfolder, yield its name, and delete it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        try:
            yield name
        finally:
            self._files.delete(self._entry(name), True)
