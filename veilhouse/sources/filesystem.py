"""Folder operations that PySpark does not expose, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def create(self, new: bool = False, temporary: bool = False) -> None:
        """Create the folder. With ``new``, fail if it exists. ``temporary`` implies ``new`` and deletes it on exit."""
        if (new or temporary) and self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        if temporary:
            self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only for folders created by this application."""
        self._system.delete(self._path, True)

    def entries(self) -> list[str]:
        """List the names of the files and folders directly inside this folder."""
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def subfolders(self) -> list[str]:
        """List the names of the immediate subfolders."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path)
            if entry.isDirectory()
        ]

    def read_text(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it does not exist."""
        file_path = self._jvm.org.apache.hadoop.fs.Path(self._path, name)
        if not self._system.exists(file_path):
            return None
        with closing(self._system.open(file_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a small file in this folder, overwriting any existing contents."""
        with closing(
            self._system.create(self._jvm.org.apache.hadoop.fs.Path(self._path, name))
        ) as stream:
            stream.write(text.encode())
