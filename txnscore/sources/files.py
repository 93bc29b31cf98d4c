"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        # Use the session's Hadoop config, as Spark's readers do: it may hold storage credentials.
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        self._files.create(self._path, False).close()

    def copy_to(self, target: HadoopPath) -> None:
        """Copy this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )

    def write_text(self, text: str) -> None:
        """Write a short string to this file, overwriting any existing content."""
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()


class OwnedPath(HadoopPath):
    """A path created by this object. The library can only delete paths it owns."""

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


class NewFolder(OwnedPath):
    """A directory created on initialization. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)


class NewMarker(OwnedPath):
    """An empty marker file created on initialization. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.touch()
