"""File operations used by the store, for any file system that Spark supports."""

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._files.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        )

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._path(path), False).close()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory."""
        if not self._files.rename(self._path(path), self._path(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def remove_at_exit(self, path: str) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()
