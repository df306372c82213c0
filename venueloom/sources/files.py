"""File system helpers that work on any storage Spark can read."""

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def version(self) -> tuple[str, int, int]:
        """Return a (name, size, modification time) fingerprint for change detection."""
        mtime = self._system.getFileStatus(self._path).getModificationTime()
        return self._path.getName(), self.size(), mtime

    def mark(self) -> None:
        """Create an empty marker file at this path if it does not exist."""
        self._system.createNewFile(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Intended for scratch directories created by this run."""
        self._system.delete(self._path, True)

    def names(self) -> list[str]:
        """List the directory's entry names, sorted, excluding the hidden ones Spark also skips."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def entry_count(self) -> int:
        """Count the entries that `names` would return, without fetching each from the JVM."""
        return len(self._system.globStatus(self._path.suffix("/[^_.]*")) or ())

    def date_in_name_order(self) -> None:
        """Set the entries' modification times one second apart, ascending in name order."""
        statuses = sorted(
            self._system.listStatus(self._path), key=lambda s: s.getPath().getName()
        )
        for offset_seconds, status in enumerate(reversed(statuses)):
            mtime = statuses[-1].getModificationTime() - 1000 * offset_seconds
            self._system.setTimes(status.getPath(), mtime, -1)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return Location(spark, f"{directory}/_SUCCESS").exists()
