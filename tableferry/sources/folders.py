"""File system operations missing from the PySpark API, for any Hadoop-compatible storage."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from tableferry.errors import MigrationError
from tableferry.functions.names import unique_name


class Folder:
    """A folder or file on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, url: str):
        self.url = url
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(url)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._spark = spark

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.url}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def size_in_bytes(self) -> int:
        return self.file_system.getContentSummary(self.path).getLength()

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the name and size of each file in the folder, non-recursively."""
        for status in self.file_system.listStatus(self.path):
            if status.isFile():
                yield status.getPath().getName(), status.getLen()

    def matching(self, pattern: str) -> list[str]:
        """Return the URLs matching a glob pattern relative to this folder."""
        statuses = self.file_system.globStatus((self / pattern).path) or ()
        return [status.getPath().toString() for status in statuses]

    def create(self) -> None:
        self.file_system.mkdirs(self.path)

    def move_to(self, destination: "Folder") -> None:
        if not self.file_system.rename(self.path, destination.path):
            raise MigrationError(f"{self.url} could not be moved to {destination.url}")


class OwnedFolder(Folder):
    """A newly created folder with a unique name. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{unique_name(label)}")
        self.create()

    def remove(self) -> None:
        self.file_system.delete(self.path, True)
