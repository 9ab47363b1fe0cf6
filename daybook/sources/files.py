"""Folder operations for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on one of the session's Hadoop file systems. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this folder that match ``pattern``."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or ()
        return sorted(match.getPath().toString() for match in matches)

    def file_sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file under this folder that matches ``pattern``."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path) or ()
        return [match.getLen() for match in matches]

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in this folder, failing if it already exists."""
        with closing(
            self.file_system.create((self / name).hadoop_path, False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        with closing(self.file_system.open((self / name).hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
