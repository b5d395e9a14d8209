"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Recursively list data files with their ``path``, ``length`` and ``modificationTime``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).drop("content")


def listing_hash(spark: SparkSession, paths: Iterable[str]) -> int:
    """Hash the metadata of the files under ``paths`` to detect changes without opening them."""
    file_hash = xxhash64("path", "length", "modificationTime")
    return list_files(spark, paths).agg(bit_xor(file_hash)).first()[0] or 0


class Folder:
    """A directory on the cluster's file system. All ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._new_path = self._apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(self._settings)

    @property
    def address(self) -> str:
        """The directory's fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob ``pattern``, if any."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def names(self, name: str) -> list[str]:
        """List the directory ``name``, excluding hidden entries that Spark's readers ignore."""
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(name))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def parquet_columns(self, name: str) -> set[str] | None:
        """Return the lowercased column names in a Parquet footer, or None for a zero-byte file."""
        status = self._files.getFileStatus(self._path(name))
        parquet = self._apache.parquet
        if not status.getLen():
            return None
        schema_only = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            self._settings, status, schema_only
        )
        schema = footer.getFileMetaData().getSchema()
        return {schema.getFieldName(i).lower() for i in range(schema.getFieldCount())}

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raises if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        final_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the entry ``name``, or the directory itself if no name is given."""
        self._files.delete(self._root if name is None else self._path(name), True)

    def _path(self, name: str):
        return self._new_path(self._root, name)
