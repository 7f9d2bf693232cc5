"""File operations missing from the Spark API, for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file rather than a folder."""
    file_system, path = _locate(spark, location)
    return file_system.isFile(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _locate(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified absolute path, including its scheme."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subfolder names in `folder`, or an empty list if it doesn't exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    # Format the array as "{path,path}" in the JVM: one Py4J call instead of three per name.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    joined_paths = _get_jvm_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)[1:-1]
    return (
        f",{joined_paths}".split(f",{paths[0].getParent().toString()}/")[1:]
        if joined_paths
        else []
    )


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the URL-safe names in `folder`, excluding hidden files."""
    return [
        name for name in list_names(spark, folder) if re.fullmatch(r"\w[\w.%~-]*", name)
    ]


def create_marker(
    spark: SparkSession, location: str, lines: Sequence[str] = ()
) -> None:
    """Create a small marker file, failing if it already exists."""
    file_system, path = _locate(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write("\n".join(lines).encode())


def read_marker(spark: SparkSession, location: str) -> list[str]:
    """Read the lines of a small marker file."""
    file_system, path = _locate(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if `target` already exists."""
    (file_system, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def read_parquet_column_names(df: DataFrame) -> list[str] | None:
    """Read the column names from the Parquet footer of the first input file of `df`.

    Does not trigger a Spark job. Returns None if there are no input files.
    """
    spark = df.sparkSession
    input_files = df._jdf.inputFiles()
    if not input_files:
        return None
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(input_files[0])
    )
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(), path
    )
    schema_string = footer.getFileMetaData().getSchema().toString()
    return re.findall(r"^  \w+ \S+ (\w+)(?: [({=]|;)", schema_string, re.MULTILINE)


class TempFolder:
    """A uniquely named temporary folder under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._file_system, self._path = _locate(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
