"""File system operations missing from PySpark, implemented with the Hadoop FileSystem API.

Going through Hadoop means that any path Spark can read works here too, with the same credentials.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A local rename overwrites its target, so serialize the check and rename within this process.
_CREATE_LOCK = threading.Lock()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under `parent`, and delete it on exit."""
    temp_dir = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def list_modification_times(
    spark: SparkSession, pattern: str
) -> list[tuple[str, float]]:
    """Return (path, Unix modification time) for each match of a glob pattern, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return [
        (status.getPath().toString(), status.getModificationTime() / 1000)
        for status in statuses
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Encode `text` as UTF-8 and write it with `create_bytes`."""
    return create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a small file atomically. If it already exists, leave it unchanged and return False."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    with _CREATE_LOCK:
        created = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if not created:
        fs.delete(temp_path, False)
    return created


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`. The listing never leaves the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    uris_ds = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path_expr = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^/]+)///', '$1/') AS path"
    return DataFrame(uris_ds.toDF(), spark).selectExpr(path_expr)


def list_hidden_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths at or under a glob pattern that Spark ignores for their `_` or `.` prefix."""
    fs, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, pattern))
    name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(hadoop_path.getName())
    top_level = (
        fs.globStatus(
            _resolve_hadoop_path(spark, f"{hadoop_path.getParent()}/[_.]*")[1],
            name_filter,
        )
        or ()
    )
    hidden = [status for status in top_level if status.isFile()]
    while fs.globStatus(hadoop_path := hadoop_path.suffix("/*")):
        hidden += fs.globStatus(hadoop_path.getParent().suffix("/[_.]*"))
    return [status.getPath().toString() for status in hidden]


def literal(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only `path`."""
    return "".join("\\" + char if char in "\\{}[]*?" else char for char in path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
