"""Room for intermediate results, in the shared folder named by ``spark.checkpoint.dir``.

Everything kept here is either on shared storage or can be recomputed, so losing an executor loses no work for good.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_application_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, defaulting to a subdirectory of the warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"


def new_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = f"{shared_folder(spark)}/ledgerfold-{uuid.uuid4().hex}"
        fs, path = _hadoop_path(spark, app_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _application_folders[app_id] = app_dir
    return f"{_application_folders[app_id]}/{uuid.uuid4().hex}"


def build_glob(directory: str, names: Iterable[str]) -> str:
    """Build a glob pattern that matches the given names under ``directory``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", directory) + "/{" + ",".join(names) + "}"


def folder_exists(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` exists, resolving the file system from its path."""
    fs, path = _hadoop_path(spark, directory)
    return fs.exists(path)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _hadoop_path(spark, directory)
    fs.mkdirs(path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, path = _hadoop_path(spark, directory)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file into a string."""
    fs, path = _hadoop_path(spark, file_path)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Atomically write a small text file, failing if it already exists."""
    fs, path = _hadoop_path(spark, file_path)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{file_path} was written by another job.")


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage and gives the planner accurate size statistics: a downstream join broadcasts the result
    if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return _write_and_read_back(rows, new_path(rows.sparkSession))


@contextmanager
def written(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on leaving the block so long-running streams do not leak them."""
    temp_dir = new_path(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, temp_dir)
    finally:
        fs, path = _hadoop_path(rows.sparkSession, temp_dir)
        fs.delete(path, True)


@contextmanager
def new_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique subdirectory name under ``parent``, and delete that subdirectory if the block raises."""
    name = uuid.uuid4().hex[:16]
    try:
        yield name
    except BaseException:
        fs, path = _hadoop_path(spark, f"{parent}/{name}")
        fs.delete(path, True)
        raise


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, directory: str) -> DataFrame:
    rows.write.parquet(directory)
    return rows.sparkSession.read.schema(rows.schema).parquet(directory)


def _hadoop_path(spark: SparkSession, location: str):
    # Use getattr because dotted access would trigger a JVM classpath lookup for each package segment.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
