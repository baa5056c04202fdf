"""Path utilities for the cluster's shared file system: local disk, HDFS or an object store."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from finishline.errors import MissingSharedDirectoryError
from finishline.runtime import is_local_mode

# The marker file that Spark creates when a write commits, and the option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise MissingSharedDirectoryError(
            "set spark.checkpoint.dir to a folder that all executors reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="finishline-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or join_path(
        get_shared_folder(spark), f"finishline-{uuid.uuid4().hex}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_committed_subfolders(
    spark: SparkSession, folder: str, pattern: str
) -> list[str]:
    """Return the names of subfolders that match a glob pattern and contain a success marker."""
    file_system, marker_glob = _get_hadoop_fs_and_path(
        spark, join_path(folder, f"{pattern}/{SUCCESS_MARKER}")
    )
    markers = file_system.globStatus(marker_glob) or []
    return [marker.getPath().getParent().getName() for marker in markers]


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
