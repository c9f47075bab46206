"""Path utilities built on the Hadoop FileSystem API that Spark uses (local, HDFS, S3, ...)."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def change_extension(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Change the extension of the Spark output files in ``directory`` from ``old_ext`` to ``new_ext``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    for path in (status.getPath() for status in fs.listStatus(hadoop_path)):
        if path.getName().endswith(old_ext):
            fs.rename(
                path,
                _get_filesystem_and_path(
                    spark, path.toString().removesuffix(old_ext) + new_ext
                )[1],
            )


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory that this application named and created."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
