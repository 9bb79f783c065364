"""Helpers for folders and small JSON files on any Hadoop-compatible file system. None of them delete data."""

import json
import uuid

from pyspark.sql import SparkSession

# Holds backups of replaced outputs. Spark's readers ignore folders whose names start with an underscore.
BACKUP_FOLDER = "_replaced"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Move any existing output at `path` into the sibling `BACKUP_FOLDER` and return `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        backup_folder = f"{file_system.makeQualified(hadoop_path).getParent().toString()}/{BACKUP_FOLDER}"
        make_folder(spark, backup_folder)
        move(spark, path, f"{backup_folder}/{hadoop_path.getName()}-{uuid.uuid4().hex}")
    return path


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
