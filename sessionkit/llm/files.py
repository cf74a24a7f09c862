"""Binary files in shared storage, written and read by tasks.

``pyarrow.fs`` resolves the folder's URI (file, hdfs, s3, gs), so tasks reach
the same storage as Spark.  A task's file name holds its attempt, and only
names that a finished task returned are used, so retries and speculative
copies never mix; what a lost attempt left is unreferenced.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from sessionkit.config import checkpoint_dir


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """URI of a new folder below the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    return f"{root if ':' in root else 'file://' + root}/{kind}-{uuid.uuid4().hex}"


def open_new(folder: str, suffix: str) -> tuple[str, object]:
    """URI and output stream of a file that belongs to the running task attempt."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    task = TaskContext.get()
    name = f"{task.partitionId():06d}-{task.taskAttemptId()}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str):
    """Random-access file."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
