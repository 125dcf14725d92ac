"""Store named NumPy arrays in a single file that can be memory-mapped.

The format is an uncompressed Arrow IPC file with a single row and one list column per array. Tasks
access the files through PyArrow, so the folder must be on a shared mount, HDFS or an object store it supports.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a folder, resolved using Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def write_arrays(
    uri: str, stem: str, suffix: str, arrays: Mapping[str, np.ndarray]
) -> str:
    """Write the arrays to a new file in the folder ``uri`` and return the file name.

    Each call generates a unique name, so a retried or speculative task never overwrites another attempt's
    file. Readers use a manifest, to which Spark commits only the file names from successful attempts.
    """
    filesystem, folder = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    file_name = f"{stem}-{uuid.uuid4().hex[:12]}.{suffix}"
    batch = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(data)], data)
            for key, data in arrays.items()
        }
    )
    with filesystem.open_output_stream(
        f"{folder}/{file_name}"
    ) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return file_name


def memory_map_arrays(uri: str, file_name: str) -> dict[str, np.ndarray]:
    """Return a file's arrays as memory-mapped views. Files on non-local filesystems are read into memory instead."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with opener(f"{folder}/{file_name}") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}
