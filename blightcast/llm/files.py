"""Files that tasks write and read themselves, in a folder that all executors share."""

from __future__ import annotations

import posixpath
import re
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from blightcast.session import checkpoint_dir


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """Address of a folder that does not exist yet, inside the cluster's shared checkpoint folder."""
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{shared}/{name}-{uuid4().hex}"


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as an address or as a plain path."""
    address = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", address))
    return fs.FileSystem.from_uri(address) if ":" in address.split("/")[0] else (fs.LocalFileSystem(), address)


def write_file(folder: str, data: bytes | memoryview) -> str:
    """Write ``data`` under a new name and return that name; a task that runs again leaves the first file alone."""
    system, path = open_folder(folder)
    name = uuid4().hex
    system.create_dir(path, recursive=True)
    with system.open_output_stream(posixpath.join(path, name)) as out:
        out.write(data)
    return name


def read_file(folder: str, name: str) -> bytes:
    """All bytes of one file."""
    system, path = open_folder(folder)
    with system.open_input_stream(posixpath.join(path, name)) as source:
        return source.read()
