"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from hourlake.session import shared_root

#: Tables made so far inside each `settled` call, the innermost last.
_made: list[list] = []


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as Parquet under the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table, not the work that made it.  Each call writes a folder of its own, which
    goes when the driver ends, or with the `settled` call that it is part of.
    """
    spark = frame.sparkSession
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(folder)
    if _made:
        _made[-1].append((files, folder))
    return spark.read.schema(frame.schema).parquet(path)


def settled(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store the frame that a function builds, and delete the tables stored on the way."""
    _made.append([])
    try:
        result = stored(build(), label)
        own = _made[-1].pop()
    finally:
        for files, folder in _made.pop():
            files.delete(folder, True)
    if _made:
        _made[-1].append(own)
    return result


def free_name(frame: DataFrame, name: str) -> str:
    """A column name that the frame does not have yet."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
