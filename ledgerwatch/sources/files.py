"""Path and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from ledgerwatch.session import run_concurrently

_FOLDERS_PER_LISTING = 250


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def escape(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI, as other libraries expect."""
    return quote(qualify_path(spark, path), safe="/:@")


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List paths matching a glob, relative to the folder; empty if the folder does not exist."""
    return list(_glob_statuses(spark, folder, pattern))


def glob_subfolders(
    spark: SparkSession, folder: str, subfolders: Sequence[str], pattern: str
) -> list[str]:
    """List paths matching a glob in any of the subfolders, relative to the folder.

    Subfolders are listed in batches because a JVM call costs more than listing a small folder.
    """
    special_char_names = {
        name for name in subfolders if escape(name) != name or "," in name
    }
    batchable_globs = [
        f"{name}/{pattern}" for name in subfolders if name not in special_char_names
    ]
    batch_offsets = range(0, len(batchable_globs), _FOLDERS_PER_LISTING)
    globs = [
        f"{{{','.join(batchable_globs[i : i + _FOLDERS_PER_LISTING])}}}"
        for i in batch_offsets
    ]
    globs += [f"{escape(name)}/{pattern}" for name in sorted(special_char_names)]
    listings = run_concurrently(
        spark, lambda glob: _glob_paths(spark, f"{escape(folder)}/{glob}"), globs
    )
    depth = pattern.count("/") + 2
    return ["/".join(path.split("/")[-depth:]) for paths in listings for path in paths]


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob, keyed by relative path."""
    return {
        name: status.getLen()
        for name, status in _glob_statuses(spark, folder, pattern).items()
    }


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _glob_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, JavaObject]:
    file_system, hadoop_path = resolve(spark, f"{escape(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = file_system.globStatus(hadoop_path) or []
    return {"/".join(s.getPath().toString().split("/")[-depth:]): s for s in statuses}


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the full paths matching a glob, fetched from the JVM as a single string."""
    file_system, hadoop_path = resolve(spark, pattern)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    jvm, count = spark._jvm, len(statuses)
    # Py4J resolves the `join` overload only for an array whose declared type is Object[].
    paths = spark.sparkContext._gateway.new_array(jvm.Object, count)
    jvm.System.arraycopy(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses), 0, paths, 0, count
    )
    return jvm.org.apache.commons.lang3.StringUtils.join(paths, "\0").split("\0")
