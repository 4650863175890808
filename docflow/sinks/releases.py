"""Releases: several files that readers switch to at once, and back.

Each release is a folder of its own below one root, complete before it gets its name. The file
CURRENT names the release that readers should take. It is replaced by one rename, so readers
never mix files of two releases. Older releases stay where they are, for readers that are still
busy with them and for going back.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from docflow.session import hadoop_fs
from docflow.sinks.files import discard, publish, rename_over, stage_single_file

POINTER = "CURRENT"


def release_path(root: str, release: int) -> str:
    return f"{root.rstrip('/')}/release-{release}"


def releases(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all complete releases, in order."""
    fs, path = hadoop_fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(found[1]) for found in map(re.compile(r"release-(\d+)").fullmatch, names) if found)


def current_release(spark: SparkSession, root: str) -> int | None:
    """The release that readers should take; None before the first."""
    fs, path = hadoop_fs(spark, f"{root.rstrip('/')}/{POINTER}")
    if not fs.exists(path):
        return None
    return int(spark.read.text(path.toString()).first()[0])


def make_current(spark: SparkSession, root: str, release: int) -> None:
    """Switch readers to a complete release, be it newer or older."""
    if release not in releases(spark, root):
        raise ValueError(f"there is no release {release} in {root}")
    root = root.rstrip("/")
    fs, made = hadoop_fs(spark, f"{root}/_{POINTER}-{uuid.uuid4().hex}")
    out = fs.create(made, False)
    try:
        out.write(bytearray(f"{release}\n".encode()))
    finally:
        out.close()
    rename_over(spark, made.toString(), f"{root}/{POINTER}")


def publish_release(spark: SparkSession, root: str, files: dict[str, DataFrame]) -> int:
    """Publish each table as one CSV file of a new release, and make it the current one.

    ``files`` maps file names to tables. If anything fails, the current release stays as it was,
    and nothing is left of the new one.
    """
    root = root.rstrip("/")
    building = f"{root}/_building-{uuid.uuid4().hex}"
    fs, made = hadoop_fs(spark, building)
    staged = []
    try:
        for name, table in files.items():
            staged.append(stage_single_file(table, building, name))
        publish(*staged)
        release = max(releases(spark, root), default=0) + 1
        # Of two runs at once only one gets the number: no folder can be renamed over one that holds files.
        rename_over(spark, building, release_path(root, release))
    except Exception:
        for one in staged:
            discard(one)
        fs.delete(made, True)
        raise
    make_current(spark, root, release)
    return release
