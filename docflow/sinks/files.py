"""File sinks: JSON Lines and CSV part files, and publishing one named file.

Spark writes a folder of part files, one per task. Consumers such as a
recommender service want exactly one file under a chosen name, with one
header. ``stage_single_file`` writes the parts in parallel into a folder
unique to the run (headerless), then joins them behind a single header into a
hidden file next to the target. ``publish`` renames the staged files over
their targets only after every file is staged, so a failure leaves earlier
targets unchanged, and removes the staged parts.

Joining uses ``FileSystem.concat`` where the file system supports it (a
metadata-only operation on HDFS) and otherwise streams the parts in order.
"""

from __future__ import annotations

import csv
import io
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docflow.session import hadoop_fs, path_exists

CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reading back what write_csv wrote: an unquoted empty field is null and a
# quoted empty field is the empty string (the null token is set to a control
# character so that "" is not mistaken for it).
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines part files under ``path`` (null fields are omitted)."""
    df.write.mode(mode).json(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write CSV part files with double-quote quoting that standard parsers read.

    Inner quotes are doubled, outer spaces are kept, null is an empty field
    and an empty string is a quoted empty field.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", header).csv(path)


def csv_header_line(columns: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerow(columns)
    return buf.getvalue()


@dataclass
class StagedFile:
    """A fully written file waiting to be renamed onto its target."""

    spark: SparkSession
    staged_path: str
    target_path: str
    stage_dir: str


def stage_single_file(
    df: DataFrame,
    target_dir: str,
    file_name: str,
    fmt: str = "csv",
    header: bool = True,
) -> StagedFile:
    """Write ``df`` in parallel and join the parts into one staged file; a failure leaves nothing behind."""
    target_dir = target_dir.rstrip("/")
    stage_dir = f"{target_dir}/_staging-{uuid.uuid4().hex}"
    # Concatenation needs the target in the same folder as the parts.
    staged = StagedFile(df.sparkSession, f"{stage_dir}/parts/_{file_name}", f"{target_dir}/{file_name}", stage_dir)
    try:
        _write_staged(df, staged, fmt, header)
    except Exception:
        discard(staged)
        raise
    return staged


def _write_staged(df: DataFrame, target: StagedFile, fmt: str, header: bool) -> None:
    spark, parts_dir = target.spark, f"{target.stage_dir}/parts"
    if fmt == "csv":
        write_csv(df, parts_dir, header=False)
    elif fmt == "json":
        write_json_lines(df, parts_dir)
    elif fmt == "text":
        df.write.text(parts_dir)
    else:
        raise ValueError(f"unsupported format {fmt!r}")

    jvm = spark.sparkContext._jvm
    fs, parts_path = hadoop_fs(spark, parts_dir)
    # Empty parts add nothing (and HDFS cannot concatenate them).
    parts = sorted(
        (
            st.getPath()
            for st in fs.listStatus(parts_path)
            if st.getPath().getName().startswith("part-") and st.getLen() > 0
        ),
        key=lambda p: p.getName(),
    )
    head = csv_header_line(df.columns).encode("utf-8") if (fmt == "csv" and header) else b""
    staged = jvm.org.apache.hadoop.fs.Path(target.staged_path)
    if not _concat_parts(spark, fs, staged, head, parts):
        _copy_parts(spark, fs, staged, head, parts)


def _concat_parts(spark: SparkSession, fs, staged, head: bytes, parts) -> bool:
    """Join parts by metadata-only concatenation; False when unsupported."""
    if not parts:
        return False
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    srcs = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, p in enumerate(parts):
        srcs[i] = p
    out = fs.create(staged, True)
    try:
        out.write(bytearray(head))
    finally:
        out.close()
    try:
        fs.concat(staged, srcs)
        return True
    except Exception:
        # Not supported by this file system (for example the local one).
        fs.delete(staged, False)
        return False


def _copy_parts(spark: SparkSession, fs, staged, head: bytes, parts) -> None:
    """Join parts by streaming them, in order, behind the header."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = fs.create(staged, True)
    try:
        if head:
            out.write(bytearray(head))
        for p in parts:
            src = fs.open(p)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(src, out, conf, False)
            finally:
                src.close()
    finally:
        out.close()


def publish(*staged: StagedFile) -> list[str]:
    """Rename every staged file over its target, then remove the staging folders.

    Call only once all files are staged. A reader never sees a partial file. With several
    files, the old ones are kept aside until the last rename, and put back if one fails.
    """
    moved: list[tuple[StagedFile, str | None]] = []
    try:
        for s in staged:
            old = None
            if s is not staged[-1] and path_exists(s.spark, s.target_path):
                old = f"{s.stage_dir}/replaced"
                rename_over(s.spark, s.target_path, old)
            moved.append((s, old))
            rename_over(s.spark, s.staged_path, s.target_path)
    except Exception:
        for s, old in reversed(moved):
            if old:
                rename_over(s.spark, old, s.target_path)
            elif not path_exists(s.spark, s.staged_path):
                rename_over(s.spark, s.target_path, s.staged_path)
        for s in staged:
            discard(s)
        raise
    for s in staged:
        discard(s)
    return [s.target_path for s in staged]


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file over another in one step."""
    jvm = spark.sparkContext._jvm
    src, dst = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, opts)


def discard(staged: StagedFile) -> None:
    """Remove a staging folder this library created."""
    fs, p = hadoop_fs(staged.spark, staged.stage_dir)
    if fs.exists(p):
        fs.delete(p, True)


def publish_single_file(
    df: DataFrame,
    target_dir: str,
    file_name: str,
    fmt: str = "csv",
    header: bool = True,
) -> str:
    """Write ``df`` as exactly one file named ``file_name`` in ``target_dir``.

    Every row is published, whatever the number of parts; an empty input
    gives a header-only CSV or a zero-byte JSON file. Errors propagate and
    leave an existing target unchanged.
    """
    return publish(stage_single_file(df, target_dir, file_name, fmt=fmt, header=header))[0]


def publish_files(items: list[tuple[DataFrame, str, str, str]]) -> list[str]:
    """Stage several (df, target_dir, file_name, fmt) outputs, then publish them all."""
    staged: list[StagedFile] = []
    try:
        for df, target_dir, name, fmt in items:
            staged.append(stage_single_file(df, target_dir, name, fmt=fmt))
    except Exception:
        for s in staged:
            discard(s)
        raise
    return publish(*staged)
