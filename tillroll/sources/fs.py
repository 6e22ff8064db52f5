"""Hadoop FileSystem helpers, so paths work on any Hadoop-compatible store.

Callers of :func:`delete` pass only folders that they wrote in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-directories of ``path`` (hidden ``_``/``.`` ones skipped)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and not name.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def partition_dirs(spark: SparkSession, path: str) -> list[str]:
    """The partitions under ``path`` as ``col=value``, or ``a=1/b=2`` where they are nested."""
    found = [d for d in list_dirs(spark, path) if "=" in d]
    # All partitions of a table are nested alike, so the first one tells whether to look further.
    if not found or not partition_dirs(spark, f"{path}/{found[0]}"):
        return found
    return [f"{d}/{inner}" for d in found for inner in partition_dirs(spark, f"{path}/{d}")]


def files_in(spark: SparkSession, path: str, deep: bool = False) -> tuple[int, int]:
    """Number and bytes of the data files in a folder, with those of its sub-folders if ``deep``."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return 0, 0
    listed, count, size = fs.listFiles(p, deep), 0, 0
    while listed.hasNext():
        status = listed.next()
        if not status.getPath().getName().startswith(("_", ".")):
            count, size = count + 1, size + int(status.getLen())
    return count, size


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small new file holding ``text`` (refuses to overwrite)."""
    p, fs = _path(spark, path)
    fs.mkdirs(p.getParent())
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small text file."""
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly under ``path``."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.isFile() and not st.getPath().getName().startswith(("_", ".")))
