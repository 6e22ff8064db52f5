"""Parquet tables in layered namespaces of the session catalog.

A warehouse has three layers (raw, clean, marts), each a catalog namespace of external
Parquet tables. A table's first load lies in ``<root>/<layer>/<table>/``. Data is never
replaced in place: new contents are written to a folder of their own,
``<root>/<layer>/_versions/<table>/<run>/``, and then the catalog's table, or each touched
partition, is pointed there. Whoever reads in between finds the old files or the new ones.

The files are the source of truth. The newest finished copy of a partition is the live one,
so a table that the catalog lost, or whose switch was cut off, is pointed at its newest
copies when it is next attached.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import run_id
from tillroll.sources import fs

LAYERS = ("raw", "clean", "marts")
# Table property that holds the newest version the catalog was pointed at.
VERSION = "tillroll.version"
# Most bytes of a table that a task reads at once to write them again.
READ_BYTES = 32 * 1024 * 1024
# Every load writes its rows twice or more, so smaller files save more than the packing costs.
COMPRESSION = "zstd"


@dataclass
class Warehouse:
    """Where a warehouse's tables live, and under which catalog namespaces."""

    spark: SparkSession
    root: str
    prefix: str = ""
    # Folders that this object wrote: the only ones whose replaced copies it removes.
    written: set[str] = field(default_factory=set)

    def db(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.db(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def ensure_namespaces(self) -> None:
        """Create the three layer namespaces if they are missing."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db(layer)}` "
                           f"LOCATION '{self.root.rstrip('/')}/{layer}'")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def scan_table(spark: SparkSession, name_or_path: str, schema: StructType | None = None) -> DataFrame:
    """Read a whole table by catalog name, or by path when it contains a '/'."""
    if "/" in name_or_path:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(name_or_path)
    return spark.table(name_or_path)


# --- versions ------------------------------------------------------------------------------

def versions_path(path: str) -> str:
    """The folder of the later versions of the table whose first load is at ``path``."""
    parent, _, table = path.rstrip("/").rpartition("/")
    return f"{parent}/_versions/{table}"


def copies(spark: SparkSession, path: str) -> list[str]:
    """The finished copies of a table's contents, whole or in part, oldest first."""
    later = versions_path(path)
    folders = [path, *[f"{later}/{v}" for v in fs.list_dirs(spark, later)]]
    return [f for f in folders if fs.exists(spark, f"{f}/_SUCCESS")]


def live_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each partition (``col=value``), or of the whole table under the name ``""``."""
    live = {}
    for copy in copies(spark, path):
        live.update({d: f"{copy}/{d}" for d in fs.partition_dirs(spark, copy)} or ({} if any(live) else {"": copy}))
    return live


def partition_files(spark: SparkSession, path: str, names: Iterable[str] | None = None) -> dict[str, tuple[int, int]]:
    """Data files and bytes in each live partition, from a listing; ``names`` limits it."""
    live = live_folders(spark, path)
    sizes = {d: fs.files_in(spark, live[d]) for d in (live if names is None else names) if d in live}
    return {d: files for d, files in sizes.items() if files[0]}


def table_present(spark: SparkSession, path: str) -> bool:
    """Whether a table was ever loaded (its files, not the catalog, decide)."""
    return bool(copies(spark, path))


def _spec(directory: str) -> str:
    """``col=value/...`` as a partition specification."""
    pairs = [part.split("=", 1) for part in directory.split("/")]
    values = [(c, "null" if v == "__HIVE_DEFAULT_PARTITION__" else f"'{unquote(v)}'") for c, v in pairs]
    return "PARTITION (" + ", ".join(f"`{c}` = {v}" for c, v in values) + ")"


def _point(spark: SparkSession, name: str, copy: str) -> None:
    """Make the catalog read what ``copy`` holds from there."""
    if not any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{copy}'")
        return
    known = {unquote(r[0]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    held = fs.partition_dirs(spark, copy)
    new = [f"{_spec(d)} LOCATION '{copy}/{d}'" for d in held if unquote(d) not in known]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(new)}")
    moved = [f"ALTER TABLE {name} {_spec(d)} SET LOCATION '{copy}/{d}'" for d in held if unquote(d) in known]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(spark.sql, moved))


def reattach_table(spark: SparkSession, name: str, path: str, schema: StructType | None = None,
                   partition_by: Sequence[str] = ()) -> DataFrame | None:
    """The table ``name``, registered if the catalog lost it and pointed at its newest copies.

    Finishes what a stopped run left; a no-op on a healthy table. Returns None when the
    table was never loaded.
    """
    found = copies(spark, path)
    if not found:
        return None
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
        if schema is None:
            filled = next(f for f in reversed(found) if fs.files_in(spark, f, deep=True)[0])
            schema = spark.read.parquet(filled).schema
            partition_by = [p.split("=")[0] for p in next(iter(fs.partition_dirs(spark, filled)), "").split("/") if p]
        parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
                  f"OPTIONS ('compression' = '{COMPRESSION}') {parts}LOCATION '{path}'")
        done = ""
    else:
        done = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(VERSION, "")
    # The first load has the shortest path, and runs are named by their time.
    newer = [f for f in found if (len(f), f) > (len(done), done)]
    for copy in newer:
        if copy == path and fs.partition_dirs(spark, path):
            spark.catalog.recoverPartitions(name)
        else:
            _point(spark, name, copy)
    if newer:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{VERSION}' = '{newer[-1]}')")
        spark.catalog.refreshTable(name)
    return spark.table(name)


# --- writing -------------------------------------------------------------------------------

@contextmanager
def _small_reads(spark: SparkSession) -> Iterator[None]:
    """Read files in pieces of at most ``READ_BYTES``.

    Before rows are written or dealt out, a task sorts all that it read. Rows take many times
    more room in memory than in Parquet, so pieces of Spark's usual size would go to disk first.
    """
    name = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(name)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(usual)
    spark.conf.set(name, str(min(size, READ_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def write_sized(df: DataFrame, path: str, partition_by: Sequence[str] = (), rows_per_file: int | None = None,
                mode: str = "errorifexists", sized: bool = True) -> None:
    """Write Parquet so each partition gets few, well-sized files.

    The rebalance hint shuffles rows by the partition columns and lets
    adaptive execution split skewed partitions and merge small ones, so a
    partition value is written by one task (or a few when it is huge) instead
    of by every task.  ``rows_per_file`` caps file length.
    """
    out = df.hint("rebalance", *partition_by) if sized else df
    w = out.write.mode(mode).format("parquet").option("compression", COMPRESSION)
    if rows_per_file:
        w = w.option("maxRecordsPerFile", int(rows_per_file))
    if partition_by:
        w = w.partitionBy(*partition_by)
    with _small_reads(df.sparkSession):
        w.save(path)


def create_table(wh: Warehouse, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = (),
                 rows_per_file: int | None = None, sized: bool = True) -> DataFrame:
    """First load: write ``df`` and register it as an external table."""
    path = wh.path(layer, table)
    # A first load that was cut off leaves a folder without a finished copy; it is left alone.
    folder = f"{versions_path(path)}/{run_id()}" if fs.exists(wh.spark, path) else path
    wh.written.add(folder)
    write_sized(df, folder, partition_by, rows_per_file, sized=sized)
    return reattach_table(wh.spark, wh.name(layer, table), path, df.schema, partition_by)


def append_batch(wh: Warehouse, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Create the table on its first batch, append few well-sized files afterwards; old files never change."""
    current = reattach_table(wh.spark, wh.name(layer, table), wh.path(layer, table))
    if current is None:
        return create_table(wh, df, layer, table, partition_by)
    with _small_reads(wh.spark):
        df.select(*current.columns).hint("rebalance", *partition_by).write.insertInto(wh.name(layer, table))
    return wh.spark.table(wh.name(layer, table))


def replace_table(wh: Warehouse, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = (),
                  rows_per_file: int | None = None, sized: bool = True) -> DataFrame:
    """Replace a whole table, safely even when ``df`` reads the table itself.

    ``sized=False`` writes the rows in the tasks and order they come in.
    """
    path = wh.path(layer, table)
    if not table_present(wh.spark, path):
        return create_table(wh, df, layer, table, partition_by, rows_per_file, sized)
    return _replace(wh, df, layer, table, partition_by, [d for d in live_folders(wh.spark, path) if d], rows_per_file, sized)


def replace_partitions(wh: Warehouse, df: DataFrame, layer: str, table: str, col: str,
                       touched: Iterable, rows_per_file: int | None = None, sized: bool = True) -> DataFrame:
    """Replace the given partitions of ``col`` by the rows of ``df``.

    ``df`` must hold the complete new contents of every touched partition and
    nothing else.  A touched partition without rows in ``df`` is empty afterwards,
    so a sale moved to another date does not linger in its old partition.
    Untouched partitions keep their files.
    """
    return _replace(wh, df, layer, table, [col], [f"{col}={v}" for v in sorted(set(touched))], rows_per_file, sized)


def _replace(wh: Warehouse, df: DataFrame, layer: str, table: str, partition_by: Sequence[str], touched: Iterable[str],
             rows_per_file: int | None, sized: bool) -> DataFrame:
    path = wh.path(layer, table)
    folder = f"{versions_path(path)}/{run_id()}"
    wh.written.add(folder)
    write_sized(df, folder, partition_by, rows_per_file, sized=sized)
    # An empty folder is the new copy of a partition that loses all its rows. A run that stops
    # right here is run again, finds the rows still there, and replaces that partition then.
    for d in set(touched).difference(fs.partition_dirs(wh.spark, folder)):
        fs.mkdirs(wh.spark, f"{folder}/{d}")
    return reattach_table(wh.spark, wh.name(layer, table), path)


# --- replaced copies -----------------------------------------------------------------------

def expire_replaced(wh: Warehouse, layer: str, table: str, older_than: dt.timedelta = dt.timedelta(days=7)) -> dict[str, int]:
    """Remove copies of a table that were replaced at least ``older_than`` ago, and runs cut off as long ago.

    Only what ``wh`` itself wrote is removed. Copies that other runs wrote are counted in
    ``remaining_bytes``, and :func:`replaced_copies` lists them for the retention rules of the storage.
    Returns removed_bytes and remaining_bytes.
    """
    removed = remaining = 0
    limit = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - older_than
    for folder, (size, since) in replaced_copies(wh, layer, table).items():
        if since <= limit and any(folder == w or folder.startswith(f"{w}/") for w in wh.written):
            fs.delete(wh.spark, folder)
            removed += size
        else:
            remaining += size
    return {"removed_bytes": removed, "remaining_bytes": remaining}


def replaced_copies(wh: Warehouse, layer: str, table: str) -> dict[str, tuple[int, dt.datetime]]:
    """Folders that the table no longer reads: bytes, and since when."""
    spark, path = wh.spark, wh.path(layer, table)
    found, current, replaced = copies(spark, path), {}, {}
    for copy in found:
        for d in fs.partition_dirs(spark, copy) or [""]:
            if d in current:
                replaced[current[d]] = _time_of(copy)
            current[d] = f"{copy}/{d}" if d else copy
    later = versions_path(path)
    for version in fs.list_dirs(spark, later):
        if f"{later}/{version}" not in found:
            replaced[f"{later}/{version}"] = _time_of(version)
    sizes = {f: fs.files_in(spark, f, deep=True)[1] for f in replaced}
    return {f: (sizes[f], at) for f, at in replaced.items() if sizes[f]}


def _time_of(version: str) -> dt.datetime:
    return dt.datetime.strptime(version.rpartition("/")[2].partition("-")[0], "%Y%m%dT%H%M%S%f")


# --- watermarks ----------------------------------------------------------------------------

def _watermark_dir(wh: Warehouse, layer: str, table: str) -> str:
    return f"{wh.root.rstrip('/')}/{layer}/_watermarks/{table}"


def read_watermark(wh: Warehouse, layer: str, table: str):
    """The committed high watermark of a table, or None before its first commit.

    Each commit is a new small marker file named by a sortable run id; the
    newest one holds the current watermark.  Markers are never rewritten.
    """
    names = fs.list_files(wh.spark, _watermark_dir(wh, layer, table))
    if not names:
        return None
    text = fs.read_text(wh.spark, f"{_watermark_dir(wh, layer, table)}/{names[-1]}")
    return dt.datetime.fromisoformat(json.loads(text)["high_watermark"])


def commit_watermark(wh: Warehouse, layer: str, table: str, ts) -> None:
    """Record a table's high watermark; written last, so a failed run is re-run whole."""
    stamp = ts if isinstance(ts, dt.datetime) else dt.datetime.fromisoformat(str(ts))
    body = json.dumps({"high_watermark": stamp.isoformat()})
    fs.write_text(wh.spark, f"{_watermark_dir(wh, layer, table)}/{run_id()}.json", body)
