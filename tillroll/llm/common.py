"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

import tillroll
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_id, shared_dir

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


@lru_cache(maxsize=1)
def _library_zip() -> str:
    package = Path(tillroll.__file__).parent
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='tillroll-code-')}/tillroll", "zip", package.parent, package.name)


def share_library(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it."""
    spark.sparkContext.addPyFile(_library_zip())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, a Parquet file or directory."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    The plan restarts from files that every executor can read, so a lost
    executor costs only its own tasks. The folder goes when the session's
    file system client closes.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tillroll/{label}-{run_id()}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    df.write.option("compression", compression).parquet(path)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop)
    return spark.read.schema(df.schema).parquet(path)


def n_words(text: Column) -> Column:
    """Number of words of ``text``; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds`` - 1: crc32 of the key as text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds))
