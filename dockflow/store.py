"""Tables and models kept by the identity of their inputs.

A job that builds something worth reusing (typed rides, a fitted model) keeps it
under a folder named by a fingerprint of its input tables (path, size and
modification time of every file), its settings and the library version.  Later
jobs load it from there; changed inputs or settings give a new folder.  Every
run writes a folder of its own, which counts only once its completion marker is
written, so runs side by side or cut short do no harm.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockflow import __version__
from dockflow.config import checkpoint_root, table_path

MARKER = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_fingerprint(spark: SparkSession, path: str) -> list:
    """Path, size and modification time of every file of a table, nested folders included."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(found)


def kept_folder(spark: SparkSession, kind: str, base_dir: str, tables, settings: dict, reuse: bool = True) -> tuple[str, bool]:
    """The folder of ``kind`` built from ``tables`` of ``base_dir`` with ``settings``, and whether it is complete.

    If no run has completed one, or ``reuse`` is off, the folder is new and the
    caller fills it and calls ``mark_complete``.
    """
    ident = [kind, __version__, [table_fingerprint(spark, table_path(base_dir, t)) for t in tables], sorted(settings.items())]
    digest = hashlib.sha256(json.dumps(ident, default=str).encode()).hexdigest()[:24]
    parent = os.path.join(checkpoint_root(spark), "dockflow", "kept", f"{kind}-{digest}")
    for run in sorted(list_children(spark, parent)) if reuse else ():
        if is_complete(spark, os.path.join(parent, run)):
            return os.path.join(parent, run), True
    return os.path.join(parent, uuid.uuid4().hex), False


def kept_table(
    spark: SparkSession, kind: str, base_dir: str, table: str, typed: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame, str], object]
) -> DataFrame:
    """What ``write(rows, path)`` stores of the rows that ``typed`` makes of ``table``, written only if no earlier job has.

    It is read with the schema of the typed rows, as a table without rows may
    have no file to tell it.
    """
    folder, complete = kept_folder(spark, kind, base_dir, [table], {})
    path = os.path.join(folder, "rows")
    rows = typed(spark.read.parquet(table_path(base_dir, table)))
    if not complete:
        write(rows, path)
        mark_complete(spark, folder)
    return spark.read.schema(rows.schema).parquet(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    fs, p = _fs(spark, os.path.join(folder, MARKER))
    return bool(fs.exists(p))


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, os.path.join(folder, MARKER))
    fs.create(p, True).close()


def list_children(spark: SparkSession, folder: str) -> list:
    """Names of the entries of ``folder``; empty if it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
