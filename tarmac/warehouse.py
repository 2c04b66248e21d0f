"""Warehouse storage: versioned Parquet tables, multi-table publishing and the load log.

Layout below a root folder (shared storage on a cluster):

    <root>/<layer>/<table>/<version>/     one folder per written version
    <root>/catalog/commits/               append-only log of published versions
    <root>/audit/etl_log/                 append-only load log

A "replace" writes a new version folder and then appends commit rows naming it; an
"append" does the same, but its folder adds to the table's earlier ones.
Readers resolve a table through its commits, so several tables written by
one run become visible together (one append of one file), a failed run leaves the
previous versions readable, and no plan ever overwrites a path it is reading.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schemas import ETL_LOG_SCHEMA

_COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version_path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("note", T.StringType()),
    T.StructField("appended", T.BooleanType()),
])


def _write_empty(spark: SparkSession, schema: T.StructType, path: str) -> None:
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def now() -> dt.datetime:
    """Wall-clock time without zone, microsecond precision."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the job that writes ``df`` if any of ``columns`` is null.

    The check is an expression inside the write's own stage, so it costs no extra
    pass over the data.
    """
    checks: dict[str, Column] = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL value in required column {table}.{c}")))
        .otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(checks)


def align_to_schema(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Shape ``df`` as a row of a table with ``schema`` before inserting it.

    Columns present in ``df`` are kept (cast to the table's type; an explicit null stays
    null); absent columns take their default expression, or null when none is given.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


@contextmanager
def open_folders(spark: SparkSession, most: int) -> Iterator[None]:
    """Within the block, a task that writes by folder keeps up to ``most`` of them open instead of sorting its rows first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@dataclass
class WrittenVersion:
    layer: str
    table: str
    path: str
    rows: int
    note: str | None = None
    appended: bool = False


class Warehouse:
    """A warehouse rooted at ``root``; all reads and writes go through it."""

    def __init__(self, spark: SparkSession, root: str):
        """Open the warehouse at ``root``; use ``create`` for a new one."""
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """Start a new warehouse at an unused ``root``: empty commit log and load log."""
        wh = cls(spark, root)
        empty = [(_COMMIT_SCHEMA, wh._commits_path()), (ETL_LOG_SCHEMA, wh._log_path())]
        # The two tables are independent; their (small) write jobs run side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            for done in [pool.submit(_write_empty, spark, schema, path) for schema, path in empty]:
                done.result()
        return wh

    # ---- versions and commits -------------------------------------------------
    def _commits_path(self) -> str:
        return f"{self.root}/catalog/commits"

    def _write(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str]) -> str:
        path = f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_version(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> WrittenVersion:
        """Write ``df`` as a new, not yet visible version and count its rows.

        The count reads the written files with no columns, so Parquet answers it from
        row-group metadata without decoding any data.
        """
        path = self._write(df, layer, table, partition_by)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        return WrittenVersion(layer, table, path, int(rows))

    def publish(self, versions: Sequence[WrittenVersion], at: dt.datetime | None = None) -> None:
        """Make all ``versions`` current at once: one append of one small file.

        A version's ``note`` (for example, how far a replay has got) is stored in the
        same commit row, so it becomes visible exactly with the data it describes.
        Additions to one table follow each other in the order given, a microsecond apart.
        """
        commit_id = uuid.uuid4().hex
        at = at or now()
        rows = [(commit_id, at + dt.timedelta(microseconds=i), v.layer, v.table, v.path, v.rows, v.note, v.appended) for i, v in enumerate(versions)]
        (self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self._commits_path()))

    def replace(self, df: DataFrame, layer: str, table: str) -> WrittenVersion:
        """Replace the table's contents with ``df`` (write a version, then publish it)."""
        version = self.write_version(df, layer, table)
        self.publish([version])
        return version

    def write_addition(self, df: DataFrame, layer: str, table: str, note: str | None = None, defaults: dict[str, Column] | None = None) -> WrittenVersion:
        """Write rows that add to the table once published; earlier rows are neither read nor written.

        Columns go to the table's columns of the same name, in any order. Those that ``df`` lacks take
        their default, or null; one that the table doesn't have is an error.
        """
        if parts := self.parts(layer, table):
            schema = self.spark.read.parquet(parts[0].path).schema
            if unknown := [c for c in df.columns if c not in schema.names]:
                raise ValueError(f"table {layer}.{table} has no column {', '.join(unknown)}")
            df = align_to_schema(df, schema, defaults)
        version = self.write_version(df, layer, table)
        version.appended, version.note = True, note
        return version

    def write_additions(self, df: DataFrame, layer: str, table: str, place: str, notes: Sequence[str]) -> list[WrittenVersion]:
        """Write one addition for each of ``notes`` in a single job; ``place`` says, from 1, to which one a row belongs.

        An addition without rows is written too. ``place`` itself is not stored.
        """
        path = self._write(df, layer, table, [place])
        rows = df.drop(place).schema
        sizes = dict(self.spark.read.schema(df.schema).parquet(path).groupBy(place).count().collect())
        empty = None
        if len(sizes) < len(notes):
            _write_empty(self.spark, rows, empty := f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex}")
        return [WrittenVersion(layer, table, f"{path}/{place}={i}" if i in sizes else empty, sizes.get(i, 0), note, True) for i, note in enumerate(notes, 1)]

    def append(self, df: DataFrame, layer: str, table: str, defaults: dict[str, Column] | None = None) -> WrittenVersion:
        """``write_addition`` and publish it."""
        version = self.write_addition(df, layer, table, defaults=defaults)
        self.publish([version])
        return version

    def parts(self, layer: str, table: str) -> list[WrittenVersion]:
        """The written versions that make up a table: its newest replacement and all appended since, oldest first."""
        commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits_path())
        rows = (commits.filter((F.col("layer") == layer) & (F.col("table_name") == table))
                .orderBy("committed_at", "commit_id").collect())
        found: list[WrittenVersion] = []
        for r in rows:
            found = found if r["appended"] else []
            found.append(WrittenVersion(layer, table, r["version_path"], int(r["row_count"]), r["note"], bool(r["appended"])))
        return found

    def current(self, layer: str, table: str) -> WrittenVersion | None:
        """The newest published version of a table, or None if it was never written."""
        return next(reversed(self.parts(layer, table)), None)

    def read(self, layer: str, table: str) -> DataFrame:
        parts = self.parts(layer, table)
        if not parts:
            raise LookupError(f"table {layer}.{table} has no published version")
        return self.read_versions(parts)

    def read_versions(self, versions: Sequence[WrittenVersion]) -> DataFrame:
        """The rows of written versions of one table, published or not."""
        return self.spark.read.parquet(*[v.path for v in versions])

    # ---- load log ---------------------------------------------------------------
    def etl_log_in_start_order(self) -> DataFrame:
        """The load log as the pipelines leave it, read back in start order."""
        return self.etl_log().orderBy(F.col("started_at").asc(), F.col("log_id").asc())

    def _log_path(self) -> str:
        return f"{self.root}/audit/etl_log"

    def etl_log(self) -> DataFrame:
        return self.spark.read.schema(ETL_LOG_SCHEMA).parquet(self._log_path())

    def continue_log(self, earlier: DataFrame) -> None:
        """Take over the rows of an earlier load log, values unchanged; new rows get the ids after them."""
        rows = earlier.select(*[F.col(f.name).cast(f.dataType) for f in self.etl_log().schema])
        rows.write.mode("append").parquet(self._log_path())

    def append_log(self, entries: Sequence[dict]) -> DataFrame:
        """Append load-log rows with fresh ids above the current maximum; return them."""
        last = self.etl_log().agg(F.max("log_id").alias("m")).collect()[0]["m"] or 0
        rows = []
        for i, e in enumerate(entries, start=1):
            rows.append((
                last + i, e["pipeline_name"], e["layer"], e["table_name"], e["operation"],
                int(e.get("rows_affected", 0)), e["status"], e.get("error_message"),
                e["started_at"], e["finished_at"], e.get("execution_time_sec"),
            ))
        df = self.spark.createDataFrame(rows, ETL_LOG_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self._log_path())
        return self.etl_log().filter(F.col("log_id") > last)


def whole_seconds_between(start: dt.datetime, end: dt.datetime) -> int:
    """Second boundaries crossed between two times (0.9 s to 1.1 s counts as 1)."""
    epoch = dt.datetime(1970, 1, 1)
    return int((end - epoch).total_seconds() // 1) - int((start - epoch).total_seconds() // 1)
