"""Changes to the curated tables under a root, each published as one new version.

Every load has a name, such as ``2024-07``. Its payments, persons, quarantined rows and so on lie in
folders of its own, so replaying or withdrawing a load never touches what other loads wrote.
Changes to one root must run one after another; readers may run at any time.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.schemas import PAYMENT_COLUMNS
from civitas.session import delete_folder
from civitas.sources.versions import INITIAL_LOAD, LAYOUT, PARTS, TOKEN, Part, Snapshot, bucket_of, exists, read_snapshot

LOADS = T.StructType(
    [
        T.StructField("load_id", T.StringType(), False),
        T.StructField("max_payment_id", T.LongType(), True),
        T.StructField("payments", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)


def measured(snapshot: Snapshot) -> Snapshot:
    """Note each payment folder's number of rows and largest id where missing, so that no load scans for them."""
    new = [p for p in snapshot.of("payments") if p.rows is None]
    if not new:
        return snapshot
    rows = snapshot.only(new).read("payments")
    found = {r[0]: r for r in rows.groupBy("load_id").agg(F.count(F.lit(1)), F.max("payment_id")).collect()}
    known = {p: replace(p, rows=found[p.load_id][1], max_payment_id=found[p.load_id][2]) for p in new if p.load_id in found}
    return replace(snapshot, parts=tuple(known.get(p, p) for p in snapshot.parts if p in known or p not in new))


class Change:
    """The tables as they will be once the change is published. Use it through :func:`change_tables`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.before = read_snapshot(spark, root)
        self.now = measured(self.before)
        self.written: list[str] = []

    def _write(self, table: str, rows: DataFrame, part: Column) -> None:
        """Write rows to a new folder of the table, one subfolder per value of ``part``."""
        schema, key = LAYOUT[table]
        keys = [key] if key else []
        rows = rows.withColumn("part", part)
        if key == "bucket":
            rows = rows.withColumn("bucket", bucket_of(F.col("person_id")))
        # A batch holds many months or buckets. Written straight from the scan, every task would open
        # a file for each; rebalancing groups rows by folder first, splitting large ones and merging small ones.
        rows = rows.select(*schema.names, "part", *(k for k in keys if k not in schema.names)).hint("rebalance", *keys)
        rows.write.mode("append").partitionBy("part", *keys).parquet(f"{self.now.root}/data/{table}")

    def add(self, table: str, rows: DataFrame, load_id: str) -> None:
        """Add one load's rows to a table."""
        if not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(f"a load is named by letters, digits, points and hyphens, not {load_id!r}")
        self.add_loads(table, rows.withColumn("load_id", F.lit(load_id)), [load_id])

    def add_loads(self, table: str, rows: DataFrame, loads: list[str]) -> None:
        """Add rows of the named loads, told apart by their ``load_id``."""
        token = f"p{uuid.uuid4().hex[: TOKEN - 1]}"
        folders = {load: f"data/{table}/part={token}-{load}" for load in loads}
        self.written += [f"{self.now.root}/{folder}" for folder in folders.values()]
        self._write(table, rows, F.concat(F.lit(f"{token}-"), F.col("load_id")))
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        # A load without rows has no folder.
        parts = [
            Part(table, load, folder, written_at=now)
            for load, folder in folders.items()
            if exists(self.spark, f"{self.now.root}/{folder}")
        ]
        self.now = measured(self.now.plus(*parts))

    def drop(self, table: str, loads: list[str] | None = None) -> None:
        """Leave a table's rows out of the new state, all or those of some loads. Earlier versions keep them."""
        self.now = self.now.without(table, loads)

    def put(self, table: str, rows: DataFrame, load_id: str) -> None:
        """Put rows in the place of all that the table held."""
        before = self.now.of(table)
        self.add(table, rows, load_id)
        self.now = self.now.only([p for p in self.now.parts if p not in before])

    def publish(self) -> None:
        """Make the new state the newest version: the one write that readers notice."""
        listing = self.spark.createDataFrame([astuple(p) for p in self.now.parts], PARTS)
        listing.coalesce(1).write.mode("error").parquet(f"{self.now.root}/versions/version={self.before.version + 1:09d}")


@contextmanager
def change_tables(spark: SparkSession, root: str) -> Iterator[Change]:
    """Collect writes to the tables under ``root`` and publish them together when the block ends.

    If the block fails, nothing is published and the folders it wrote are removed.
    """
    change = Change(spark, root)
    try:
        yield change
        change.publish()
    except BaseException:
        for folder in change.written:
            delete_folder(spark, folder)
        raise


def branch_tables(spark: SparkSession, source: str, root: str) -> str:
    """Start a new root with the present state of another, without copying data.

    Changes to either leave the other as it is. The new root reads the source's files, so keep them.
    """
    with change_tables(spark, root) as change:
        if change.now.parts:
            raise ValueError(f"{root} already holds tables")
        there = measured(read_snapshot(spark, source))
        change.now = change.now.plus(
            *(Part(p.table, p.load_id, there.path(p), p.rows, p.max_payment_id, p.written_at) for p in there.parts)
        )
    return root


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows that loads left out, with their ``load_id`` and the rules each row breaks."""
    return read_snapshot(spark, root).read("quarantine")


def read_loads(spark: SparkSession, root: str) -> DataFrame:
    """The log of loads: how many payments each has, its largest payment id, and when it was written."""
    parts = read_snapshot(spark, root).of("payments")
    return spark.createDataFrame([(p.load_id, p.max_payment_id, p.rows or 0, p.written_at) for p in parts], LOADS)


def ids_start_after(snapshot: Snapshot, load_id: str) -> int:
    """Largest payment id written by any other load (0 when there is none)."""
    return max((p.max_payment_id for p in snapshot.of("payments") if p.load_id != load_id), default=0)


def loaded_payments(spark: SparkSession, root: str, load_ids) -> DataFrame:
    """The payments written by the given loads, in the six curated columns."""
    return read_snapshot(spark, root).read("payments", list(load_ids)).select(*PAYMENT_COLUMNS)


__all__ = [
    "INITIAL_LOAD", "Change", "branch_tables", "change_tables", "ids_start_after", "loaded_payments", "read_loads",
    "read_quarantine",
]
