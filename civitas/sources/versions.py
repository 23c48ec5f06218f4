"""Which folders hold the curated tables of a root, version by version.

Tables under a root change together. Every change writes new folders below ``data/`` and then one
small file below ``versions/`` that lists all folders of the new state. Readers use the newest list,
so they see either all of a change or nothing of it, and a list once read stays valid: no folder it
names is ever overwritten. A root without ``versions/`` holds plain Parquet files or folders named
after the tables; its first change keeps them in place and lists them.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.schemas import COUNTERS, MERGED_PERSONS, MUNICIPALITIES, PAIRS, PAYMENTS, PERSONS, QUARANTINE, REQUEST_OUTCOMES

# Tables kept per root, and the column each is partitioned by.
LAYOUT: dict[str, tuple[T.StructType, str | None]] = {
    "municipalities": (MUNICIPALITIES, None),
    "persons": (PERSONS, "bucket"),
    "payments": (PAYMENTS, "reference_month"),
    "quarantine": (QUARANTINE, None),
    "pairs": (PAIRS, "bucket"),
    "counters": (COUNTERS, None),
    "request_outcomes": (REQUEST_OUTCOMES, None),
    "merged_persons": (MERGED_PERSONS, None),
}
# Tables keyed by person are dealt to this many folders by a hash of the id, so a small load only reads those it touches.
BUCKETS = 32
# The load that holds whatever was there before the first named load.
INITIAL_LOAD = "initial"
# A folder is named part=<token>-<load>; the token has this many characters.
TOKEN = 13


def bucket_of(person_id: Column) -> Column:
    return F.pmod(F.xxhash64(person_id), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class Part:
    """What one load contributed to one table. ``folder`` is relative to the root, or a full path."""

    table: str
    load_id: str
    folder: str
    rows: int | None = None
    max_payment_id: int | None = None
    written_at: dt.datetime | None = None

    @property
    def plain(self) -> bool:
        """Whether it is a file or folder that this library did not lay out."""
        return re.search(r"/part=[^/]+$", self.folder) is None


PARTS = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("load_id", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("max_payment_id", T.LongType(), True),
        T.StructField("written_at", T.TimestampType(), True),
    ]
)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``. Opening one lists its files; no job runs."""
    try:
        spark.read.schema(PARTS).parquet(path)
        return True
    except AnalysisException:
        return False


@dataclass(frozen=True)
class Snapshot:
    """One state of all tables under a root."""

    spark: SparkSession
    root: str
    version: int
    parts: tuple[Part, ...]

    def of(self, table: str, loads: list[str] | None = None) -> list[Part]:
        return [p for p in self.parts if p.table == table and (loads is None or p.load_id in loads)]

    def path(self, part: Part) -> str:
        absolute = part.folder.startswith("/") or "://" in part.folder
        return part.folder if absolute else f"{self.root}/{part.folder}"

    def read(self, table: str, loads: list[str] | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table's columns and ``load_id``; optionally only some loads, or some buckets of persons."""
        schema, key = LAYOUT[table]
        names = [*schema.names, "load_id"]
        frames = []
        by_base: dict[str, list[str]] = {}
        for part in self.of(table, loads):
            path = self.path(part)
            if part.plain:
                rows = self.spark.read.schema(schema).parquet(path).withColumn("load_id", F.lit(part.load_id))
                frames.append(rows if buckets is None else rows.where(bucket_of(F.col("person_id")).isin(buckets)))
            else:
                by_base.setdefault(path.rpartition("/")[0], []).append(path)
        for base, paths in by_base.items():
            fields = [*schema.fields, T.StructField("part", T.StringType())]
            if key == "bucket":
                fields.append(T.StructField("bucket", T.IntegerType()))
            rows = self.spark.read.schema(T.StructType(fields)).option("basePath", base).parquet(*paths)
            if buckets is not None:
                rows = rows.where(F.col("bucket").isin(buckets))
            frames.append(rows.withColumn("load_id", F.substring("part", TOKEN + 2, 1000)))
        if not frames:
            return self.spark.createDataFrame([], schema).withColumn("load_id", F.lit(""))
        whole = frames[0].select(names)
        for rows in frames[1:]:
            whole = whole.unionByName(rows.select(names))
        return whole

    def without(self, table: str, loads: list[str] | None = None) -> Snapshot:
        gone = set(self.of(table, loads))
        return replace(self, parts=tuple(p for p in self.parts if p not in gone))

    def only(self, parts: list[Part]) -> Snapshot:
        return replace(self, parts=tuple(parts))

    def plus(self, *parts: Part) -> Snapshot:
        return replace(self, parts=(*self.parts, *parts))


def plain_path(spark: SparkSession, root: str, table: str) -> str | None:
    """A plain table under ``root``: a file or folder ``<table>.parquet``, or a folder ``<table>``."""
    return next((p for p in (f"{root}/{table}.parquet", f"{root}/{table}") if exists(spark, p)), None)


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> Snapshot:
    """The newest state of a root, or an earlier one; of a root without versions, its plain tables."""
    root = root.rstrip("/")
    listing = f"{root}/versions"
    files = spark.read.schema(PARTS).parquet(listing).inputFiles() if exists(spark, listing) else []
    known = {int(n) for file in files for n in re.findall(r"/version=(\d+)/", file)}
    if version is None:
        version = max(known, default=0)
    elif version not in known:
        raise ValueError(f"{root} has no version {version}")
    if version:
        rows = spark.read.schema(PARTS).parquet(f"{listing}/version={version:09d}").collect()
        return Snapshot(spark, root, version, tuple(Part(**row.asDict()) for row in rows))
    found = {table: plain_path(spark, root, table) for table in ("municipalities", "persons", "payments")}
    return Snapshot(
        spark, root, 0, tuple(Part(table, INITIAL_LOAD, path.removeprefix(f"{root}/")) for table, path in found.items() if path)
    )
