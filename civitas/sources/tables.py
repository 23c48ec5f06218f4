"""The curated tables and raw batches under a root path."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from civitas.schemas import MUNICIPALITY_COLUMNS, PAYMENT_COLUMNS, PERSON_COLUMNS, STAGING
from civitas.sources.versions import Snapshot, plain_path, read_snapshot

CURATED = {"municipalities": MUNICIPALITY_COLUMNS, "persons": PERSON_COLUMNS, "payments": PAYMENT_COLUMNS}


class Tables(NamedTuple):
    """The three curated tables."""

    municipalities: DataFrame
    persons: DataFrame
    payments: DataFrame


class TableRoot:
    """One state of the curated tables under a root, each opened on first use.

    Has the same attributes as :class:`Tables`. All three come from the version that was the newest
    when the first of them was opened, so a load that ends meanwhile changes nothing here.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root, self.version = spark, root, version

    @cached_property
    def snapshot(self) -> Snapshot:
        return read_snapshot(self.spark, self.root, self.version)

    def table(self, name: str) -> DataFrame:
        return self.snapshot.read(name).select(*CURATED[name])

    @cached_property
    def municipalities(self) -> DataFrame:
        return self.table("municipalities")

    @cached_property
    def persons(self) -> DataFrame:
        return self.table("persons")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")


def scan_tables(spark: SparkSession, root: str, version: int | None = None) -> TableRoot:
    """The curated tables under ``root``; scans are lazy, so filters reach Parquet."""
    return TableRoot(spark, root, version)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One curated table, or a raw batch or list of requests that lies beside them."""
    if name in CURATED:
        return TableRoot(spark, root).table(name)
    path = plain_path(spark, root.rstrip("/"), name) or f"{root}/{name}"
    reader = spark.read.schema(STAGING) if name == "payment_rows" else spark.read
    return reader.parquet(path)
