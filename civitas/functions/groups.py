"""Payments dealt out by person, and groups of ids that requests or matches link to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.session import ensure_checkpoint_dir


# Payments that a task gets at most, on average, when they are dealt out by person.
DEALT_ROWS = 1_000_000


def dealt_by_person(payments: DataFrame) -> DataFrame:
    """The same payments in tasks of bounded size, each person whole in one of them.

    For distinct counts, which hold every person of a task in memory: the number of tasks grows with the
    payments, which are counted first. It is fixed, because adaptive execution would join tasks until there is
    one for each core, at any number of payments. Grouping by person needs no further shuffle, as long as at
    most one column is counted with ``count_distinct``.
    """
    tasks = max(payments.count() // DEALT_ROWS + 1, payments.sparkSession.sparkContext.defaultParallelism)
    return payments.repartition(tasks, "person_id")


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest id of its group, for every id in the two columns a and b.

    Every round gives each id the smallest ``first`` among itself and its neighbours, then follows that
    one step further, so rounds grow with the logarithm of the longest chain. Rows with a null are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    edges = links.union(links.select("b", "a")).distinct().checkpoint()
    groups = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("first")).checkpoint()
    while True:
        near = edges.join(groups, F.col("b") == F.col("node")).groupBy("a").agg(F.min("first").alias("near"))
        lower = groups.join(near, F.col("node") == F.col("a")).select("node", F.col("first").alias("old"), F.least("first", "near").alias("via"))
        ahead = groups.select(F.col("node").alias("via"), F.col("first").alias("further"))
        moved = lower.join(ahead, "via").select("node", "old", F.least("via", "further").alias("first")).checkpoint()
        groups = moved.select("node", "first")
        if moved.where("first < old").isEmpty():
            return groups
