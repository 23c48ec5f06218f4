"""What became of every request to renumber or remove a municipality code."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.functions.groups import linked_groups
from civitas.operators.integrity import payments_per_code

HISTORY = (
    "request_id bigint, municipality_id int, new_municipality_id int, requested_on date, outcome string, "
    "payments bigint, current_municipality_id int"
)


def code_change_history(requests: DataFrame, municipalities: DataFrame, payments: DataFrame) -> DataFrame:
    """Decide requests one by one, by day and ``request_id``, and follow each municipality to its last code.

    A decision depends on earlier ones only through the codes both name. So codes that requests link to
    each other form a group, and each group is settled in a task of its own; the payments are counted once
    per named code. ``payments`` is the number with the old code just before the decision;
    ``current_municipality_id`` is null if no municipality had that code or it was deleted in the end.
    """
    old, new = F.col("municipality_id"), F.col("new_municipality_id")
    groups = linked_groups(requests.select(old.alias("a"), F.coalesce(new, old).alias("b")))
    codes = (
        groups.withColumnRenamed("node", "municipality_id")
        .join(municipalities.select("municipality_id", F.lit(True).alias("registered")), "municipality_id", "left")
        .join(payments_per_code(payments, groups.select(F.col("node").alias("municipality_id"))), "municipality_id", "left")
        .fillna({"registered": False, "payments": 0})
    )
    grouped = requests.join(groups.select(F.col("node").alias("municipality_id"), F.col("first").alias("group")), "municipality_id")
    return grouped.groupBy("group").cogroup(codes.groupBy("first")).applyInPandas(_settle, HISTORY)


def _settle(requests: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
    """Outcomes for one group of linked codes."""
    # Who holds each code now: a municipality is known by the code it had first.
    holder = {code: code for code in codes.loc[codes["registered"], "municipality_id"]}
    payments = dict(zip(codes["municipality_id"], codes["payments"], strict=True))
    requests = requests.sort_values(["requested_on", "request_id"])
    decided = list(_decide(requests, holder, payments))
    last_code = {municipality: code for code, municipality in holder.items()}
    named = requests[["request_id", "municipality_id", "new_municipality_id", "requested_on"]].reset_index(drop=True)
    named["outcome"] = [outcome for outcome, _, _ in decided]
    named["payments"] = [count for _, count, _ in decided]
    named["current_municipality_id"] = pd.array([last_code.get(who) for _, _, who in decided], dtype="Int32")
    return named.astype({"new_municipality_id": "Int32"})


def _decide(requests: pd.DataFrame, holder: dict, payments: dict) -> Iterator[tuple[str, int, int | None]]:
    for old, new in zip(requests["municipality_id"], requests["new_municipality_id"], strict=True):
        count, who = payments[old], holder.get(old)
        if who is None:
            yield "absent", count, None
        elif pd.isna(new):
            if not count:
                del holder[old]
            yield "refused" if count else "deleted", count, who
        elif new in holder:
            yield "refused", count, who
        else:
            holder[new] = holder.pop(old)
            payments[new] += payments[old]
            payments[old] = 0
            yield "applied", count, who
