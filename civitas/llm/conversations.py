"""Repairs the turn structure of conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

SPACE = " \t\n\v\f\r"
# States of a valid conversation, (s?(ua)+)?, and where each role's initial leads. Accepted: EMPTY and PAIRED.
EMPTY, SYSTEM, ASKED, PAIRED = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (PAIRED, "u"): ASKED, (ASKED, "a"): PAIRED}
# The only role that can be given to a changed or inserted turn in each state.
WANTED = {EMPTY: "u", SYSTEM: "u", PAIRED: "u", ASKED: "a"}
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
GOOD, MUST_GO, CUT_OFF = "gbt"


@lru_cache(maxsize=50_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest Delete, Insert, Keep and Rerole edits that make the roles valid.

    Iterative-deepening A*: a depth-first search in ASCII order of the edits under a cost bound, which
    rises to the least cost that could not be ruled out. A failed state (turn, state of the pattern) is
    remembered with the cost it needs at least, which is also the estimate that guides later searches. So the first
    accepted path is the cheapest one and, among those, the first in ASCII order.
    """
    end = len(roles)
    # Whatever else happens, a turn with a fault costs at least its deletion.
    least = [0] * (end + 1)
    for i in reversed(range(end)):
        least[i] = least[i + 1] + (DELETE if faults[i] != GOOD else 0)
    needed: dict[tuple[int, int], int] = {}

    def estimate(turn: int, state: int) -> int:
        return needed.get((turn, state), least[turn])

    def edits(turn: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if turn < end:
            yield "D", DELETE, turn + 1, state
        yield "I", INSERT, turn, NEXT[state, WANTED[state]]
        if turn < end and faults[turn] != MUST_GO:
            extra = UNFINISHED if faults[turn] == CUT_OFF else 0
            if (state, roles[turn]) in NEXT:
                yield "K", extra, turn + 1, NEXT[state, roles[turn]]
            yield "R", REROLE + extra, turn + 1, NEXT[state, WANTED[state]]

    def accepted(turn: int, state: int) -> bool:
        return turn == end and state in (EMPTY, PAIRED)

    if accepted(0, EMPTY):
        return 0, ""
    while True:
        bound = estimate(0, EMPTY)
        # Each entry: turn, state, money left, edits not tried yet, least cost of those that failed, edit that led here.
        path = [(0, EMPTY, bound, edits(0, EMPTY), "")]
        shortfall = [1 << 60]
        while path:
            turn, state, left, untried, _ = path[-1]
            for letter, cost, turn_to, state_to in untried:
                need = 0 if accepted(turn_to, state_to) else estimate(turn_to, state_to)
                if cost + need > left:
                    shortfall[-1] = min(shortfall[-1], cost + need)
                    continue
                if accepted(turn_to, state_to):
                    return bound, "".join(step[4] for step in path) + letter
                path.append((turn_to, state_to, left - cost, edits(turn_to, state_to), letter))
                shortfall.append(1 << 60)
                break
            else:
                path.pop()
                need = shortfall.pop()
                needed[turn, state] = max(need, estimate(turn, state))
                if path:
                    spent = path[-1][2] - left
                    shortfall[-1] = min(shortfall[-1], spent + need)


def fault_of(role: str, text: str, seen: set) -> str:
    """The first fault of a turn: blank, duplicate (same role and text earlier) or truncated, else ''."""
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    repeated = key in seen
    seen.add(key)
    bare = text.rstrip(SPACE)
    if not bare:
        return "blank"
    if repeated:
        return "duplicate"
    return "" if bare[-1] in ".!?" else "truncated"


def repaired_turns(roles: list[str], texts: list[str], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that the edits leave or insert."""
    state, turn = EMPTY, 0
    for edit in audit:
        if edit != "D":
            role = roles[turn] if edit == "K" else ROLES[WANTED[state]]
            yield role, "" if edit == "I" else texts[turn]
            state = NEXT[state, role[:1]]
        turn += edit != "I"


def repair(rows: list[tuple]) -> dict:
    """Figures and edits for one conversation; ``rows`` are its (turn, role, text) in order."""
    turns = {int(turn) for turn, _, _ in rows if turn is not None}
    roles, texts = [role for _, role, _ in rows], [text for _, _, text in rows]
    seen: set = set()
    faults = [fault_of(role, text, seen) for role, text in zip(roles, texts, strict=True)]
    initials = "".join(role[:1] or " " for role in roles)
    marks = "".join(CUT_OFF if f == "truncated" else MUST_GO if f else GOOD for f in faults)
    cost, audit = cheapest_edits(initials, marks)
    digest = hashlib.sha256()
    for i, (role, text) in enumerate(repaired_turns(roles, texts, audit)):
        digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": digest.hexdigest(),
    }


REPAIR = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that leave an optional system turn and full user-assistant pairs.

    ``turns`` has conv_id, turn, role and text; rows are taken by turn (nulls first), those of one turn by role
    and text. Null roles and texts count as one space, a null conv_id as a conversation of its own. Blank and
    repeated turns must be deleted (2 each), a turn's role can be changed (1), an empty turn inserted (5), and keeping a turn
    that breaks off costs 5. ``audit`` has the edits' initials and ``repaired_sha256`` the digest of the repaired
    ``role:text`` lines. An empty table gives no rows. Each conversation is read in one task, one after another.
    """
    named = turns.selectExpr("conv_id", "CAST(turn AS LONG) turn", "coalesce(role, ' ') role", "coalesce(text, ' ') text")
    ordered = named.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    # As text, ids keep all their digits where some are null.
    ordered = ordered.selectExpr("CAST(conv_id AS STRING) conv_id", "CAST(turn AS STRING) turn", "role", "text")

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        done = []
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            done.append({"conv_id": conv_id and int(conv_id), **repair([row[1:] for row in group])})
            if len(done) == 1_000:
                yield as_frame(done)
                done = []
        if done:
            yield as_frame(done)

    def as_frame(done: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(done).assign(conv_id=pd.array([row["conv_id"] for row in done], dtype="Int64"))

    return ordered.mapInPandas(each, REPAIR)
