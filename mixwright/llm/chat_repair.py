"""Faults of conversations and their cheapest repair, found as an auction shortest path.

A conversation should hold an optional system turn and then pairs of a user and an assistant
turn. Its rows and the role that stands last span a lattice, where every edit is an arc
with a whole-number cost. An auction finds the cheapest way through: nodes have prices, a path
grows along arcs that its prices pay for, and shrinks while raising prices where none does.
The final prices are exact distances, so the arcs they pay for make up all cheapest repairs,
and following the least letters gives one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: Which turn may follow, by the initial of the turn before ("" at the start).
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
PLACES = {last: at for at, last in enumerate(FOLLOWS)}
MOVES = [[(role, PLACES[role]) for role in follow] for follow in FOLLOWS.values()]
FINAL = (PLACES[""], PLACES["a"])

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): ``blank``, ``duplicate``, ``truncated`` or none ("")."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def _arcs(rows: tuple[tuple[str, str], ...]) -> list[list[tuple[str, int, int, str]]]:
    """Per node the edits that leave it: letter, cost, next node, role of the turn that results.

    Node ``4 * i + k`` stands before row ``i`` with the ``k``-th kind of last turn; one more node is the end.
    """
    end = 4 * (len(rows) + 1)
    arcs: list[list[tuple[str, int, int, str]]] = []
    for i in range(len(rows) + 1):
        for place, moves in enumerate(MOVES):
            node = 4 * i
            out = [("I", INSERT, node + to, role) for role, to in moves if role in ROLES]
            if i < len(rows):
                initial, fault = rows[i]
                out.append(("D", DELETE, node + 4 + place, ""))
                if fault not in ("blank", "duplicate"):
                    extra = CUT_OFF if fault else 0
                    out += [("K", extra, node + 4 + to, role) for role, to in moves if role == initial]
                    out += [("R", REROLE + extra, node + 4 + to, role) for role, to in moves if role in ROLES]
            elif place in FINAL:
                out.append(("", 0, end, ""))
            arcs.append(out)
    return [*arcs, []]


def auction_prices(arcs: list[list[tuple[str, int, int, str]]]) -> list[int]:
    """The exact cost from each node to the last one.

    Nodes are served from the end, so that a path only has to reach a node with a final price. Those
    before one row start at the least price after it, which they can't undercut. The work then grows
    with the number of nodes, not with its square.
    """
    prices = [0] * len(arcs)
    final = [False] * len(arcs)
    final[-1] = True
    for origin in range(len(arcs) - 2, -1, -1):
        if origin % 4 == 3 and origin + 5 < len(arcs):
            prices[origin - 3:origin + 1] = [min(prices[origin + 1:origin + 5])] * 4
        path = [origin]
        while not final[path[-1]]:
            node = path[-1]
            price, to = min((cost + prices[to], to) for _, cost, to, _ in arcs[node])
            if price > prices[node]:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        for node in path:
            final[node] = True
    return prices


@lru_cache(maxsize=10_000)
def cheapest_edits(rows: tuple[tuple[str, str], ...]) -> tuple[int, tuple[tuple[str, str], ...]]:
    """Cost and edits (letter, initial of the resulting role) for rows given as (role initial, fault).

    K keeps a row, R gives it another role, D deletes it and I inserts an empty turn. Of equally cheap
    repairs the one whose letters come first in ASCII order is taken.
    """
    arcs = _arcs(rows)
    prices = auction_prices(arcs)
    node, edits = 0, []
    while node != len(arcs) - 1:
        letter, _, node, role = min(arc for arc in arcs[node] if prices[node] == arc[1] + prices[arc[2]])
        edits.append((letter, role))
    return prices[0], tuple(edits[:-1])


def _repaired(turns: list[dict]) -> dict:
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    rows = [(t["role"] or "", t["text"] or "") for t in turns]
    found = faults(rows)
    initials = [role[:1] for role, _ in rows]
    cost, edits = cheapest_edits(tuple(zip(initials, found, strict=True)))
    left, repaired = iter(rows), []
    for letter, role in edits:
        old_role, text = ("", "") if letter == "I" else next(left)
        if letter != "D":
            repaired.append({"role": old_role if letter == "K" else ROLES[role], "text": text})
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": "".join(letter for letter, _ in edits), "repaired": repaired,
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair's cost and edits, and the repaired turns.

    Rows are taken by turn, nulls first, and those of one turn by role and text. ``gaps`` counts turn numbers
    that are missing between the first and the last. Blank and repeated rows are always deleted; a row
    that doesn't end in ``.``, ``!`` or ``?`` may stay at a cost. A null role or text counts as empty, and a
    null id is a conversation like any other. Conversations of the one-column table
    ``conversations`` that have no turns get zeros and nothing to repair. One conversation is held in memory at a time.
    """
    kind = dict(turns.dtypes)[id_col]
    turn = F.struct(F.col(f"`{turn_col}`").cast("long").alias("turn"), F.col(f"`{role_col}`").alias("role"), F.col(f"`{text_col}`").alias("text"))
    rows = turns.select(F.col(f"`{id_col}`").alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversations.columns[0]).alias("id")), allowMissingColumns=True)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                columns = pa.array([_repaired(turns) for turns in part.column(1).to_pylist()], report)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns.flatten()], names=["id", *report.names])

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = pa.struct([*((name, pa.int64()) for name in counts), ("audit", pa.string()),
                        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return (rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .mapInArrow(repair, f"id {kind}, {REPORT}").withColumnRenamed("id", id_col))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The repair of every conversation, with a digest in place of the repaired turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return (repair_conversations(turns, conversations)
            .withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired"))
