"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns
by turns. Blank and repeated turns must go; others may be kept, given another
role or deleted, and empty turns inserted. The cheapest edits are found by
iterative-deepening A*: a depth-first search that tries edits in the order of
their letters and gives up where the cost so far and the least cost of the rest
exceed a bound, which grows until a path is accepted. That path is the cheapest,
and the first of its cost in the order of letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn adds unless it is deleted.
TRUNCATED = 1
#: Initials of the roles that may follow one, and the one that is inserted or given there.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


@dataclass
class Turn:
    role: str
    text: str
    fault: str = ""


def find_faults(turns: list[Turn]) -> None:
    """Note the first fault of each turn: blank, duplicate of an earlier one, or truncated."""
    seen = set()
    for turn in turns:
        text = turn.text.rstrip(BLANKS)
        if not text:
            turn.fault = "blank"
        elif (turn.role, turn.text) in seen:
            turn.fault = "duplicate"
        elif text[-1] not in ".!?":
            turn.fault = "truncated"
        seen.add((turn.role, turn.text))


def least_costs(turns: list[Turn]) -> list[int]:
    """A lower bound of the cost of the turns from each one on.

    Every turn costs what its own fault does. Two neighbours that may stay but
    can't follow each other cost at least 2 more; pairs that share no turn add up."""
    least, paired, after = [0], False, None
    for turn in reversed(turns):
        cost = {"blank": COSTS[DELETE], "duplicate": COSTS[DELETE], "truncated": TRUNCATED}.get(turn.fault, 0)
        if turn.fault not in ("blank", "duplicate"):
            role = turn.role[:1]
            # Nothing but an assistant may end a conversation.
            clash = role != "a" if after is None else after not in FOLLOWING.get(role, "")
            paired = clash and not paired
            cost += 2 * paired
            after = role
        least.append(least[-1] + cost)
    return least[::-1]


def _edits(turns: list[Turn], at: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """Possible edits at a turn in the order of their letters: letter, cost, next turn and last role."""
    given = FOLLOWING[last][-1]
    if at == len(turns):
        yield INSERT, COSTS[INSERT], at, given
        return
    turn = turns[at]
    yield DELETE, COSTS[DELETE], at + 1, last
    yield INSERT, COSTS[INSERT], at, given
    if turn.fault not in ("blank", "duplicate"):
        extra = TRUNCATED if turn.fault == "truncated" else 0
        role = turn.role[:1]
        if role and role in FOLLOWING[last]:
            yield KEEP, COSTS[KEEP] + extra, at + 1, role
        yield REROLE, COSTS[REROLE] + extra, at + 1, given


def _search(turns: list[Turn], least: list[int], bound: int, failed: dict[tuple[int, str], int]) -> str | None:
    """Letters of the first path within ``bound``. ``failed`` has the most that was left
    to spend at a turn, after a role, in vain."""
    path: list[str] = []
    steps = [(0, "", bound, _edits(turns, 0, ""))]
    while steps:
        at, last, left, edits = steps[-1]
        if at == len(turns) and last in ("", "a"):
            return "".join(path)
        for letter, cost, then, role in edits:
            rest = left - cost
            if rest >= least[then] and rest > failed.get((then, role), -1):
                path.append(letter)
                steps.append((then, role, rest, _edits(turns, then, role)))
                break
        else:
            failed[at, last] = max(left, failed.get((at, last), -1))
            steps.pop()
            if path:
                path.pop()
    return None


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of several, those whose letters come first."""
    least = least_costs(turns)
    bound, failed = least[0], {}
    while (letters := _search(turns, least, bound, failed)) is None:
        bound += 1
    return bound, letters


def edited(turns: list[Turn], letters: str) -> list[tuple[str, str]]:
    """Role and text of the turns after the edits."""
    result, last, rest = [], "", iter(turns)
    for letter in letters:
        turn = None if letter == INSERT else next(rest)
        if letter != DELETE:
            role = turn.role if letter == KEEP else ROLES[FOLLOWING[last][-1]]
            result.append((role, turn.text if turn else ""))
            last = role[:1]
    return result


def _repaired(rows: list[dict]) -> dict:
    turns = [Turn(row["role"], row["text"]) for row in rows]
    find_faults(turns)
    cost, letters = cheapest_edits(turns)
    numbers = {row["turn"] for row in rows} - {None}
    faults = [turn.fault for turn in turns]
    pairs = zip(turns, turns[1:])
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(one.role[:1] + two.role[:1] not in ("su", "ua", "au") for one, two in pairs),
        "cost": cost,
        "audit": letters,
        "repaired": [{"role": role, "text": text} for role, text in edited(turns, letters)],
    }


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPORT_TYPES = pa.struct(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``rows`` (also ``turn``, ``role``, ``text``): what is wrong, the
    ``audit`` of the edits, their ``cost``, and the ``repaired`` turns.

    Turns are taken by number, null first, and those of one number by role and
    text. Null roles and texts count as empty. A conversation is gathered into
    one row, since it is one training example."""
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_repaired(turns.as_py()) for turns in batch.column("turns")], REPORT_TYPES)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *found.flatten()], ["conv_id", *(f.name for f in REPORT_TYPES)])

    kind = dict(rows.dtypes)["conv_id"]
    return whole.mapInArrow(run, f"conv_id {kind}, {REPORT}, repaired array<struct<role: string, text: string>>")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The figures of :func:`repair_conversations` with a checksum of the repaired turns, for every
    ``conv_id`` of ``conversations``; one without rows has nothing to repair."""
    found = repair_conversations(rows)
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    found = found.withColumn("repaired", F.array_join(lines, "\n")).withColumnRenamed("conv_id", "found_id")
    everyone = conversations.select("conv_id").distinct()
    joined = everyone.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    text = lambda c: F.coalesce(c, F.lit(""))
    return joined.select("conv_id", *counts, text("audit").alias("audit"), F.sha2(text("repaired"), 256).alias("repaired_sha256"))
