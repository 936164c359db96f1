"""Repair of conversation structure: the cheapest edits after which user and assistant take turns."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import share_code, write_table

ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
SPACE = r"\x20\x09-\x0D"
SEGMENT_BITS = 10  # a conversation's turns are gathered in segments of at most 1,024
MEMO_CONVERSATIONS = 50_000


class Repair(NamedTuple):
    """`report`: a row per conversation. `turns`: the repaired turns, by `place` and `part` within a conversation."""

    report: DataFrame
    turns: DataFrame


def _follows(before: str, role: str) -> bool:
    """Whether `role` may come after `before`: one system turn at the start, then user and assistant in turn."""
    return role in {"": "su", "s": "u", "u": "a", "a": "u"}[before]


def _speaker(before: str) -> str:
    return "a" if before == "u" else "u"


@lru_cache(maxsize=None)
def _turn_edits(turn: str) -> list[tuple[str, str, int, str]]:
    """All ways to edit one turn, after up to two insertions: (role before, role after, cost, audit)."""
    role, fault = turn
    found = []
    for before in ("", "s", "u", "a"):
        now = before
        for inserted in range(3):
            cost, audit = INSERT_COST * inserted, INSERT * inserted
            found.append((before, now, cost + DELETE_COST, audit + DELETE))
            if fault not in (BLANK, DUPLICATE):
                cost += TRUNCATED_COST * (fault == TRUNCATED)
                found.append((before, _speaker(now), cost + REROLE_COST, audit + REROLE))
                if _follows(now, role):
                    found.append((before, role, cost, audit + KEEP))
            now = _speaker(now)
    return found


@lru_cache(maxsize=MEMO_CONVERSATIONS)
def lightest_repair(turns: str) -> tuple[int, str]:
    """Least cost and, among equally cheap repairs, least audit string of a conversation.

    `turns` holds two letters a turn: the role's initial and the fault. An item (span, role before, role
    after) says that the turns of a span can be repaired between these roles. Items of neighbouring spans
    join to one of the span that both make up; spans halve, so a conversation of n turns has 2n of them.
    The agenda pops items by (cost, turns covered, audit). A join never weighs less than its parts, and
    a lighter part never makes a heavier join, as audits of one item with equal cost are never prefixes
    of each other; so the first weight popped for an item is its least, and the search ends at the goal.
    """
    size = len(turns) // 2
    if not size:
        return 0, ""
    whole, goal = (0, size), ((), "", "")
    joins, spans = {}, [whole]
    for low, high in spans:  # grows while it is read
        if high - low > 1:
            middle = (low + high) // 2
            left, right = (low, middle), (middle, high)
            joins[left], joins[right] = ((low, high), right, True), ((low, high), left, False)
            spans += [left, right]
    agenda = [(cost, 1, audit, ((i, i + 1), before, after)) for i in range(size)
              for before, after, cost, audit in _turn_edits(turns[2 * i:2 * i + 2])]
    heapq.heapify(agenda)
    final, of_span = set(), {span: [] for span in spans}
    while True:
        cost, covered, audit, item = heapq.heappop(agenda)
        if item == goal:
            return cost, audit
        if item in final:
            continue
        final.add(item)
        span, before, after = item
        if span == whole:
            if before == "":
                missing = {"": 0, "a": 0, "u": 1, "s": 2}[after]
                heapq.heappush(agenda, (cost + INSERT_COST * missing, covered, audit + INSERT * missing, goal))
            continue
        of_span[span].append((cost, covered, audit, before, after))
        joined, sibling, is_left = joins[span]
        for other_cost, other_covered, other_audit, start, end in of_span[sibling]:
            if is_left and start == after:
                new = (cost + other_cost, covered + other_covered, audit + other_audit, (joined, before, end))
            elif not is_left and end == before:
                new = (cost + other_cost, covered + other_covered, other_audit + audit, (joined, start, after))
            else:
                continue
            if new[3] not in final:
                heapq.heappush(agenda, new)


def edits_by_turn(turns: str, audit: str) -> list[str]:
    """The edits of each turn as text such as `Iu Ka`: edit and role; closing insertions go to the last turn."""
    steps, edits, before, at = [], [], "", 0
    for edit in audit:
        if edit == KEEP:
            before = turns[2 * at]
        elif edit != DELETE:
            before = _speaker(before)
        edits.append(edit + before)
        if edit != INSERT:
            steps.append(" ".join(edits))
            edits, at = [], at + 1
    return steps[:-1] + [" ".join([steps[-1], *edits])] if steps else []


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repairs of whole conversations, each given as its segments' (first place, letters of the turns)."""
    for batch in batches:
        found = []
        for segments in batch["segments"]:
            turns = "".join(s["codes"] for s in segments)
            cost, audit = lightest_repair(turns)
            steps, parts, at = edits_by_turn(turns, audit), [], 0
            for s in segments:
                parts.append({"first": s["first"], "steps": steps[at:at + len(s["codes"]) // 2]})
                at += len(s["codes"]) // 2
            roles, faults = turns[::2], turns[1::2]
            found.append((faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED),
                          sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, parts))
        columns = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "parts"]
        yield pd.concat([batch[["conv_id"]].reset_index(drop=True), pd.DataFrame(found, columns=columns)], axis=1)


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair every conversation of `turns(conv_id, turn, role, text)` at the least cost.

    Turns go by `turn`, nulls first; equal ones by role, then by the text's first 100 characters and
    its hash. A turn's first fault counts: blank, duplicate of an earlier turn (role and text), or
    truncated (no closing mark). Keeping a turn is free, giving it the role user or assistant costs 2,
    deleting it 3, inserting an empty turn 2; blank and duplicate turns must go, and truncated ones that
    stay cost 1. What remains is a system turn, if there is one at the start, and pairs of user and assistant.

    Null roles and texts count as one space; rows without a conv_id form a conversation of their own.
    Other columns are left out. Empty tables give empty results.

    `report` has gaps (turn numbers missing between the least and the greatest), the counts of faults,
    `illegal` (neighbours that may not follow each other), cost and audit (initials of the edits in order).

    Turns are put in order by ranges, so a very long conversation spreads over many tasks; only two
    letters a turn come together in one row, as does the audit. Texts move once, to meet their edits.
    """
    spark = turns.sparkSession
    share_code(spark)
    base = write_table(turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("row")), "turns")
    initial, last = F.substring("role", 1, 1), F.regexp_extract("text", f"([^{SPACE}])[{SPACE}]*\\z", 1)
    keys = ["conv_id", "turn", "role", "head", "digest", "row"]
    marked = base.select(
        "conv_id", "turn", "role", F.substring("text", 1, 100).alias("head"), "row",
        F.unhex(F.sha2(F.concat(F.length("role"), F.lit(" "), "role", "text"), 256)).alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"))
    placed = write_table(marked.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "conv_id", "turn", "row", "digest", "initial", "fault", F.monotonically_increasing_id().alias("place")), "order")
    first = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    coded = placed.join(first, "place", "left").select("conv_id", "place", "row", F.concat("initial", fault).alias("code"))
    segments = coded.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("place", "code", "row"))).alias("turns"))
    segments = write_table(segments.select(
        "conv_id", F.col("turns")[0]["place"].alias("first"), F.array_join("turns.code", "").alias("codes"), F.col("turns.row").alias("rows")), "segments")

    solved = write_table(segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "codes"))).alias("segments")).mapInPandas(
        _solve, f"conv_id {dict(turns.dtypes)['conv_id']}, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, parts array<struct<first: long, steps: array<string>>>"), "repairs")
    numbers = placed.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("numbered")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).cast("long").alias("gaps"))
    report = solved.join(numbers, F.col("conv_id").eqNullSafe(F.col("numbered"))).select(
        "conv_id", F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    steps = solved.select(F.explode("parts").alias("part")).select("part.first", "part.steps").join(segments.select("first", "rows"), "first")
    steps = steps.select("first", F.posexplode(F.arrays_zip("rows", "steps")).alias("at", "edited")).select(
        (F.col("first") + F.col("at")).alias("place"), "edited.rows", "edited.steps")
    edited = base.join(steps, F.col("row") == F.col("rows")).select("conv_id", "place", "role", "text", F.posexplode(F.split("steps", " ")).alias("part", "step"))
    edit, speaker = F.substring("step", 1, 1), F.when(F.substring("step", 2, 1) == "u", ROLES["u"]).otherwise(ROLES["a"])
    return Repair(report, edited.where(edit != DELETE).select(
        "conv_id", "place", "part", edit.alias("edit"), F.when(edit == KEEP, F.col("role")).otherwise(speaker).alias("role"),
        F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text")))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each run of rows with the same conversation; only the running hash is held."""
    running, current = None, None
    for batch in batches:
        ids, done = batch.column("conv_id").to_pylist(), []
        for conversation, line in zip(ids, batch.column("line").to_pylist()):
            if running is None or conversation != current:
                if running is not None:
                    done.append((current, running.hexdigest()))
                running, current = hashlib.sha256(line.encode()), conversation
            else:
                running.update(b"\n" + line.encode())
        yield _digests(done, batch.schema.field("conv_id").type)
    if running is not None:
        yield _digests([(current, running.hexdigest())], batch.schema.field("conv_id").type)


def _digests(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])


def hash_conversations(turns: DataFrame) -> DataFrame:
    """SHA-256 of the `role:text` lines of each conversation of repaired turns: (conv_id, sha256).

    Such a hash takes a conversation's lines one after the other, so one task reads them all, as a stream.
    """
    lines = turns.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
    return ordered.mapInArrow(_hash_lines, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
