"""Sharding by fixed virtual slots and a versioned map from slots to shards."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.storage import write_table

SLOTS = 8192
TOLERANCE = 0.01


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The fixed virtual slot of a record; records without a key are dealt by their text."""
    return F.pmod(F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text)), F.lit(slots))


def assign_slots(sizes: list[int], shards: int, current: list[int] | None = None, tolerance: float = TOLERANCE) -> list[int]:
    """The shard of every slot, by slot sizes.

    Without a current map, each slot goes to the smallest shard, largest slots first. With one, slots
    leave shards that exceed the mean by more than `tolerance`, and shards that no longer exist; all
    others stay where they are, so that few records move.
    """
    shard_of = list(current) if current is not None else [-1] * len(sizes)
    filled, members = [0] * shards, [[] for _ in range(shards)]
    moving = []
    for slot, shard in enumerate(shard_of):
        if 0 <= shard < shards:
            filled[shard] += sizes[slot]
            members[shard].append(slot)
        else:
            moving.append(slot)
    limit = sum(sizes) / shards * (1 + tolerance)
    for shard in range(shards):
        for slot in sorted(members[shard], key=lambda s: (sizes[s], s), reverse=True):
            if filled[shard] - sizes[slot] >= limit / (1 + tolerance) and filled[shard] > limit:
                filled[shard] -= sizes[slot]
                moving.append(slot)
    heap = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(heap)
    for slot in sorted(moving, key=lambda s: (-sizes[s], s)):
        size, shard = heap[0]
        shard_of[slot] = shard
        heapq.heapreplace(heap, (size + sizes[slot], shard))
    return shard_of


def read_slot_map(spark: SparkSession, path: str, version: int) -> list[int]:
    """The shard of every slot in one version of a stored map."""
    rows = spark.read.parquet(f"{path}/version={version}").orderBy("virtual_slot").collect()
    return [r["shard"] for r in rows]


def shard_records(docs: DataFrame, shards: int, map_path: str, version: int = 0, slots: int = SLOTS) -> DataFrame:
    """Deal all records to shards of nearly equal bytes through a stored slot-to-shard map.

    A record's slot depends only on its doc_id (on its text if the id is null), so it never changes.
    Bytes are summed per slot; the map of `version` (0: none yet) is edited to balance them, and
    stored as the next version under `map_path`, which holds `slots` rows whatever the corpus size.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; a null text has none), text_crc32,
    virtual_slot, map_version, shard, and slot: the record's place in its shard, gapless from 0.
    Equal ids share a virtual slot. An empty table gives an empty result and an even map.
    """
    spark = docs.sparkSession
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = write_table(docs.select(
        F.col("doc_id"), (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        slot_of(F.col("doc_id"), F.col("text"), slots).alias("virtual_slot")), "records")
    filled = {r[0]: (r[1], r[2]) for r in records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    current = read_slot_map(spark, map_path, version) if version else None
    shard_of = assign_slots([filled.get(s, (0, 0))[0] for s in range(slots)], shards, current)
    rows, places = [], [0] * shards
    for slot, shard in enumerate(shard_of):
        rows.append((slot, shard, places[shard]))
        places[shard] += filled.get(slot, (0, 0))[1]
    slot_map = spark.createDataFrame(rows, "virtual_slot long, shard int, first long")
    slot_map.select("virtual_slot", "shard").coalesce(1).write.parquet(f"{map_path}/version={version + 1}")
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    placed = records.withColumn("_place", F.row_number().over(order) - 1).join(F.broadcast(slot_map), "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", "virtual_slot", F.lit(version + 1).alias("map_version"), "shard",
                         (F.col("first") + F.col("_place")).alias("slot"))
