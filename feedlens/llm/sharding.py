"""Sharding through fixed virtual slots.

Records hash into thousands of slots whose number never changes. A small versioned map says which
shard holds each slot. Rebalancing edits the map: it moves whole slots from the fullest shard to the
emptiest until their bytes are near equal, and leaves every other slot where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.common import constant_table, shared_path, stored

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int"


def first_map(n_shards: int, n_slots: int = SLOTS) -> list[int]:
    """The map before anything is known of the data: slots dealt out in turn."""
    return [slot % n_shards for slot in range(n_slots)]


def rebalance(slot_map: list[int], slot_bytes: dict[int, int], n_shards: int) -> list[int]:
    """Edit a slot-to-shard map until no single move of a slot brings the fullest and emptiest shard closer.

    New shards (``n_shards`` above those in the map) start empty and fill up by the same moves.
    """
    out = list(slot_map)
    load = [0] * n_shards
    held: list[dict[int, int]] = [{} for _ in range(n_shards)]
    for slot, shard in enumerate(out):
        if size := slot_bytes.get(slot, 0):
            held[shard][slot] = size
            load[shard] += size
    while True:
        full, empty = max(range(n_shards), key=load.__getitem__), min(range(n_shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        fitting = [(abs(gap - 2 * size), slot) for slot, size in held[full].items() if size < gap]
        if not fitting:
            return out
        slot = min(fitting)[1]
        size = held[full].pop(slot)
        held[empty][slot] = size
        load[full] -= size
        load[empty] += size
        out[slot] = empty


def slots_of(records: DataFrame, n_shards: int, n_slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot`` to records (id, size, group).

    Records of one group share a slot, so that copies land together. A group with more bytes than an
    eighth of a shard would unbalance the shards; its records spread over all slots by their id. At
    most ``8 * n_shards`` groups can be that large, so their list is safe to broadcast.
    """
    total = records.agg(F.sum("size").alias("bytes"))
    heavy = (records.groupBy("group").agg(F.sum("size").alias("group_bytes"))
             .join(F.broadcast(total), F.col("group_bytes") * 8 * n_shards > F.col("bytes"))
             .select("group", F.lit(True).alias("heavy")))
    return (records.join(F.broadcast(heavy), "group", "left")
            .withColumn("virtual_slot", F.pmod(F.when(F.col("heavy"), F.xxhash64("id", "group"))
                                               .otherwise(F.xxhash64("group")), F.lit(n_slots)).cast("int"))
            .drop("heavy"))


def assign_shards(records: DataFrame, n_shards: int, n_slots: int = SLOTS) -> tuple[DataFrame, str]:
    """Give each record of (id, size, group, ...) its ``shard`` and gapless ``position`` within it.

    Other columns stay, except those named like the added ones. Returns the assigned records and the folder holding the slot map (version, slot, shard): version 1
    deals slots out in turn, version 2 is edited for the bytes measured here. An empty table gives an
    empty result and an unedited map. Repeated rows each get a position of their own.
    """
    spark = records.sparkSession
    records = records.drop("virtual_slot", "shard", "position")
    placed = stored(slots_of(records, n_shards, n_slots), "slotted")
    per_slot = placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    start = first_map(n_shards, n_slots)
    final = rebalance(start, {r.virtual_slot: r.bytes for r in per_slot}, n_shards)
    map_path = shared_path(spark, "slot-map")
    versions = [{"version": v, "slot": slot, "shard": shard} for v, m in ((1, start), (2, final))
                for slot, shard in enumerate(m)]
    constant_table(spark, versions, MAP_SCHEMA).coalesce(1).write.partitionBy("version").parquet(map_path)

    rows, filled, firsts = {r.virtual_slot: r.rows for r in per_slot}, [0] * n_shards, []
    for slot, shard in enumerate(final):
        if slot in rows:
            firsts.append({"virtual_slot": slot, "shard": shard, "first_position": filled[shard]})
            filled[shard] += rows[slot]
    where = constant_table(spark, firsts, "virtual_slot int, shard int, first_position bigint")
    within = Window.partitionBy("virtual_slot").orderBy("id")
    assigned = (placed.withColumn("_at", F.row_number().over(within) - 1)
                .join(F.broadcast(where), "virtual_slot")
                .withColumn("position", F.col("first_position") + F.col("_at")).drop("_at", "first_position"))
    return assigned, map_path
