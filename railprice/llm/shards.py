"""Cutting a corpus into shards of nearly equal size that never split equal texts.

Texts are ordered by a hash. Those that agree in its first 16 bits form one atomic group,
so there are at most 65,536 groups at any corpus size, and equal texts always share one.
The smallest shard capacity for which the ordered groups fit into the wanted number of
contiguous shards is found by binary search, and the order is cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.llm.common import running_offsets

GROUP_BITS = 16
ROW_BYTES = 16


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity that lets ``shards`` contiguous runs hold all ``sizes``."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + middle, side="right")) - 1
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """The end of each shard's run, none above the smallest capacity.

    Filling every shard to the brim would leave the last ones short, so each run ends
    where its share of what is left ends, as far as the capacity allows.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    earliest = [len(sizes)]  # from the back: where a run may end so that the rest fits
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    cuts, at = [], 0
    for shard, least in enumerate(reversed(earliest)):
        most = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        wanted = ends[at] + (ends[-1] - ends[at]) / (shards - shard)
        nearest = int(np.searchsorted(ends, wanted))
        if nearest > at and wanted - ends[nearest - 1] < ends[min(nearest, len(sizes))] - wanted:
            nearest -= 1
        at = min(max(nearest, least, at), most)
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """All columns of ``docs`` and the INT column ``shard`` (0 to ``shards`` - 1).

    A text's size is its UTF-8 bytes plus 16 for the row; null texts count and group as
    empty ones. A ``shard`` column that is there already is replaced. With fewer groups
    than shards, some shards stay empty.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    group = F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int")
    sizes = (docs.groupBy(group.alias("group")).agg(F.sum(F.octet_length(text) + F.lit(ROW_BYTES)).alias("size"))
             .orderBy("group").toPandas())
    cuts = contiguous_cuts(sizes["size"].to_numpy(dtype=np.int64), shards)
    # At most 65,536 rows, so the table may always be broadcast.
    sizes["shard"] = np.searchsorted(cuts, np.arange(len(sizes)), side="right")
    places = spark.createDataFrame(sizes[["group", "shard"]].astype("int32"), "group INT, shard INT")
    kept = docs.drop("shard").select(F.struct("*").alias("row"), group.alias("group"))
    return kept.join(F.broadcast(places), "group").select("row.*", "shard")


def shard_plan(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per document: its size, text checksum, shard and gapless place in the shard.

    ``law`` is ``bytes``: shard sizes are nearly equal. ``grown_shard`` is null, because
    this law moves documents freely when the number of shards changes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = assign_shards(docs.select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    slotted = running_offsets(placed, "shard", ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"),
                          F.lit(None).cast("int").alias("grown_shard"))
