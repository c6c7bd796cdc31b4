"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents form one stream of words, cut into blocks. Every source gets a
word target, and with it a number of slots in the mix. How many of them go to each output
shard is drawn from a multinomial distribution. A source's slots run through its blocks in a
pseudorandom order, pass after pass, and slots and documents meet by block index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.llm.common import running_offsets
from railprice.operators.pages import ship_package
from railprice.session import broadcast_if_small, materialize

BLOCK_WORDS = 2048
SLOTS_PER_ROW = 10_000


def n_words(text):
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Words to take from each source: adds ``source_no`` and ``target`` to ``source`` and
    ``source_size``.

    Sources, in code point order with null last, get the ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``limit`` times its source's size; what
    is cut off goes to the others by weight, until no target is above.
    """
    ranged = sizes.repartitionByRange(F.col("source").isNull(), "source").withColumn("_piece", F.spark_partition_id())
    ranged = materialize(ranged, "source_order")
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_piece").count().select(
        "_piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    order = Window.partitionBy("_piece").orderBy(F.col("source").isNull(), "source")
    numbered = ranged.join(starts, "_piece").withColumn("source_no", F.col("_start") + F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = materialize(numbered.select("source", "source_size", "source_no", weight.alias("_weight")), "sources")
    # Words per weight. It only rises, so a source once cut off stays so.
    unit, most = 0.0, F.col("source_size") * F.lit(limit)
    while True:
        cut = F.col("_weight") * F.lit(unit) > most
        row = numbered.agg(F.sum("source_size").alias("words"), F.sum(F.when(cut, most)).alias("cut"),
                           F.sum(F.when(~cut, F.col("_weight"))).alias("open")).first()
        risen = (share * (row["words"] or 0) - (row["cut"] or 0)) / row["open"] if row["open"] else unit
        if risen <= unit:
            break
        unit = risen
    return numbered.withColumn("target", F.least(F.col("_weight") * F.lit(unit), most)).drop("_weight")


def permute(index: np.ndarray, size: np.ndarray, seed: np.ndarray, inverse: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size`` - 1, chosen by ``seed``.

    Four Feistel rounds permute the next power of four; values outside the range are
    permuted again until they fall inside.
    """
    size, seed = (np.broadcast_to(np.asarray(x, dtype=np.uint64), np.shape(index)) for x in (size, seed))
    half = np.ceil(np.log2(np.maximum(size, 2).astype(float)) / 2 + 1e-9).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.array(index, dtype=np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, s = half[todo], mask[todo], seed[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in (3, 2, 1, 0) if inverse else (0, 1, 2, 3):
            known = left if inverse else right
            noise = (known + s * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xD6E8FEB86659FD93)
            noise = (noise ^ noise >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32) & m
            left, right = (right ^ noise, left) if inverse else (right, left ^ noise)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def source_slots(sources: pd.DataFrame, block_words: int) -> pd.DataFrame:
    """Adds the number of ``blocks`` and ``slots`` of each source, and how many words the last
    slot takes (``last_words``)."""
    words, target = sources["source_size"].astype("int64"), sources["target"].round().astype("int64")
    blocks = -(-words // block_words)
    # The last pass ends inside the block where the target is reached. One block, the last
    # of the stream, is short: where its turn comes matters for the number of slots.
    rest, short = target % words.clip(lower=1), blocks * block_words - words
    turn = permute(np.maximum(blocks - 1, 0), np.maximum(blocks, 1), sources["source_no"], inverse=True)
    padded = rest + short.where(rest > turn * block_words, 0)
    last_words = ((padded - 1) % block_words + 1).where(rest > 0, block_words)
    return sources.assign(blocks=blocks, slots=target // words.clip(lower=1) * blocks + -(-padded // block_words),
                          last_words=last_words)


def draw_slots(sources: DataFrame, outputs: int, seed: int, block_words: int) -> DataFrame:
    """Every slot of the mix: its ``output`` shard, number, source, and the ``block`` of which
    it takes the first ``upto`` words."""
    def draw(frames):
        for frame in frames:
            frame = source_slots(frame, block_words)
            drawn = np.array([np.random.default_rng((seed, number)).multinomial(slots, np.full(outputs, 1 / outputs))
                              for number, slots in zip(frame["source_no"], frame["slots"])]).reshape(-1, outputs)
            rows = frame.loc[frame.index.repeat(outputs), ["source_no", "blocks", "slots", "last_words"]]
            rows = rows.assign(output=np.tile(np.arange(outputs), len(frame)), drawn=drawn.ravel(),
                               first=(np.cumsum(drawn, axis=1) - drawn).ravel())
            yield rows[rows["drawn"] > 0]

    @F.pandas_udf("long")
    def block_of(slot: pd.Series, blocks: pd.Series, source_no: pd.Series) -> pd.Series:
        return pd.Series(permute(slot.to_numpy() % blocks.to_numpy(), blocks.to_numpy(), source_no.to_numpy()))

    drawn = sources.drop("source").mapInPandas(
        draw, "source_no LONG, blocks LONG, slots LONG, last_words LONG, output INT, drawn LONG, first LONG")
    return (drawn.withColumn("at", F.explode(F.expr(f"sequence(first, first + drawn - 1, {SLOTS_PER_ROW})")))
            .repartition("source_no", "at")
            .withColumn("slot", F.explode(F.expr(f"sequence(at, least(at + {SLOTS_PER_ROW}, first + drawn) - 1)")))
            .select("output", "slot", "source_no", block_of("slot", "blocks", "source_no").alias("block"),
                    F.when(F.col("slot") == F.col("slots") - 1, F.col("last_words")).otherwise(block_words).alias("upto")))


def _placed_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their source's target and, if they have words, the ``start`` of these in
    the source's stream; and the sources."""
    ship_package(docs.sparkSession)
    sized = materialize(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document_words")
    sources = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "source_targets")
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    joined = sized.alias("d").join(broadcast_if_small(sources).alias("s"), same).select(
        "doc_id", "s.source", "size", "source_size", "target", "source_no")
    placed = running_offsets(joined.where("size > 0"), "source_no", ["doc_id", "size"], F.col("size"), "start")
    return placed.unionByName(joined.where("size = 0").withColumn("start", F.lit(None).cast("long"))), sources


def _pieces(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Each document's part of each slot, from its word ``first_word`` on; documents that the
    mix leaves out have one row with 0 words."""
    blocks = F.explode_outer(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    begin = F.col("block") * block_words
    end = F.least(F.col("start") + F.col("size"), begin + F.coalesce("upto", F.lit(0)))
    first = F.greatest("start", begin)
    return (placed.withColumn("block", blocks).join(slots, ["source_no", "block"], "left")
            .withColumn("first_word", first - F.col("start"))
            .withColumn("n_words", F.coalesce(F.greatest(end - first, F.lit(0)), F.lit(0)).cast("long")))


def mix_blocks(docs: DataFrame, outputs: int = 64, seed: int = 7, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: which words of which document stand in which output shard.

    One row per slot and document in it: ``output``, ``source``, ``slot`` (unique within the
    source), ``doc_id``, ``first_word`` (from 0) and ``n_words``."""
    placed, sources = _placed_documents(docs)
    return (_pieces(placed, draw_slots(sources, outputs, seed, block_words), block_words).where("n_words > 0")
            .select("output", "source", "slot", "doc_id", "first_word", "n_words"))


def mix_sources(docs: DataFrame, outputs: int = 64, seed: int = 7, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both
    of its source) and ``taken``, the words of it that the mix holds, repeats counted.

    The taken words of a source add up to its target, rounded. No document gives more than
    two times its words. Documents without words give none. Null is a source of its own.
    Runs with the same rows and seed agree.
    """
    placed, sources = _placed_documents(docs)
    keys = ["doc_id", "size", "source_size", "target", "source_no", "start"]
    worded = _pieces(placed.where("size > 0"), draw_slots(sources, outputs, seed, block_words), block_words).groupBy(*keys).agg(F.sum("n_words").alias("taken"))
    columns = ["doc_id", "size", "source_size", "target", "taken"]
    return worded.select(columns).union(placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")).select(columns))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them: not at all, once or twice.

    A document of which the mix takes a part is kept or left out whole, by a hash of its
    row, with the part as probability, so sources still come near their targets.
    """
    key = F.xxhash64("doc_id", "source", "text")
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"), "doc_id", n_words(F.col("text")).alias("size"))
    rates = (mix_sources(docs).where("taken > 0").groupBy("doc_id", "size")
             .agg((F.sum("taken") / F.sum("size")).alias("rate")))
    chance = F.pmod(F.col("key"), F.lit(1 << 20)) / (1 << 20)
    same = (F.col("r.doc_id").eqNullSafe(F.col("k.doc_id"))) & (F.col("r.size") == F.col("k.size"))
    return (keyed.alias("k").join(rates.alias("r"), same)
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
            .where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
