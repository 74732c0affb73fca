"""Mix sources to target weights along a low-discrepancy schedule.

The mix is a row of slots. Every source has as many as its target fills, all of equal length but its
last, which holds the rest. A source's slots lie at equal distances over the whole mix, shifted by a
multiple of the golden ratio, modulo 1, so that sources with few slots spread out too; every part of
the mix, not just the whole, holds the sources in their shares. The k-th slot of a source is filled
with the k-th block of its documents, laid end to end in shuffled order and
repeated as often as needed. Ranks and running totals are taken in two steps (within small groups,
then over the groups), so a source may hold any share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from gridimpact.llm.text import chunks
from gridimpact.session import bounded_broadcast, cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
MAX_BLOCK = 4096
LEAST_SLOTS = 1 << 14
SOURCES_BROADCAST_ROWS = 1_000_000
_GROUP = 10_000
_STRETCH = 100_000


@F.arrow_udf(LongType())
def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number of words of each text; 0 for null."""
    for column in batches:
        counts = [np.diff(texts.words_before(texts.word_spans()[0])) for _, texts in chunks(column)]
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


@F.arrow_udf(StringType())
def cut_words(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The part of each text from its ``start``-th word on (counted from 0), ``count`` words long."""
    for column, start, count in batches:
        start, count, out = start.to_numpy(), count.to_numpy(), []
        for rows, texts in chunks(column):
            first, last = texts.word_spans()
            raw, before = texts.data.tobytes(), texts.words_before(first)
            for i, (skip, n) in enumerate(zip(start[rows], count[rows])):
                at = before[i] + skip
                out.append(raw[first[at] : last[at + n - 1]].decode() if n > 0 else "")
        yield pa.array(out, pa.string())


def target_sizes(sizes: dict, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict:
    """Words that each source gives to a mix as large as all sources together.

    Sources in order (null last) weigh ``weights`` in turn. None gives more than ``max_repeats``
    times its size; what it can't give is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = float(sum(sizes.values())), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > max_repeats * sizes[s]}
        for s in full or open_:
            targets[s] = float(max_repeats * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def _running(frame: DataFrame, by: str, group: Column, order: list, size: Column) -> DataFrame:
    """Adds ``before``: the sum of ``size`` over the earlier rows of the same ``by``.

    ``group`` must be in step with ``order``; its groups are summed first, then the rows in each.
    """
    frame = frame.withColumn("_group", group)
    sums = frame.groupBy(by, "_group").agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(by).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    inside = Window.partitionBy(by, "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = frame.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return ranked.join(starts, [by, "_group"]).withColumn("before", F.col("_start") + F.col("_inside")).drop("_group", "_start", "_inside")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, dict]:
    """Id, source and size in words of every document, and the size of every source."""
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(text_col).alias("size")))
    return rows, {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).collect()}


def schedule(rows: DataFrame, sizes: dict, targets: dict) -> DataFrame:
    """The mix as pieces of documents: ``slot``, ``id``, ``start`` and ``words``, in order of slot and ``place``.

    ``rows`` and ``sizes`` come from ``measured``. Every source gives its target, rounded to whole
    words. Blocks have up to 4096 words, fewer when the mix would have under 16,384 slots. Equal input gives an equal schedule. Empty documents have no piece.
    """
    spark = rows.sparkSession
    order = [s for s in sorted(sizes, key=lambda s: (s is None, s or "")) if sizes[s]]
    total = sum(sizes.values())
    block = max(1, min(MAX_BLOCK, total // LEAST_SLOTS))
    wanted = [round(targets[s]) for s in order]
    counts = [-(-words // block) for words in wanted]
    shifts = [(i + 1) * (math.sqrt(5) - 1) / 2 % 1 for i in range(len(order))]
    kind = rows.schema["source"].dataType.simpleString()
    takers = spark.createDataFrame(
        [(s, i, int(sizes[s]), w, n, shift) for i, (s, w, n, shift) in enumerate(zip(order, wanted, counts, shifts)) if n],
        f"source {kind}, taker int, length long, wanted long, blocks long, shift double")

    # The blocks of a large source are written out by many tasks.
    stretches = takers.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(_STRETCH)))).repartition("taker", "first")
    slots = stretches.withColumn("block", F.explode(F.sequence("first", F.least(F.col("first") + _STRETCH, "blocks") - 1)))
    slots = slots.select("taker", "block", ((F.col("block") + F.col("shift")) / F.col("blocks")).alias("point"), F.lit(0).alias("mix"))
    slots = _running(slots, "mix", F.floor(F.col("point") * math.ceil(sum(counts) / _GROUP)), ["point", "taker"], F.lit(1)).select("taker", "block", F.col("before").alias("slot"))

    buckets = max(1, rows.count() // _GROUP)
    giving = bounded_broadcast(takers.select(F.col("source").alias("_source"), "taker", "length", "wanted"), SOURCES_BROADCAST_ROWS)
    placed = rows.where("size > 0").join(giving, F.col("source").eqNullSafe(F.col("_source"))).withColumn("deal", F.xxhash64("id"))
    bucket = F.floor((F.col("deal") / 2.0**64 + 0.5) * buckets)
    placed = _running(placed, "taker", bucket, ["deal", "id"], F.col("size"))
    passes = placed.withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)))).withColumn("place", F.col("before") + F.col("again") * F.col("length"))
    ends = F.least(F.col("place") + F.col("size"), F.col("wanted"))
    pieces = passes.where(F.col("place") < F.col("wanted")).withColumn("block", F.explode(F.sequence(F.floor(F.col("place") / block), F.floor((ends - 1) / block))))
    opens = F.greatest("place", F.col("block") * block)
    cut = pieces.select("id", "taker", "block", "place", (opens - F.col("place")).alias("start"), (F.least(ends, (F.col("block") + 1) * block) - opens).alias("words"))
    return cut.join(slots, ["taker", "block"]).select("slot", "place", "id", "start", "words")


def mix_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document what the mix takes of it.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (its source's) and ``taken``
    (words in the mix, repeats counted; at most three times the size). Null texts have size 0, null
    is a source of its own. Ids must be distinct. An empty table gives no rows.
    """
    rows, sizes = measured(docs, id_col, text_col, source_col)
    targets = target_sizes(sizes)
    named = rows.sparkSession.createDataFrame([(s, int(sizes[s]), targets[s]) for s in sizes], f"source {docs.schema[source_col].dataType.simpleString()}, source_size long, target double")
    known = rows.join(bounded_broadcast(named, SOURCES_BROADCAST_ROWS), rows["source"].eqNullSafe(named["source"])).drop("source")
    if not sum(sizes.values()):
        return known.select(F.col("id").alias(id_col), "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    taken = schedule(rows, sizes, targets).groupBy("id").agg(F.sum("words").alias("taken"))
    return known.join(taken, "id", "left").select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: one row per piece of a document, with its part of the text.

    Keeps the other columns and adds ``slot`` and ``place``, by which the mix is in order, and
    ``words``. Documents without words are not in it.
    """
    rows, sizes = measured(docs, id_col, text_col, source_col)
    own = [c for c in docs.columns if c not in ("slot", "place", "words")]
    if not sum(sizes.values()):
        return docs.select(*own, *(F.lit(0).cast("long").alias(c) for c in ("slot", "place", "words"))).where(F.lit(False))
    pieces = schedule(rows, sizes, target_sizes(sizes)).withColumnRenamed("id", "_id").withColumnRenamed("start", "_start")
    joined = docs.select(*own).join(pieces, F.col(id_col) == F.col("_id"))
    return joined.withColumn(text_col, cut_words(text_col, "_start", "words")).drop("_id", "_start")
