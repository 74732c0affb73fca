"""Near-duplicate documents by weighted minwise hashing with darts.

A document is a set of word shingles weighted by how often they occur. Hashed darts fall on the
plane of weight and time of every shingle, the same for all documents; a document is hit by those
that land below its weight. Each dart belongs to one of ``BANDS * ROWS`` coordinates, and the
earliest hit of each is kept, so two documents agree on a coordinate with the probability of their
weighted Jaccard similarity. Time passes in layers only until every coordinate is hit: the work per
document hardly depends on its length.

Documents that share a band are compared exactly. First each is compared with the band's centre, the
member with most company in its bands, which ties most groups together. In bands that still hold
several groups, all members of different groups are compared, tile by tile; tiles return ties between
groups, not pairs. Copies with the same words count as one document before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gridimpact.llm.components import least_reachable
from gridimpact.llm.text import LOWER, Texts, chunks, counted, mix, span_hashes, window_hashes, word_hashes
from gridimpact.session import bounded_broadcast, cut_lineage

SHINGLE = 5
LEAST_SIMILARITY = 0.8
ROWS = 6
BANDS = 24
"""At similarity 0.8 a pair shares none of 24 bands of 6 with a chance of 0.0007. Corpora in which
very many documents share half their text want more rows and bands."""

TILE = 2_000_000
"""Shingles aimed at on either side of a tile; a band with more is dealt out over several."""

BROADCAST_IDS = 5_000_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: Texts, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 48-bit hash and count of every distinct shingle; and two hashes of each whole text.

    A text of fewer words than a shingle is one shingle.
    """
    starts, ends = texts.word_spans()
    words, before = word_hashes(LOWER[texts.data], starts, ends), texts.words_before(starts)
    n = np.diff(before)
    whole = np.stack([span_hashes(x, before[:-1], before[1:]) for x in (words, mix(words + _GOLDEN))]) if len(words) else np.zeros((2, len(texts)), np.uint64)
    runs = window_hashes(words, size)
    owner = np.repeat(np.arange(len(texts)), n)
    inside = owner[: len(runs)] == owner[size - 1 :] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((n > 0) & (n < size))
    who = np.concatenate([owner[: len(runs)][inside], short]).astype(np.uint64)
    tagged, counts = counted(who << np.uint64(48) | np.concatenate([runs[inside], whole[0][short]]) >> np.uint64(16))
    return (tagged >> np.uint64(48)).astype(np.int64), tagged & np.uint64((1 << 48) - 1), counts, whole


def _poisson_steps(mean: float) -> np.ndarray:
    """Chances that a Poisson number is at most 0, 1, 2, ..., up to where doubles reach 1."""
    k = np.arange(int(mean + 12 * mean**0.5 + 40))
    return np.cumsum(np.exp(k * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(k[1:]))])))


def earliest_darts(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int, coordinates: int) -> np.ndarray:
    """For every set and coordinate, the time of the first dart that hits one of its elements.

    ``owner`` numbers the sets, in order; weights are positive. Sets without elements get zeros.
    """
    first = np.zeros(n_sets * coordinates, np.uint64)
    # Weight layers 0-1, 1-2, 2-4, 4-8 and so on: all but the top one are hit at any height.
    top = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    at = np.repeat(np.arange(len(owner)), top + 1)
    layer = np.arange(len(at)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    low = np.where(layer > 0, 2.0 ** (layer - 1), 0.0)
    width = np.where(layer > 0, low, 1.0)
    set_, reach = owner[at], (weights[at] - low) / width
    seeds = mix(elements[at] * _GOLDEN + layer.astype(np.uint64))
    begin, end, period = 0.0, 0.5, 0
    while len(seeds):
        cell = mix(seeds + np.uint64(period + 1) * _GOLDEN)
        darts = np.zeros(len(cell), np.int64)
        for w in np.unique(width):
            own = width == w
            darts[own] = np.searchsorted(_poisson_steps(w * (end - begin)), (cell[own] >> np.uint64(11)) * 2.0**-53, side="right")
        hit = np.repeat(np.arange(len(cell)), darts)
        number = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cell[hit] + (number + 1).astype(np.uint64) * _GOLDEN)
        below = (dart >> np.uint64(32)) * 2.0**-32 < reach[hit]
        hit, dart = hit[below], dart[below]
        slot = set_[hit].astype(np.uint64) * np.uint64(coordinates) + ((dart & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates) >> np.uint64(32))
        order = np.sort(slot << np.uint64(40) | mix(dart) >> np.uint64(24))
        slot = (order >> np.uint64(40)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])) if len(slot) else slot
        new = new[first[slot[new]] == 0]
        first[slot[new]] = (order[new] & np.uint64((1 << 40) - 1)) | np.uint64(period + 1) << np.uint64(40)
        left = (first.reshape(n_sets, coordinates) == 0).any(1)[set_]
        seeds, set_, reach, width = seeds[left], set_[left], reach[left], width[left]
        begin, end, period = end, end * 1.5, period + 1
    return first.reshape(n_sets, coordinates)


def _sketch(bands: int, rows: int):
    """Two hashes of every text's words, and the hashes of its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in chunks(batch.column("text")):
                owner, elements, counts, whole = shingles(texts)
                darts = earliest_darts(owner, elements, counts.astype(np.float64), len(texts), bands * rows).reshape(-1, bands, rows)
                keys = np.arange(1, bands + 1, dtype=np.uint64) * np.ones((len(texts), 1), np.uint64)
                for i in range(rows):
                    keys = mix(keys + darts[:, :, i] * _GOLDEN)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(texts) * bands + 1, bands, dtype=np.int32)), pa.array(keys.view(np.int64).ravel()))
                ids = batch.column("id").slice(piece.start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x.view(np.int64)) for x in whole), lists], ["id", "one", "two", "bands"])

    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of every text, each as often as it occurs, as one packed row of sorted 32-bit hashes."""
    for batch in batches:
        for piece, texts in chunks(batch.column("text")):
            owner, elements, counts, _ = shingles(texts)
            number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            every, who = (mix(np.repeat(elements, counts) + number.astype(np.uint64) * _GOLDEN) >> np.uint64(32)).astype(np.uint32), np.repeat(owner, counts)
            bounds = np.searchsorted(who, np.arange(len(texts) + 1))
            packed = [np.sort(every[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(piece.start, len(texts)), pa.array(packed, pa.binary())], ["id", "elements"])


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    both = np.sort(np.concatenate([a, b]))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / max(1, len(both) - shared)


@F.arrow_udf(DoubleType())
def _similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Weighted Jaccard similarity of packed shingles."""
    for columns in batches:
        pairs = zip(*([np.frombuffer(x.as_buffer(), np.uint32) for x in column] for column in columns))
        yield pa.array([_jaccard(a, b) for a, b in pairs], pa.float64())


def group_ties(groups: np.ndarray, elements: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ties (group, group) that connect all groups with members whose similarity is at least ``least``.

    Members of one group count as connected and are not compared.
    """
    order = np.argsort([len(x) for x in elements], kind="stable")
    groups, elements = groups[order], [elements[i] for i in order]
    sizes = np.array([len(x) for x in elements])
    names, codes = np.unique(np.concatenate(elements), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked, open_ = np.zeros(len(names), np.int32), np.ones(len(groups), bool)
    # Members to compare with, by size, and their shingles end to end; closed ones go now and then.
    at, flat, bounds = np.arange(len(groups)), codes, np.concatenate([[0], np.cumsum(sizes)])
    labels, label, counts = np.unique(groups, return_inverse=True, return_counts=True)
    members = np.split(np.argsort(label, kind="stable"), np.cumsum(counts)[:-1])
    ties = []
    for first in np.argsort(counts, kind="stable"):
        if not open_[members[first][0]]:
            continue
        open_[members[first]] = False
        waiting = list(members[first])
        while waiting:
            if 4 * np.count_nonzero(open_[at]) < 3 * len(at):
                stay = open_[at]
                flat, at = flat[np.repeat(stay, sizes[at])], at[stay]
                bounds = np.concatenate([[0], np.cumsum(sizes[at])])
            if not len(at):
                break
            one = waiting.pop()
            # Sizes further apart than this leave no room for the similarity.
            low, high = np.searchsorted(sizes[at], [np.floor(least * sizes[one]), np.ceil(sizes[one] / least) + 1])
            marked[own[one]] = 1
            sums = np.concatenate([[0], np.cumsum(marked[flat[bounds[low] : bounds[high]]])])
            marked[own[one]] = 0
            shared = np.diff(sums[bounds[low : high + 1] - bounds[low]])
            alike = at[low:high][shared >= least * np.maximum(1, sizes[one] + sizes[at[low:high]] - shared)]
            for new in np.unique(label[alike[open_[alike]]]):
                ties.append((labels[new], labels[first]))
                open_[members[new]] = False
                waiting.extend(members[new])
    a, b = np.array(ties, np.int64).reshape(-1, 2).T
    return a, b


def _compare_tile(least: float):
    def run(table: pa.Table) -> pa.Table:
        a, b = group_ties(table["group"].to_numpy(), [np.frombuffer(x.as_buffer(), np.uint32) for x in table["elements"]], least)
        return pa.table({"a": a, "b": b})

    return run


def _ties_within_bands(members: DataFrame, elements: DataFrame, least: float, tile: int) -> DataFrame:
    """Ties between the groups of ``members`` (key, id, group) that meet in a band."""
    sized = members.join(elements.select("id", (F.length("elements") / 4).alias("size")), "id")
    parts = sized.groupBy("key").agg(F.ceil(F.sum("size") / tile).cast("int").alias("parts"))
    # Every two parts of a band meet in a tile (i, j), i < j; a band of one part is a tile.
    dealt = members.join(parts, "key").withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
    other = F.explode(F.when(F.col("parts") < 2, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))))
    tiles = dealt.withColumn("other", other).select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "id", "group")
    return tiles.join(elements, "id").groupBy("key", "i", "j").applyInArrow(_compare_tile(least), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_SIMILARITY, bands: int = BANDS, rows: int = ROWS, tile: int = TILE) -> DataFrame:
    """Every document's group of near duplicates.

    Returns one row per input row: the id, ``group_id`` (least id that a chain of near duplicates
    leads to) and ``kept`` (the id is its group's). Two documents are near duplicates if their
    five-word shingles, in small letters and counted as often as they occur, have a Jaccard
    similarity of at least ``least``. Texts with the same words are copies, those without words
    (null ones too) included. Ids are distinct integers.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(texts.mapInArrow(_sketch(bands, rows), "id long, one long, two long, bands array<long>"))
    copies = sketches.groupBy("one", "two").agg(F.min("id").alias("rep"))
    members = sketches.join(copies, F.col("id") == F.col("rep"), "left_semi").select("id", F.explode("bands").alias("key"))
    # Bands with the same members count once.
    bands_of = members.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who")).where("n > 1")
    members = cut_lineage(members.join(bands_of.groupBy("n", "who").agg(F.min("key").alias("key")).select("key", "n"), "key"))
    company = cut_lineage(members.groupBy("id").agg(F.sum("n").alias("company")))
    suspects = bounded_broadcast(company.select("id"), BROADCAST_IDS)
    elements = cut_lineage(texts.join(suspects, "id", "left_semi").mapInArrow(_elements, "id long, elements binary"))

    centres = members.join(company, "id").groupBy("key").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("centre"))
    pairs = cut_lineage(members.join(centres, "key").where("id <> centre").select(F.greatest("id", "centre").alias("id"), F.least("id", "centre").alias("centre")).distinct())
    both = pairs.join(elements, "id").join(elements.select(F.col("id").alias("centre"), F.col("elements").alias("others")), "centre")
    alike = both.where(_similarity("elements", "others") >= least).select(F.col("id").alias("a"), F.col("centre").alias("b"))
    tied = cut_lineage(least_reachable(alike))

    grouped = members.join(tied, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("group"))
    # Bands of two are settled by their centre.
    several = grouped.where("n > 2").groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    unsettled = cut_lineage(grouped.join(several, "key", "left_semi").select("key", "id", "group"))
    ties = _ties_within_bands(unsettled, elements, least, tile)
    together = least_reachable(tied.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(ties))
    grouped = copies.join(together.withColumnRenamed("id", "rep"), "rep", "left")
    found = sketches.select("id", "one", "two").join(grouped, ["one", "two"]).withColumn("group_id", F.coalesce("component", "rep"))
    return found.select(F.col("id").alias(id_col), "group_id", (F.col("id") == F.col("group_id")).alias("kept"))
