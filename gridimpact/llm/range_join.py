"""Exact near-duplicate search over embeddings: a metric range join on pivots.

On unit vectors a cosine of at least ``c`` is a distance of at most r = sqrt(2 - 2c). Some vectors
serve as pivots; every vector lives in the cell of its nearest pivot. By the triangle inequality,
a vector can have a partner in another cell only if it is at most 2r farther from that cell's
pivot than from its own, and within r of the cell's farthest member, so it is copied to those
cells alone and every cell finds all links of its own vectors by itself.

Equal vectors are joined as one with a weight. A cell that outgrows a tile is compared tile by
tile. Tiles return each vector's number of links and one tie to the least id it is connected to
there, so the output grows with the vectors, not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.llm.components import least_reachable
from gridimpact.session import cut_lineage

CELL = 8192
"""Vectors aimed at in a cell, and the most that a task compares on either side of a tile."""

MAX_PIVOTS = 1024


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * rows @ pivots.T))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, unit_rows(batch.column("vector").take(pa.array(at)))


def _radii(pivots: np.ndarray):
    """Distance of every cell's farthest member, as seen by each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far = np.zeros(len(pivots))
        for batch in batches:
            for _, rows in _by_length(batch):
                if rows.shape[1] == pivots.shape[1]:
                    to = _distances(rows, pivots)
                    np.maximum.at(far, to.argmin(1), to.min(1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(far), dtype=np.int32)), pa.array(far)], ["cell", "radius"])

    return run


def _cells(pivots: np.ndarray, radii: np.ndarray, reach: float):
    """Every vector in its own cell and, as a guest, in all others where it can have partners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in _by_length(batch):
                if rows.shape[1] == pivots.shape[1]:
                    to = _distances(rows, pivots)
                    own = to.argmin(1)
                    near = (to <= to.min(1)[:, None] + 2 * reach + 1e-9) & (to <= radii + reach + 1e-9)
                    near[np.arange(len(rows)), own] = True
                    who, cell = np.nonzero(near)
                    home = own[who] == cell
                else:
                    who, cell, home = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.ones(len(rows), bool)
                part = batch.take(pa.array(at[who]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell.astype(np.int32)), pa.array(home)], [*part.schema.names, "cell", "home"])

    return run


def tile_links(ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, others: np.ndarray, other_rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of ``ids`` to ``others``: summed weights for each id, and ties (id, least id of its group)."""
    linked = np.empty((len(ids), len(others)), bool)
    for at in range(0, len(ids), 512):
        np.greater_equal(rows[at : at + 512] @ other_rows.T, least, out=linked[at : at + 512])
    own = ids[:, None] == others[None, :] if len(ids) * len(others) <= 1 << 20 else None
    if own is None:
        order = np.argsort(others)
        spot = np.minimum(np.searchsorted(others, ids, sorter=order), len(others) - 1)
        same = np.flatnonzero(others[order[spot]] == ids)
        linked[same, order[spot[same]]] = True
    else:
        linked |= own
    counts = np.concatenate([linked[at : at + 512] @ weights for at in range(0, len(ids), 512)])
    back, seen, ties = np.ascontiguousarray(linked.T), np.zeros(len(ids), bool), []
    for first in np.flatnonzero(linked.sum(1) > 0):
        if seen[first]:
            continue
        new, reached = np.array([first]), np.zeros(len(others), bool)
        seen[first], group = True, [first]
        while len(new):
            more = np.flatnonzero(linked[new].any(0) & ~reached)
            reached[more] = True
            new = np.flatnonzero(back[more].any(0) & ~seen) if len(more) else more
            seen[new] = True
            group.extend(new)
        members = np.union1d(ids[group], others[reached])
        if len(members) > 1:
            ties.append(np.stack([members, np.full(len(members), members[0])]))
    a, b = np.concatenate(ties, axis=1) if ties else np.zeros((2, 0), np.int64)
    return counts, a, b


def _join_tile(least: float):
    def run(table: pa.Table) -> pa.Table:
        home = table["home"].to_numpy()
        ids, weights = table["rep"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
        none = {"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())}
        if home.all() or not home.any():
            return pa.table(none)
        rows = unit_rows(table["vector"].combine_chunks())
        counts, a, b = tile_links(ids[home], rows[home], weights[~home], ids[~home], rows[~home], least)
        nothing = np.zeros(len(a), np.int64)
        return pa.table({"a": np.concatenate([ids[home], a]), "b": np.concatenate([ids[home], b]), "links": np.concatenate([counts.astype(np.int64), nothing])})

    return run


def link_embeddings(vectors: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cell: int = CELL) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least_cosine``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (least id reachable by links) and ``kept`` (the id is its component's). Vectors
    that are null, empty, zero or hold null or non-finite numbers, and those with no label, link
    with nothing; vectors of different length never link. Ids are distinct integers.
    """
    number = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    sound = (
        F.col("label").isNotNull()
        & number.isNotNull()
        & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(number, lambda x: x != 0)
    )
    alike = rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    classes = cut_lineage(alike.withColumn("size", F.size("vector")))
    n_classes = classes.count()
    if not n_classes:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    wanted = min(MAX_PIVOTS, math.ceil(n_classes / cell))
    chosen = classes.select("size", "vector").orderBy(F.xxhash64("rep"), "rep").limit(wanted).toArrow()
    sizes = chosen["size"].to_numpy()
    pivots = unit_rows(chosen["vector"].combine_chunks().take(pa.array(np.flatnonzero(sizes == sizes[0]))))
    reach = math.sqrt(2 - 2 * least_cosine)
    radii = np.zeros(len(pivots))
    for c, radius in classes.select("size", "vector").mapInArrow(_radii(pivots), "cell int, radius double").groupBy("cell").agg(F.max("radius")).collect():
        radii[c] = radius
    kind = vectors.schema[vector_col].dataType.simpleString()
    placed = classes.mapInArrow(_cells(pivots, radii, reach), f"label {vectors.schema[label_col].dataType.simpleString()}, vector {kind}, rep long, copies long, size int, cell int, home boolean")

    # A cell with many vectors is dealt out over tiles: its own vectors by row, all by column.
    place = ["label", "size", "cell"]
    counts = placed.groupBy(*place).agg(F.sum(F.col("home").cast("int")).alias("own"), F.count("*").alias("every"))
    tiles = counts.select(*place, F.ceil(F.col("own") / cell).cast("int").alias("down"), F.ceil(F.col("every") / cell).cast("int").alias("across"))
    dealt = placed.join(tiles, place).withColumn("deal", F.xxhash64("rep"))
    own = dealt.where("home").withColumn("i", F.expr("cast(pmod(deal, down) as int)")).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("across") - 1)))
    every = dealt.where("down > 0").withColumn("home", F.lit(False)).withColumn("j", F.expr("cast(pmod(deal, across) as int)")).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("down") - 1)))
    columns = [*place, "i", "j", "rep", "copies", "home", "vector"]
    found = cut_lineage(
        own.select(*columns).unionAll(every.select(*columns)).groupBy(*place, "i", "j").applyInArrow(_join_tile(least_cosine), "a long, b long, links long")
    )
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    together = least_reachable(found.where("a <> b").select("a", "b")).withColumnRenamed("id", "rep")
    known = classes.select("label", "vector", "rep").join(links, "rep", "left").join(together, "rep", "left")
    answer = known.select("label", "vector", (F.col("links") - 1).alias("links"), F.coalesce("component", "rep").alias("component"))
    # Only sound vectors look for their class, so the rest cannot match one.
    joined = rows.withColumn("label", F.when(sound, F.col("label"))).join(answer, ["label", "vector"], "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
