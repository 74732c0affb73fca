"""Drop lines that many documents repeat, keeping each line's first document.

Two Bloom filters find the suspects: the first holds the lines seen once, the second those whose
bits were set a second time. Tasks and then reducers keep both, per stretch of the filter, and
only the second is broadcast. Lines in it are shuffled as whole text to confirm the repeats and
find their first document; all other lines stay where they are.

The filter grows with the lines up to ``MAX_FILTER_BITS``. Beyond that more lines are suspects
and shuffle, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridimpact.llm.text import LOWER, Texts, chunks, counted, word_hashes
from gridimpact.session import cut_lineage

LEAST_CHARS = 10
BITS_PER_LINE = 8
MAX_FILTER_BITS = 1 << 32
PROBES = 2
COMMON_LINES = 10_000
"""At most so many common lines are sent to all tasks."""

LEAST_COMMON = 100
"""A line found no more often than this is never a common one."""

_STRETCH = 1 << 21


def line_keys(texts: Texts, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, line number, start and end of the stripped lines of at least so many characters."""
    ends = np.flatnonzero(texts.data == 0x0A)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    first, last = texts.word_spans()
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    opening = np.searchsorted(first, starts)
    closing = np.searchsorted(last, ends, side="right") - 1
    some = closing >= opening
    key_start, key_end = np.zeros_like(starts), np.zeros_like(ends)
    key_start[some], key_end[some] = first[opening[some]], last[closing[some]]
    text = np.searchsorted(texts.ends, ends)
    line = np.arange(len(ends)) - np.searchsorted(ends, texts.starts)[text]
    keep = some & (chars[key_end] - chars[key_start] >= least_chars)
    return text[keep], line[keep], key_start[keep], key_end[keep]


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    return np.stack([(hashes >> np.uint64(32 * i)) & np.uint64(bits - 1) for i in range(PROBES)])


def _seen_again(positions: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Positions set by more than one line, or by one that is known to repeat."""
    found, times = counted(positions)
    return np.union1d(found[times > 1], twice)


def _fill(bits: int, least_chars: int):
    """The bits that a task's lines set, by stretch of the filter: once, and more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, texts in chunks(batch.column("text")):
                _, _, starts, ends = line_keys(texts, least_chars)
                hashes.append(word_hashes(LOWER[texts.data], starts, ends))
        lines, times = counted(np.concatenate(hashes))
        once = _positions(lines, bits).ravel()
        again = _seen_again(once, _positions(lines[times > 1], bits).ravel())
        once = counted(once)[0]
        cuts = np.arange(0, bits + _STRETCH, _STRETCH)
        a, b = np.searchsorted(once, cuts), np.searchsorted(again, cuts)
        for i in np.flatnonzero(np.diff(a)):
            offsets = [(x[y[i] : y[i + 1]] - np.uint64(cuts[i])).astype(np.uint32).tobytes() for x, y in ((once, a), (again, b))]
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *(pa.array([x], pa.binary()) for x in offsets)], ["stretch", "once", "again"])

    return run


def _second_filter(table: pa.Table) -> pa.Table:
    once, again = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table[c]]) for c in ("once", "again"))
    bits = np.zeros(_STRETCH, bool)
    bits[_seen_again(once, again)] = True
    return pa.table({"stretch": table["stretch"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def _suspects(bits: int, least_chars: int, shared):
    """Lines whose every position is set in the second filter, with their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            for rows, texts in chunks(batch.column("text")):
                text, line, starts, ends = line_keys(texts, least_chars)
                low = LOWER[texts.data]
                at = _positions(word_hashes(low, starts, ends), bits)
                suspect = np.flatnonzero(((twice[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(0))
                raw = low.tobytes()
                keys = pa.array([raw[a:b] for a, b in zip(starts[suspect], ends[suspect])], pa.binary()).cast(pa.string())
                ids = batch.column("id").take(pa.array(text[suspect] + rows.start))
                yield pa.RecordBatch.from_arrays([ids, pa.array(line[suspect].astype(np.int32)), keys], ["id", "line", "key"])

    return run


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per document with something to drop, ``dropped``: numbers of its lines that an earlier one holds.

    A line's key is the line stripped of ASCII white space at both ends, with A-Z lower-cased.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    feeds = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    n_lines = rows.agg(F.count("*") + F.sum(feeds)).first()[0] or 0
    bits = min(MAX_FILTER_BITS, max(_STRETCH, 1 << (n_lines * BITS_PER_LINE).bit_length()))
    filled = rows.select("text").mapInArrow(_fill(bits, least_chars), "stretch int, once binary, again binary")
    twice = np.zeros(bits // 8, np.uint8)
    for stretch, part in filled.groupBy("stretch").applyInArrow(_second_filter, "stretch int, bits binary").toLocalIterator():
        twice[stretch * _STRETCH // 8 : (stretch + 1) * _STRETCH // 8] = np.frombuffer(part, np.uint8)
    kind = docs.schema[id_col].dataType.simpleString()
    suspects = cut_lineage(rows.mapInArrow(_suspects(bits, least_chars, spark.sparkContext.broadcast(twice)), f"id {kind}, line int, key string"))
    firsts = suspects.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).where("first < last")
    # Fewer than COMMON_LINES keys can hold more lines than this: they are sent to all tasks, so that
    # no task gets all lines of a very common key.
    often = suspects.count() // COMMON_LINES + LEAST_COMMON
    common = F.broadcast(firsts.where(F.col("n") > often).select("key", "first"))
    rare = suspects.join(common, "key", "left_anti").join(firsts.where(F.col("n") <= often).select("key", "first"), "key")
    later = suspects.join(common, "key").unionByName(rare).where("id > first")
    return later.groupBy(F.col("id").alias(id_col)).agg(F.collect_list("line").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Every document without the lines that a document of smaller id holds too.

    A line counts by its key (see ``repeated_lines``) if that has at least ``least_chars``
    characters; shorter and blank lines always stay, and so do repeats within the first document.
    The text is replaced, and ``n_lines`` (before dropping) and ``n_dropped`` are added; other
    columns stay. A null or empty text is one empty line. Ids must be distinct; a null id keeps
    its text.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    joined = docs.drop("n_lines", "n_dropped").join(repeated_lines(docs, id_col, text_col, least_chars).withColumnRenamed("dropped", "_dropped"), id_col, "left")
    # Found by hash, as a text can have very many lines to drop.
    numbers = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    kept = F.array_join(F.transform(numbers, lambda i: F.get("_lines", i)), "\n")
    return (
        joined.withColumn("_lines", lines).withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
        .withColumn(text_col, F.when(F.col("_dropped").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(kept))
        .select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")
    )
