"""Find and cut word windows that occur earlier in the corpus, by super-k-mer partitioning.

Every window of words is assigned by its minimiser, the least hash among the short word runs in
it. Consecutive windows mostly share theirs, so they travel to its bucket together as one packed
string instead of once each. All windows with the same words meet in one bucket, where sorting
finds the repeated ones and their own words decide which are equal.

A passage that very many texts share is packed once per piece of input, with its first place; the
later places in that piece are settled on the spot. No bucket gathers the copies of a passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from gridimpact.llm.text import WHITE, Texts, chunks, mix, window_hashes, word_hashes

WINDOW = 20
RUN = 4
"""Words of the runs that minimisers are chosen from."""

BUCKET_BYTES = 8_000_000
_PACKED = "bucket int, settled boolean, ids binary, starts binary, packed binary"
_SPANS = "id long, first int, last int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _joined_spans(ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """Spans of words, with those that touch or overlap in the same text made one."""
    order = np.lexsort((first, ids))
    ids, first, last = ids[order], first[order], last[order]
    if len(ids):
        # Spans of one text are sorted by start and have about equal length, so ends are sorted too.
        new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (first[1:] > last[:-1])])
        at = np.flatnonzero(new)
        ids, first, last = ids[at], first[at], np.maximum.reduceat(last, at)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["id", "first", "last"])


def _plain(texts: Texts) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Words joined by single spaces: the bytes, each word's start and end, and words before each text."""
    starts, ends = texts.word_spans()
    keep = ~WHITE[texts.data]
    keep[ends] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    data = np.where(WHITE[texts.data], np.uint8(0x20), texts.data)[keep]
    return data.tobytes(), before[starts], before[ends], texts.words_before(starts)


def _pack(size: int, buckets: int):
    """Super-k-mers of every piece of text by bucket; those with an earlier copy in the piece are
    ``settled``: they come as spans of words to cut, in a bucket chosen by the piece."""

    names = ["bucket", "settled", "ids", "starts", "packed"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("id").to_numpy()
            for rows, texts in chunks(batch.column("text")):
                raw, starts, ends, before = _plain(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(before))
                hashes = word_hashes(np.frombuffer(raw, np.uint8), starts, ends)
                least = _least(window_hashes(hashes, min(RUN, size)), size - min(RUN, size) + 1)
                if len(hashes) < size:
                    continue
                inside = owner[: len(least)] == owner[size - 1 :]
                new = np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1 : len(least)] != owner[: len(least) - 1]) | ~inside[:-1]])
                # A super-k-mer: windows a to b - 1, words a to b + size - 2.
                a = np.flatnonzero(new & inside)
                stop = np.append(np.flatnonzero(new | ~inside), len(least))
                b = stop[np.searchsorted(stop, a, side="right")]
                ids, place = every[rows][owner[a]], a - before[owner[a]]
                order = np.lexsort((place, ids))
                a, b, ids, place = a[order], b[order], ids[order], place[order]
                strings = [raw[i:j] for i, j in zip(starts[a], ends[b + size - 2])]
                seen: dict[bytes, int] = {}
                firsts = np.fromiter((seen.setdefault(x, i) for i, x in enumerate(strings)), np.int64, len(strings))
                again = firsts != np.arange(len(strings))
                if again.any():
                    cut = _joined_spans(ids[again], place[again], (place + b - a + size - 1)[again])
                    parts = [c.to_numpy().tobytes() for c in cut.columns]
                    to = int(mix(hashes[:1])[0]) % buckets
                    yield pa.RecordBatch.from_arrays([pa.array([to], pa.int32()), pa.array([True]), *(pa.array([x], pa.binary()) for x in parts)], names)
                once = np.flatnonzero(~again)
                to = (mix(least[a[once]]) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(to, kind="stable")
                once, to = once[order], to[order]
                cuts = np.append(np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]])), len(to)) if len(to) else np.zeros(1, np.int64)
                columns = [[], [], [], []]
                for i, j in zip(cuts[:-1], cuts[1:]):
                    own = once[i:j]
                    text = b"\n".join([strings[k] for k in own]) + b"\n"
                    packed = len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)
                    for column, value in zip(columns, (to[i], ids[own].tobytes(), place[own].astype(np.int32).tobytes(), packed)):
                        column.append(value)
                settled = pa.array([False] * len(columns[0]), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), settled, *(pa.array(c, pa.binary()) for c in columns[1:])], names)

    return run


def _settled(rows: pa.Table) -> list[np.ndarray]:
    """The spans that pieces of text have settled themselves: ids, first words and ends."""
    columns = zip(("ids", "starts", "packed"), (np.int64, np.int32, np.int32))
    return [np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in rows[c])]) for c, kind in columns]


def _repeats(size: int):
    """Words of a bucket's windows that have an earlier copy, and the settled spans."""

    def run(table: pa.Table) -> pa.Table:
        known = pa.table(_settled(table.filter(table["settled"])), ["id", "first", "last"])
        open_ = table.filter(pc.invert(table["settled"]))
        return pa.concat_tables([known, found_in(open_)]) if len(open_) else known

    def found_in(table: pa.Table) -> pa.Table:
        ids = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["ids"]])
        place = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table["starts"]])
        packed = [x.as_buffer() for x in table["packed"]]
        raw = b"".join(pa.decompress(x[8:], int.from_bytes(x[:8].to_pybytes(), "little"), "zstd", asbytes=True) for x in packed)
        data = np.frombuffer(raw, np.uint8)
        edges = np.flatnonzero((data == 0x20) | (data == 0x0A))
        starts = np.concatenate([[0], edges[:-1] + 1])
        hashes = window_hashes(word_hashes(data, starts, edges), size)
        before = np.concatenate([[0], np.flatnonzero(data[edges] == 0x0A) + 1])
        inside = np.ones(len(hashes), bool)
        for back in range(1, size):
            at = before[1:-1] - back
            inside[at] = False
        windows = np.flatnonzero(inside)
        found = np.sort(hashes[windows])
        twice = np.unique(found[1:][found[1:] == found[:-1]])
        if not len(twice):
            return _joined(ids[:0], place[:0], place[:0])
        spot = np.searchsorted(twice, hashes[windows])
        windows = windows[twice[np.minimum(spot, len(twice) - 1)] == hashes[windows]]
        string = np.searchsorted(before, windows, side="right") - 1
        at = place[string] + windows - before[string]
        order = np.lexsort((at, ids[string]))
        windows, at, owner = windows[order], at[order], ids[string][order]
        seen: set[bytes] = set()
        later = np.zeros(len(windows), bool)
        for i, (a, b) in enumerate(zip(starts[windows].tolist(), edges[windows + size - 1].tolist())):
            words = raw[a:b]
            if words in seen:
                later[i] = True
            else:
                seen.add(words)
        return _joined(owner[later], at[later], at[later] + size)

    def _joined(*spans: np.ndarray) -> pa.Table:
        return pa.Table.from_batches([_joined_spans(*spans)])

    return run


@F.arrow_udf(StructType().add("text", StringType()).add("n_words", LongType()).add("n_removed", LongType()))
def cut_spans(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A text's words outside the given spans, joined by single spaces."""
    for column, first, last in batches:
        kept_texts, n_words, n_removed = [], [], []
        for rows, texts in chunks(column):
            raw, starts, ends, before = _plain(texts)
            size = np.diff(before)
            spans = [(x.slice(rows.start, len(texts))) for x in (first, last)]
            counts = spans[0].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(texts)), counts)
            depth = np.zeros(before[-1] + 1, np.int32)
            np.add.at(depth, before[owner] + spans[0].flatten().to_numpy(), 1)
            np.add.at(depth, before[owner] + spans[1].flatten().to_numpy(), -1)
            cut = np.cumsum(depth)[:-1] > 0
            removed = np.concatenate([[0], np.cumsum(cut)])[before]
            removed = np.diff(removed)
            for i in range(len(texts)):
                a, b = before[i], before[i + 1]
                if removed[i] == 0:
                    kept_texts.append(raw[starts[a] : ends[b - 1]] if b > a else b"")
                else:
                    left = np.flatnonzero(np.diff(np.concatenate([[True], cut[a:b], [True]]))) + a
                    kept_texts.append(b" ".join([raw[starts[x] : ends[y - 1]] for x, y in zip(left[0::2], left[1::2])]))
            n_words.append(size)
            n_removed.append(removed)
        columns = [np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (n_words, n_removed)]
        yield pa.StructArray.from_arrays([pa.array(kept_texts, pa.binary()).cast(pa.string()), *map(pa.array, columns)], ["text", "n_words", "n_removed"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """Spans of words (``id``, ``first``, ``last`` excluded) covered by windows that occur earlier."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Super-k-mers overlap: together they are about three times as long as the texts.
    buckets = max(1, math.ceil(3 * total / BUCKET_BYTES))
    packed = rows.mapInArrow(_pack(size, buckets), _PACKED)
    return packed.groupBy("bucket").applyInArrow(_repeats(size), _SPANS)


def cut_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """Every document without the words covered by a window that starts earlier too.

    Earlier means in a document of smaller id, or before in the same one; windows are judged on
    the input. The text is replaced by the words left, joined by single spaces, and ``n_words``
    (before) and ``n_removed`` are added; other columns stay. Words are runs of characters other
    than ASCII white space, compared exactly. Null and blank texts become empty; texts shorter than a
    window keep all words. Ids are distinct integers.
    """
    spans = repeated_spans(docs, id_col, text_col, size).groupBy(F.col("id").alias("_id"))
    spans = spans.agg(F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last"))
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = docs.select(*own).join(spans, F.col(id_col) == F.col("_id"), "left").withColumn("_cut", cut_spans(text_col, "_first", "_last"))
    return joined.select(*(F.col("_cut.text").alias(c) if c == text_col else c for c in own), "_cut.n_words", "_cut.n_removed")
