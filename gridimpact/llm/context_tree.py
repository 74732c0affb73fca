"""Code length of texts under a context-tree weighting model learned from part of them.

A text is its lower-cased words, each followed by one space and the last by a line feed. Every
byte is coded as eight binary choices. For each choice and each context of 0 to ``depth``
preceding bytes the model keeps a Krichevsky-Trofimov estimate, and weighs the estimates of all
depths by how well each context, against its longer ones, coded the training texts. A context
that training never saw at a choice passes the choice on to the next shorter one.

The texts are worked on in blocks. Each block asks for the byte strings and words that it holds;
equal ones of all blocks meet by the three bytes that precede the predicted one, so each part of the
tree is counted and weighed by itself, and answers every block with the scores of its strings. Only
the levels above meet on the driver: choices behind the pairs of bytes that texts have, a few million
at most as UTF-8 allows no more. The model is never in one place, and the work grows in step with the
corpus. However common three bytes are, no task holds the strings of more than ``PART_BYTES`` of text:
counts merge part by part, and each part gets its own answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.llm.text import CHUNK_BYTES, LOWER, WHITE, HashTable, Texts, chunks, counted, sums_by_text, word_hashes
from gridimpact.session import cut_lineage

DEPTH = 6
"""Bytes of context. Seven, the most that a 64-bit key holds beside the byte itself, score a little
better, but take about 1.5 times the disk and several times the processor time."""

BLOCK_BYTES = 32_000_000
"""Texts of a block, in bytes; a longer text is a block of its own."""

BLOCK_ENTRIES = 2_500_000
"""A block also ends when it holds this many different strings."""

PENDING = 1_000_000
"""Counts that wait in memory before they are merged with those before them."""

SHARD_BYTES = 4_000_000
"""Bytes of text for every shard of the model, up to ``MAX_SHARDS``: a block asks each shard once."""

MAX_SHARDS = 4096
PART_BYTES = 8_000_000_000
PARTS_TOGETHER = 16

STRINGS, WORDS, TEXTS = 0, 1, 2
_ASKED = "block long, kind int, shard int, keys binary, counts binary"
_COUNTED = "kind int, shard int, part int, keys binary, counts binary, total long, known long"
_ANSWERED = "block long, kind int, keys binary, found binary"


def byte_stream(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coded bytes of all texts, and the number of them before each text."""
    data = LOWER[texts.data]
    keep = ~WHITE[data]
    keep[ends] = True
    data[ends] = 0x20
    words = texts.words_before(starts)
    some = words[1:] > words[:-1]
    data[ends[words[1:][some] - 1]] = 0x0A
    keep[texts.ends[~some]] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], before[np.append(texts.starts, len(data))]


def context_strings(stream: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """Each byte behind its context: nearest preceding byte first (highest), the byte itself last.

    Before a text's first byte the context is made of line feeds.
    """
    out = stream.astype(np.uint64)
    for back in range(1, depth + 1):
        shifted = np.empty(len(stream), np.uint64)
        shifted[back:] = stream[:-back]
        shifted[:back] = 0x0A
        for i in range(back):
            at = bounds[:-1] + i
            shifted[at[at < bounds[1:]]] = 0x0A
        out |= shifted << np.uint64(8 * (depth + 1 - back))
    return out


def _coded(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings and words of all texts, each with their number before every text."""
    starts, ends = texts.word_spans()
    stream, bounds = byte_stream(texts, starts, ends)
    return context_strings(stream, bounds, depth), bounds, word_hashes(LOWER[texts.data], starts, ends), texts.words_before(starts)


def merge_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    every, weights = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, weights = every[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
    return every[first], np.add.reduceat(weights, first) if len(first) else weights


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of equal bytes: sorted keys share their high bytes, counts are mostly small."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def _unpacked(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of one row after the other."""
    for keys, counts in zip(rows["keys"], rows["counts"]):
        yield _unpack(keys.as_py()), _unpack(counts.as_py(), np.int64)


def _asked(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, depth: int, shards: int) -> pa.RecordBatch:
    """One row for every shard that knows some of the keys."""
    by = keys >> np.uint64(8 * (depth - 2)) if kind == STRINGS else keys
    of = (by * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(shards)
    order = np.argsort(of, kind="stable")
    shards, keys, counts = of[order], keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]])) if len(shards) else np.zeros(0, np.int64)
    ends = np.append(first[1:], len(shards))
    return _rows(
        np.full(len(first), block),
        np.full(len(first), kind),
        shards[first],
        [_pack(keys[a:b]) for a, b in zip(first, ends)],
        [_pack(counts[a:b]) for a, b in zip(first, ends)],
    )


def _rows(blocks, kinds, shards, keys: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(blocks, pa.int64()), pa.array(kinds, pa.int32()), pa.array(np.asarray(shards, np.int32)), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "kind", "shard", "keys", "counts"])


def _stored(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for batch in batches:
            out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _blocks(depth: int, shards: int, block_bytes: int):
    """Puts a task's texts into blocks, each with its byte strings and words; those of texts not learned from count 0."""

    def ended(block: int, texts: list[pa.RecordBatch], held: dict) -> Iterator[pa.RecordBatch]:
        yield _rows([block], [TEXTS], [0], [_stored(texts)], [b""])
        for kind, lists in held.items():
            yield _asked(block, kind, *merge_counts(*lists), depth, shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        kept, size, held = [], 0, {STRINGS: ([], []), WORDS: ([], [])}
        for batch in batches:
            learns = batch.column("learns").to_numpy(zero_copy_only=False)
            for rows, texts in chunks(batch.column("text"), min(CHUNK_BYTES, block_bytes)):
                strings, bounds, words, by_text = _coded(texts, depth)
                for kind, found, sizes in ((STRINGS, strings, np.diff(bounds)), (WORDS, words, np.diff(by_text))):
                    own = np.repeat(learns[rows], sizes)
                    for part, weight in ((found[own], 1), (found[~own], 0)):
                        keys, counts = counted(part)
                        held[kind][0].append(keys)
                        held[kind][1].append(counts * weight)
                kept.append(batch.select(["id", "text"]).slice(rows.start, len(texts)))
                size += len(texts.data)
                full = size >= block_bytes
                for kind, (keys, _) in held.items():
                    if sum(map(len, keys[1:])) > PENDING:
                        held[kind] = tuple([x] for x in merge_counts(*held[kind]))
                        full = full or len(held[kind][0][0]) > BLOCK_ENTRIES
                if full:
                    yield from ended(block, kept, held)
                    block += 1
                    kept, size, held = [], 0, {STRINGS: ([], []), WORDS: ([], [])}
        if kept:
            yield from ended(block, kept, held)

    return run


def _merge(table: pa.Table) -> pa.Table:
    """Counts of one shard over the blocks of a part."""
    held = [], []
    for found in _unpacked(table):
        for values, new in zip(held, found):
            values.append(new)
        if sum(map(len, held[0][1:])) > len(held[0][0]) + PENDING:
            held = tuple([x] for x in merge_counts(*held))
    keys, counts = merge_counts(*held)
    columns = {"keys": pa.array([_pack(keys)], pa.binary()), "counts": pa.array([_pack(counts)], pa.binary())}
    return pa.table({**{c: table[c][:1] for c in ("kind", "shard", "part")}, **columns, "total": [int(counts.sum())], "known": [int(np.count_nonzero(counts))]})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log(gamma(x)) for x > 0 by Stirling's series from x + 8."""
    below = np.ones_like(x)
    for i in range(8):
        below *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(below)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _weighed(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the mixed node, and the weight that its own estimate now has."""
    both = np.logaddexp(own, longer) + np.log(0.5)
    return both, np.exp(own + np.log(0.5) - both)


class Subtrees:
    """The part of the tree below contexts of three bytes, for sorted strings and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int):
        self.keys, self.depth, self.levels = keys, depth, []
        for d in range(depth, 2, -1):
            shift = np.uint64(8 * (depth - d))
            short = (keys >> np.uint64(8) >> shift << np.uint64(8)) | (keys & np.uint64(255))
            here, to = np.unique(short, return_inverse=True) if d < depth else (keys, np.arange(len(keys)))
            self.levels.append((here, to, np.bincount(to, counts, len(here))))

    def choices(self, bit: int):
        """For one of the eight choices: the strings' nodes and, by depth from the longest context,
        zeros, ones and the own weight of each node; last the nodes of three bytes and their log probability."""
        deeper, out = None, []
        for here, to, counts in self.levels:
            nodes = here >> np.uint64(8 - bit)
            new = np.concatenate([[True], nodes[1:] != nodes[:-1]])
            at = np.cumsum(new) - 1
            is_one = (here >> np.uint64(7 - bit)) & np.uint64(1) == 1
            ones = np.bincount(at, counts * is_one, at[-1] + 1)
            zeros = np.bincount(at, counts, at[-1] + 1) - ones
            log_p, weight = log_kt(zeros, ones), None
            mine = at[to]
            if deeper is not None:
                first, below = deeper
                log_p, weight = _weighed(log_p, np.bincount(mine[first], below, len(zeros)))
            # One string of every node, to find the node of the next shorter context.
            first = np.empty(len(zeros), np.int64)
            first[mine] = np.arange(len(mine))
            out.append((mine, zeros, ones, weight))
            deeper = first, log_p
        return out, nodes[new], deeper[1]


def _top_sums(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in _unpacked(batch):
                if not len(keys):
                    continue
                tree = Subtrees(keys, counts, depth)
                for bit in range(8):
                    levels, nodes, log_p = tree.choices(bit)
                    _, zeros, ones, _ = levels[-1]
                    # node: three context bytes, then the bits of the byte chosen so far
                    near = nodes >> np.uint64(bit + 8)
                    path = (nodes & np.uint64((1 << bit) - 1)) | np.uint64(1 << bit)
                    columns = [pa.array(x.astype(np.int32)) for x in (near, path)] + [pa.array(x.astype(np.float64)) for x in (log_p, zeros, ones)]
                    yield pa.RecordBatch.from_arrays(columns, ["near", "path", "log_p", "zeros", "ones"])

    return run


class Top:
    """Nodes of no context byte, of one and of two, from the sums over contexts of three.

    ``near`` holds the two nearest bytes, the last one highest; ``path`` the bits chosen so far.
    """

    def __init__(self, rows: pa.Table):
        nodes = rows["near"].to_numpy().astype(np.int64) << 8 | rows["path"].to_numpy()
        order = np.argsort(nodes)
        self.nodes = nodes[order]
        below, zeros, ones = (rows[c].to_numpy()[order] for c in ("log_p", "zeros", "ones"))
        two_bytes, weight = _weighed(log_kt(zeros, ones), below)
        self.pairs = zeros, ones, weight
        one = (self.nodes >> 16) << 8 | self.nodes & 255
        below, zeros, ones = (np.bincount(one, x, 1 << 16) for x in (two_bytes, zeros, ones))
        one_byte, weight = _weighed(log_kt(zeros, ones), below)
        one_byte[zeros + ones == 0] = 0
        self.singles = zeros, ones, weight
        below, zeros, ones = (x.reshape(256, 256).sum(0) for x in (one_byte, zeros, ones))
        self.root = zeros, ones, _weighed(log_kt(zeros, ones), below)[1]

    def levels(self, near: np.ndarray, path: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Zeros, ones and own weight of the nodes behind two bytes, one and none."""
        at = np.searchsorted(self.nodes, near << 8 | path)
        for table, of in ((self.pairs, at), (self.singles, near >> 8 << 8 | path), (self.root, path)):
            yield [x[of] for x in table]


def _blend(longer, zeros, ones, weight, bit_is_one):
    """The estimate for the coded bit, mixed with that of the longer context where there is one."""
    seen = zeros + ones
    own = (np.where(bit_is_one, ones, zeros) + 0.5) / (seen + 1)
    mixed = own if longer is None else np.where(np.isnan(longer), own, weight * own + (1 - weight) * longer)
    return np.where(seen > 0, mixed, np.nan)


def string_scores(keys: np.ndarray, counts: np.ndarray, depth: int, top: Top) -> np.ndarray:
    """log10 probability of every string's last byte behind its context."""
    total = np.zeros(len(keys))
    if not len(keys):
        return total
    tree, near = Subtrees(keys, counts, depth), (keys >> np.uint64(8 * (depth - 1))).astype(np.int64)
    for bit in range(8):
        is_one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
        path = ((keys & np.uint64(255)) >> np.uint64(8 - bit)).astype(np.int64) | 1 << bit
        chance = None
        for nodes, zeros, ones, weight in tree.choices(bit)[0]:
            chance = _blend(chance, zeros[nodes], ones[nodes], None if weight is None else weight[nodes], is_one)
        for zeros, ones, weight in top.levels(near, path):
            chance = _blend(chance, zeros, ones, weight, is_one)
        total += np.log10(np.where(np.isnan(chance), 0.5, chance))
    return total


def _answers(depth: int, top: Top):
    """Tells every block the scores of its strings and the counts of its words."""

    def run(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, values = next(_unpacked(known))
        if known["kind"][0].as_py() == STRINGS:
            values = string_scores(keys, values, depth, top).astype(np.float32)
        found = [_pack(values[np.searchsorted(keys, wanted)]) for wanted, _ in _unpacked(asked)]
        return asked.select(["block", "kind", "keys"]).append_column("found", pa.array(found, pa.binary()))

    return run


def _table(answers: pa.Table, kind: int, values: type) -> HashTable:
    rows = [(_unpack(k.as_py()), _unpack(v.as_py(), values)) for of, k, v in zip(answers["kind"], answers["keys"], answers["found"]) if of.as_py() == kind]
    keys, found = zip((np.zeros(0, np.uint64), np.zeros(0, values)), *rows)
    return HashTable(np.concatenate(keys), np.concatenate(found), 0)


def _score(depth: int):
    """Scores the texts of one block."""

    def run(stored: pa.Table, answers: pa.Table) -> pa.Table:
        score_of, count_of, out = _table(answers, STRINGS, np.float32), _table(answers, WORDS, np.int64), []
        for batch in pa.ipc.open_stream(stored["keys"][0].as_py()):
            for rows, texts in chunks(batch.column("text")):
                strings, bounds, words, by_text = _coded(texts, depth)
                scores, counts = score_of[strings].astype(np.float64), count_of[words]
                columns = [
                    batch.column("id").slice(rows.start, len(texts)),
                    pa.array(np.diff(by_text) + 1),
                    pa.array(np.diff(bounds)),
                    pa.array(sums_by_text((counts > 0).astype(np.int64), by_text)),
                    pa.array(sums_by_text(np.log10(counts + 1.0), by_text)),
                    pa.array(sums_by_text(scores, bounds)),
                ]
                out.append(pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_bytes", "n_known", "log_counts", "score"]))
        return pa.Table.from_batches(out)

    return run


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH, block_bytes: int = BLOCK_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """Score every text with a model learned from the rows where ``learns`` is true.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_bytes`` coded,
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` (log10 probability
    under add-one word frequencies), ``score`` (under the context tree) and ``bits_per_byte``.
    A null or blank text is its end alone. Repeated ids keep a row each. Other columns are
    ignored. An empty table gives no rows; with no training text at all every bit has
    probability one half. ``depth`` is 3 to 7.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, parts = min(MAX_SHARDS, 1 + size // SHARD_BYTES), 1 + size // part_bytes
    blocks = cut_lineage(rows.mapInArrow(_blocks(depth, shards, block_bytes), _ASKED))
    asked = blocks.where(F.col("kind") != TEXTS).withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int"))
    known, left = cut_lineage(asked.groupBy("kind", "shard", "part").applyInArrow(_merge, _COUNTED)), parts
    while left > 1:
        left = math.ceil(left / PARTS_TOGETHER)
        known = cut_lineage(known.withColumn("part", F.col("part") % left).groupBy("kind", "shard", "part").applyInArrow(_merge, _COUNTED))
    sums = known.where(F.col("kind") == STRINGS).select("keys", "counts").mapInArrow(_top_sums(depth), "near int, path int, log_p double, zeros double, ones double")
    top = Top(sums.groupBy("near", "path").agg(*(F.sum(c).alias(c) for c in ("log_p", "zeros", "ones"))).toArrow())
    place = ["kind", "shard", "part"]
    to_parts = known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    answers = asked.groupBy(*place).cogroup(to_parts.groupBy(*place)).applyInArrow(_answers(depth, top), _ANSWERED)
    out = blocks.where(F.col("kind") == TEXTS).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(depth), f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, n_bytes long, n_known long, log_counts double, score double"
    )
    # The end of a text is one more token, seen once in every training text.
    n_learned = rows.where("learns").count()
    words = known.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("known")).first()
    tokens, distinct = (words[0] or 0) + n_learned, (words[1] or 0) + (n_learned > 0)
    base = F.col("log_counts") + float(np.log10(n_learned + 1.0)) - F.col("n_tokens") * float(np.log10(max(1, tokens + distinct + 1)))
    return out.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_bytes",
        (F.col("n_known") + int(n_learned > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
