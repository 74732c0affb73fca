"""Which tokens of two tokenizers cover the same text, counted over a corpus.

Both tokenizers cut the same bytes. Where both end a token, a group ends, and all tokens of one
side in a group are linked to all of the other. Most groups hold one token of each side with the
same bytes: for these, an array from every id of the first tokenizer to the id with the same bytes
makes the pair known from one id, and documents are counted in vectors as long as the vocabulary.
Only the pairs of other groups are counted by shuffle.

To give each document the counts of its links, the vectors and the pairs in the most documents are
sent to all tasks. Few pairs can be in many documents, so the bound on their number holds for every
corpus; the remaining pairs are joined by shuffle, and none of them is in enough documents to slow
a task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridimpact.llm.byte_pairs import ByteEncoder, read_vocabulary
from gridimpact.llm.text import HashTable, counted, sums_by_text
from gridimpact.session import fresh_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

CHUNK_BYTES = 1_000_000
"""Texts are aligned together until they have so many bytes; a longer text is aligned alone."""

FREQUENT_PAIRS = 500_000
"""At most so many pairs are sent to all tasks."""

PIECE_IDS = 1 << 20
"""A pair is one number: the first id times this, plus the second."""

_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same array<int>, same_n array<long>, pairs array<long>, pairs_n array<long>"
_TOTALS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Aligner:
    """Groups of tokens for some texts at once. Made once per task from the two vocabularies."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        import sentencepiece

        self.encode_a = ByteEncoder(ranks).encode
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_b = pieces.encode
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, pieces.id_to_piece(i)) for i in range(len(pieces)))]
        # A byte has a piece of its own only where no ordinary piece is that byte.
        ids = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i))]
        same = {self.bytes_b[i]: i for i in sorted(ids, key=pieces.is_byte, reverse=True)}
        self.same = np.array([same.get(token, -1) for token in self.bytes_a])
        self.length_a, self.length_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Every id as text, once for inside a list and once for its end.
        self.text_a = np.array([f"{i}{end}" for end in ",|" for i in range(len(self.bytes_a))], object)
        self.text_b = np.array([f"{i}{end}" for end in ",;" for i in range(len(self.bytes_b))], object)

    def encoded(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both tokenizers; none if there is no text or they don't keep all of its bytes."""
        if text:
            a, b = self.encode_a(" " + text), self.encode_b(text)
            whole = (" " + text).encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                return np.array(a, np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
        """Columns n_a to groups_sha256 and the links of every text, from its encoded forms."""
        a, b = (np.concatenate([t[side] for t in texts]) for side in (0, 1))
        until_a, until_b = (np.cumsum([0, *(len(t[side]) for t in texts)]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        is_end_a, is_end_b = (np.zeros((ends_a[-1] if len(a) else 0) + 1, bool) for _ in "ab")
        is_end_a[ends_a], is_end_b[ends_b] = True, True
        last_a, last_b = is_end_b[ends_a], is_end_a[ends_b]  # the last tokens of their groups
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        text_of = np.repeat(np.arange(len(texts)), np.diff(until_a))[last_a]
        size_a, size_b = np.bincount(group_a, minlength=len(text_of)), np.bincount(group_b, minlength=len(text_of))
        bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))

        # Tokens in writing order: a group's first side, then its second.
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = self.text_a[a + last_a * len(self.bytes_a)]
        written[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = self.text_b[b + last_b * len(self.bytes_b)]
        written, at = written.tolist(), until_a + until_b
        digests = [hashlib.sha256("".join(written[s:e])[:-1].encode()).hexdigest() if e > s else "" for s, e in zip(at, at[1:])]

        alone = (size_a == 1) & (size_b == 1)
        first_a, first_b = a[last_a], b[last_b]
        plain = alone & (self.same[first_a] == first_b)
        pair_text, pair, times = self._pairs(a, b, group_a, group_b, ~plain, text_of)
        is_same = self.same[pair // PIECE_IDS] == pair % PIECE_IDS
        same = self._per_text(np.concatenate([text_of[plain], pair_text[is_same]]), np.concatenate([first_a[plain], pair[is_same] // PIECE_IDS]),
                              np.concatenate([np.ones(plain.sum(), np.int64), times[is_same]]), len(texts), np.int32)
        other = self._per_text(pair_text[~is_same], pair[~is_same], times[~is_same], len(texts), np.int64)
        numbers = [np.diff(until_a), np.diff(until_b), np.diff(bounds), sums_by_text(size_a * size_b, bounds)]
        return [*map(pa.array, numbers), pa.array(digests, pa.string()), *same, *other]

    @staticmethod
    def _pairs(a, b, group_a, group_b, wanted, text_of) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links for the distinct ids of both sides in each wanted group."""
        sides = []
        for ids, groups in ((a, group_a), (b, group_b)):
            chosen = wanted[groups]
            keys, n = counted(groups[chosen] * PIECE_IDS + ids[chosen])
            sides.append((keys // PIECE_IDS, keys % PIECE_IDS, n))
        (group, first, n_first), (other_group, second, n_second) = sides
        start = np.searchsorted(other_group, group)
        many = np.searchsorted(other_group, group, "right") - start
        left = np.repeat(np.arange(len(group)), many)
        right = np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(start, many)
        return text_of[group[left]], first[left] * PIECE_IDS + second[right], n_first[left] * n_second[right]

    @staticmethod
    def _per_text(text, values, times, n_texts, kind) -> tuple[pa.Array, pa.Array]:
        """Distinct values of every text, and their times added up, as two list columns."""
        order = np.lexsort((values, text))
        text, values, times = text[order], values[order], times[order]
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (values[1:] != values[:-1])])) if len(text) else np.zeros(0, np.int64)
        offsets = pa.array(np.searchsorted(text[new], np.arange(n_texts + 1)).astype(np.int32))
        totals = np.add.reduceat(times, new) if len(new) else times
        return pa.ListArray.from_arrays(offsets, pa.array(values[new].astype(kind))), pa.ListArray.from_arrays(offsets, pa.array(totals))


def _vocabulary_counts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(size, np.int64)
        for batch in batches:
            docs += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        ids = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(docs[ids])], ["a", "docs"])

    return run


def align_tokens(docs: DataFrame, vocabulary: str | None = None, model: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a sentence-piece model (B) in every text.

    Paths default to the files in the folder TOKENIZER_DIR. Returns one row per row of ``docs``: its
    id; ``n_a``, ``n_b`` and ``n_groups``; ``n_links``, the pairs of A and B tokens in one group;
    ``n_best``, the links whose pair is in as many texts as any pair of that A id; ``count_sum``,
    the number of texts with the same pair, over all links; and ``groups_sha256``, a digest of
    ``a1,a2|b1;a3|b2`` with the ids of all groups. Null and empty texts, and texts whose bytes one
    of the tokenizers changes, have no tokens, zeros and no digest. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    ranks = read_vocabulary(vocabulary or os.path.join(folder, BYTE_FILE))
    with open(model or os.path.join(folder, PIECE_FILE), "rb") as file:
        shared = spark.sparkContext.broadcast((ranks, file.read()))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        names = ["_id", "_row", *(field.split()[0] for field in _COLUMNS.split(", "))]
        for batch in batches:
            texts, size, start = [], 0, 0
            for i, text in enumerate(batch.column(2)):
                texts.append(aligner.encoded(text.as_py()))
                size += len(texts[-1][0]) * 4
                if size >= CHUNK_BYTES or i + 1 == len(batch):
                    rows = [batch.column(c).slice(start, len(texts)) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*rows, *aligner.align(texts)], names)
                    texts, size, start = [], 0, i + 1

    # Tokens are found once and kept; the row number stays the same from here on.
    kept = fresh_dir(spark, "token-links")
    numbered = docs.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), F.col(text_col).alias("_text"))
    numbered.mapInArrow(links, f"_id {docs.schema[id_col].dataType.simpleString()}, _row long, {_COLUMNS}").write.parquet(f"{kept}/links")
    found = spark.read.parquet(f"{kept}/links")

    size = max(ranks.values()) + 1
    same = found.select("same").mapInArrow(_vocabulary_counts(size), "a long, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))
    other = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = same.select("a", F.lit(-1).cast("long").alias("pair"), "docs").unionByName(other.select(F.expr(f"pair div {PIECE_IDS}").alias("a"), "pair", "docs"))
    counts = counts.withColumn("is_best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))
    counts.write.parquet(f"{kept}/counts")
    counts = spark.read.parquet(f"{kept}/counts")
    total = counts.where("pair >= 0").agg(F.sum("docs")).first()[0] or 0
    # Fewer than `frequent_pairs` pairs can be in more texts than this.
    often = total // frequent_pairs
    known = counts.where((F.col("pair") < 0) | (F.col("docs") > often)).toArrow()
    a, pair, n, best = (known[c].to_numpy() for c in ("a", "pair", "docs", "is_best"))
    of_id = np.zeros((2, size), np.int64)
    of_id[:, a[pair < 0]] = n[pair < 0], best[pair < 0]
    # Count and mark in one number, so that a pair is looked up once.
    frequent = spark.sparkContext.broadcast((of_id, pair[pair >= 0].astype(np.uint64), (n * 2 + best)[pair >= 0]))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (docs_of, best_of), keys, values = frequent.value
        table = HashTable(keys, values, -1)
        for batch in batches:
            same, same_n, pairs, pairs_n = (batch.column(c).flatten().to_numpy() for c in range(1, 5))
            of_same, of_pairs = (np.append(0, np.cumsum(batch.column(c).value_lengths().to_numpy())) for c in (1, 3))
            value = table[pairs.astype(np.uint64)]
            rare = value < 0
            value = np.where(rare, 0, value)
            n_best = sums_by_text(best_of[same] * same_n, of_same) + sums_by_text((value & 1) * pairs_n, of_pairs)
            count_sum = sums_by_text(docs_of[same] * same_n, of_same) + sums_by_text((value >> 1) * pairs_n, of_pairs)
            left = pa.array(np.append(0, np.cumsum(rare))[of_pairs].astype(np.int32))
            rest = [pa.ListArray.from_arrays(left, pa.array(x[rare])) for x in (pairs, pairs_n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_best), pa.array(count_sum), *rest], ["_row", "n_best", "count_sum", "pairs", "pairs_n"])

    sums = found.select("_row", "same", "same_n", "pairs", "pairs_n").mapInArrow(totals, "_row long, n_best long, count_sum long, pairs array<long>, pairs_n array<long>")
    sums.write.parquet(f"{kept}/sums")
    sums = spark.read.parquet(f"{kept}/sums")
    rare = sums.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pairs_n").alias("times")))).join(
        counts.where((F.col("pair") >= 0) & (F.col("docs") <= often)), "pair")
    rare = rare.select("_row", (F.col("times") * F.col("is_best").cast("long")).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum"))
    parts = found.select("_row", "_id", *_TOTALS[:4], "groups_sha256").unionByName(sums.select("_row", "n_best", "count_sum"), allowMissingColumns=True)
    totals_by_row = parts.unionByName(rare, allowMissingColumns=True).groupBy("_row").agg(
        F.max("_id").alias(id_col), *(F.sum(c).alias(c) for c in _TOTALS), F.max("groups_sha256").alias("groups_sha256"))
    return totals_by_row.drop("_row")
