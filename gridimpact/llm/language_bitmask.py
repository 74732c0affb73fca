"""Language identification with one bit-sliced Bloom filter for all languages.

Each position of the filter holds a bit mask of languages. An n-gram's mask is the AND of the
masks at its positions, so one lookup tells all languages that contain it. A text's hits are
counted per language, less the hits expected by chance from how full that language's slice is,
and the language with most wins.

A language contains an n-gram that makes up at least ``MIN_RATE`` of its n-grams and is no more
than ``MAX_RATIO`` times rarer there than where it is commonest. That keeps stray foreign words
out however long the corpus, and bounds the filter: no language has over 1 / MIN_RATE entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridimpact.llm.context_tree import byte_stream, merge_counts
from gridimpact.llm.text import Texts, chunks, counted, mix, sums_by_text

GRAM = 4
"""Bytes of an n-gram of lower-cased text, in which one space parts words."""

MIN_RATE = 1e-5
MAX_RATIO = 8
PROBES = 2
POSITIONS_PER_ENTRY = 16
UNDETERMINED = "und"


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams inside every text, and the number of them before each text."""
    stream, bounds = byte_stream(texts, *texts.word_spans())
    # Accented capitals of Latin-1 differ from their small letters by one bit of the second byte.
    capital = np.zeros(len(stream), np.uint8)
    capital[1:] = (stream[:-1] == 0xC3) & (stream[1:] >= 0x80) & (stream[1:] <= 0x9E) & (stream[1:] != 0x97)
    stream = stream + capital * np.uint8(0x20)
    grams, inside = np.zeros(len(stream), np.uint64), np.ones(len(stream), bool)
    for i in range(GRAM):
        grams[: max(0, len(stream) - i)] |= stream[i:].astype(np.uint64) << np.uint64(8 * i)
        at = bounds[1:] - i
        inside[at[(at >= bounds[:-1]) & (i > 0)]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    return grams[inside], before[bounds]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of a task's texts by language."""
    held: dict[str, tuple[list, list]] = {}
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        codes = lang.indices.to_numpy()
        for rows, texts in chunks(batch.column("text")):
            grams, bounds = _grams(texts)
            tagged = grams | (np.repeat(codes[rows], np.diff(bounds)).astype(np.uint64) << np.uint64(8 * GRAM))
            keys, counts = counted(tagged)
            owner = keys >> np.uint64(8 * GRAM)
            for code in np.unique(owner):
                own = owner == code
                lists = held.setdefault(lang.dictionary[int(code)].as_py(), ([], []))
                lists[0].append(keys[own] & np.uint64((1 << 8 * GRAM) - 1))
                lists[1].append(counts[own])
                if len(lists[0]) > 16:
                    lists[0][:], lists[1][:] = ([x] for x in merge_counts(*lists))
    for name, lists in held.items():
        keys, counts = merge_counts(*lists)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


class LanguageFilter:
    """The filter with its languages in order of preference; built from (gram, language numbers)."""

    def __init__(self, languages: list[str], grams: np.ndarray, owners: np.ndarray):
        self.languages = languages
        size = 1 << max(10, int(len(np.unique(grams)) * POSITIONS_PER_ENTRY).bit_length())
        self.bits = size - 1
        self.masks = np.zeros((-(-len(languages) // 8), size), np.uint8)
        for at in self._positions(grams.astype(np.uint64)):
            np.bitwise_or.at(self.masks, (owners // 8, at), (1 << owners % 8).astype(np.uint8))
        filled = [float(((self.masks[i // 8] >> i % 8) & 1).mean()) for i in range(len(languages))]
        self.chance = np.array(filled) ** PROBES

    def _positions(self, grams: np.ndarray) -> list[np.ndarray]:
        h = mix(grams + np.uint64(1))
        return [((h >> np.uint64(32 * i)) & np.uint64(self.bits)).astype(np.int64) for i in range(PROBES)]

    def hits(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams that the language contains, without chance hits."""
        at = self._positions(grams)
        n = np.maximum(1, np.diff(bounds))
        out = np.empty((len(bounds) - 1, len(self.languages)))
        for plane, masks in enumerate(self.masks):
            found = masks[at[0]]
            for more in at[1:]:
                found &= masks[more]
            for i in range(8 * plane, min(8 * plane + 8, len(self.languages))):
                share = sums_by_text(((found >> np.uint8(i % 8)) & 1).astype(np.int64), bounds) / n
                out[:, i] = (share - self.chance[i]) / (1 - self.chance[i])
        return np.clip(out, 0, 1)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Count the n-grams of all rows with a language and build the filter from the bounded rest."""
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = {r[0]: r[1] for r in counts.groupBy("lang").agg(F.sum("n")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    if not languages:
        return LanguageFilter([], np.zeros(0, np.int64), np.zeros(0, np.int64))
    number = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i)))
    total = F.create_map(*(F.lit(x) for name in languages for x in (name, float(totals[name]))))
    rates = counts.select("gram", number[F.col("lang")].alias("owner"), (F.col("n") / total[F.col("lang")]).alias("rate")).where(F.col("rate") >= MIN_RATE)
    # At most one row a language meets for an n-gram.
    sets = rates.groupBy("gram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("owner", "rate")).alias("owners"))
    members = sets.select("gram", "top", F.inline("owners")).where(F.col("rate") * MAX_RATIO >= F.col("top")).select("gram", "owner").toArrow()
    return LanguageFilter(languages, members["gram"].to_numpy(), members["owner"].to_numpy().astype(np.int64))


def identify(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` to every row, from the whole text alone.

    The score is the share of the text's n-grams that the language contains. A text that is null
    or has no letter is ``und`` with score 0. A text with letters but no known n-gram gets the
    language with most training text and score 0; with nothing learned, all are ``und``. Equal
    hits go to the language with more training text. Other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        names = pa.array(known.languages, pa.string())
        for column in batches:
            best, score = np.zeros(len(column), np.int32), np.zeros(len(column))
            for rows, piece in chunks(column):
                hits = known.hits(*_grams(piece))
                best[rows] = hits.argmax(1)
                score[rows] = hits.max(1)
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    lettered: Column = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("lang_score", F.lit(0.0))
    guessed = docs.withColumn("_guess", guess(F.col(text_col))).withColumn("_lettered", lettered)
    return (
        guessed.withColumn("lang_pred", F.when(F.col("_lettered"), F.col("_guess.lang")).otherwise(UNDETERMINED))
        .withColumn("lang_score", F.when(F.col("_lettered"), F.col("_guess.score")).otherwise(0.0))
        .drop("_guess", "_lettered")
    )
