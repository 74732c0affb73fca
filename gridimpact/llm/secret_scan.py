"""Secrets in texts: three patterns, and strings that look more like chance than like a name.

Two Markov models give the chance of every character after the one before it, one for random
strings and one for ordinary identifiers. Both are trained from labelled samples. A string whose
characters are far more likely under the first is reported. Everything runs as column expressions:
the only shuffle adds up pairs of characters in the samples, and the models are one small table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
"""A value given to something named like a secret; of interest from ``LEAST_VALUE`` characters on.

The look at the first letter only makes the search faster.
"""

LEAST_VALUE = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_STRING = "[0-9a-f]{32,}"

BASE_KINDS = ("assign", "access", "hex")
RANDOM = "random"

NAME_CHARACTERS = "A-Za-z0-9+/_-"
ALPHABET = 66
"""Characters of identifiers and of keys in base 64."""

CANDIDATE = f"[{NAME_CHARACTERS}]{{16,512}}={{0,2}}"
"""Strings that the models judge; a longer one is judged in parts."""

IDENTIFIER = f"[{NAME_CHARACTERS}]{{8,512}}"
"""Strings that teach the model of ordinary identifiers, unless a pattern finds them."""

LEAST_RATIO = 1.0
"""A string is reported if, per character, it is e times as probable as a random one than as an identifier, or more."""

SAMPLE_TEXTS = 20_000
"""Samples are taken from at most so many texts, chosen by a hash of their ids."""

_CODES = 128
_BLOCK = 1000


def running_totals(values: Column) -> Column:
    """The sums of the first 0, 1, 2, ... entries of an array of numbers, up to all but the last.

    Sums are built block by block, as adding one entry to an array copies it.
    """

    def totals(entries: Column) -> Column:
        return F.aggregate(entries, F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: totals(F.slice(values, at, _BLOCK)))
    before = totals(F.transform(blocks, lambda block: F.element_at(block, -1)))
    totals_by_block = F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda block, offset: F.transform(
        F.slice(block, 1, F.size(block) - 1), lambda total: total + offset))
    return F.when(F.size(values) > 0, F.flatten(totals_by_block)).otherwise(F.array().cast("array<bigint>"))


def find_all(frame: DataFrame, text_col: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column for each pattern with all its matches in the text, from left to right.

    Matches are structs of ``start`` and ``end`` (in characters, exclusive) and ``found``. Each step
    is a column of its own, so that no expression is computed again for every match.
    """

    def each(make) -> dict[str, Column]:
        return {name: made for kind, pattern in patterns.items() for name, made in make(kind, pattern).items()}

    def spans(kind: str, _) -> dict[str, Column]:
        ends = F.zip_with(f"{kind}_before", f"{kind}_steps", lambda before, step: before + step)
        return {kind: F.zip_with(ends, kind, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("found")))}

    frame = frame.withColumns(each(lambda kind, pattern: {
        kind: F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0)), f"{kind}_gaps": F.transform(F.split(text_col, pattern, -1), lambda gap: F.length(gap).cast("long"))}))
    # A match ends after all gaps and matches up to it; the last gap follows the last match.
    frame = frame.withColumns(each(lambda kind, _: {
        f"{kind}_steps": F.zip_with(F.slice(f"{kind}_gaps", F.lit(1), F.size(kind)), kind, lambda gap, match: gap + F.length(match))}))
    frame = frame.withColumns(each(lambda kind, _: {f"{kind}_before": running_totals(F.col(f"{kind}_steps"))})).withColumns(each(spans))
    return frame.drop(*(f"{kind}_{part}" for kind in patterns for part in ("gaps", "steps", "before")))


def character_pairs(string: Column) -> Column:
    """Every two neighbouring ASCII characters of a string as one number."""
    codes = F.transform(F.split(string, ""), F.ascii)
    return F.filter(F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: a * _CODES + b),
                    lambda pair: pair.isNotNull() & (pair % _CODES > 0))


def samples_from(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = SAMPLE_TEXTS) -> DataFrame:
    """Labelled samples (``string``, ``is_secret``) from at most ``most`` texts.

    What the patterns find is a secret, other identifiers in the same texts are not.
    """
    order = F.xxhash64(id_col)
    last = docs.select(order.alias("order")).orderBy("order").limit(most).agg(F.max("order")).first()[0]
    text = F.col(text_col)
    values = F.transform(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)), lambda v: F.when(F.length(v) >= LEAST_VALUE, v))
    secrets = F.array_compact(F.concat(values, *(F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in (ACCESS_KEY, HEX_STRING))))
    others = F.regexp_extract_all(F.regexp_replace(text, f"{ASSIGNED}|{ACCESS_KEY}|{HEX_STRING}", " "), F.lit(IDENTIFIER), F.lit(0))

    def labelled(strings: Column, is_secret: bool) -> Column:
        return F.transform(strings, lambda s: F.struct(s.alias("string"), F.lit(is_secret).alias("is_secret")))

    return docs.where((order <= last) & text.isNotNull()).select(F.inline(F.concat(labelled(secrets, True), labelled(others, False))))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of a random string to an identifier for every pair of characters.

    Samples count as written and in capitals. Random strings can be of a kind that no sample shows,
    so half of their model is the uniform one. Without samples of a kind its model is uniform.
    """
    both = samples.select("is_secret", F.explode(F.array("string", F.upper("string"))).alias("string"))
    counts = both.select("is_secret", F.explode(character_pairs(F.col("string"))).alias("pair")).groupBy("is_secret", "pair").count().collect()
    seen, before = {}, {}
    for row in counts:
        seen[row.is_secret, row.pair] = row["count"]
        before[row.is_secret, row.pair // _CODES] = before.get((row.is_secret, row.pair // _CODES), 0) + row["count"]

    def chance(is_secret: bool, pair: int) -> float:
        return (seen.get((is_secret, pair), 0) + 0.5) / (before.get((is_secret, pair // _CODES), 0) + 0.5 * ALPHABET)

    return [math.log((chance(True, pair) + 1 / ALPHABET) / 2 / chance(False, pair)) for pair in range(_CODES * _CODES)]


def _written(spans: Column) -> Column:
    """Spans as text, by start, then by the order of their kinds."""
    kinds = F.array(*map(F.lit, (*BASE_KINDS, RANDOM)))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, ratios: Sequence[float], id_col: str = "doc_id", text_col: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Secrets in every text, one row per row of ``docs``.

    Returns the id; ``n_assign``, ``n_access`` and ``n_hex``, the matches of each pattern;
    ``base_spans``, these as ``kind:start:end`` joined by commas; and ``spans``, which adds the
    strings that the models find, of kind ``random``, also where they lie in a pattern's match.
    Positions count characters. Null and empty texts have no secrets. Other columns are ignored.
    """
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")

    def is_random(match: Column) -> Column:
        total = F.aggregate(character_pairs(match["found"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        return total >= least_ratio * (F.length(match["found"]) - 1)

    def is_long(match: Column) -> Column:
        return F.length(F.regexp_extract(match["found"], ASSIGNED, 1)) >= LEAST_VALUE

    def spans(matches: Column, kind: int) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    matches = find_all(texts, "_text", dict(zip((*BASE_KINDS, RANDOM), (ASSIGNED, ACCESS_KEY, HEX_STRING, CANDIDATE))))
    kept = {"assign": F.filter("assign", is_long), RANDOM: F.filter(RANDOM, is_random)}
    found = matches.select("_id", *(spans(kept.get(kind, F.col(kind)), i + 1).alias(kind) for i, kind in enumerate((*BASE_KINDS, RANDOM))))
    base = F.concat(*BASE_KINDS)
    return found.select(F.col("_id").alias(id_col), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
                        _written(base).alias("base_spans"), _written(F.concat(base, RANDOM)).alias("spans"))
