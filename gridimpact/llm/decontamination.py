"""Find benchmark questions in documents, also with their numbers, names and units changed.

Words become templates: a number, a unit after a number, and a capitalised word (a name, or the
start of a sentence) turn into typed placeholders. A name of several words is one word here, so it can
change into one of any length. Windows of template words are hash-joined with those of the
benchmark. A match counts if the placeholders fit one consistent change: wherever the question
repeats a value, the document repeats one too.

Windows start at every word of documents and questions, so any shared passage of ``WINDOW`` words or
more is found. A shorter question is one window of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridimpact.session import bounded_broadcast, cut_lineage

WINDOW = 9
BROADCAST_WINDOWS = 500_000
BROADCAST_IDS = 5_000_000

# Units of measure and currency that turn into a placeholder after a number.
UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "ft", "foot", "feet", "yard", "yards", "mile", "miles", "meter", "meters", "metre", "metres", "kilometers", "kilometres",
    "mg", "g", "kg", "gram", "grams", "kilogram", "kilograms", "ton", "tons", "oz", "ounce", "ounces", "lb", "lbs", "pound", "pounds",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "cup", "cups",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "percent", "cent", "cents", "dollar", "dollars", "euro", "euros", "usd", "eur", "degrees", "celsius", "fahrenheit", "mph", "kmh", "watt", "watts", "volt", "volts",
]

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
JOINT = "\u0004"
"""Stands between the words of one name."""

_CAPITAL, _SMALL = "[A-Z\u00c0-\u00de]", "[a-z\u00e0-\uffff]"
_INITIALS = rf"(?:{_CAPITAL}\.){{1,5}}+"
# A capitalised word or initials, and what parts them from the next word of the name, before which
# at most four more initials may stand.
_NAME_GAP = (
    rf"(?<![^\s\p{{Punct}}])(?:({_CAPITAL}{_SMALL}[^\s\p{{Punct}}]*+)(?:\s+|['-])|({_CAPITAL})['-]|({_INITIALS})\s+)"
    rf"(?=(?:{_INITIALS}\s+){{0,4}}{_CAPITAL}{_SMALL})"
)


def _is_small(word: Column) -> Column:
    """Whether a word starts with a small letter."""
    return (word >= "a") & ~word.between("\u00c0", "\u00df")


def _template(word: Column, i: Column) -> Column:
    """A word in small letters, or the placeholder of its type. Words all in capitals are no names."""
    unit = word.isin(UNITS) & (F.get("_words", i - 1) < ":")
    name = _is_small(F.substring(word, 2, 1)) | word.contains(JOINT)
    return F.when(_is_small(word), F.when(unit, UNIT).otherwise(word)).when(word < ":", NUMBER).when(name, NAME).otherwise(F.lower(word))


def _templates(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``_text`` as ``_words`` and ``_template``."""
    # Dots and commas between digits belong to the number.
    joined = F.regexp_replace("_text", _NAME_GAP, f"$1$2$3{JOINT}")
    words = F.array_remove(F.split(F.concat(joined, F.lit(" ")), r"[.,]*[\s\p{Punct}&&[^.,]]+"), "")
    return rows.withColumn("_words", words).drop("_text").withColumn("_template", F.transform("_words", _template))


def _starts(size: int) -> Column:
    return F.when(F.size("_words") >= size, F.sequence(F.lit(0), F.size("_words") - size)).otherwise(F.array().cast("array<int>"))


def _hashes(size: int) -> Column:
    return F.transform(_starts(size), lambda at: F.xxhash64(F.slice("_template", at + 1, size)))


def _placed(size: int) -> Column:
    return F.transform(
        _starts(size),
        lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice("_template", at + 1, size)).alias("hash"), F.slice("_words", at + 1, size).alias("words")),
    )


def _windows(split: DataFrame, sizes: list[int]) -> DataFrame:
    """A row for each window of the given sizes: where it starts (``at``), its template's ``hash`` and its ``words``."""
    return split.select(*(c for c in split.columns if c not in ("_words", "_template")), F.inline(F.concat(*map(_placed, sizes))))


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Returns the document's id, the item's id, ``n_windows`` that match, ``first_word`` (number of
    the first matching word in the document) and ``changed`` (whether a value differs). Passages
    of nine words or more are found, and items of fewer words as a whole, a name of several words
    counting as one. Windows that are mostly placeholders match nothing. Null and empty texts match nothing. Ids may be of any type.
    """
    items = benchmark.select(F.col(item_col).alias("_item"), F.col(item_text_col).alias("_text"))
    # In small letters too, as texts all in capitals show no names.
    items = items.withColumn("_cased", F.lit(True)).unionAll(items.select("_item", F.lower("_text").alias("_text"), F.lit(False)))
    items = cut_lineage(_templates(items).withColumn("_size", F.least(F.size("_words"), F.lit(WINDOW))).where("_size > 0"))
    sizes = sorted(r[0] for r in items.select("_size").distinct().collect()) or [WINDOW]
    items = _windows(items, sizes).where(F.size("words") == F.col("_size")).withColumn("_end", F.max(F.col("at") + F.size("words")).over(Window.partitionBy("_item", "_cased")))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    telling = items.where(F.size(F.filter("words", _is_small)) * 2 >= F.size("words")).dropDuplicates(["_item", "_cased", "at", "hash"])
    telling = cut_lineage(telling.select("_item", "_cased", "_end", F.col("at").alias("_item_at"), "hash", F.col("words").alias("_item_words")))
    # First only the hashes of all texts; words are compared in the few texts that share one.
    hashes = _templates(texts).select("_doc", F.explode(F.concat(*map(_hashes, sizes))).alias("hash"))
    hits = cut_lineage(hashes.join(bounded_broadcast(telling.select("hash").distinct(), BROADCAST_WINDOWS), "hash", "left_semi").select("_doc").distinct())
    suspects = texts.join(bounded_broadcast(hits, BROADCAST_IDS), "_doc", "left_semi")
    matched = _windows(_templates(suspects), sizes).join(bounded_broadcast(telling, BROADCAST_WINDOWS), "hash")
    pairs = F.arrays_zip(F.col("_item_words").alias("item"), F.col("words").alias("doc"))

    def differs(p: Column) -> Column:
        return F.lower(p["item"]) != F.lower(p["doc"])

    def runs_on(p: Column, i: Column) -> Column:
        """Whether a name at either end of the item takes in capitalised words around the copy."""
        at = F.col("_item_at") + i
        return ((at == 0) | (at == F.col("_end") - 1)) & p["doc"].contains(JOINT) & differs(p)

    def holds_item(p: Column) -> Column:
        item, doc = F.lower(p["item"]), F.lower(p["doc"])
        return doc.endswith(F.concat(F.lit(JOINT), item)) | doc.startswith(F.concat(item, F.lit(JOINT)))

    differing = F.filter(pairs, lambda p, i: differs(p) & ~(runs_on(p, i) & holds_item(p)))
    slots = F.filter(pairs, lambda p, i: (~_is_small(p["item"]) | differs(p)) & ~runs_on(p, i))
    # All windows of one copy of an item lie at the same distance; an item's length bounds them.
    copies = (
        matched.select("_doc", "_item", "_cased", "at", (F.col("at") - F.col("_item_at")).alias("shift"), slots.alias("slots"), (F.size(differing) > 0).alias("differs"))
        .groupBy("_doc", "_item", "_cased", "shift")
        .agg(F.count("*").alias("n"), F.min("at").alias("at"), F.max("differs").alias("differs"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
    )
    # The spelling with more matches counts.
    copies = copies.withColumn("all", F.sum("n").over(Window.partitionBy("_doc", "_item", "_cased")))
    copies = copies.withColumn("best", F.max(F.struct("all", "_cased")).over(Window.partitionBy("_doc", "_item"))).where("_cased = best._cased")
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda p: p["item"])))
    found = copies.where(consistent).groupBy("_doc", "_item").agg(F.sum("n").alias("n_windows"), F.min("at").alias("at"), F.min("differs").alias("changed"))
    earlier = F.concat_ws(" ", F.slice("_words", 1, F.col("at")))
    first = F.col("at") + F.length(earlier) - F.length(F.translate(earlier, JOINT, ""))
    placed = found.join(_templates(suspects).select("_doc", "_words"), "_doc")
    return placed.select(F.col("_doc").alias(id_col), F.col("_item").alias(item_col), "n_windows", first.cast("int").alias("first_word"), "changed")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage; a document with one goes as a whole."""
    leaks = leaked_items(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(bounded_broadcast(leaks, BROADCAST_IDS), id_col, "left_anti").select(*docs.columns)
