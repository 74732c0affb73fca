"""Token totals for every context limit from one exact histogram of encoded lengths.

Texts are encoded where they lie and counted by encoded length. Everything asked of a context
limit follows from running sums over the histogram: how many texts fit, how many tokens are kept
when longer texts are cut, and which length a given share of texts stays within.

The histogram is small whatever the corpus: texts of k different lengths hold at least k(k-1)/2
tokens, so T tokens have at most about sqrt(2 T) lengths.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridimpact.llm.byte_pairs import ByteEncoder

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks of a vocabulary file; by default the 50k one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encoded_lengths(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", *keep: str) -> DataFrame:
    """``keep`` columns and ``n_tokens`` of every row's whole text; null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteEncoder(shared.value).encode
        for batch in batches:
            lengths = np.fromiter((len(encode(x.as_py() or "")) for x in batch.column(len(keep))), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lengths)], [*keep, "n_tokens"])

    kept = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), "n_tokens long"])
    return kept.mapInArrow(run, schema)


def length_table(lengths: DataFrame, group: str | None = None) -> DataFrame:
    """One row per encoded length (and group) with what a context limit of that length gives.

    ``n_docs`` have exactly ``length`` tokens; ``docs_within`` have at most so many, which is the
    share ``quantile``; ``tokens_within`` are theirs; ``tokens_truncated`` is the total when longer
    texts are cut to ``length``; ``docs_total`` and ``tokens_total`` are the group's. A null group
    is a group of its own. No rows for an empty table.
    """
    by = [F.col(group)] if group else []
    counts = lengths.groupBy(*by, F.col("n_tokens").alias("length")).agg(F.count("*").alias("n_docs"))
    everything = Window.partitionBy(*by)
    within = everything.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tokens = F.col("n_docs") * F.col("length")

    def running(x: Column, over) -> Column:
        return F.sum(x).over(over)

    return (
        counts.withColumn("docs_within", running(F.col("n_docs"), within))
        .withColumn("tokens_within", running(tokens, within))
        .withColumn("docs_total", running(F.col("n_docs"), everything))
        .withColumn("tokens_total", running(tokens, everything))
        .withColumn("tokens_truncated", F.col("tokens_within") + (F.col("docs_total") - F.col("docs_within")) * F.col("length"))
        .withColumn("quantile", F.col("docs_within") / F.col("docs_total"))
    )


def at_limits(table: DataFrame, limits: list[int], group: str | None = None) -> DataFrame:
    """Documents that fit and tokens kept for any context limits, whether or not a text has that length."""
    by = [group] if group else []
    wanted = table.select(*by, "length", "n_docs", F.explode(F.array(*map(F.lit, limits))).alias("context_limit"))
    fits = F.col("length") <= F.col("context_limit")
    return wanted.groupBy(*by, "context_limit").agg(
        F.sum(F.when(fits, F.col("n_docs")).otherwise(0)).alias("docs_within"),
        F.sum(F.col("n_docs") * F.least("length", "context_limit")).alias("tokens_truncated"),
    )
