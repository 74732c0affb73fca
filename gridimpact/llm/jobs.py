"""Jobs that apply the text operators to the stored tables.

Each takes (spark, base_dir), where base_dir holds ``documents``, ``embeddings``, ``pages`` and
``benchmark`` as Parquet, works on every row and whole text, and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridimpact.llm import context_tree, dart_minhash, decontamination, language_bitmask, page_text, range_join, repeated_lines, repeated_windows, secret_scan, source_mixing, token_alignment, token_lengths, whitening
from gridimpact.llm.text import use_small_batches


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return use_small_batches(spark).read.parquet(f"{base_dir}/{name}.parquet")


def in_fold(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a row is in the held-out fold, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def _digest(text: str) -> Column:
    return F.sha2(F.encode(F.col(text), "UTF-8"), 256).alias("kept_sha256")


def context_tree_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a context tree and under word frequencies, learned from six of seven folds."""
    held_out = in_fold(7, 2)
    scores = context_tree.score_texts(_table(spark, base_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")


def token_length_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals by source for a context limit of any encoded length."""
    lengths = token_lengths.encoded_lengths(_table(spark, base_dir, "documents"), token_lengths.read_ranks(), "text", "source")
    return token_lengths.length_table(lengths, "source")


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more, as links per vector and components."""
    return range_join.link_embeddings(_table(spark, base_dir, "embeddings"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a similarity of 0.8 or more."""
    return dart_minhash.near_duplicates(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    held_out = in_fold(4, 2)
    docs = _table(spark, base_dir, "documents")
    found = language_bitmask.identify(docs.select("doc_id", "text"), language_bitmask.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, also with values changed."""
    return decontamination.leaked_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def repeated_window_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without passages of 20 words or more that occur earlier, as counts and a digest."""
    kept = repeated_windows.cut_repeated_windows(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", _digest("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_line_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without lines that an earlier document holds, as counts and a digest."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest("text"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return source_mixing.mix_summary(_table(spark, base_dir, "documents"))


def tokenizer_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's groups of tokens that two tokenizers cut alike, and how common its links are."""
    return token_alignment.align_tokens(_table(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their eight leading components, each scaled to variance 1."""
    return whitening.whiten(_table(spark, base_dir, "embeddings"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: matches of three patterns, and strings that look random."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, secret_scan.train(secret_scan.samples_from(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
