"""Jobs over stored tables: folds and digests against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from gridimpact.llm import jobs

PASSAGE = " ".join(f"shared{i}" for i in range(25))
TEXTS = [None, "", "A line of some length\nshort", f"own words {PASSAGE} end", f"\ta LINE of some length \n{PASSAGE}\nÉnd"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.range(-50, 200).withColumnRenamed("id", "doc_id").select("doc_id", jobs.in_fold(7, 2).alias("held_out")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in rows)


def test_line_cuts_give_the_digest_of_what_is_left(spark, stored):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.repeated_line_cuts(spark, stored).collect()}
    kept = [(1, 0, ""), (1, 0, ""), (2, 0, TEXTS[2]), (1, 0, TEXTS[3]), (3, 1, f"{PASSAGE}\nÉnd")]
    assert got == {i: (n, dropped, _digest(text)) for i, (n, dropped, text) in enumerate(kept)}


def test_window_cuts_give_the_digest_of_what_is_left(spark, stored):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_window_cuts(spark, stored).collect()}
    kept = [(0, 0, ""), (0, 0, ""), (6, 0, "A line of some length short"), (28, 0, TEXTS[3]), (31, 25, "a LINE of some length Énd")]
    assert got == {i: (n, removed, _digest(text)) for i, (n, removed, text) in enumerate(kept)}


def test_scores_mark_the_texts_not_learned_from(spark, stored):
    rows = jobs.context_tree_scores(spark, stored).collect()
    learned = [i for i in range(len(TEXTS)) if zlib.crc32(str(i).encode()) % 7 != 2]
    assert sorted(r.doc_id for r in rows if not r.held_out) == learned
    assert {r.train_tokens for r in rows} == {sum(len((TEXTS[i] or "").split()) + 1 for i in learned)}
