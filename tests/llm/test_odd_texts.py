"""One odd document must not stop a job: very long runs, deep nesting and very many lines. All texts are made up."""

from __future__ import annotations

import time

import pytest

import corpus_pipeline
from gridimpact.llm import decontamination, repeated_lines, source_mixing
from gridimpact.llm.page_text import main_text

MANY = 100_000
STORY = "<p>Some long, plain text of a story, with commas, goes on for a while here.</p>"
PLAIN = STORY[3:-4]


def test_a_million_initials_match_nothing_and_end(spark):
    question = "How many tickets did J. R. Miller sell on the second day of the village fair in spring"
    docs = spark.createDataFrame([(1, "A. " * 1_000_000), (2, "A." * 1_000_000), (3, question.replace("J. R. Miller", "Anna Lee"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert [(r.doc_id, r.changed) for r in decontamination.leaked_items(docs, benchmark).collect()] == [(3, True)]


def test_very_many_repeated_lines_are_dropped(spark):
    lines = [f"a line with number {i}" for i in range(MANY)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["own", *lines, "end"]))], "doc_id long, text string")
    found = {r.doc_id: (r.text[:8], r.n_lines, r.n_dropped) for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert found == {1: ("a line w", MANY, 0), 2: ("own\nend", MANY + 2, MANY)}


def test_a_corpus_without_language_labels_stays_whole(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, 9), (2, "", None, None, 0)], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


@pytest.mark.parametrize("page", [
    "<div>" * MANY + STORY + "</div>" * MANY, "<div>" * MANY + "</b>" * MANY + STORY, "<b>" * MANY + "<div></div>" * MANY + STORY, "<ul>" + "<div>" * MANY + "<li></li>" * MANY + STORY,
    "<main>" * MANY + STORY])
def test_deep_pages_take_linear_time(page):
    start = time.monotonic()
    assert main_text(page) == PLAIN
    assert time.monotonic() - start < 20


def test_articles_in_forms_and_beside_each_other_stay():
    first, second = f"<article><h1>First</h1>{STORY}</article>", f"<article><h1>Second</h1>{STORY * 3}</article>"
    assert main_text(f"<body><form action='/'>{second}<label>Search</label><input></form></body>") == "\n".join(["Second", *[PLAIN] * 3])
    assert main_text(f"<body><form><div>{STORY * 3}</div></form></body>") == "\n".join([PLAIN] * 3)
    assert main_text(f"<main>{first}{second}</main>") == "\n".join(["First", PLAIN, "Second", *[PLAIN] * 3])
    assert main_text(f"<div>{STORY * 3}</div><form><p>Your name</p></form>") == "\n".join([PLAIN] * 3)


def test_names_of_words_and_headings_in_the_article_do_not_count():
    page = f"<article><p>See <span class='menu'>the menu</span> now</p><h2 class='search'>Search for it</h2>{STORY}<span class='ad'>Buy</span></article>"
    assert main_text(page) == f"See the menu now\nSearch for it\n{PLAIN}"


def test_a_mix_of_very_many_sources_comes_near_every_target(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('site', id div 2) as source", "repeat('word ', int(20 + id % 7)) as text")
    found = source_mixing.mix_summary(docs).selectExpr("doc_id div 2 as site", "taken", "target").groupBy("site").sum("taken", "target").collect()
    assert len(found) == 10_000 and all(abs(r["sum(taken)"] - r["sum(target)"] / 2) <= 0.5 for r in found)
