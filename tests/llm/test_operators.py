"""Every text operator against a plain version on small rows. All texts and pages are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridimpact.llm import context_tree, dart_minhash, decontamination, language_bitmask, page_text, range_join, repeated_lines, repeated_windows, source_mixing, token_lengths

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string"


def _prose(seed: int, words: int, stock: int = 300) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) if rng.random() < 0.5 else f"w{rng.integers(stock)}" for _ in range(words))


def _rows() -> list[tuple]:
    """Odd texts, copies, near copies and shared passages, with columns named like internal ones."""
    base, passage = _prose(1, 200), _prose(2, 30)
    near = base.split()
    near[50] = "changed"
    texts = [None, "", " \t\n ", "Ab", "one two\n\nthree", base, base, " ".join(near), f"{_prose(3, 60)} {passage} {_prose(4, 60)}", f"{passage}\n{_prose(5, 90)}", "Same long line here\n" * 30, "x\nsame LONG line here \ny", "É" * 50, _prose(6, 8000), "word " * 70]
    return [(i, t, "en" if i % 2 else None, "ab"[i % 2] if i % 5 else None, 0, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(frame, column="doc_id"):
    return {r[column]: r for r in frame.collect()}


def test_word_scores_and_tree_scores(spark, docs, none):
    got = _by_id(context_tree.score_texts(docs, F.col("doc_id") % 3 != 0))
    words = {i: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + ["\n"] for i, t, *_ in _rows()}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel_tol=1e-9)
        assert got[i].score < 0
    parts = _by_id(context_tree.score_texts(docs, F.col("doc_id") % 3 != 0, block_bytes=2000, part_bytes=500))
    assert all(math.isclose(parts[i].score, got[i].score, rel_tol=1e-6) and parts[i].n_known == got[i].n_known for i in got)
    assert context_tree.score_texts(none, F.lit(True)).count() == 0


def test_tree_gives_each_context_a_whole_distribution():
    """Over all 256 next bytes the chances behind one context add up to 1."""
    keys = np.unique(np.random.default_rng(0).integers(97, 101, (400, 4)) @ (256 ** np.arange(4))).astype(np.uint64)
    context = keys[0] >> np.uint64(8) << np.uint64(8)
    every = np.unique(np.concatenate([keys, context + np.arange(256, dtype=np.uint64)]))
    counts = np.isin(every, keys).astype(np.int64) * 3
    import pyarrow as pa

    tree = context_tree._top_sums(3)
    batch = pa.RecordBatch.from_arrays([pa.array([context_tree._pack(x)], pa.binary()) for x in (every, counts)], ["keys", "counts"])
    sums = pa.Table.from_batches(list(tree([batch]))).group_by(["near", "path"]).aggregate([(c, "sum") for c in ("log_p", "zeros", "ones")])
    top = context_tree.Top(sums.rename_columns(["near", "path", "log_p", "zeros", "ones"]))
    scores = context_tree.string_scores(every, counts, 3, top)
    assert math.isclose((10 ** scores[every >> np.uint64(8) == context >> np.uint64(8)]).sum(), 1, rel_tol=1e-9)


def test_token_totals_for_any_limit(spark, docs, none):
    ranks = {bytes([b]): b for b in range(256)}  # one token a byte
    lengths = token_lengths.encoded_lengths(docs, ranks, "text", "source")
    sizes = [len((t or "").encode()) for _, t, *_ in _rows()]
    for r in token_lengths.length_table(lengths).collect():
        assert r.docs_within == sum(s <= r.length for s in sizes)
        assert r.tokens_truncated == sum(min(s, r.length) for s in sizes)
    asked = token_lengths.at_limits(token_lengths.length_table(lengths), [100]).first()
    assert (asked.docs_within, asked.tokens_truncated) == (sum(s <= 100 for s in sizes), sum(min(s, 100) for s in sizes))
    assert token_lengths.length_table(token_lengths.encoded_lengths(none, ranks)).count() == 0


@pytest.mark.parametrize("cell", [7, 8192])
def test_vector_links_match_all_pairs(spark, cell):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [list(map(float, centres[i % 6] + rng.normal(size=8) * 0.12)) for i in range(60)]
    vectors[10:14] = [vectors[9]] * 4
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, vectors[0], None)]
    got = _by_id(range_join.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell=cell), "vec_id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2)
    component = np.arange(60)
    for _ in range(60):
        component = np.where(linked, component, 99).min(1)
    for i in range(60):
        assert (got[i].n_links, got[i].component_id) == (linked[i].sum() - 1, component[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(100, 106), 200])


@pytest.mark.parametrize("tile", [300, 2_000_000])
def test_near_copies_share_a_group(docs, none, tile):
    got = {i: r.group_id for i, r in _by_id(dart_minhash.near_duplicates(docs, tile=tile)).items()}
    assert {i: g for i, g in got.items() if g != i} == {1: 0, 2: 0, 6: 5, 7: 5}
    assert dart_minhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("tile", [5_000, 2_000_000])
def test_edited_copies_stay_with_their_original(spark, tile):
    """The copies are like the original, but hardly like each other."""
    original, rng = [f"w{i}" for i in range(200)], np.random.default_rng(8)
    texts = []
    for i in range(300):
        copy = list(original)
        for at in rng.choice(200, 4, replace=False) if i != 150 else []:
            copy[at] = f"new{i}"
        texts.append((i, " ".join(copy)))
    got = dart_minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), tile=tile)
    assert {r.group_id for r in got.collect()} == {0}


def test_group_ties_match_all_pairs():
    rng = np.random.default_rng(4)
    stock = [rng.choice(10_000, 60, replace=False).astype(np.uint32) for _ in range(8)]
    sets = [np.unique(np.concatenate([rng.choice(stock[i % 8], 55, replace=False), rng.choice(10_000, i % 5)]).astype(np.uint32)) for i in range(80)]
    alike = np.array([[dart_minhash._jaccard(a, b) >= 0.8 for b in sets] for a in sets])
    groups = np.where(np.arange(80) < 4, 0, np.arange(80))
    a, b = dart_minhash.group_ties(groups, sets, 0.8)
    linked, tied = alike | (groups[:, None] == groups), np.eye(80, dtype=bool) | (groups[:, None] == groups)
    tied[a, b] = tied[b, a] = True
    for _ in range(7):
        linked, tied = linked @ linked, tied @ tied
    assert (linked == tied).all() and 1 < len(np.unique(linked, axis=0)) < 77


def test_darts_agree_as_often_as_sets_are_similar():
    left, right = np.arange(1, 41, dtype=np.uint64), np.arange(11, 51, dtype=np.uint64)
    weights = np.where(np.arange(40) % 2, 1.0, 2.5)
    darts = dart_minhash.earliest_darts(np.repeat([0, 1], 40), np.concatenate([left, right]), np.concatenate([weights, weights]), 2, 4000)
    a, b = (dict(zip(x.tolist(), weights)) for x in (left, right))
    similarity = sum(min(a.get(x, 0), b.get(x, 0)) for x in range(60)) / sum(max(a.get(x, 0), b.get(x, 0)) for x in range(60))
    assert abs((darts[0] == darts[1]).mean() - similarity) < 0.035


def test_languages_of_held_out_texts(spark, none):
    stock = {"en": "the of and with that from are this", "de": "der die und nicht über auch wäre schön", "fr": "le des été avec où élève être dans"}
    texts = [(i, " ".join(np.random.default_rng(i).choice(stock[lang].split(), 12)), lang) for i, lang in enumerate(["en", "de", "fr"] * 30)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_bitmask.learn_languages(rows.where("doc_id < 60"))
    assert all(r.lang_pred == r.lang for r in language_bitmask.identify(rows.where("doc_id >= 60"), model).collect())
    odd = language_bitmask.identify(spark.createDataFrame([(None,), ("",), ("12 !?",), ("漢字",), ("UND NICHT ÜBER",)], "text string"), model)
    assert [r.lang_pred for r in odd.collect()][:3] == ["und"] * 3 and odd.collect()[4].lang_pred == "de"
    assert language_bitmask.identify(odd.select("text"), language_bitmask.learn_languages(none)).where("lang_pred = 'und'").count() == 5


def test_changed_questions_are_found(spark, docs, none):
    item = "A train leaves Boston with 40 people and picks up 40 more at every stop until it holds 200 people in all"
    changed = item.replace("Boston", "Denver").replace("40", "35").replace("200", "175")
    uneven = item.replace("40", "35", 1)
    texts = [(1, f"intro words here. {item} and so on"), (2, f"other words here, {changed}."), (3, uneven), (4, item.upper()), (5, "nothing to see"), (6, None)]
    rows, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    got = _by_id(decontamination.leaked_items(rows, benchmark))
    assert {i: r.changed for i, r in got.items()} == {1: False, 2: True, 4: False}
    assert [r.doc_id for r in decontamination.drop_leaks(rows, benchmark).orderBy("doc_id").collect()] == [3, 5, 6]
    assert decontamination.drop_leaks(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == len(_rows())


def test_names_change_into_names_of_other_lengths(spark):
    item = "How many people live in the old town of Boston if every second house there is empty"
    texts = [(i, f"Some words first. {item.replace('Boston', name)}?") for i, name in enumerate(["Boston", "New York", "J. K. Rowling", "Stratford-Upon Avon"])]
    twice = "Boston has 12 more parks than all of the towns around it, so how many parks are there in Boston"
    texts += [(10, f"Next Question {twice.replace('Boston', 'New York')}"), (11, f"Next Question\n{twice} Then more"), (12, item.upper())]
    got = _by_id(decontamination.leaked_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, item), (2, twice)], "item_id long, text string")))
    assert {i: (r.item_id, r.changed) for i, r in got.items()} == {0: (1, False), 1: (1, True), 2: (1, True), 3: (1, True), 10: (2, True), 11: (2, False), 12: (1, False)}


def test_short_questions_are_found_at_any_place(spark):
    items = [(1, "what is the usual colour of a ripe banana"), (2, "who wrote the play Hamlet"), (3, "7 8 9")]
    texts = [(10 * i + at, f"{'filler ' * at}{text} more filler 7 8 9") for i, text in items[:2] for at in range(7)]
    texts += [(90, "who wrote the long play Hamlet"), (91, "who wrote the play King Lear?")]
    got = decontamination.leaked_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in got} == {(10 * i + at, i, at) for i in (1, 2) for at in range(7)} | {(91, 2, 0)}


def test_repeated_windows_match_a_plain_scan(docs, none):
    got, seen = _by_id(repeated_windows.cut_repeated_windows(docs)), set()
    for i, text, *_ in _rows():
        words = WORD.findall(text or "")
        cut = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                cut[at : at + 20] = [True] * 20
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), sum(cut), " ".join(w for w, c in zip(words, cut) if not c))
    assert repeated_windows.cut_repeated_windows(none).count() == 0


def test_main_text_leaves_out_what_stands_beside():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Title &amp; more</h1><p><b>First,&nbsp;long   paragraph<br>goes on</b> here<p>Second 1 &lt; 2<!-- no --></p><div class="comments"><p>Nice, really, very nice</p></div></article>
    <aside>Side</aside><form>Name <input></form><footer>&copy; us</footer>"""
    assert page_text.main_text(page) == "Title & more\nFirst, long paragraph goes on here\nSecond 1 < 2"
    assert [page_text.main_text(x) for x in (None, "", "<p", "<script>x")][:2] == ["", ""]
    prose = "A long sentence, with commas, that goes on for a while and holds the reader. " * 3
    assert page_text.main_text(f"<body><div><a href=x>one</a> <a href=y>two</a></div><div><p>{prose}</p><p>{prose}</p></div></body>") == "\n".join([prose.strip()] * 2)


def test_named_wrappers_keep_the_article():
    prose = "A long sentence, with commas, that goes on for a while and holds the reader. " * 3
    article, text = f"<h1>Title</h1><p>{prose}</p><p>{prose}</p>", "\n".join(["Title", *[prose.strip()] * 2])
    for name in ("content has-sidebar", "no-sidebar", "sidebar-layout", "comments-open"):
        assert page_text.main_text(f'<body><div class="{name}"><article>{article}</article></div></body>') == text
    for name in ("content has-sidebar", "no-sidebar", "sidebar-layout", "search-page"):
        assert page_text.main_text(f'<body><div class="{name}"><div>{article}</div></div><div class="ad">Buy</div></body>') == text
    parts = f'<div class="article-header"><h1>Title</h1></div><div class="text"><p>{prose}</p><p>{prose}</p></div>'
    assert page_text.main_text(f"<article>{parts}</article>") == page_text.main_text(f"<body><div>{parts}</div></body>") == text
    comments = f'<div class="comments"><article class="comment"><p>{prose * 9}</p></article></div>'
    assert page_text.main_text(f"<body><div>{article}</div>{comments}</body>") == text
    assert page_text.main_text(f'<body><article>{article}</article><div class="cookie-notice"><p>{prose * 9}</p></div></body>') == text


def test_repeated_lines_match_a_plain_scan(docs, none):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    got, first = _by_id(repeated_lines.drop_repeated_lines(docs)), {}
    for i, text, *_ in _rows():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first.setdefault(key(x), i) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert repeated_lines.drop_repeated_lines(none).count() == 0


def test_mix_comes_near_its_targets(docs, none):
    rows = source_mixing.mix_summary(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in _rows()}
    taken = Counter()
    for r in rows:
        assert r.size == sizes[r.doc_id] and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 0.01 * r.target + 5 for r in rows)
    texts = source_mixing.mixed_texts(docs).collect()
    assert sum(len(WORD.findall(r.text)) for r in texts) == sum(taken.values())
    assert source_mixing.mix_summary(none).count() == 0 and source_mixing.mixed_texts(none).count() == 0


def test_small_sources_reach_their_targets_in_a_large_mix(spark):
    """Sources far smaller than a slot's share of the mix, and slots spread over all of it."""
    texts = [(i, "word " * 20_000, "large") for i in range(100)] + [(1000 + i, "word " * (10 + i), f"small{i:02}") for i in range(30)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    rows = source_mixing.mix_summary(frame).collect()
    taken = Counter()
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.target] += r.taken
    assert all(abs(taken[r.target] - r.target) <= 0.5 for r in rows)
    slots = source_mixing.mixed_texts(frame).groupBy("slot").agg(F.min("source").alias("source"), F.countDistinct("source").alias("n")).orderBy("slot").collect()
    assert [r.slot for r in slots] == list(range(len(slots))) and all(r.n == 1 for r in slots)
    small = [r.slot / len(slots) for r in slots if r.source != "large"]
    assert all(any(i / 5 <= x < (i + 1) / 5 for x in small) for i in range(5))


def test_capped_targets_are_shared_by_weight():
    assert source_mixing.target_sizes({"a": 10, "b": 100, None: 90}) == {"a": 30.0, "b": 170 * 2 / 3, None: 170 / 3}


def test_texts_too_short_for_a_language_stay(spark):
    texts = ["the cat and the dog went home " * 5, "A.", " b\n", "12", "qxzj", "qxz", None]
    rows = spark.createDataFrame([(i, t, None if i else "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()} == {0, 1, 2}


def test_pipeline_takes_odd_and_empty_tables(spark, tmp_path):
    documents = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows in (("odd", [r[:5] for r in _rows()]), ("empty", [])):
        spark.createDataFrame(rows, documents).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, f"{tmp_path}/odd")
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} >= {5, 8, 13}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
