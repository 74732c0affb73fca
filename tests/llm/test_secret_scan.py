"""Secret scans against plain regular expressions. All keys and tokens are made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from gridimpact.llm.secret_scan import running_totals, samples_from, scan_secrets, train

ASSIGNED = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
RNG = random.Random(7)
HEX = "0123456789abcdef"
WORDS = ["window", "shift", "price", "market", "reading", "interval", "nodal", "summary", "outline", "episode"]


def _random(size: int, characters: str = HEX) -> str:
    return "".join(RNG.choice(characters) for _ in range(size))


def _name() -> str:
    return RNG.choice(["_", "-", "", "/"]).join(RNG.choice(WORDS) for _ in range(3))


TEXTS = [
    None, "", "no secrets here", f'token = "{_random(40)}" 😀 API_KEY:{_random(8)} é passwd=short', f"password=token: {_random(12)}", "secret=token=abcdefgh12", f"{_random(32)}\n{_random(31)} x{_random(600)}",
    f"AKIA{_random(12, string.ascii_uppercase)} AKIAAKIA1234567 AKIAAKIA12345678", "token:a " * 3000 + "token:abcdefgh", "ToKeN: 'abcdefgh'", "ſecret=abcdefgh apıkey=abcdefgh", f"{_random(50)} " * 40,
]


def _plain(text: str | None) -> list[tuple[int, int, str, int]]:
    text, found = text or "", []
    for kind, (name, pattern, least) in enumerate((("assign", ASSIGNED, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 16), ("hex", re.compile("[0-9a-f]+"), 32))):
        found += [(m.start(), kind, name, m.end()) for m in pattern.finditer(text) if len(m.groups() and m.group(1) or m.group()) >= least]
    return sorted(found)


@pytest.fixture(scope="module")
def ratios(spark):
    samples = [(_random(40), True) for _ in range(300)] + [(_name(), False) for _ in range(2000)]
    return train(spark.createDataFrame(samples, "string string, is_secret boolean"))


def test_patterns_match_plain_regular_expressions(spark, ratios):
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, hex string, n_hex int").repartition(3)
    rows = sorted(scan_secrets(docs, ratios).collect())
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        expected = _plain(text)
        assert row.base_spans == ",".join(f"{name}:{start}:{end}" for start, _, name, end in expected)
        assert tuple(row)[1:4] == tuple(sum(name == kind for _, _, name, _ in expected) for kind in ("assign", "access", "hex"))
        assert set(filter(None, row.base_spans.split(","))) <= set(row.spans.split(","))


def test_unseen_random_strings_are_told_from_unseen_names(spark, ratios):
    letters = string.ascii_letters + string.digits
    keys = [_random(n, c) for n in (24, 40) for c in (HEX, HEX.upper(), letters) for _ in range(100)]
    names = [name for name in (_name() for _ in range(600)) if len(name) >= 16] + ["WINDOW_SHIFT_PRICE", "MARKET-READING-INTERVAL"]
    docs = spark.createDataFrame([(i, f"see {s} now") for i, s in enumerate(keys + names)], "doc_id long, text string")
    flagged = {r.doc_id: r.spans for r in scan_secrets(docs, ratios).where("spans like '%random%'").collect()}
    assert sum(i in flagged for i in range(len(keys))) >= 0.97 * len(keys)
    assert sum(i >= len(keys) for i in flagged) <= 0.01 * len(names)
    assert f"random:4:{4 + len(keys[-1])}" in flagged[len(keys) - 1]


def test_samples_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, f"token={HEX} window_shift"), (2, None), (3, "reading_interval AKIAABCDEFGHIJKL short")], "doc_id long, text string")
    found = {(r.string, r.is_secret) for r in samples_from(docs).collect()}
    assert found == {(HEX, True), ("AKIAABCDEFGHIJKL", True), ("window_shift", False), ("reading_interval", False)}
    none = docs.limit(0)
    assert scan_secrets(none, train(samples_from(none))).count() == 0


@pytest.mark.parametrize("size", [0, 1, 999, 1000, 1001, 2500])
def test_running_totals(spark, size):
    values = F.transform(F.slice(F.sequence(F.lit(1), F.lit(size + 1)), 1, size), lambda x: x.cast("long"))
    assert spark.range(1).select(running_totals(values)).first()[0] == [i * (i + 1) // 2 for i in range(size)]
