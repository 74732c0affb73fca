"""Token alignment against a plain version with sets of offsets. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from gridimpact.llm.byte_pairs import ByteEncoder, read_vocabulary
from gridimpact.llm.token_alignment import BYTE_FILE, PIECE_FILE, align_tokens
from gridimpact.llm.token_lengths import encoded_lengths, read_ranks

TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces\n\nand lines\t", "Straße, naïve, 日本語 and 😀!", "▁ stands for a space", "<|endoftext|> </s> <0x41>",
         None, "", " ", "don't 12345 unbelievably interoperable", "abab" * 50, "é" * 30 + "  x", "\x00\r\n", "a" * 5000, "zq9 " * 3000]


def _plain(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{BYTE_FILE}")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{PIECE_FILE}")
    bytes_of = {i: token for token, i in read_vocabulary(f"{folder}/{BYTE_FILE}").items()}

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def ends(tokens):
        at, out = 0, []
        for t in tokens:
            at += len(t)
            out.append(at)
        return out

    all_groups = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if b"".join(map(piece, b)) != (" " + text if text else "").encode():
            a, b = [], []
        ends_a, ends_b = ends([bytes_of[i] for i in a]), ends([piece(i) for i in b])
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(tuple([i for i, e in zip(ids, at) if start < e <= end] for ids, at in ((a, ends_a), (b, ends_b))))
            start = end
        all_groups.append(groups)
    links = [Counter((x, y) for xs, ys in groups for x in xs for y in ys) for groups in all_groups]
    docs = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in docs.items():
        best[x] = max(best.get(x, 0), n)
    for groups, found in zip(all_groups, links):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(found.values()), sum(n for pair, n in found.items() if docs[pair] == best[pair[0]]),
               sum(n * docs[pair] for pair, n in found.items()), hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent_pairs", [7, 500_000])
def test_links_match_sets_of_offsets(spark, frequent_pairs):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    found = align_tokens(docs, frequent_pairs=frequent_pairs)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r)[1:] for r in sorted(found.collect())] == list(_plain(TEXTS))


def test_rows_of_one_id_stay_apart_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_groups) for r in align_tokens(docs).collect()) == [(0, 1), (1, 2), (1, 2)]
    assert align_tokens(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [" " * 1_000_000, "x" + "\n" * 300_000 + " y", "a" + " " * 150_000 + "b" + " " * 150_000, "A. " * 400_000])
def test_very_long_runs_are_encoded_like_short_ones(text):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE))
    assert ByteEncoder(read_ranks()).encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_a_million_spaces_are_counted(spark):
    docs = spark.createDataFrame([(" " * 1_000_000,), ("a b",)], "text string")
    assert sorted(r.n_tokens for r in encoded_lengths(docs, read_ranks()).collect()) == [2, 1_000_000]
