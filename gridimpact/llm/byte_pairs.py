"""Byte-level byte-pair encoding of texts of any length, from a table of token ranks."""

from __future__ import annotations

import json
import re

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-pair vocabularies split a text before merging."""

LONG_WHITE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")
"""Runs of white space on which the split pattern would run out of stack."""


class ByteEncoder:
    """Encodes text as token ids; the strings of special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._pieces = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_WHITE.finditer(text) if len(text) >= 100_000 else ():
            # A run is one piece, but for its last character where something follows.
            end = run.end() - (run.end() < len(text))
            ids += self._pieces(text[at : run.start()]) + self._whole(text[run.start() : end])
            at = end
        return ids + self._pieces(text[at:]) if at else self._pieces(text)


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary in JSON; an id is also the token's rank in merging.

    The file writes each byte as a printable character: printable bytes stand for themselves, the
    others, in order, are the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"] for token in stored["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
