"""Byte-level BPE token ids of whole texts, read from a tokenizer file.

The ids equal those of the ``tokenizers`` library for the same file with
``add_special_tokens=False``.
"""

from __future__ import annotations

import functools
import json
import re

import tiktoken

SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# The pattern ends a token before the last white space of a run, but can't look back over a very long one.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}(?=[\S\x1c-\x1f])")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level BPE files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = byte_alphabet()
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        ends = [found.end() - 1 for found in LONG_SPACE.finditer(text)] if len(text) > 10_000 else []
        parts = [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)], strict=True)]
        return b"".join(self.encoding.encode_to_numpy(part, allowed_special="all").astype("<u4").tobytes() for part in parts)


@functools.lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per file and Python process."""
    return ByteTokenizer(path)
