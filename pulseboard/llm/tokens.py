"""Token ids of the byte-level BPE vocabulary, for operators that count or store tokens."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import tiktoken

# How the vocabulary splits text before merging, and the one token outside its ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
# White space as the pattern's \s has it. The pattern looks ahead after white space, for which it
# keeps a step per character and gives up at a million; runs this long are cut out before.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG = 100_000
LONG_SPACE = re.compile(f"[{SPACE}]{{{LONG},}}")


def vocabulary(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file, built once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def token_ids(text: str, path: str) -> list[int]:
    """Ids of ``text``; the end-of-text marker inside a text is that one token."""
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
        # The last character belongs to what follows, if anything does.
        last = run.end() == len(text) or text.startswith(tuple(END_OF_TEXT), run.end())
        end = run.end() if last else run.end() - 1
        ids += encoding(path).encode(text[done:run.start()], allowed_special="all")
        ids += encoding(path, r"\s+").encode(text[run.start():end])
        done = end
    return ids + encoding(path).encode(text[done:], allowed_special="all")
