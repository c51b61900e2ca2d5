"""Byte-level BPE token ids of whole texts, as binary columns of 32-bit ids.

The vocabulary is the rank file ``byte_bpe_50k.tiktoken`` in a folder given by
the caller (``TOKENIZER_DIR`` by default), readable on every executor. The special
tokens are those that ``byte_bpe_50k.json`` beside it adds to the vocabulary.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BYTES = 4


@lru_cache(maxsize=4)
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, else the one that ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


def token_ids(text: str | None, folder: str, special: bool = False) -> bytes:
    """Unsigned 32-bit ids of a text, little-endian.

    With ``special``, the string of a special token becomes that token's one id;
    otherwise it is text like any other.
    """
    if not text:
        return b""
    return _encoding(folder).encode_to_numpy(
        text, allowed_special="all" if special else set(), disallowed_special=()).astype("<u4", copy=False).tobytes()
