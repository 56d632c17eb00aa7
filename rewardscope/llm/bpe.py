"""Byte-level BPE vocabularies, read from a tokenizer's own JSON file."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import regex
import tiktoken

#: How byte-level BPE cuts a text into pieces that are merged on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it
    prints, else the next free one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.cache
def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of all tokens, as bytes, and of the special ones, as text.

    An id is also the rank of the merge that makes the token."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte_of = byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return ranks, special


@functools.cache
def encoder(path: str, pieces: str = PIECES) -> tiktoken.Encoding:
    """An encoder with the ids that the ``tokenizers`` library gives for this
    file, special strings inside texts included, at several times its speed."""
    ranks, special = vocabulary(path)
    return tiktoken.Encoding(os.path.basename(path), pat_str=pieces, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, path: str) -> np.ndarray:
    """Ids of a text.  White space of about a million characters in a row is
    too much for the encoder's own search, so such texts are cut up here."""
    try:
        return encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        special = vocabulary(path)[1]
        parts = regex.split(f"({'|'.join(map(regex.escape, special))})", text) if special else [text]
        whole = encoder(path, r"(?s:.+)")
        ids = [[special[part]] if part in special else whole.encode_ordinary(piece) for part in parts for piece in ([part] if part in special else regex.findall(PIECES, part))]
        return np.array([i for piece in ids for i in piece], np.uint32)
