"""Tokenizer files, carried to the executors by value.

``.json`` files are read as the tokenizers library reads them, ``.model``
files as sentencepiece does.  Plain byte-level BPE vocabularies are encoded by
tiktoken from the same file: the ids are equal and it is several times faster.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

# Split pattern of byte-level BPE: contractions, words, numbers, other signs, white space.
BYTE_LEVEL_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

Encode = Callable[[Iterable[str]], Iterable[np.ndarray]]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file's kind (its suffix) and bytes."""

    kind: str
    data: bytes

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        with open(path, "rb") as f:
            return cls(os.path.splitext(path)[1], f.read())

    @property
    def version(self) -> str:
        """Digest of the file: counts are comparable only under the same one."""
        return hashlib.sha256(self.kind.encode() + self.data).hexdigest()

    def encoder(self) -> Encode:
        """Maps texts to arrays of ids, without added begin or end tokens."""
        return _encoder(self)


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer: Tokenizer) -> Encode:
    if tokenizer.kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.data)
        return lambda texts: (np.array(pieces.encode(t), np.uint32) for t in texts)
    if tokenizer.kind != ".json":
        raise ValueError(f"unknown kind of tokenizer file: {tokenizer.kind}")
    plan = json.loads(tokenizer.data)
    encode = _library_encoder(tokenizer.data)
    if _is_plain_byte_level(plan):
        encode = _byte_level_encoder(plan, encode)
    return lambda texts: map(encode, texts)


def _library_encoder(data: bytes) -> Callable[[str], np.ndarray]:
    import tokenizers

    library = tokenizers.Tokenizer.from_str(data.decode())
    library.no_truncation()
    library.no_padding()
    return lambda text: np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)


def _is_plain_byte_level(plan: dict) -> bool:
    """Whether ranks alone give the ids: merges in id order, no normaliser, plain special tokens."""
    model, split = plan["model"], plan.get("pre_tokenizer") or {}
    options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if (
        model.get("type") != "BPE"
        or any(model.get(k) for k in options)
        or plan.get("normalizer")
        or split.get("type") != "ByteLevel"
        or split.get("add_prefix_space")
        or not split.get("use_regex", True)
        or any(t[k] for t in plan["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    ):
        return False
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ranks = [model["vocab"].get(m, -1) for m in merged]
    return all(a < b for a, b in zip([255, *ranks], ranks))


def _byte_level_encoder(plan: dict, general: Callable[[str], np.ndarray]) -> Callable[[str], np.ndarray]:
    """Encodes with tiktoken, and with ``general`` where a text has a run of blanks too long for it."""
    import tiktoken

    # Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    as_byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in plan["added_tokens"]}
    ranks = {
        bytes(as_byte[c] for c in piece): rank
        for piece, rank in plan["model"]["vocab"].items()
        if piece not in special
    }
    encoding = tiktoken.Encoding(
        "byte_level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return general(text)

    return encode
