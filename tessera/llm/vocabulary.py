"""Byte-level BPE vocabularies in the ``tokenizers`` library's JSON format."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How a text is cut before merging: contractions, letters, numbers, other marks, white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it prints, else the next one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(rest)}


#: Characters of white space in a row that are too many for ``tiktoken``, with a wide margin.
LONG_RUN = 100_000
_WHITE = re.compile(r"\s+")


class Vocabulary:
    """Tokens, merges and special tokens of one vocabulary file's content."""

    def __init__(self, content: bytes):
        model = json.loads(content)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.ids = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        vocab = model["model"]["vocab"]
        self.first, self.second, self.merged = (np.array([vocab[t] for t in side]) for side in zip(*((a, b, a + b) for a, b in merges)))
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])

    def encoding(self):
        """The same tokenizer in ``tiktoken``, which applies merges in the order of the ids."""
        import tiktoken

        if (np.diff(self.merged) <= 0).any():
            raise ValueError("the ids of this vocabulary don't follow its merges")
        return tiktoken.Encoding("vocabulary", pat_str=PRE_TOKENS, mergeable_ranks=self.ids, special_tokens=self.special)


@lru_cache(2)
def vocabulary(content: bytes) -> Vocabulary:
    """Parsed once in every Python worker."""
    return Vocabulary(content)


@lru_cache(2)
def encoding(content: bytes):
    return vocabulary(content).encoding()


@lru_cache(2)
def encoder(content: bytes, plain: bool = False) -> Callable[[str], np.ndarray]:
    """A function that gives a text's ids exactly as the ``tokenizers`` library does.

    With ``plain``, strings of special tokens in a text are ordinary text. ``tiktoken`` is several times
    faster but can't read very long runs of white space, so texts with such a run go to the library.
    """
    fast, special = encoding(content), set() if plain else "all"
    slow = []

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_RUN and max(map(len, _WHITE.findall(text)), default=0) > LONG_RUN:
            if not slow:
                from tokenizers import Tokenizer

                slow.append(Tokenizer.from_buffer(content))
                slow[0].encode_special_tokens = plain
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special=special, disallowed_special=())

    return encode


def read_vocabulary(spark, path: str):
    """Read a vocabulary file where the job starts and send it to every executor once."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
