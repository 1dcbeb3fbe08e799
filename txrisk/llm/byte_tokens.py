"""Byte-level BPE token ids, encoded chunk by chunk."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: How byte-level tokenizers cut text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct chunks that an encoder remembers before it starts anew.
KNOWN_CHUNKS = 200_000
_RARE_SPACE = re.compile(r"[^\S \n]")


def chunks(text: str) -> list[str]:
    """The text cut before its spaces, so that the parts joined by a space give the text.

    No token of a tokenizer that cuts text at white space crosses such a cut. Texts in which white space
    stands together, or is neither space nor line feed, come back in one part.
    """
    if "  " in text or "\n \n" in text + "\n" or _RARE_SPACE.search(text):
        return [text]
    return text.split(" ")


def token_bytes(definition: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The bytes of every ordinary token with its id, and the special tokens with theirs.

    Tokenizer files write a byte that is no printable character as one of the characters from 256 on, in order.
    """
    read = json.loads(definition)
    special = {t["content"]: t["id"] for t in read["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown}
    byte_of.update((chr(256 + k), b) for k, b in enumerate(sorted(set(range(256)) - set(shown))))
    return {bytes(byte_of[c] for c in token): number
            for token, number in read["model"]["vocab"].items() if token not in special}, special


class ByteEncoder:
    """Encodes texts with the vocabulary of a byte-level tokenizers file whose ids follow the order of its merges.

    With ``special``, the strings of special tokens inside a text become those tokens, as the
    tokenizer does by default; without it they are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True) -> None:
        ordinary, extra = token_bytes(definition)
        self.merges = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ordinary,
                                        special_tokens=extra if special else {})
        self.marks = tuple(extra) if special else ()
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> list[int]:
        """The ids of one text."""
        if any(mark in text for mark in self.marks):
            return self.merges.encode(text, allowed_special="all")
        return self.merges.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian 32-bit numbers."""
        first, *rest = chunks(text)
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        known, found = self.known, [self._bytes(first)]
        for chunk in rest:
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = self._bytes(" " + chunk)
            found.append(ids)
        return b"".join(found)

    def _bytes(self, text: str) -> bytes:
        return np.array(self.ids(text), "<u4").tobytes()
