"""Encoding texts with a public byte-level BPE vocabulary inside Spark tasks."""

from __future__ import annotations

import base64
import os
import re
from array import array

#: Split pattern that belongs to the vocabulary's rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same splits for texts without two white-space characters in a row, found much faster.
SINGLE_SPACED = PATTERN.replace(r"|\s+(?!\S)", "")
SPECIAL = "<|endoftext|>"

_RUN_OF_SPACE = re.compile(r"\s\s")


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder with the vocabulary files, by default the one ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


class Encoder:
    """The ids of texts, equal to those of ``byte_bpe_50k.json`` without added special tokens.

    A text that spells out the special token is encoded by that file itself.
    """

    _here: dict[str, "Encoder"] = {}

    def __init__(self, folder: str):
        import tiktoken

        self.folder, self.exact = folder, None
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.any_spaced, self.single_spaced = (
            tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (PATTERN, SINGLE_SPACED))

    @classmethod
    def of(cls, folder: str) -> "Encoder":
        """The encoder of this process."""
        if folder not in cls._here:
            cls._here[folder] = cls(folder)
        return cls._here[folder]

    def ids(self, text: str | None) -> array:
        """Unsigned 32-bit ids; none for a null or empty text."""
        if not text:
            return array("I")
        if SPECIAL in text:
            if self.exact is None:
                from tokenizers import Tokenizer

                self.exact = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return array("I", self.exact.encode(text, add_special_tokens=False).ids)
        return array("I", (self.any_spaced if _RUN_OF_SPACE.search(text) else self.single_spaced)(text))
