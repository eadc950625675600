"""Byte-level vocabularies, read from tokenizer files in JSON.

Such a tokenizer first cuts a text into pre-tokens (words with the blank
before them, numbers, runs of signs, blanks) and then merges the bytes of
each by itself, so how a pre-token is split never depends on its neighbours.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# The blanks of Unicode, spelled out because \s means other characters in other regex engines.
_BLANK = r"\t-\r \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# The pre-tokens of byte-level tokenizers; the engines of Java and Rust read it alike.
PRE_TOKEN = "|".join(
    (
        "'s|'t|'re|'ve|'m|'ll|'d",
        r" ?\p{L}+",
        r" ?\p{N}+",
        rf" ?[^{_BLANK}\p{{L}}\p{{N}}]+",
        rf"[{_BLANK}]+(?![^{_BLANK}])",
        rf"[{_BLANK}]+",
    )
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class ByteVocabulary:
    """``source`` is the file's text, ``specials`` the strings that stand for a token of their own."""

    source: str
    specials: tuple[str, ...]

    def ranks(self) -> dict[bytes, int]:
        """Token ids by their bytes.  An id is also the rank of the merge that makes the token."""
        model, alphabet = json.loads(self.source)["model"], byte_alphabet()
        merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids do not follow the order of merges")
        return {bytes(alphabet[c] for c in token): number for token, number in model["vocab"].items() if token not in self.specials}


def read_vocabulary(path: str) -> ByteVocabulary:
    """Read a tokenizer file; one that is not byte-level or changes texts first is refused."""
    with open(path, encoding="utf-8") as file:
        source = file.read()
    settings = json.loads(source)
    before = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    if any(token[flag] for token in settings["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError(f"{path} has special tokens that depend on their surroundings")
    return ByteVocabulary(source, tuple(token["content"] for token in settings["added_tokens"]))


def byte_alphabet() -> dict[str, int]:
    """The characters that write bytes in such files: visible Latin-1 ones for themselves, from U+0100 on for the others."""
    visible = [b for b in range(256) if chr(b).isprintable() and chr(b) not in " \xa0\xad"]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
