"""Byte-pair vocabularies with word ends, read from a tokenizers JSON file.

A text is cut at white space into chunks, chunks into pre-tokens, and each
pre-token is merged on its own.  Chunks repeat heavily in prose, so the
encoder and the counter both remember them within a bounded table.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import regex

END = "\0"
WORD_END = "</w>"
#: Unicode white space; str.split() also cuts at the four separators U+001C to U+001F.
WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def read_vocabulary(path: str) -> bytes:
    """The file's bytes, to be shipped to the executors with the functions that use them."""
    with open(path, "rb") as file:
        return file.read()


def chunks(text: str) -> list[str]:
    """The pieces of a text between white space."""
    if SEPARATORS.search(text):
        return [piece for piece in WHITE_SPACE.split(text) if piece]
    return text.split()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(value if value in printable else next(spare)) for value in range(256)]


class WordBpe:
    """Tokens, merges and pre-tokenisation of one vocabulary.

    Inside this class a token is written with END for its word-end mark, so
    that the tokens of a word are substrings of the word followed by END.
    """

    def __init__(self, raw: bytes):
        spec = json.loads(raw)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec.get("post_processor"):
            raise ValueError("only BPE vocabularies with word ends and no post-processor are supported")
        self.specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.ids = {token.replace(WORD_END, END): number for token, number in model["vocab"].items()}
        self.names = {number: token for token, number in model["vocab"].items()}
        self.names |= {number: token for token, number in self.specials.items()}
        merges = [tuple(part.replace(WORD_END, END) for part in merge) for merge in model["merges"]]
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in merges]
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.letters = byte_letters()

    def pieces(self, chunk: str) -> list[str | int]:
        """A chunk's pre-tokens in the vocabulary's letters; special tokens as their ids."""
        if self.special_pattern is None or not self.special_pattern.search(chunk):
            return self._plain(chunk)
        out: list[str | int] = []
        for part in self.special_pattern.split(chunk):
            out += [self.specials[part]] if part in self.specials else self._plain(part)
        return out

    def _plain(self, text: str) -> list[str]:
        # Lower-casing goes letter by letter: a capital sigma has no final form then.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = [lowered] if lowered.isalpha() else self.pattern.findall(lowered)
        return [(piece if piece.isascii() and piece.isprintable() else "".join(map(self.letters.__getitem__, piece.encode()))) + END for piece in pieces if piece]


@functools.lru_cache(maxsize=1)
def vocabulary(raw: bytes) -> WordBpe:
    """The vocabulary, built once in each process."""
    return WordBpe(raw)
