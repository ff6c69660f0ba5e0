"""Splitting a JSON price file into its root and its charge items while streaming it.

A price file can be several gigabytes in one JSON document, too large for
one Spark row.  The splitter follows brackets and quotes through the file
once and cuts at the commas of the root object and of the item array.  It
does not look into the pieces: whoever reads them parses them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

ITEMS_KEY = "standard_charge_information"
CHUNK_BYTES = 1 << 20
#: Letters of one piece, at most; Spark's parser takes none that are much longer.
LONGEST_PIECE = 100_000_000

BLANK = " \t\n\r"
# Runs without a bracket, and without a comma where one counts. Strings without escapes are passed over whole.
_DEEP = re.compile(r'(?:[^"{}\[\]]++|"[^"\\\x00-\x1f]*+")*+')
_SHALLOW = re.compile(r'(?:[^"{}\[\],]++|"[^"\\\x00-\x1f]*+")*+')
_IN_STRING = re.compile(r'[^"\\\x00-\x1f]*+')


class NotOneObject(ValueError):
    """The text is not exactly one JSON object."""


class _Piece:
    """The text since the last cut, kept while it is short enough."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0

    def add(self, text: str) -> None:
        self.size += len(text)
        if self.size <= LONGEST_PIECE:
            self.parts.append(text)
        else:
            self.parts.clear()

    def take(self) -> str | None:
        """The text without outer blanks, None if it was too long."""
        text = "".join(self.parts).strip(BLANK) if self.size <= LONGEST_PIECE else None
        self.parts.clear()
        self.size = 0
        return text


def _names_items(text: str | None) -> bool:
    """Whether a member's text before its value is the item array's key and a colon."""
    if not text or not text.endswith(":"):
        return False
    try:
        return json.loads(text[:-1]) == ITEMS_KEY
    except ValueError:
        return False


def _pieces(chunks: Iterable[str]) -> Iterator[tuple[str, str | None]]:
    """("item" | "member" | "items", text) in file order; "items" marks the place of the item array."""
    piece = _Piece()
    level = depth = 0  # the depth whose commas cut, and the depth reached
    quoted = escaped = ended = filled = False
    for chunk in chunks:
        at = begin = 0
        if not depth:
            rest = chunk.lstrip(BLANK if ended else BLANK + "\ufeff")
            if not rest:
                continue
            if ended or rest[0] != "{":
                raise NotOneObject
            at = begin = len(chunk) - len(rest) + 1
            level = depth = 1
        while at < len(chunk):
            if escaped:
                escaped, at = False, at + 1
                continue
            run = _IN_STRING if quoted else _SHALLOW if depth == level else _DEEP
            at = run.match(chunk, at).end()
            if at == len(chunk):
                break
            sign = chunk[at]
            at += 1
            if quoted:
                if sign < " ":
                    raise NotOneObject
                quoted, escaped = sign != '"', sign == "\\"
            elif sign == '"':
                quoted = True
            elif sign in "{[":
                if depth == 1 and sign == "[" and piece.size + at - begin < 10_000:
                    piece.add(chunk[begin : at - 1])
                    begin = at - 1
                    if _names_items("".join(piece.parts).strip(BLANK)):
                        piece.take()
                        begin, level, filled = at, 2, False
                depth += 1
            elif depth > level:
                depth -= 1
            else:
                piece.add(chunk[begin : at - 1])
                begin = at
                text = piece.take()
                if level == 2:
                    if text != "" or filled or sign == ",":
                        yield "item", text
                    filled = True
                    if sign == "}":
                        raise NotOneObject
                    if sign == "]":
                        level = depth = 1
                        yield "items", None
                        piece.add("\0")  # only blanks may follow before the next comma
                elif text != "\0":
                    yield "member", text
                if level == 1 and sign == "}":
                    ended, level, depth = True, 0, 0
                    if chunk[at:].strip(BLANK):
                        raise NotOneObject
                    break
        if depth:
            piece.add(chunk[begin:])
    if not ended:
        raise NotOneObject


def split_document(chunks: Iterable[str]) -> Iterator[tuple[str, int, str | None]]:
    """("item", position, text) for each charge item, then ("root", 0, text of the object without them).

    A text that is not exactly one JSON object gives the root "", which no
    parser accepts, so that the whole file counts as unreadable.  An item of
    more than LONGEST_PIECE letters has the text None.
    """
    kept: list[str] = []
    items = arrays = 0
    try:
        for kind, text in _pieces(chunks):
            if kind == "item":
                items += 1
                yield "item", items, text
            elif kind == "items":
                arrays += 1
            elif text is None:
                raise NotOneObject
            else:
                kept.append(text)
        if "" in kept and len(kept) + arrays > 1:
            raise NotOneObject
        yield "root", 0, "{" + ", ".join(kept) + "}"
    except NotOneObject:
        yield "root", 0, ""
