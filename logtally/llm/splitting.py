"""Splitting texts into the pieces that byte-level byte-pair encodings handle one by one."""

from __future__ import annotations

import re

import regex

#: Contractions, then words, numbers and other signs with one leading space, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Results kept per task; the memory is dropped and refilled when it is full.
MEMO_ENTRIES = 400_000
#: Longer stretches are rare and not worth keeping.
MEMO_LENGTH = 64

_pieces = regex.compile(SPLIT_PATTERN).findall
# A space inside or at the end of a run of white space belongs to the match before it.
_joined_space = re.compile(r"\s (?:\s|\Z)").search


def _pieces_of(stretch: str) -> list[str]:
    """The pieces of a stretch; most are a word, perhaps with one sign after it."""
    if not stretch:
        return []
    if stretch[1:].isalpha() and (stretch[0] == " " or stretch[0].isalpha()):
        return [stretch]
    if stretch[-1] in ".,;:!?" and stretch[0] == " " and stretch[1:-1].isalpha():
        return [stretch[:-1], stretch[-1]]
    return _pieces(stretch)


class PieceMemo(dict):
    """Maps a stretch of text to what `encode` makes of its pieces, joined by `combine`.

    A single space that starts a run of white space, or ends one before a word, always starts a
    new piece, so a text may be cut there and each stretch looked up whole. Both the stretches
    and the pieces kept are bounded.
    """

    def __init__(self, encode, combine) -> None:
        super().__init__()
        self.encode, self.combine = encode, combine
        self.pieces: dict = {}

    def _piece(self, piece: str):
        value = self.pieces.get(piece)
        if value is None:
            value = self.encode(piece.encode())
            if len(piece) <= MEMO_LENGTH:
                if len(self.pieces) >= MEMO_ENTRIES:
                    self.pieces.clear()
                self.pieces[piece] = value
        return value

    def __missing__(self, stretch: str):
        value = self.combine(map(self._piece, _pieces_of(stretch)))
        if len(stretch) <= MEMO_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[stretch] = value
        return value

    def over(self, text: str) -> list:
        """The values of the stretches of a whole text, in order."""
        if not text:
            return []
        look = self.__getitem__
        if _joined_space(text):
            return [look(p) for p in _pieces(text)]
        first, *rest = text.split(" ")
        return [look(first), *map(look, [" " + word for word in rest])]
