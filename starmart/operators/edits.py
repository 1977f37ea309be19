"""Finding texts within a few edits of each other without comparing all pairs.

Cut a text into one more piece than there may be edits: one piece then occurs unchanged in the other
text.  The indexed side gives its pieces as keys, the searching side whatever could be such a piece
of a text of nearly its length, and equal keys make candidates.  A piece counts only at places that
the edits before and after it can explain, which keeps the searching side short.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _piece(text: Column, length: Column, i: Column, pieces: int, shift: Column) -> tuple[Column, Column, Column]:
    start = F.floor(length * i / pieces)
    size = F.floor(length * (i + 1) / pieces) - start
    return start + shift, size, F.substring(text, start + shift + 1, size)


def piece_keys(text: Column, edits: int) -> Column:
    """Keys of a text that is searched for: an array of (length, piece number, piece)."""
    length = F.char_length(text)
    key = lambda i: F.struct(length.alias("length"), i.alias("i"), _piece(text, length, i, edits + 1, F.lit(0))[2].alias("part"))
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), key)


def search_keys(text: Column, edits: int) -> Column:
    """Keys under which a text finds every indexed one that is at most ``edits`` edits away."""
    own = F.char_length(text)

    def of_piece(length: Column, i: Column) -> Column:
        # i pieces before this one hold at most i edits, the others at most the rest
        def fits(shift: Column) -> Column:
            start, size, _ = _piece(text, length, i, edits + 1, shift)
            return (F.abs(shift - (own - length)) <= edits - i) & (start >= 0) & (start + size <= own)

        shifts = F.filter(F.sequence(-i, i), fits)
        return F.transform(shifts, lambda s: F.struct(length.alias("length"), i.alias("i"), _piece(text, length, i, edits + 1, s)[2].alias("part")))

    of_length = lambda length: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: of_piece(length, i)))
    return F.flatten(F.transform(F.sequence(F.greatest(own - edits, F.lit(0)), own + edits), of_length))
