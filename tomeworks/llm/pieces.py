"""Tokenizing piece by piece: every different word is encoded once per worker.

Byte-pair encoding never merges across the pieces that a tokenizer's split
pattern makes, so a text's ids are those of its pieces in a row. Texts are first
cut at blanks and line breaks, which is quick, and only cuts not met before are
split by the pattern.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import regex
from tokenizers import Tokenizer

#: Characters that the ``regex`` module and the tokenizers library sort into the
#: same classes (letter, number, white space, other), whatever Unicode version
#: each knows. A text with any other is encoded by the library as a whole.
USUAL = re.compile("[\x00-ԯೝ-₎₠-ꟍ]*")
#: Cuts remembered by a worker before it starts anew.
REMEMBERED = 800_000
#: Words encoded by one call of the library.
TOGETHER = 500


class Pieces:
    """Finds what ``encode`` makes of each part of a text.

    ``cut`` takes a text apart at places where ``pattern`` always does.
    ``encode`` gives a string (or several, as a tuple) for each of a list of
    pieces; ``join`` makes one of those that belong to one cut."""

    def __init__(self, tokenizer: Tokenizer, pattern: str, cut: Callable, encode: Callable, join: Callable):
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._split = regex.compile(pattern).findall
        self._cut, self._encode, self._join = cut, encode, join
        self._known: dict = {}

    def plain(self, text: str) -> bool:
        """Whether the text may be encoded piece by piece."""
        return bool(USUAL.fullmatch(text)) and not self._special.search(text)

    def of(self, texts: list[str]) -> list[list]:
        """What ``encode`` gives for the parts of each text, in order."""
        cuts = [self._cut(text) for text in texts]
        new = set().union(*cuts).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set().union(*cuts)
        # Letters alone are one piece, with or without a blank before them.
        split = {cut: [cut] if cut.removeprefix(" ").isalpha() else self._split(cut) for cut in new}
        pieces = list({piece for parts in split.values() for piece in parts})
        made = dict(zip(pieces, self._encode(pieces), strict=True))
        for cut, parts in split.items():
            self._known[cut] = made[parts[0]] if len(parts) == 1 else self._join([made[p] for p in parts])
        return [list(map(self._known.__getitem__, parts)) for parts in cuts]


def text_groups(texts: list[str], size: int = 1 << 20) -> Iterator[list[str]]:
    """Runs of texts with about ``size`` characters."""
    begin = total = 0
    for at, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield texts[begin : at + 1]
            begin, total = at + 1, 0
    if begin < len(texts):
        yield texts[begin:]
