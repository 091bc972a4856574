"""Dense features of a text: shares of kinds of characters and words."""

from __future__ import annotations

import re
from math import log1p

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:!?'\"()-"
_SYMBOLS = b"#$%&*@|~^_=+<>/\\{}[]`"
_LETTERS = _CAPITALS.lower() + _CAPITALS
#: Letters with digits or signs between them, as in a word written to escape a filter.
_OBFUSCATED = re.compile(rb"[A-Za-z]+[0-9@$*!]+[A-Za-z]+")


def plain_words(text: str) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w.strip(".,;:!?'\"()-") for w in text.lower().split()]


def text_features(text: str | None) -> list[float]:
    """Ten numbers; all are 0 for a null or empty text."""
    data = (text or "").encode()
    size, words = max(1, len(data)), data.split()
    share = [1 - len(data.translate(None, kind)) / size if data else 0.0 for kind in (_CAPITALS, _DIGITS, _MARKS, _SYMBOLS)]
    n = max(1, len(words))
    return [
        *share,
        data.count(b"!") / size,
        sum(map(len, _OBFUSCATED.findall(data))) / size,
        len(set(words)) / n,
        len(data) / n / 100,
        log1p(len(words)),
        data.count(b"\n") / n,
    ]
