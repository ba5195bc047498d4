"""Statistics of a text's form, the inputs of the quality models."""

from __future__ import annotations

import numpy as np

FEATURES = ["log_words", "word_length", "symbols", "capitals", "digits", "stops", "distinct_words", "commonest_word",
            "repeated_lines", "short_words"]

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SYMBOLS = b"#*$%&|<>!@=+_{}[]\\^~"
_STOPS = b".,;:?"


def form_statistics(text: bytes) -> list[float]:
    """``FEATURES`` of a text, on scales that are roughly normal among texts of one kind.

    Shares ``x / n`` are given as ``log((x + 1/2) / (n - x + 1/2))``. A text without words
    has all counts zero.
    """
    words = text.split()
    n, size = len(words), sum(map(len, words))
    distinct, commonest = len(set(words)), 0
    if n:
        _, counts = np.unique(np.fromiter(map(hash, words), np.int64, n), return_counts=True)
        commonest = int(counts.max())
    lines = [line for line in text.split(b"\n") if line.strip()]

    def share(x: int, of: int) -> float:
        return float(np.log((x + 0.5) / (max(of - x, 0) + 0.5)))

    def letters(kind: bytes) -> float:
        return share(len(text) - len(text.translate(None, kind)), size)

    return [float(np.log1p(n)), float(np.log1p(size / n)) if n else 0.0, letters(_SYMBOLS), letters(_UPPER), letters(_DIGITS),
            letters(_STOPS), share(distinct, n), share(commonest, n), share(len(lines) - len(set(lines)), len(lines)),
            share(sum(len(w) < 3 for w in words), n)]
