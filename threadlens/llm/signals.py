"""Surface signals of a text: what its characters and word order look like.

Both halves of the quality classifier read these: the heuristic labellers vote
on them, and the linear scorer learns from hashed character shapes. Everything
works on the UTF-8 bytes of the whole text with table lookups and NumPy.
"""

from __future__ import annotations

import re
import string
from operator import eq

import numpy as np

# Character classes: lower-case letters (and every non-ASCII byte), capitals,
# digits and white space each become one symbol; punctuation stays as it is.
_CLASSES = bytearray(range(256))
for _chars, _symbol in ((range(97, 123), b"a"), (range(128, 256), b"a"), (range(65, 91), b"A"),
                        (range(48, 58), b"0"), ([*range(9, 14), 32], b" ")):
    for _c in _chars:
        _CLASSES[_c] = _symbol[0]
_CLASSES = bytes(_CLASSES)

_PUNCTUATION = string.punctuation.encode()
# Marks that running prose hardly ever uses.
_NOISE_MARKS = b"#$%&*|!<>=~^_\\{}@+"

_DOUBLED_MARK = re.compile(rb"([^\w\s.\-\x80-\xff])\1+")

# Imagined unremarkable shapes that keep a few words from weighing like a page.
_PRIOR_SHAPES = 30

SIGNAL_NAMES = ("words", "repeated", "distinct", "capitals", "noise", "doubled", "odd_words")


def surface_signals(text: bytes) -> tuple[float, ...]:
    """``SIGNAL_NAMES`` of a text: the number of words, then shares from 0 to 1.

    repeated: words equal to the word before; distinct: different words;
    capitals: letters in upper case; noise: unusual marks per word (at most 1);
    doubled: runs of one mark, such as ``!!``, per word (at most 1);
    odd_words: words without any letter or digit.
    """
    words = text.split()
    n = len(words)
    if not n:
        return (0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0)
    shape = text.translate(_CLASSES)
    upper, lower = shape.count(b"A"), shape.count(b"a")
    marks = len(text) - len(text.translate(None, _NOISE_MARKS))
    plain = len(text.translate(None, _PUNCTUATION).split())
    return (n, sum(map(eq, words, words[1:])) / n, len(set(words)) / n,
            upper / max(upper + lower, 1), min(marks / n, 1.0),
            min(sum(1 for _ in _DOUBLED_MARK.finditer(text)) / n, 1.0), max(n - plain, 0) / n)


def shape_features(text: bytes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text: ``(bucket numbers, values)``, all values from 0 to 1.

    A shape is three neighbouring character classes after runs of one class are
    merged, so ``Word, word`` and ``WORD!! WORD!!`` differ however long the words
    are. The first buckets hold the signals themselves.
    """
    signals = surface_signals(text)
    own = len(signals)
    values = np.zeros(buckets)
    values[:own] = (1.0, *signals[1:])
    stream = np.frombuffer(text.translate(_CLASSES), np.uint8).astype(np.uint32)
    if len(stream) > 1:
        stream = stream[np.concatenate(([True], stream[1:] != stream[:-1]))]
    if len(stream) >= 3:
        grams = (stream[:-2] << 16) | (stream[1:-1] << 8) | stream[2:]
        hashed = (grams * np.uint32(2654435761)) >> np.uint32(8)
        counts = np.bincount(own + hashed % np.uint32(buckets - own), minlength=buckets)
        values += counts / (len(grams) + _PRIOR_SHAPES)
    used = np.flatnonzero(values)
    return used, values[used]
