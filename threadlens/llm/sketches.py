"""Document fingerprints that keep every shingle hash below a fixed fraction.

Such a sketch grows with its text, so the share of a short text that lies in a
long one can be read off two sketches, and the sketch of a union is the union of
the sketches. Built from DataFrame functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 4
_WORD_BREAKS = r"[\x00-\x20]+"
_TOP = 1 << 62  # hashes are taken as numbers from 0 to 2^62 - 1


def add_sketch(df: DataFrame, text_col: str, into: str, words: int = SHINGLE_WORDS,
               fraction: float = FRACTION) -> DataFrame:
    """``df`` with the sketch of ``text_col`` in ``into``, which is replaced if it exists.

    A sketch is the sorted array of the text's distinct shingle hashes below
    ``fraction`` of their range. The least hash is kept whatever its size, so no
    text has an empty sketch. A text of fewer than ``words`` words is one shingle,
    as are null and empty texts, whose sketches are equal.
    """
    # each step replaces the one before in the same column, so that nothing is computed per shingle again
    split = df.withColumn(into, F.transform(
        F.split(F.coalesce(F.col(text_col), F.lit("")), _WORD_BREAKS), lambda w: F.xxhash64(w)))
    last = F.greatest(F.size(into) - words, F.lit(0))
    hashed = split.withColumn(into, F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(F.col(into), i + k) for k in range(words)]), 2)))
    low = F.filter(into, lambda h: h < int(fraction * _TOP))
    return hashed.withColumn(into, F.sort_array(F.array_union(low, F.array(F.array_min(into)))))


def merge_sketches(a: Column, b: Column) -> Column:
    """The sketch of two texts together."""
    return F.sort_array(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated share, 0 to 1, of the smaller text's shingles that the other text has."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def sketch_text(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def compare_sketches(df: DataFrame, own: str, *others: str) -> DataFrame:
    """``df`` with each sketch as text, and ``near_<other>`` telling how much of a text its others have.

    Sketches are replaced by their texts: equal texts have equal ones.
    """
    return df.withColumns({f"near_{other}": containment(F.col(own), F.col(other)) for other in others}).withColumns(
        {sketch: sketch_text(F.col(sketch)) for sketch in (own, *others)})
