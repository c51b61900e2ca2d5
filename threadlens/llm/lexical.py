"""Ranked search of documents for short texts, by reading the documents themselves.

The terms of all searched items form one Aho-Corasick automaton. Every term in it
stands between two separators, as the words of a prepared text do, so it is found only
as a whole word. A first pass over the texts counts, for each term, the documents that
hold it; a second one finds every term's occurrences again, scores the document for all
items with that term and keeps each task's best. Nothing is stored about single documents.

Scores follow a rational form of BM25 in whole numbers, so that equal scores are equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BEST = 10
TERMS_AT_ONCE = 100_000  # terms of all items in one automaton; more are searched in several rounds
_SCORES_AT_ONCE = 1 << 20

# Bytes of words: digits, letters in lower case and all of what is not ASCII. The others part words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def prepared(text: str | None) -> bytes:
    """A text's UTF-8 bytes with A-Z in lower case and a space for each byte between words."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES)


def _automaton(words: list[bytes]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, word in enumerate(words):
        found.add_word(f" {word.decode('latin-1')} ", number)
    found.make_automaton()
    return found


def _occurrences(text: bytes, automaton: ahocorasick.Automaton) -> Counter:
    """How often each of the automaton's terms occurs in a prepared text."""
    return Counter(number for _, number in automaton.iter(f" {text.decode('latin-1')} "))


@dataclass
class _Items:
    """Searched items: their ids, their terms, and the items of each term one after the other."""

    ids: list
    words: list[bytes]
    holders: np.ndarray   # positions of items, grouped by word
    starts: np.ndarray    # where each word's group begins; one more entry for the end

    @classmethod
    def of(cls, terms: dict) -> _Items:
        pairs = sorted((word, n) for n, own in enumerate(terms.values()) for word in own)
        words = sorted({word for word, _ in pairs})
        sizes = Counter(word for word, _ in pairs)
        return cls(list(terms), words, np.array([n for _, n in pairs], np.int64),
                   np.cumsum([0, *(sizes[word] for word in words)]))


def _document_counts(texts: DataFrame, words: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Number of documents with a word, their words in total, and how many hold each of ``words``."""
    def counted(batches):
        automaton, holding, documents, length = _automaton(words), np.zeros(len(words), np.int64), 0, 0
        for batch in batches:
            for text in (prepared(t.as_py()) for t in batch.column(0)):
                size = len(text.split())
                documents, length = documents + (size > 0), length + size
                holding[list(_occurrences(text, automaton))] += 1
        if documents:
            held = np.flatnonzero(holding)
            yield pa.record_batch({"word": pa.array([-2, -1, *held.tolist()], pa.int32()),
                                   "n": pa.array([documents, length, *holding[held].tolist()], pa.int64())})

    found = {r["word"]: r["n"] for r in texts.mapInArrow(counted, "word int, n bigint")
             .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(k, 0) for k in range(len(words))], np.int64)


def _search_round(docs: DataFrame, items: _Items, item_type, best: int) -> DataFrame:
    """The best documents of every task for each item; ``docs`` has ``id`` and ``text``."""
    documents, length, holding = _document_counts(docs.select("text"), items.words)
    weights = np.array([int(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
    names, sizes = pa.array(items.ids, to_arrow_type(item_type)), np.diff(items.starts)

    def scores_of(found: list[Counter], lengths: list[int]) -> np.ndarray:
        """Scores of some documents for all items, from the documents' term counts."""
        doc = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term = np.fromiter((t for f in found for t in f), np.int64, len(doc))
        tf = np.fromiter((n for f in found for n in f.values()), np.int64, len(doc))
        damping = 10 + 90 * np.array(lengths, np.int64) * documents // length
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping[doc]))
        # each value goes to all items with the term; sums stay whole in doubles
        each = sizes[term]
        place = np.arange(each.sum()) - np.repeat(each.cumsum() - each, each) + np.repeat(items.starts[term], each)
        target = np.repeat(doc, each) * len(items.ids) + items.holders[place]
        total = np.bincount(target, np.repeat(value, each), len(found) * len(items.ids))
        return total.astype(np.int64).reshape(len(found), -1)

    def searched(batches):
        automaton = _automaton(items.words)
        top = np.zeros((4, 0), np.int64)  # item, score, whether the id is missing, id
        least = np.ones(len(items.ids), np.int64)

        def add(ids: list, found: list[Counter], lengths: list[int]) -> None:
            nonlocal top, least
            scores = scores_of(found, lengths)
            doc, item = np.nonzero(scores >= least)
            missing = np.array([i is None for i in ids])
            known = np.array([i or 0 for i in ids], np.int64)
            top = np.hstack([top, [item, scores[doc, item], missing[doc], known[doc]]])
            top = top[:, np.lexsort((top[3], top[2], -top[1], top[0]))]
            rank = np.arange(top.shape[1]) - np.searchsorted(top[0], top[0])
            top, rank = top[:, rank < best], rank[rank < best]
            least[top[0, rank == best - 1]] = top[1, rank == best - 1]

        ids, found, lengths, expected = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = prepared(text.as_py())
                hits = _occurrences(text, automaton)
                if hits:
                    ids.append(doc)
                    found.append(hits)
                    lengths.append(len(text.split()))
                    expected += int(sizes[list(hits)].sum()) + len(items.ids)
                if expected > _SCORES_AT_ONCE:
                    add(ids, found, lengths)
                    ids, found, lengths, expected = [], [], [], 0
        if found:
            add(ids, found, lengths)
        if top.shape[1]:
            yield pa.record_batch([names.take(pa.array(top[0])), pa.array(top[3], mask=top[2].astype(bool)),
                                   pa.array(top[1])], ["item", "id", "score"])

    return docs.mapInArrow(searched, f"item {item_type.simpleString()}, id bigint, score bigint")


def _rounds(items: DataFrame, terms_at_once: int) -> Iterator[_Items]:
    """The items by ascending id, in rounds of about ``terms_at_once`` terms."""
    gathered: dict = {}
    for item, text in items.orderBy(items.columns[0]).toLocalIterator():
        if item not in gathered and sum(map(len, gathered.values())) >= terms_at_once:
            yield _Items.of(gathered)
            gathered = {}
        gathered.setdefault(item, set()).update(prepared(text).split())
    if gathered:
        yield _Items.of(gathered)


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", best: int = BEST, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """``(item_col, rank, id_col, score)``: the ``best`` documents for each item.

    Only scores above 0 count; equal ones go by ascending id, a missing id last. Document
    ids are whole numbers. A repeated document is ranked as often as it occurs. Rows of
    ``items`` with one id, or without any, are one item with the terms of all. Items
    without terms, as null and empty texts are, find nothing, nor does anything where no
    document has a word. Every round of ``terms_at_once`` terms reads all documents.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    item_type, found = items.schema[item_col].dataType, None
    for wanted in _rounds(items.select(item_col, item_text_col), terms_at_once):
        if wanted.words:
            part = _search_round(source, wanted, item_type, best)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"item {item_type.simpleString()}, id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
