"""Rule-based sentiment of raw text, after Hutto and Gilbert (2014).

The lexicon (token -> valence), the polarity modifiers (negators, boosters,
dampeners, idioms, contrast words) and the emoji glossary are input tables.
The rules, in order:

1. Emoji become their glossary description, set off by spaces.
2. Tokens are split at white space; ASCII punctuation around them is stripped if
   three or more characters remain (so ``:)`` survives). They are looked up in
   lower case. The words of a phrase in the modifier table merge into one token.
3. An idiom has its own value. Any other token has its lexicon valence, but boosters,
   dampeners and negators directly before a lexicon token have none.
4. If some but not all tokens are in capitals, theirs move ``CAPS_STEP`` away from zero.
5. The three tokens before act, nearest first: boosters and dampeners add their step,
   less with distance; negators multiply by their factor.
6. Values before the first contrast word (``but``) are multiplied by
   ``BEFORE_CONTRAST``, values after it by that word's factor.
7. The sum s moves away from zero with ``!`` and ``?``; a zero never moves. The score
   is s / sqrt(s^2 + ALPHA), rounded to four decimals.

Texts stay where they are: each is scored by itself in Arrow batches, without any
shuffle. The rule tables are vocabularies kept by hand and go to every executor.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constants of the scoring rules (Hutto and Gilbert, 2014).
CAPS_STEP = 0.733
DISTANCE_SCALE = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
EXCLAIM_STEP = 0.292
EXCLAIM_MAX_COUNT = 4
QUESTION_STEP = 0.18
QUESTION_MAX = 0.96
ALPHA = 15.0
POSITIVE_CUTOFF = 0.05
NEGATIVE_CUTOFF = -0.05


def sentiment_label(score: Column | str) -> Column:
    """``negative`` at or below -0.05, ``neutral`` up to and including 0.05,
    ``positive`` above; null stays null."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s <= NEGATIVE_CUTOFF, F.lit("negative"))
            .when(s <= POSITIVE_CUTOFF, F.lit("neutral"))
            .when(s > POSITIVE_CUTOFF, F.lit("positive")))


@dataclass
class Rules:
    """The three rule tables, ready for looking up tokens."""

    lexicon: dict[str, float]
    modifiers: dict[str, tuple[str, float]]  # phrase -> kind and value
    emoji: dict[str, str]
    phrases: dict[str, list[list[str]]] = field(default_factory=dict)  # by first word, longest first

    def __post_init__(self):
        for words in sorted((p.split() for p in self.modifiers), key=len, reverse=True):
            if len(words) > 1:
                self.phrases.setdefault(words[0], []).append(words)
        self.contrast = {p for p, (kind, _) in self.modifiers.items() if kind == "contrast"}
        self.valued = self.lexicon.keys() | {p for p, (kind, _) in self.modifiers.items() if kind == "idiom"}
        longest_first = sorted(self.emoji, key=len, reverse=True)
        self._emoji = re.compile("|".join(map(re.escape, longest_first))) if self.emoji else None
        self._ascii_emoji = any(map(str.isascii, self.emoji))

    @classmethod
    def of_tables(cls, lexicon: DataFrame, modifiers: DataFrame, emoji: DataFrame) -> Rules:
        return cls({r.token.lower(): r.valence for r in lexicon.select("token", "valence").dropna().collect()},
                   {" ".join(r.phrase.lower().split()): (r.kind, r.value)
                    for r in modifiers.select("phrase", "kind", "value").dropna().collect()},
                   {r.emoji: r.description for r in emoji.select("emoji", "description").dropna().collect() if r.emoji})

    def tokens(self, text: str) -> list[str]:
        """The tokens of a text as written, phrases merged."""
        if self._emoji and (self._ascii_emoji or not text.isascii()):
            text = self._emoji.sub(lambda found: f" {self.emoji[found[0]]} ", text)
        words = [word if word.isalnum() or len(bare := word.strip(string.punctuation)) < 3 else bare
                 for word in text.split()]
        low, merged, done = _lower(words), [], 0
        if self.phrases.keys().isdisjoint(low):
            return words
        for at in [n for n, word in enumerate(low) if word in self.phrases]:
            size = next((len(p) for p in self.phrases[low[at]] if low[at:at + len(p)] == p), 0)
            if size and at >= done:
                merged += [*words[done:at], " ".join(words[at:at + size])]
                done = at + size
        return merged + words[done:]


def _lower(words: list[str]) -> list[str]:
    """All words in lower case, in one go; words hold no line breaks."""
    return "\n".join(words).lower().split("\n") if words else []


def _away(value: float, step: float) -> float:
    """``value`` moved ``step`` away from zero; zero stays."""
    return value + step if value > 0 else value - step if value < 0 else value


def score_text(text: str | None, rules: Rules) -> float:
    """The score of one text, from -1 to 1; 0 for a null text or one without hits."""
    tokens = rules.tokens(text or "")
    low = _lower(tokens)
    if rules.valued.isdisjoint(low):
        return 0.0
    contrast = None if rules.contrast.isdisjoint(low) else next(n for n, t in enumerate(low) if t in rules.contrast)
    total = 0.0
    for at in [n for n, t in enumerate(low) if t in rules.valued]:
        kind, own = rules.modifiers.get(low[at], ("", 0.0))
        value = own if kind == "idiom" else rules.lexicon[low[at]]
        if (kind in ("booster", "dampener")
                or kind == "negator" and at + 1 < len(low) and low[at + 1] in rules.lexicon):
            continue
        if tokens[at].isupper() and not all(map(str.isupper, tokens)):
            value = _away(value, CAPS_STEP)
        for scale, before in zip(DISTANCE_SCALE, reversed(low[max(at - 3, 0):at])):
            kind, effect = rules.modifiers.get(before, ("", 0.0))
            if kind in ("booster", "dampener"):
                value = _away(value, effect * scale)
            elif kind == "negator":
                value *= effect
        if contrast is not None and at != contrast:
            value *= BEFORE_CONTRAST if at < contrast else rules.modifiers[low[contrast]][1]
        total += value
    if not total:
        return 0.0
    questions = text.count("?")
    total = _away(total, EXCLAIM_STEP * min(text.count("!"), EXCLAIM_MAX_COUNT)
                  + (QUESTION_MAX if questions > 3 else QUESTION_STEP * questions if questions > 1 else 0.0))
    return round(total / math.sqrt(total * total + ALPHA), 4)


def score_column(text: Column, lexicon: DataFrame, modifiers: DataFrame, emoji: DataFrame) -> Column:
    """The score of a text column; never null."""
    rules = lexicon.sparkSession.sparkContext.broadcast(Rules.of_tables(lexicon, modifiers, emoji))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(t, rules.value) for t in texts.to_pylist()], pa.float64())

    return score(text)


def sentiment_score(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame, emoji: DataFrame,
                    id_col: str = "post_id", title: str = "title", body: str = "body") -> DataFrame:
    """``(post_id, sentiment_score)`` of every post's title and body together."""
    text = F.concat_ws(" ", title, body)
    return posts.select(id_col, score_column(text, lexicon, modifiers, emoji).alias("sentiment_score"))
