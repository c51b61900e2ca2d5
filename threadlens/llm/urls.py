"""Allowing and blocking web addresses by rules, and by their wording where no rule fits.

Rules name a host with its subdomains and the start of a path. The URLs that they settle
teach two character models, one of allowed and one of blocked URLs. A character is
predicted from as many characters before it as the corpus has seen often enough, and
from fewer otherwise. A URL without a rule is allowed if the first model finds it likelier
than the second by a margin for each character; URLs that the models have not seen set it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.stored import stored

CONTEXT = 5  # characters that may stand before a predicted one
STRINGS = 20_000  # strings of each length that a model keeps at most
_DISCOUNT = 0.5
_START, _END = "\x02", "\x03"
_HELD_OUT = 5  # one URL in so many sets the margin instead of teaching the models
_GRID = 100  # margins are tried in steps of 1/100
_AT_ONCE = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to the path, query or fragment; A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``allow``; null if none does."""
    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)

    none = F.lit(None).cast("struct<name: string, allow: boolean>")
    longest_last = sorted(rules, key=lambda r: len(str(r)))
    return reduce(lambda otherwise, rule: F.when(fits(rule), F.struct(
        F.lit(str(rule)).alias("name"), F.lit(rule.allow).alias("allow"))).otherwise(otherwise), longest_last, none)


class CharacterModel:
    """Probabilities of characters after the characters before them, from counts of short strings.

    Strings that were too rare to keep leave their share to the shorter context, as does
    ``_DISCOUNT`` of each kept one.
    """

    def __init__(self, counts: dict[str, int]):
        total = sum(n for s, n in counts.items() if len(s) == 1)
        kept, kinds = Counter(), Counter()
        for string, n in counts.items():
            if len(string) > 1:
                kept[string[:-1]] += n
                kinds[string[:-1]] += 1
        self.likely: dict[str, float] = {}  # log probability of a string's last character after the others
        self.shorter = {c: math.log((counts[c] - kept[c] + _DISCOUNT * kinds[c]) / counts[c]) for c in kinds}
        self.unseen = -math.log(total + 256)
        for string in sorted(counts, key=len):
            n, context = counts[string], string[:-1]
            if not context:
                self.likely[string] = math.log(n + 1) + self.unseen
            else:
                less = math.exp(self.shorter[context] + self.log_probability(context[1:], string[-1]))
                self.likely[string] = math.log((n - _DISCOUNT) / counts[context] + less)

    def log_probability(self, context: str, character: str) -> float:
        """Logarithm of the probability that ``character`` follows ``context``."""
        left = 0.0
        while context:
            known = self.likely.get(context + character)
            if known is not None:
                return left + known
            left += self.shorter.get(context, 0.0)
            context = context[1:]
        return left + self.likely.get(character, self.unseen)

    def log_likelihood(self, text: str, context: int = CONTEXT) -> float:
        """Logarithm of the probability of a whole text."""
        text = f"{_START}{text}{_END}"
        return sum(self.log_probability(text[max(at - context, 0):at], text[at]) for at in range(1, len(text)))


@dataclass
class UrlModel:
    """Tells allowed URLs from blocked ones; without examples of both it allows all."""

    allowed: CharacterModel | None
    blocked: CharacterModel | None
    margin: float = 0.0

    def score_text(self, text: str | None) -> float:
        """How much likelier a URL is among allowed ones than among blocked ones, for each character."""
        if not text or self.allowed is None or self.blocked is None:
            return 0.0
        return (self.allowed.log_likelihood(text) - self.blocked.log_likelihood(text)) / (len(text) + 1)

    def score(self, text: Column) -> Column:
        """:meth:`score_text` of a text column."""
        model = self

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(map(model.score_text, texts.to_pylist()), pa.float64())

        return score(text)


def _text(url: Column) -> Column:
    """What the models read: the URL without its scheme."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", "")


def _count_strings(batches):
    """Strings of up to ``CONTEXT`` + 1 characters of labelled texts, counted in each task."""
    counts = Counter()

    def counted():
        labels, strings = zip(*counts)
        found = pa.record_batch({"allow": pa.array(labels, pa.bool_()), "string": pa.array(strings, pa.string()),
                                 "n": pa.array(counts.values(), pa.int64())})
        counts.clear()
        return found

    for batch in batches:
        for allow, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = f"{_START}{text.as_py()}{_END}"
            counts.update((allow, text[at:at + size]) for size in range(1, CONTEXT + 2) for at in range(len(text) - size + 1))
            if len(counts) > _AT_ONCE:
                yield counted()
    if counts:
        yield counted()


def best_margin(counts: dict[tuple[int, bool], int]) -> float:
    """The margin that gets most right, both kinds of URL weighing alike.

    ``counts`` has the number of allowed and of blocked URLs by score, in steps of the
    grid. Where several margins are best, it is the middle one.
    """
    totals = {kind: sum(n for (_, k), n in counts.items() if k == kind) for kind in (True, False)}
    if not all(totals.values()):
        return 0.0
    steps = sorted({step for step, _ in counts})
    right, found = 1.0, [(1.0, steps[0])]  # allow all; then block one step after the other
    for step, following in zip(steps, [*steps[1:], steps[-1] + 1]):
        right += counts.get((step, False), 0) / totals[False] - counts.get((step, True), 0) / totals[True]
        found.append((right, (step + 1 + following) / 2))
    top = max(found)[0]
    best = [margin for share, margin in found if share > top - 1e-12]
    return best[len(best) // 2] / _GRID


def fit_urls(labelled: DataFrame, strings: int = STRINGS) -> UrlModel:
    """Learn from ``labelled`` URLs: columns ``allow`` and ``text``, neither null.

    All of them are counted. A string stays in a model if it makes up at least one part in
    ``strings`` of the text, so there are at most ``strings`` of each length however large
    the corpus is; only those reach the driver and the executors.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(_HELD_OUT)) == 0
    counted = stored(labelled.where(~held_out).select("allow", "text")
                     .mapInArrow(_count_strings, "allow boolean, string string, n bigint")
                     .groupBy("allow", "string").agg(F.sum("n").alias("n")))
    counts = counted.frame
    totals = {r["allow"]: r["n"] for r in counts.where(F.char_length("string") == 1).groupBy("allow")
              .agg(F.sum("n").alias("n")).collect()}
    found = defaultdict(dict)
    for allow, total in totals.items():
        for r in counts.where((F.col("allow") == allow) & (F.col("n") * strings >= total)).collect():
            found[allow][r["string"]] = r["n"]
    counted.drop()
    if len(found) < 2:
        return UrlModel(None, None)
    model = UrlModel(CharacterModel(found[True]), CharacterModel(found[False]))
    step = F.floor(model.score(F.col("text")) * _GRID).cast("int")
    held = labelled.where(held_out).groupBy(step.alias("step"), "allow").count().collect()
    model.margin = best_margin({(r["step"], r["allow"]): r["count"] for r in held})
    return model


def judge_urls(df: DataFrame, rules: list[Rule], url_col: str = "url", strings: int = STRINGS) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``url_score`` and ``verdict`` (allow or block).

    The longest fitting rule decides and is named in ``rule``. Other URLs are allowed
    if their score reaches the margin of a model fitted on the URLs with a rule; the
    score is null where a rule has decided. Without URLs of both kinds to learn from,
    and for null and empty URLs, there is nothing to hold against a URL: it is allowed.
    Repeated URLs count as often as they occur. Columns of the five names are replaced.
    """
    url, kept = F.col(url_col), [c for c in df.columns if c not in ("host", "path", "rule", "url_score", "verdict")]
    rule = rule_for(host_of(url), path_of(url), rules)
    labelled = df.select(rule.getField("allow").alias("allow"), _text(url).alias("text")).where(F.col("allow").isNotNull())
    model = fit_urls(labelled, strings)
    ruled = df.select(*kept, host_of(url).alias("host"), path_of(url).alias("path"), rule.alias("rule"),
                      F.when(rule.isNull(), _text(url)).alias("verdict"))  # for now, the text to judge
    scored = ruled.withColumn("url_score", F.when(F.col("rule").isNull(), model.score(F.col("verdict"))))
    allow = F.coalesce(F.col("rule.allow"), (F.col("verdict") == "") | (F.col("url_score") >= model.margin))
    return scored.select(*kept, "host", "path", F.col("rule.name").alias("rule"), "url_score",
                         F.when(allow, F.lit("allow")).otherwise(F.lit("block")).alias("verdict"))
