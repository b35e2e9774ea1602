"""Allow or block urls by rules, and by character language models where no rule fits.

Urls that a rule decides are the examples.  Two Markov models, one of allowed
and one of blocked urls, give the probability of each character after those
before it.  Their order varies: counts after two characters are mixed with
counts after one and after none, by as much as their context has been seen and
how many different characters followed it (Witten-Bell smoothing).  A url's
score is the mean difference of the two log-probabilities per character; it is
allowed from a threshold on, chosen on examples that the models haven't seen.

Both models are compiled into one array, indexed by the three characters, so
scoring is one lookup per character within a Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that the models tell apart; any other counts as the start of a url does.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789./-_~%:"
SYMBOLS = len(ALPHABET) + 1
HELD_OUT = 5  # one example in five is kept for the threshold
STEPS_PER_UNIT = 50  # fineness of the threshold

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, on paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        ours = (F.col("host") == self.host) | F.endswith("host", F.lit("." + self.host))
        return ours & F.startswith("path", F.lit(self.path))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A to Z in lower case, and path; both empty without a ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), capitals, capitals.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _codes() -> Column:
    """A number for each character of host and path."""
    letters = F.filter(F.split(F.lower(F.concat("host", "path")), ""), lambda c: c != "")
    return F.transform(letters, lambda c: F.instr(F.lit(ALPHABET), c))


@dataclass(frozen=True)
class UrlModel:
    """The difference of both models' log-probabilities for each three characters, and the threshold."""

    differences: tuple[float, ...]
    threshold: float = 0.0

    def score(self) -> Column:
        """The mean difference per character of ``host`` and ``path``; 0 for an empty url."""
        table = F.split(F.lit(",".join(f"{x:.4f}" for x in self.differences)), ",").cast("array<double>")

        def read(state: Column, code: Column) -> Column:
            place = state["context"] * SYMBOLS + code
            return F.struct((place % SYMBOLS**2).alias("context"), (state["total"] + F.get(table, place)).alias("total"))

        codes = _codes()
        start = F.struct(F.lit(0).alias("context"), F.lit(0.0).alias("total"))
        return F.aggregate(codes, start, read, lambda state: state["total"]) / F.greatest(F.size(codes), F.lit(1))


def _smoothed(counts: dict[int, int]) -> list[float]:
    """The log-probability of the last of each three characters, from the counts of all three."""
    follow: list[dict[int, int]] = [{}, {}, {}]  # by how many characters come before
    for place, n in counts.items():
        for order in range(3):
            gram = place % SYMBOLS ** (order + 1)
            follow[order][gram] = follow[order].get(gram, 0) + n
    before = [1 / SYMBOLS] * SYMBOLS
    for order in range(3):
        seen, kinds = [0] * SYMBOLS**order, [0] * SYMBOLS**order
        for gram, n in follow[order].items():
            seen[gram // SYMBOLS] += n
            kinds[gram // SYMBOLS] += 1
        now = []
        for gram in range(SYMBOLS ** (order + 1)):
            context, shorter = gram // SYMBOLS, before[gram % SYMBOLS ** max(order, 1)]
            if seen[context]:
                shorter = (follow[order].get(gram, 0) + kinds[context] * shorter) / (seen[context] + kinds[context])
            now.append(shorter)
        before = now
    return [math.log(p) for p in before]


def _best_threshold(marks: dict[tuple[bool, int], int]) -> float:
    """The step at which the two kinds of examples are parted best, each kind weighing the same."""
    total = {kind: sum(n for (k, _), n in marks.items() if k == kind) for kind in (True, False)}
    if not total[True] or not total[False]:
        return 0.0
    below, best = {True: 0, False: 0}, (-1.0, 0, 0)
    for step in sorted({s for _, s in marks} | {0}):
        right = (total[True] - below[True]) / total[True] + below[False] / total[False]
        best = max(best, (right, -abs(step), step))
        for kind in below:
            below[kind] += marks.get((kind, step), 0)
    return best[2] / STEPS_PER_UNIT


def learn_urls(examples: DataFrame) -> UrlModel:
    """Learn from all rows with ``host``, ``path`` and ``allowed``.

    Only counts of three characters in a row reach the driver, at most one for
    each of both models' entries.  Without examples of both kinds every url
    scores 0 and is allowed.
    """
    kept = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0
    taught = examples.where(~kept).select("allowed", _codes().alias("codes"))
    padded = F.concat(F.array(F.lit(0), F.lit(0)), F.col("codes"))
    places = F.transform("codes", lambda c, i: (F.get(padded, i) * SYMBOLS + F.get(padded, i + 1)) * SYMBOLS + c)
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for allowed, place, n in taught.select("allowed", F.explode(places).alias("place")).groupBy("allowed", "place").count().collect():
        counts[allowed][place] = n
    if not counts[True] or not counts[False]:
        return UrlModel((0.0,) * SYMBOLS**3)
    model = UrlModel(tuple(a - b for a, b in zip(_smoothed(counts[True]), _smoothed(counts[False]))))
    step = F.floor(model.score() * STEPS_PER_UNIT).alias("step")
    marks = examples.where(kept).select("allowed", step).groupBy("allowed", "step").count().collect()
    return replace(model, threshold=_best_threshold({(allowed, step): n for allowed, step, n in marks}))


def with_rule(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``ruling``, its verdict."""
    host, path = split_url(F.coalesce(F.col(url), F.lit("")))
    longest_first = sorted(rules, key=lambda r: len(r.name), reverse=True)
    parts = pages.withColumns({"host": host, "path": path})
    found = {"rule": F.lit(None).cast("string"), "ruling": F.lit(None).cast("string")}
    for rule in reversed(longest_first):
        found = {"rule": F.when(rule.fits(), rule.name).otherwise(found["rule"]), "ruling": F.when(rule.fits(), rule.verdict).otherwise(found["ruling"])}
    return parts.withColumns(found)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` of every page with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    The longest rule that fits decides; the language models, taught by the
    urls that rules decide, judge the others.  A null url, or one without
    ``://``, has an empty host and path, fits no rule and scores 0.  Repeated
    rows get equal verdicts.  Columns of ``pages`` that aren't in ``keep`` don't matter.
    """
    names = [f"column{i}" for i in range(len(keep))]
    rows = pages.select(F.col(url).alias("url"), *(F.col(c).alias(name) for c, name in zip(keep, names)))
    ruled = with_rule(rows, rules)
    model = learn_urls(ruled.where("ruling IS NOT NULL").select("host", "path", (F.col("ruling") == ALLOW).alias("allowed")))
    score = F.when(F.col("ruling").isNull(), model.score())
    judged = ruled.withColumn("score", score)
    verdict = F.coalesce("ruling", F.when(F.col("score") >= model.threshold, ALLOW).otherwise(BLOCK))
    return judged.select(*(F.col(name).alias(c) for c, name in zip(keep, names)), "host", "path", "rule", "score", verdict.alias("verdict"))
