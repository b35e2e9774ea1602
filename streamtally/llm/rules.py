"""Quality rules: a learned decision list over text statistics, as SQL conditions.

Sequential covering learns the list from labelled statistics.  A rule starts
empty and grows by the threshold condition that gains most on one part of the
rows; it is then pruned condition by condition as long as the other part gets
no worse; the rows it covers are removed and the next rule is sought.  The
ordered rules become one Spark conditional expression, so applying them is a
plain projection.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

RATIOS = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "n_words": "n_words",
}


def text_statistics(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Counts per whole text, built-in functions only.

    ``n_words`` and ``word_chars`` (code points) of words between white space,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in five-word windows that occur twice or more),
    ``n_distinct_words`` and ``n_capitals``.  Null and empty texts count 0 throughout; repeated rows are counted each.
    """
    base = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    count = lambda pattern: F.regexp_count("t", F.lit(pattern)).cast("long")
    words = base.select(
        "doc_id",
        count(SYMBOLS).alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
        F.expr(r"filter(split(t, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.filter(F.split("t", SPACES + "+"), lambda x: x != "").alias("words"),
    )
    words = words.withColumn("w", F.transform("words", lambda x: F.xxhash64(x)))
    return words.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("w") > WINDOW, _named(_window_hashes(F.col("w")), _repeated_words)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("w")).cast("long").alias("n_distinct_words"),
        "n_capitals",
    )


def _named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the optimizer repeats the expression."""
    return F.transform(F.array(value), body)[0]


def _window_hashes(words: Column) -> Column:
    """A hash of every window of five words, in text order."""
    both = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    later = lambda a, i: F.slice(a, i + 1, F.size(a))
    of_two = lambda w: both(F.slice(w, 1, F.size(w) - 1), later(w, 1))
    of_four = lambda p: both(F.slice(p, 1, F.size(p) - 3), F.slice(p, 3, F.size(p) - 3))
    return both(_named(_named(words, of_two), of_four), later(words, 4))


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in windows which occur more than once."""
    by_hash = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _named(by_hash, _covered_words)).otherwise(0)


def _covered_words(windows: Column) -> Column:
    """The words covered by those of the sorted (hash, place) pairs that share their hash with a neighbour."""
    following = F.zip_with(windows, F.slice(windows, 2, F.size(windows)), lambda a, b: F.struct(a.i.alias("i"), a.x.eqNullSafe(b.x).alias("same")))
    before = F.concat(F.array(F.lit(False)), F.transform(following, lambda f: f.same))
    either = F.zip_with(following, before, lambda f, b: F.when(f.same | b, f.i))
    places = F.sort_array(F.filter(either, lambda i: i.isNotNull()))
    return _named(
        places,
        lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(WINDOW), b - a)), F.lit(0), lambda n, x: n + x
        ),
    )


def base_failed() -> Column:
    """Texts no rule need look at: under ten words, or over a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``measure <= threshold`` or ``measure > threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.coalesce(F.expr(RATIOS[self.measure]), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold


def _purity(poor: np.ndarray, covered: np.ndarray) -> np.ndarray:
    return (poor + 1) / (covered + 2)


def learn_rules(
    values: dict[str, np.ndarray], labels: np.ndarray, precision: float = 0.9, most_rules: int = 12, cuts: int = 24
) -> list[list[Condition]]:
    """Conjunctions that each single out poor texts (label 0), in order.

    ``values`` holds the measures of ``RATIOS``, one entry per labelled text.
    Every third text is kept for pruning.  A rule needs ``precision`` on all
    texts not yet covered and at least three poor ones; without poor texts
    the list is empty.
    """
    poor = labels == 0
    if not poor.any():
        return []
    candidates = [
        Condition(m, above, float(t))
        for m, v in values.items()
        for t in np.unique([np.quantile(v[part], np.arange(cuts) / cuts) for part in (poor, ~poor) if part.any()])
        for above in (True, False)
    ]
    holds = np.array([c.holds(values) for c in candidates])
    rest, prune = np.ones(len(poor), bool), np.arange(len(poor)) % 3 == 0
    rules: list[list[Condition]] = []

    def covered(rule: list[int], among: np.ndarray) -> np.ndarray:
        return among & holds[rule].all(0)

    def pruned_purity(rule: list[int]) -> float:
        hit = covered(rule, rest & prune)
        return float(_purity((hit & poor).sum(), hit.sum()))

    while len(rules) < most_rules:
        rule: list[int] = []
        hit = rest & ~prune
        while (hit & ~poor).any():
            n_poor, n = holds @ (hit & poor).astype(np.float32), holds @ hit.astype(np.float32)
            gains = n_poor * np.log2(_purity(n_poor, n) / _purity((hit & poor).sum(), hit.sum()))
            best = int(gains.argmax())
            if gains[best] <= 1e-6 or best in rule:
                break
            rule.append(best)
            hit &= holds[best]
        while len(rule) > 1:
            shorter = max(([c for c in rule if c != out] for out in rule), key=pruned_purity)
            if pruned_purity(shorter) < pruned_purity(rule):
                break
            rule = shorter
        hit = covered(rule, rest)
        if not rule or (hit & poor).sum() < max(3, precision * hit.sum()):
            break
        rules.append([candidates[c] for c in rule])
        rest &= ~hit
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The ordered conditional expression: the number of the first rule that applies, else 0."""
    out = None
    for i, rule in enumerate(rules, 1):
        both = rule[0].column()
        for c in rule[1:]:
            both = both & c.column()
        out = F.when(both, i) if out is None else out.when(both, i)
    return F.lit(0) if out is None else out.otherwise(0)


def labelled_measures(statistics: DataFrame, label: str = "label") -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The measures and labels, for ``learn_rules``, of a bounded sample's texts that pass the base rules."""
    measures = [F.expr(f"coalesce({e}, 0) + 0D").alias(m) for m, e in RATIOS.items()]
    found = sorted(r for r in statistics.select("doc_id", label, *measures, base_failed().alias("failed")).collect() if not r["failed"])
    return {m: np.array([r[m] for r in found], float) for m in RATIOS}, np.array([r[label] for r in found])
