"""Quality filtering by a decision list that is learned from labelled text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.llm.personal_data import let
from tabscore.llm.tables import without

#: Labelled documents the rules are learned from, at most.
TRAINING_ROWS = 20_000

_BLANKS = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["n_words", "word_length", "symbol_share", "duplicate_lines", "repeated_share"]


#: Low bits of a sorted number that hold a window's position; no text has more words.
_POSITION = (1 << 30) - 1


def _covered(words: Column, near: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    ``words`` are the hashes of all words, ``near`` pairs of window positions whose hashes begin alike, which
    equal windows always do. Their whole hashes decide.
    """
    starts = F.array_distinct(F.concat(F.transform(near, lambda p: p["one"].bitwiseAND(_POSITION)),
                                       F.transform(near, lambda p: p["two"].bitwiseAND(_POSITION))))
    windows = F.transform(starts, lambda at: F.struct(
        F.xxhash64(*(F.get(words, (at + i).cast("int")) for i in range(3))).alias("hash"), at.alias("at")))

    def count(ordered: Column) -> Column:
        pairs = F.arrays_zip(ordered.alias("one"), F.slice(ordered, 2, _POSITION).alias("two"))
        same = F.filter(pairs, lambda p: p["one"]["hash"] == p["two"]["hash"])
        again = F.concat(F.transform(same, lambda p: p["one"]["at"]), F.transform(same, lambda p: p["two"]["at"]))
        return let(again, lambda s: F.size(F.array_distinct(F.concat(
            s, F.transform(s, lambda at: at + 1), F.transform(s, lambda at: at + 2)))))
    return F.when(F.size(near) == 0, 0).otherwise(let(F.sort_array(windows), count))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts in ``COUNTS`` for each whole text.

    Words are runs without ASCII white space. A duplicate line has a word and equals an earlier line of the text.
    Repeated windows are found by sorting, which puts equal ones side by side: time grows with ``n log n`` and no row
    leaves its place. Window hashes and positions share one number each, since Spark sorts plain numbers fastest.
    """
    docs = without(docs, *COUNTS)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.greatest(F.size("_hashes") - 2, F.lit(0))
    threes = F.arrays_zip(*(F.slice("_hashes", i, size).alias(f"w{i}") for i in (1, 2, 3)))
    order = F.sort_array(F.transform(threes, lambda three, i: F.xxhash64(three).bitwiseAND(~_POSITION).bitwiseOR(i.cast("long"))))
    near = F.filter(F.arrays_zip(F.col("_order").alias("one"), F.slice("_order", 2, _POSITION).alias("two")),
                    lambda p: p["one"].bitwiseXOR(p["two"]) <= _POSITION)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    duplicates = let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))
    return (docs.withColumn("_words", F.array_remove(F.split(text, _BLANKS), ""))
            .withColumns({"_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
                          "n_words": F.size("_words").cast("long"),
                          "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                          "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)).cast("long"),
                          "n_dup_lines": duplicates.cast("long")})
            .withColumn("_order", order)
            .withColumn("n_repeat_words", let(near, lambda pairs: _covered(F.col("_hashes"), pairs)).cast("long"))
            .drop("_words", "_hashes", "_order"))


def features() -> dict[str, Column]:
    """What the rules compare, from the statistics."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"n_words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
            "symbol_share": F.col("n_symbols") / letters, "duplicate_lines": F.col("n_dup_lines").cast("double"),
            "repeated_share": F.col("n_repeat_words") / words}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, rows: np.ndarray) -> np.ndarray:
        value = rows[:, FEATURES.index(self.feature)]
        return value > self.threshold if self.above else value <= self.threshold


def _holds(rule: list[Condition], rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), dtype=bool), *(c.holds(rows) for c in rule)])


def _grow(rows: np.ndarray, bad: np.ndarray) -> list[Condition]:
    """Add the condition with the highest information gain until the rule covers bad rows only."""
    rule: list[Condition] = []
    while len(rows) and not bad.all():
        hits, total = bad.sum(), len(bad)
        base, best = np.log2(hits / total), (1e-9, None)
        for i, name in enumerate(FEATURES):
            order = np.argsort(rows[:, i], kind="stable")
            value, below = rows[order, i], np.cumsum(bad[order])
            cut = np.flatnonzero(value[1:] > value[:-1])
            for above in (False, True):
                covered = total - cut - 1 if above else cut + 1
                found = hits - below[cut] if above else below[cut]
                gain = np.where(found > 0, found * (np.log2(np.maximum(found, 1) / covered) - base), 0)
                if len(gain) and gain.max() > best[0]:
                    at = cut[gain.argmax()]
                    best = gain.max(), Condition(name, above, float(value[at] + value[at + 1]) / 2)
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[1].holds(rows)
        rows, bad = rows[inside], bad[inside]
    return rule


def learn_rules(rows: np.ndarray, bad: np.ndarray, min_precision: float = 0.95, min_cover: int = 5) -> list[list[Condition]]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the others, take away what it covers.

    A rule keeps the leading conditions that separate best on the rows it didn't see. Learning ends with the first
    rule that covers fewer than ``min_cover`` of them or is right on less than ``min_precision``.
    """
    rules: list[list[Condition]] = []
    held = np.arange(len(rows)) % 3 == 2
    while bad[~held].any():
        rule = _grow(rows[~held], bad[~held])
        worth = []
        for size in range(1, len(rule) + 1):
            inside = _holds(rule[:size], rows[held])
            right = int(bad[held][inside].sum())
            worth.append(((2 * right - inside.sum()) / max(inside.sum(), 1), right, -size, inside.sum()))
        if not worth:
            break
        _, right, size, covered = max(worth)
        if covered < min_cover or right < min_precision * covered:
            break
        rules.append(rule[:-size])
        left = ~_holds(rules[-1], rows)
        rows, bad, held = rows[left], bad[left], held[left]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[list[Condition]]:
    """Learn from documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``; a fixed pseudo-random
    ``training_rows`` labels at most. Labels without id or quality are left out."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    # bounded by training_rows, so it can be sent to every task
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_statistics(known).select("doc_id", "quality", *(c.alias(n) for n, c in features().items()))
    found = sorted(rows.collect(), key=lambda r: (r["doc_id"] * 2654435761 % 2**32, tuple(r)))
    table = np.array([[r[n] for n in FEATURES] for r in found], dtype=float).reshape(-1, len(FEATURES))
    return learn_rules(table, np.array([r["quality"] == 0 for r in found], dtype=bool))


def judge_quality(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Add the statistics, ``base_failed``, ``rule`` and ``kept`` to every document.

    ``base_failed`` is true below 50 words, or if over half of the words stand in repeated three-word windows.
    ``rule`` is the number, from 1, of the first learned rule that rejects the document, null if none does. Null and
    empty texts have no words and fail. Each row is judged alone, so ids may be null or repeated. Save the result before
    filtering by it: a filter on ``kept`` alone makes the optimiser repeat the statistics for each use.
    """
    docs = without(docs, "base_failed", "rule", "kept")
    first = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        holds = F.lit(True)
        for condition in rules[number - 1]:
            holds = holds & condition.column()
        first = F.when(holds, number).otherwise(first)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_statistics(docs).withColumn("base_failed", failed).withColumn("rule", first)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
