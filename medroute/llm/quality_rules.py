"""Quality rules for texts: an ordered list of threshold conjunctions learned from labels.

Statistics of every text are counted first.  Rules are then learned by
sequential covering: a rule that singles out bad texts is grown condition by
condition on one part of the labelled rows and pruned on the other, the rows
it covers are set aside, and the next rule is learned from the rest.  The list
becomes one Spark expression, whose first matching rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.llm.storage import saved
from medroute.llm.words import SPACE, mix, seeds, span_hashes, windows, word_chunks
from medroute.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits",
          "n_marks", "n_distinct"]

#: Labelled rows that rules are learned from, at most.
SAMPLE = 20_000

_SYMBOLS, _UPPER, _DIGITS, _MARKS = (np.isin(np.arange(256), list(x)) for x in (
    b"#*$%&|<>", range(65, 91), range(48, 58), b".,;:!?"))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes made different between texts, so that equal ones are equal within a text."""
    return mix(hashes + text.astype(np.uint64) * seeds(31, 1)[0])


def _statistics(batches):
    for batch in batches:
        for at, words in word_chunks(batch.column(1), fold=False):
            data, offsets, texts = words.data, words.offsets, np.arange(len(words))
            counts = np.diff(words.first)

            breaks = np.flatnonzero(data == 10)
            begins = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], breaks + 1)))
            begins = begins[begins < len(data)]
            stops = np.concatenate((begins[1:], [len(data)])) if len(begins) else begins
            stops = np.where(np.isin(stops - 1, breaks), stops - 1, stops)
            filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, begins)
            begins, stops = begins[filled], stops[filled]
            line_text = np.searchsorted(offsets, begins, "right") - 1
            lines = _own(span_hashes(data, begins, stops), line_text)
            repeated_line = np.ones(len(lines), bool)
            repeated_line[np.unique(lines, return_index=True)[1]] = False

            runs, first = windows(words, 3)
            run_text = np.repeat(texts, np.diff(first))
            _, which, found = np.unique(_own(runs, run_text), return_inverse=True, return_counts=True)
            again = np.flatnonzero(found[which] > 1)
            at_word = again + words.first[run_text[again]] - first[run_text[again]]
            covered = np.zeros(len(words.starts) + 3, bool)
            for k in range(3):
                covered[at_word + k] = True
            word_text = np.repeat(texts, counts)
            different = np.unique(_own(words.hashes, word_text), return_index=True)[1]

            values = {
                "n_words": counts,
                "word_chars": _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
                "n_symbols": _per_text(_SYMBOLS[data], offsets),
                "n_dup_lines": np.bincount(line_text[repeated_line], minlength=len(words)),
                "n_repeat_words": _per_text(covered[:len(words.starts)], words.first),
                "n_lines": np.bincount(line_text, minlength=len(words)),
                "n_upper": _per_text(_UPPER[data], offsets),
                "n_digits": _per_text(_DIGITS[data], offsets),
                "n_marks": _per_text(_MARKS[data], offsets),
                "n_distinct": np.bincount(word_text[different], minlength=len(words)),
            }
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(words)), *(pa.array(values[x].astype(np.int64)) for x in COUNTS)],
                ["id", *COUNTS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col`` and the counts named in ``COUNTS``.

    ``word_chars`` counts characters inside words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words inside runs of three words that the
    text has at least twice.  A null text counts as empty: all counts are 0.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_statistics, f"id {kind}, " + ", ".join(f"{x} long" for x in COUNTS)).withColumnRenamed("id", id_col)


def features() -> dict[str, Column]:
    """What rules set thresholds on: the number of words, and shares that don't depend on a text's length."""
    words, chars = (F.greatest(F.col(x), F.lit(1)) for x in ("n_words", "word_chars"))
    return {
        "words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / chars, "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated": F.col("n_repeat_words") / words, "upper": F.col("n_upper") / chars,
        "digits": F.col("n_digits") / chars, "marks": F.col("n_marks") / words, "distinct": F.col("n_distinct") / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict) -> np.ndarray | Column:
        x = values[self.feature]
        return x >= self.threshold if self.above else x <= self.threshold


def _covered(rule: list[Condition], values: dict, n: int) -> np.ndarray:
    return reduce(lambda a, c: a & c.holds(values), rule, np.ones(n, bool))


def _grow(values: dict, bad: np.ndarray, most: int) -> list[Condition]:
    """Add the condition that gains most information on bad texts, until only those are left."""
    rule, left = [], np.ones(len(bad), bool)
    while len(rule) < most and bad[left].any() and not bad[left].all():
        p0, n0 = bad[left].sum(), left.sum()
        best = (0.0, None)
        for name, x in values.items():
            for threshold in np.unique(np.quantile(x[left], np.linspace(0, 1, 65), method="nearest")):
                for above in (True, False):
                    inside = left & (x >= threshold if above else x <= threshold)
                    p, n = bad[inside].sum(), inside.sum()
                    gain = p * (np.log2(p / n) - np.log2(p0 / n0)) if p else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(name, above, float(threshold)))
        if best[1] is None:
            break
        rule.append(best[1])
        left &= best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_conditions: int = 4,
                most_rules: int = 20, least: int = 3) -> list[list[Condition]]:
    """Rules that single out bad texts, each right for at least ``precision`` of the rows that pruned it.

    A rule must cover ``least`` bad texts there.  Without labels of both kinds there are no rules.
    """
    n, rules = len(bad), []
    open_rows = np.ones(n, bool)
    for turn in range(most_rules):
        growing = np.random.default_rng(turn).random(n) < 2 / 3
        a, b = open_rows & growing, open_rows & ~growing
        if not bad[a].any() or bad[a].all():
            break
        rule = _grow({k: x[a] for k, x in values.items()}, bad[a], most_conditions)
        held, truth = {k: x[b] for k, x in values.items()}, bad[b]

        def worth(r):
            inside = _covered(r, held, len(truth))
            return (truth[inside].sum() - (~truth[inside]).sum()) / max(1, inside.sum())

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])
        inside = _covered(rule, held, len(truth))
        if not rule or truth[inside].sum() < least or truth[inside].mean() < precision:
            continue
        rules.append(rule)
        open_rows &= ~_covered(rule, values, n)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that a text meets, from 1, or 0 for a text that no rule rejects."""
    known, out = features(), F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(lambda a, b: a & b, (c.holds(known) for c in rule)), number).otherwise(out)
    return out


def fit_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", sample: int = SAMPLE,
              **options) -> list[list[Condition]]:
    """Rules from at most ``sample`` labelled rows, chosen by a hash of their ids; quality 0 is bad, 1 is good."""
    labelled = labels.select(id_col, "quality").filter("quality in (0, 1)").orderBy(F.xxhash64(id_col), id_col).limit(sample)
    rows = statistics.join(labelled, id_col).orderBy(id_col).select(
        *(x.alias(k) for k, x in features().items()), "quality").toPandas()
    return learn_rules({k: rows[k].to_numpy(float) for k in features()}, rows["quality"].to_numpy() == 0, **options)


def _judged(counted: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumns({"base_failed": failed, "rule": verdict(rules)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every row with ``base_failed``, ``rule`` and ``kept``.

    A text fails the base when it has fewer than 50 words, or more than half
    of them lie in repeated runs.  ``rule`` is the learned rule that rejects a
    text, or 0.  Null and empty texts fail.  Rows that repeat are judged alike.
    """
    counted = saved(text_statistics(docs, id_col, text_col))
    return _judged(counted, fit_rules(counted, labels, id_col))


def keep_good_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns and without a shuffle of the texts."""
    labelled = labels.select(id_col).filter("quality in (0, 1)").orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE)
    rules = fit_rules(text_statistics(docs.join(F.broadcast(labelled), id_col, "left_semi"), id_col, text_col), labels, id_col)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return _judged(text_statistics(rows, "row", "text"), rules).filter("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it."""
    judged = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule")
