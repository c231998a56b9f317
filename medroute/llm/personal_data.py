"""Personal data in texts: base rules, and candidates judged by boosted trees.

Base rules find e-mail and IP addresses, card numbers and phone numbers by
their exact format.  High-recall generators then propose further spans, which
may overlap: any word with an at sign, any group of digits with separators
between, any plain run of digits.  Boosted trees score each candidate by its
format and its context.  They learn from what the base rules say about the
candidates of the whole corpus, without the one mark that a rule insists on (a
phone number's plus sign), so they also know numbers written without it.
Thresholds are set on candidates that the trees did not see, so high that
nearly all above them are personal data.

Candidates are counted by their features, which take few values, so training
covers every candidate and still fits the driver.  All steps are built-in
column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medroute.llm.storage import saved
from medroute.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

# Quantifiers that never give back what they took keep long runs linear; what they match is the same.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "address": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++",
    "groups": r"\(?[0-9](?:[\x20().-]{0,2}+[0-9])++",
    "digits": r"(?<![0-9])[0-9]{7,}+",
}
FEATURES = ["shape", "n_digits", "n_groups", "bracket", "dot", "dash", "blank", "checksum", "octets", "before", "cue"]
_CUES = r"(?i)(?:tel|phone|call|fax|mail|contact|card|visa|host|server|ip)\W{0,3}$"

_FOUND = "array<struct<start:bigint,end:bigint,text:string,before:string>>"


def located(text: Column, pattern: str) -> Column:
    """Each match of ``pattern`` with its place in code points and the text just before it.

    The text between matches gives their places, so no match is searched for again.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_FOUND).alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("text"),
                        F.right(pair["gap"], F.lit(12)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    return F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), start, step, lambda s: s["out"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    def value(i: Column) -> Column:
        d = F.substring(number, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.char_length(number), F.lit(1))), F.lit(0),
                       lambda total, i: total + F.coalesce(value(i), F.lit(0))) % 10 == 0


def _octets(text: Column) -> Column:
    return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.(?!$)|$)){4}$")


def _valid(kind: str, text: Column) -> Column:
    n = F.char_length(digits(text))
    return {
        "email": F.lit(True),
        "ip": _octets(text),
        "card": n.between(14, 19) & F.when(n.between(14, 19), passes_luhn(digits(text))),
        "phone": n.between(10, 15),
    }[kind]


def base_spans(text: Column) -> dict[str, Column]:
    """Per kind the spans that the base rules find; matches that fail their check are dropped."""
    def spans(kind: str) -> Column:
        valid = F.filter(located(text, PATTERNS[kind]), lambda s: _valid(kind, s["text"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    present = {"email": text.contains("@"), "phone": text.contains("+")}
    return {kind: F.when(present.get(kind, text.rlike("[0-9]{2}|[0-9].[0-9]")), spans(kind)) for kind in KINDS}


def candidates(text: Column) -> Column:
    """Spans that may be personal data, with the features that trees judge."""
    def described(shape: int, span: Column) -> Column:
        body = span["text"]
        d = digits(body)
        n = F.char_length(d)
        left = F.regexp_replace(span["before"], r"\+$", "")
        before = F.when(left == "", 0).when(left.rlike(r"\s$"), 1).when(left.rlike(r"[\p{L}\p{N}]$"), 2).otherwise(3)
        values = [F.lit(shape), F.least(n, F.lit(20)),
                  F.least(F.size(F.split(body, "[^0-9]+")), F.lit(6)), body.contains("(").cast("int"),
                  body.contains(".").cast("int"), body.contains("-").cast("int"), body.contains(" ").cast("int"),
                  F.when(n.between(13, 19), passes_luhn(d)).otherwise(False).cast("int"), _octets(body).cast("int"),
                  before, left.rlike(_CUES).cast("int")]
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.pmod(F.xxhash64(body), F.lit(2)).alias("fold"),
                        *(v.alias(name) for name, v in zip(FEATURES, values)))

    def proposed(shape: int, name: str) -> Column:
        least = 0 if name == "address" else 7
        some = text.contains("@") if name == "address" else text.rlike("[0-9]{2}")
        wanted = F.filter(located(text, GENERATORS[name]), lambda s: F.char_length(digits(s["text"])) >= least)
        return F.when(some, F.transform(wanted, lambda s: described(shape, s)))

    # A null list is one without candidates.
    return F.flatten(F.array_compact(F.array(*(proposed(i, name) for i, name in enumerate(GENERATORS)))))


@dataclass
class Trees:
    """Boosted trees of depth two over small whole-number features, and the score that selects."""

    trees: list[tuple]
    threshold: float

    def score(self, value):
        """The sum of all trees, for a function that gives a feature's value (a number or a column)."""
        total = 0.0
        for (f, cut, *sides) in self.trees:
            leaves = [self._pick(value(g), c, low, high) for g, c, low, high in sides]
            total = total + self._pick(value(f), cut, *leaves)
        return total

    @staticmethod
    def _pick(x, cut, low, high):
        return F.when(x <= cut, low).otherwise(high) if isinstance(x, Column) else (low if x <= cut else high)


def _split(rows: list, residual: list[float], curve: list[float]) -> tuple:
    """``(feature, cut, low value, high value)`` of the cut that lowers the logistic loss most."""
    best = (-1.0, (0, 0, 0.0, 0.0))
    for f in range(len(FEATURES)):
        sums: dict[int, list[float]] = {}
        for (x, *_), r, c in zip(rows, residual, curve):
            s = sums.setdefault(x[f], [0.0, 0.0])
            s[0] += r
            s[1] += c
        all_r, all_c, r, c = sum(residual), sum(curve), 0.0, 0.0
        for cut in sorted(sums):
            r, c = r + sums[cut][0], c + sums[cut][1]
            gain = r * r / (c + 1) + (all_r - r) ** 2 / (all_c - c + 1)
            if gain > best[0] + 1e-9:
                best = (gain, (f, cut, 0.3 * r / (c + 1), 0.3 * (all_r - r) / (all_c - c + 1)))
    return best[1]


def fit_trees(rows: list[tuple[tuple, int, int, int]], rounds: int = 30, precision: float = 0.95, least: int = 20) -> Trees:
    """Trees from ``(features, fold, positives, count)``: fold 0 trains, fold 1 sets the threshold.

    The threshold is the lowest, halfway to the next score below, at which ``precision`` of the candidates above it are positive, and at least
    ``least`` of them are there; without such a threshold nothing is selected.  It stays above the score near 0 that
    unknown features get.
    """
    train = [r for r in rows if r[1] == 0]
    model, margin = Trees([], math.inf), [0.0] * len(train)
    for _ in range(rounds if train else 0):
        chance = [1 / (1 + math.exp(-m)) for m in margin]
        residual = [r[2] - p * r[3] for r, p in zip(train, chance)]
        curve = [p * (1 - p) * r[3] for r, p in zip(train, chance)]
        f, cut, _, _ = _split(train, residual, curve)
        sides = []
        for low in (True, False):
            own = [i for i, r in enumerate(train) if (r[0][f] <= cut) == low]
            sides.append(_split([train[i] for i in own], [residual[i] for i in own], [curve[i] for i in own]))
        model.trees.append((f, cut, *sides))
        one = Trees(model.trees[-1:], 0.0)
        margin = [m + one.score(r[0].__getitem__) for m, r in zip(margin, train)]
    scored = sorted(((model.score(r[0].__getitem__), r[2], r[3]) for r in rows if r[1] == 1), reverse=True)
    good = total = 0
    for i, (score, positives, count) in enumerate(scored):
        good, total = good + positives, total + count
        below = scored[i + 1][0] if i + 1 < len(scored) else score - 1
        if below < score - 1e-9 and total >= least and good >= precision * total:
            model.threshold = max(0.5, (score + below) / 2)
    return model


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def with_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``base`` (a struct of the spans of each kind) and ``candidates``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return docs.withColumns({"base": F.struct(*(F.coalesce(s, none).alias(k) for k, s in base_spans(text).items())),
                             "candidates": candidates(text)})


def fit(found: DataFrame) -> dict[str, Trees]:
    """Trees of each kind from the candidates and base spans of a whole corpus."""
    def labelled(c: Column) -> Column:
        return F.struct(*(c[f].alias(f) for f in (*FEATURES, "fold")), *(
            F.exists(F.col(f"base.{kind}"), lambda b: _overlaps(b, c)).cast("int").alias(kind) for kind in KINDS))

    # Labelled before they become rows: else each row would hold all base spans of its text.
    rows = (found.select(F.inline(F.transform("candidates", labelled)))
            .groupBy(*FEATURES, "fold").agg(*(F.sum(k).alias(k) for k in KINDS), F.count("*").alias("n")).collect())
    rows.sort(key=lambda r: tuple(r)[:len(FEATURES) + 1])
    return {kind: fit_trees([(tuple(r[f] for f in FEATURES), r["fold"], r[kind], r["n"]) for r in rows]) for kind in KINDS}


def select_spans(found: DataFrame, models: dict[str, Trees]) -> DataFrame:
    """``found`` with ``spans``: base spans and selected candidates by place, as ``(start, order, end, kind)``.

    Base spans stay as they are.  A candidate is added where it overlaps neither them nor a candidate added before it.
    """
    of = [F.struct(F.lit(i).alias("order"), F.lit(k).alias("kind")) for i, k in enumerate(KINDS)]
    shape = "array<struct<start:bigint,order:int,end:bigint,kind:string>>"

    def span(s: Column, kind: Column) -> Column:
        return F.struct(s["start"].alias("start"), kind["order"].alias("order"), s["end"].alias("end"), kind["kind"].alias("kind"))

    def named(i: int) -> Column:
        return F.transform(F.col(f"base.{KINDS[i]}"), lambda s: span(s, of[i]))

    base = F.concat(*map(named, range(len(KINDS))))

    def judged(c: Column) -> Column:
        out = F.lit(None)
        for i, k in reversed(list(enumerate(KINDS))):
            if models[k].threshold < math.inf:
                out = F.when(F.lit(0.0) + models[k].score(lambda f: c[FEATURES[f]]) >= models[k].threshold, of[i]).otherwise(out)
        return F.struct(c["start"].alias("start"), c["end"].alias("end"), out.cast("struct<order:int,kind:string>").alias("of"))

    found = found.withColumn("spans", F.array_sort(base).cast(shape))
    free = F.filter("candidates", lambda c: ~F.exists("spans", lambda s: _overlaps(s, c)))
    chosen = F.filter(F.transform(free, judged), lambda c: c["of"].isNotNull())
    added = F.aggregate(chosen, F.array().cast(shape), lambda out, c: F.when(
        F.exists(out, lambda s: _overlaps(s, c)), out).otherwise(F.concat(out, F.array(span(c, c["of"])))))
    return found.withColumn("spans", F.array_sort(F.concat("spans", added)).cast(shape))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        piece = F.array(gap, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], piece)).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["out"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text)))))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the number of base spans of each kind, a digest of them, and all spans.

    Places count code points from 0, ends exclusive.  Null and empty texts
    have no spans.  Rows that repeat have the same result each.
    """
    found = saved(with_candidates(docs.select(id_col, text_col), text_col).select(id_col, "base", "candidates"))
    none = {k: Trees([], math.inf) for k in KINDS}
    base = select_spans(found, none).withColumnRenamed("spans", "base_spans")
    return select_spans(base, fit(found)).select(
        id_col, *(F.size(f"base.{k}").cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(_joined(F.col("base_spans")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
