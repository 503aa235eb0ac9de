"""Quality rules learned as a decision list.

Every text gets a few counts.  Sequential covering learns ordered rules from
labelled counts: each rule is a conjunction of thresholds, grown on two thirds
of the rows and pruned on the rest, and the list becomes one conditional
expression that Spark evaluates for every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fleetpay.llm.labelled import spread

WHITE = " \t\n\x0B\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
SAMPLE_ROWS = 6_000
STEPS = 24
MAX_CONDITIONS = 4
MIN_PRECISION = 0.9
MIN_ROWS = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words inside a run of five words that occurs twice or more."""
    def of_runs(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(_let(placed, covered))

    def covered(placed: Column) -> Column:
        same = lambda x, k: (x["run"] == F.get(placed, k)["run"])
        again = F.filter(placed, lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
        places = F.sort_array(F.transform(again, lambda x: x["at"]))
        return _let(places, lambda at: F.aggregate(
            F.transform(at, lambda start, k: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(at, k + 1) - start, F.lit(REPEAT_WORDS)))),
            F.lit(0), lambda total, n: total + n))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    runs = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - REPEAT_WORDS),
                                 lambda at: F.xxhash64(*[F.get(h, at + k) for k in range(REPEAT_WORDS)]))
    return F.when(F.size(words) > REPEAT_WORDS, _let(hashed, lambda h: _let(runs(h), of_runs))).otherwise(F.lit(0))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
    for every row of ``docs``.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    in runs of five that occur twice or more in the text, the first time
    included.  Null and empty texts count nothing; repeated rows give repeated
    results; columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", text.alias("text"),
        F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE, "") != "").alias("lines"))
    return split.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.translate("text", WHITE, "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(F.col("words")).cast("bigint").alias("n_repeat_words"))


def measures() -> dict[str, Column]:
    """What rules may look at, from the columns of ``text_counts``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Condition:
    """``measure > bound``, or ``measure <= bound`` where ``above`` is false."""
    measure: str
    above: bool
    bound: float

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.bound if self.above else value <= self.bound


def _conditions(rows: list[dict]) -> list[tuple[Condition, int]]:
    """Thresholds at even steps through each measure's values, each with the
    set of rows that meet it as the bits of a number."""
    found = []
    for name in measures():
        values = sorted({r[name] for r in rows})
        cuts = sorted({(values[k - 1] + values[k]) / 2 for k in
                       (len(values) * s // STEPS for s in range(1, STEPS)) if 0 < k < len(values)})
        for cut in cuts:
            above = sum(1 << k for k, r in enumerate(rows) if r[name] > cut)
            found += [(Condition(name, True, cut), above), (Condition(name, False, cut), ~above & ((1 << len(rows)) - 1))]
    return found


def learn_rules(rows: list[dict]) -> list[tuple[Condition, ...]]:
    """Ordered rules for poor documents from ``rows``: dicts of the measures
    and ``y``, which is 0 for poor quality.  A rule is kept while at least
    nine tenths of the pruning rows that it newly covers are poor."""
    conditions = _conditions(rows)
    everything = (1 << len(rows)) - 1
    poor = sum(1 << k for k, r in enumerate(rows) if r["y"] == 0)
    grow = sum(1 << k for k in range(len(rows)) if k % 3)
    left, rules = everything, []

    def worth(covered: int, part: int) -> float:
        """Share of poor rows among those covered, with one row of either kind added."""
        n = (covered & part).bit_count()
        return ((covered & part & poor).bit_count() + 1) / (n + 2)

    while (left & poor).bit_count() >= MIN_ROWS:
        rule, covered = [], left
        while len(rule) < MAX_CONDITIONS and (covered & grow & ~poor):
            # Foil's gain: poor rows kept, times how much purer they become.
            now = worth(covered, grow)
            gains = [((covered & bits & grow & poor).bit_count() * (worth(covered & bits, grow) - now), -k)
                     for k, (_, bits) in enumerate(conditions)]
            gain, k = max(gains, default=(0, 0))
            if gain <= 0:
                break
            rule.append(conditions[-k])
            covered &= conditions[-k][1]
        # Prune from the end while the other rows say the shorter rule is no worse.
        while len(rule) > 1:
            shorter = reduce(lambda a, c: a & c[1], rule[:-1], left)
            if worth(shorter, ~grow) < worth(covered, ~grow):
                break
            rule, covered = rule[:-1], shorter
        n = covered.bit_count()
        if not rule or n < MIN_ROWS or (covered & poor).bit_count() < MIN_PRECISION * n or worth(covered, ~grow) < 0.5:
            break
        rules.append(tuple(c for c, _ in rule))
        left &= ~covered
    return rules


def learn(counts: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[tuple[Condition, ...]]:
    """Rules learned from at most ``rows`` labelled documents, spread evenly
    by a hash of their ids.  Null ids and labels are left out; a document with
    several labels counts with the least."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("y"))
    sample = counts.join(F.broadcast(spread(known, rows)), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id")
    return learn_rules([r.asDict() for r in sample.select("y", *[c.alias(k) for k, c in measures().items()]).collect()])


def verdict(rules: list[tuple[Condition, ...]]) -> Column:
    """Number of the first rule that rejects a document, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(lambda a, b: a & b, [c.column() for c in rule]), F.lit(k)).otherwise(found)
    return found


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns of ``text_counts`` with ``base_failed``, ``kept`` and
    ``rule`` for every row of ``docs``.

    A text fails the base check with fewer than ten words, or with more than a
    fifth of them in repeated runs.  Other texts are kept unless a learned
    rule rejects them; ``rule`` is its number.  Without labels of both kinds
    there is no rule.  Null and empty texts fail.
    """
    known = docs.join(F.broadcast(spread(labels.select("doc_id").distinct(), SAMPLE_ROWS)), "doc_id", "left_semi")
    rules = learn(text_counts(known), labels)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_counts(docs).withColumn("base_failed", failed).withColumn("rule", verdict(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
