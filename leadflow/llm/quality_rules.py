"""Quality rules whose cutoffs come with a bound on the good text they reject.

A document is measured (words, symbols, repeated lines and phrases). Two base
rules always hold. Further rules reject a document when one of its ratios
exceeds a cutoff, and the cutoffs are chosen on labelled documents: within each
stratum (by default a language) an exact binomial test must show that all chosen
cutoffs together reject at most ``risk`` of the good documents. Of the
combinations that pass, the one that rejects most other documents is taken. A
stratum with too few labelled documents to prove anything gets no cutoffs and
only the base rules.

The tests of a stratum share the error probability ``error``. A combination that
rejects more than another can't pass where that one fails, so an error needs one
of the least strict bad combinations to pass. No two of these are comparable, and
at most ``INCOMPARABLE`` combinations are so; each test gets that part of ``error``.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50

# Ratio of each rule, and the cutoffs that are tried for it.
RULES = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.4, 0.8],
    "repeated_line_share": [0.05, 0.1, 0.2, 0.3, 0.5, 0.7],
    "repeated_word_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4],
    "characters_per_word": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0],
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# A rule has one of its cutoffs or none. The most combinations none of which is stricter in
# all rules than another are those of the middle strictness.
_STEPS = [len(cutoffs) + 1 for cutoffs in RULES.values()]
_STRICTNESS = Counter(sum(steps) for steps in product(*map(range, _STEPS)))
INCOMPARABLE = max(_STRICTNESS.values())


def measure_text(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of a text column (a null text has no words).

    ``n_words`` words between white space, ``word_chars`` their characters,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words inside three-word
    phrases that occur at least twice.

    Repeated phrases are found by sorting their 64-bit hashes together with their
    positions, so equal phrases become neighbours.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, SPACE), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = _with(
        words,
        lambda w: _with(
            lines,
            lambda ls: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.size(ls).cast("long").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
                F.when(F.size(w) > 3, _repeat_words(w)).otherwise(0).cast("long").alias("n_repeat_words"),
            ),
        ),
    )
    columns = [c for c in documents.columns if c not in (*MEASURES, "n_lines")]
    return documents.select(*columns, measures.alias("__measures")).select(*columns, "__measures.*")


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word phrases that occur at least twice."""
    phrases = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.cast("long").alias("place")),
        )
    )

    def equal(one: Column, other: Column) -> Column:
        return F.coalesce(one["hash"] == other["hash"], F.lit(False))

    repeated = _with(
        phrases, lambda p: F.filter(p, lambda x, i: equal(x, F.get(p, i + 1)) | equal(x, F.get(p, i - 1)))
    )
    places = F.sort_array(F.transform(repeated, lambda x: x["place"]))
    zero, three = F.lit(0).cast("long"), F.lit(3).cast("long")
    return F.aggregate(
        places,
        F.struct(zero.alias("n"), (zero - 3).alias("last")),
        lambda so_far, at: F.struct(
            (so_far["n"] + F.least(three, at - so_far["last"])).alias("n"), at.alias("last")
        ),
    )["n"]


def fails_base_rules() -> Column:
    """Fewer than 50 words, or more than half of them in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _ratio(rule: str) -> Column:
    over = F.greatest(F.col("n_lines" if rule == "repeated_line_share" else "n_words"), F.lit(1))
    count = {
        "symbols_per_word": "n_symbols",
        "repeated_line_share": "n_dup_lines",
        "repeated_word_share": "n_repeat_words",
        "characters_per_word": "word_chars",
    }[rule]
    return F.col(count) / over


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in logarithms from X = 0."""
    first = n * math.log1p(-p)
    odds = math.log(p) - math.log1p(-p)
    total = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), F.exp(first).alias("sum")),
        lambda so_far, j: F.struct(
            (so_far["term"] + F.log((n - j + 1) / j) + odds).alias("term"),
            (so_far["sum"] + F.exp(so_far["term"] + F.log((n - j + 1) / j) + odds)).alias("sum"),
        ),
    )
    return total["sum"]


def select_cutoffs(
    measured: DataFrame, good: Column, stratum: str = "lang", risk: float = 0.01, error: float = 0.05
) -> DataFrame:
    """One row per stratum with the proven cutoffs, as a map from rule to cutoff.

    ``measured`` holds labelled documents with their measures and ``good``
    marks those that must stay. Only documents that pass the base rules count.
    """
    level = error / INCOMPARABLE
    passed = ~fails_base_rules()
    exceeded = [
        sum((_ratio(rule) > cutoff).cast("int") for cutoff in cutoffs).alias(f"exceeded{i}")
        for i, (rule, cutoffs) in enumerate(RULES.items())
    ]
    # Few distinct rows describe all documents: how many cutoffs of each rule one exceeds.
    cells = measured.groupBy(F.col(stratum).alias("stratum"), *exceeded).agg(
        F.count_if(passed & good).alias("good"), F.count_if(passed & ~good).alias("other")
    )
    # A rule's cutoff is its strictness-th from the highest; 0 is none.
    number, strictness = F.col("id"), []
    for i, steps in enumerate(_STEPS):
        strictness.append(F.pmod(number, F.lit(steps)).cast("int").alias(f"strict{i}"))
        number = F.floor(number / steps)
    combinations = measured.sparkSession.range(1, math.prod(_STEPS), numPartitions=1).select(*strictness)
    names = combinations.columns
    rejected = F.lit(False)
    for i, steps in enumerate(_STEPS):
        rejected |= F.col(f"exceeded{i}") + F.col(f"strict{i}") >= steps
    counted = (
        cells.crossJoin(F.broadcast(combinations))
        .groupBy("stratum", *names)
        .agg(
            F.sum("good").alias("n"),
            F.sum(F.when(rejected, F.col("good")).otherwise(0)).alias("k"),
            F.sum(F.when(rejected, F.col("other")).otherwise(0)).alias("others"),
        )
    )
    # Only the best combination for each count is tested, as the sum is long for a large one.
    best = F.max(F.struct("others", sum(map(F.col, names)).alias("strictness"), *names)).alias("best")
    by_count = counted.groupBy("stratum", "k").agg(F.max("n").alias("n"), best)
    # Beyond the expected count no test succeeds, so the sum needn't be taken there.
    proven = F.when(F.col("k") <= F.col("n") * risk, binomial_tail(F.col("k"), F.col("n"), risk) <= level)
    chosen = by_count.filter(proven).groupBy("stratum").agg(F.max("best").alias("best"))
    entries = [
        F.struct(F.lit(rule).alias("rule"), F.get(F.array(*map(F.lit, map(float, cutoffs))), len(cutoffs) - F.col(f"best.strict{i}")).alias("cutoff"))
        for i, (rule, cutoffs) in enumerate(RULES.items())
    ]
    return chosen.select(
        "stratum", F.map_from_entries(F.filter(F.array(*entries), lambda e: e["cutoff"].isNotNull())).alias("cutoffs")
    )


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A stratum needs hundreds of labelled documents to get cutoffs, so
    ``cutoffs`` is small for any corpus and is broadcast.
    """
    over = [F.coalesce(_ratio(rule) > F.col("cutoffs")[rule], F.lit(False)) for rule in RULES]
    # A count, as a filter on it can't be taken apart and repeat the measures further down.
    n_failed = sum((rule.cast("int") for rule in over), fails_base_rules().cast("int"))
    joined = measured.join(F.broadcast(cutoffs), F.col(stratum).eqNullSafe(F.col("stratum")), "left")
    return (
        joined.withColumn("base_failed", fails_base_rules())
        .withColumn("kept", n_failed == 0)
        .drop("stratum", "cutoffs")
    )


def keep_passing(documents: DataFrame, cutoffs: DataFrame, text: str = "text", stratum: str = "lang") -> DataFrame:
    """The documents that no rule rejects, with just their own columns, whatever those are called."""
    rows = documents.select(F.struct("*").alias("__row"), F.col(text).alias("__text"), F.col(stratum).alias("__lang"))
    checked = apply_rules(measure_text(rows, "__text").drop("__text"), cutoffs, "__lang")
    return checked.filter("kept").select("__row.*")


def with_labels(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Measured documents that have a label; a key whose labels disagree is left out."""
    agreed = labels.groupBy(key).agg(F.min(label).alias(label), F.max(label).alias("__other"))
    return measured.join(agreed.filter(F.col(label) == F.col("__other")).drop("__other"), key)
