"""Secret scanning of versioned texts with a ledger of what has been scanned.

Every version of every file (or document) is addressed by the SHA-256 of its
content. The ledger holds one row for each pair of content and rule version
that has been scanned, with the secrets found. A run scans only pairs that the
ledger lacks: content that appears under many paths or in many versions is
scanned once, and a changed rule is run alone. Findings are joined back to
every row that has the content.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.sources.store import PartLog


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


# A run of hexadecimal digits matches as a whole, so its least length can stand in the pattern.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

FINDINGS = "array<struct<kind: string, start: int, end: int>>"


def find_matches(text: Column, rule: Rule) -> Column:
    """Places of a rule's matches, as character offsets with the end exclusive.

    The text between matches and the matches themselves, both taken from the
    same leftmost search, give every offset by adding up lengths.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda s: F.length(s))
    whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), lambda s: F.length(s))
    judged = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda s: F.length(s))
    none = F.array().cast(FINDINGS)
    places = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), judged.alias("judged")),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda so_far, m: F.struct(
            (so_far["at"] + m["gap"] + F.coalesce(m["whole"], F.lit(0))).alias("at"),
            F.when(
                m["judged"] >= rule.least,
                F.array_append(
                    so_far["found"],
                    F.struct(
                        F.lit(rule.kind).alias("kind"),
                        (so_far["at"] + m["gap"]).alias("start"),
                        (so_far["at"] + m["gap"] + m["whole"]).alias("end"),
                    ),
                ),
            )
            .otherwise(so_far["found"])
            .alias("found"),
        ),
    )["found"]
    return F.when(text.rlike(rule.pattern), places).otherwise(none)


def scan_new_content(versions: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (blob, rule_version, findings) for the pairs that the ledger lacks.

    ``versions`` has ``blob`` (the content's address) and ``text``.
    """
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    if ledger is None:
        versions = versions.withColumn("__todo", wanted)
    else:
        done = ledger.groupBy("blob").agg(F.collect_set("rule_version").alias("__done"))
        versions = (
            versions.join(done, "blob", "left")
            .withColumn("__todo", F.array_except(wanted, F.coalesce("__done", F.array().cast("array<string>"))))
            .drop("__done")
            .filter(F.size("__todo") > 0)
        )
    contents = versions.groupBy("blob").agg(F.first("text").alias("text"), F.first("__todo").alias("__todo"))
    scans = [
        F.when(
            F.array_contains("__todo", rule.version),
            F.struct(F.lit(rule.version).alias("rule_version"), find_matches(F.col("text"), rule).alias("findings")),
        )
        for rule in rules
    ]
    return contents.select("blob", F.inline(F.array_compact(F.array(*scans))))


LEDGER = f"blob binary, rule_version string, findings {FINDINGS}"


def scan_versions(versions: DataFrame, ledger: PartLog, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace ``text`` by ``findings`` in every row, scanning only what ``ledger`` lacks.

    A null text is an empty one. The run's new pairs are appended to the ledger
    before the findings are joined back, so a later run starts from them, also
    one over other tables. All other columns are kept, whatever their names; one
    named ``findings`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in versions.columns if c not in (text, "findings")]
    addressed = versions.withColumn("__blob", F.unhex(F.sha2(content, 256)))
    contents = addressed.select(F.col("__blob").alias("blob"), content.alias("text"))
    fresh = scan_new_content(contents, ledger.read(LEDGER) if ledger.last_key() is not None else None, rules)
    ledger.append(fresh, time.time_ns())
    found = (
        ledger.read(LEDGER)
        .filter(F.col("rule_version").isin(*[rule.version for rule in rules]) & (F.size("findings") > 0))
        .groupBy(F.col("blob").alias("__blob"))
        .agg(F.flatten(F.collect_list("findings")).alias("__findings"))
    )
    findings = F.coalesce("__findings", F.array().cast(FINDINGS)).alias("findings")
    return addressed.select(*kept, "__blob").join(found, "__blob", "left").select(*kept, findings)
