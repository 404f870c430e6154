"""Table-driven regex rewriting and rule-hit statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import REPAIR_RULES
from ..functions.text import apply_rules
from ..session import bounded_rows


def rule_sets_from_table(rules: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """``{rule_set: [(pattern, replacement), ...]}`` in ascending position.

    Rule tables are small by nature (they are compiled into the plan), and
    their size is checked before they reach the driver. Repeated rows of a
    (rule_set, position) pair are copies and count once.
    """
    rows = bounded_rows(rules.select("rule_set", "position", "pattern", "replacement").distinct(),
                        limit=10_000, what="rule table")
    sets: dict[str, list[tuple[int, str, str]]] = {}
    for r in rows:
        sets.setdefault(r["rule_set"], []).append((r["position"], r["pattern"], r["replacement"]))
    return {k: [(p, rep) for _, p, rep in sorted(v)] for k, v in sorted(sets.items())}


def apply_rule_sets(df: DataFrame, rule_sets: Mapping[str, Sequence[tuple[str, str]]],
                    keep: Sequence[str] = ("example_id",), text_col: str = "text") -> DataFrame:
    """One row per input row and rule set, with the text rewritten by that set's rules.

    All sets are evaluated in a single projection over one scan and then
    exploded, so the input is read once however many sets there are.
    """
    if not rule_sets:
        raise ValueError("no rule sets given")
    outs = F.array(*[F.struct(F.lit(name).alias("rule_set"),
                              apply_rules(F.col(text_col), rules).alias("rewritten"))
                     for name, rules in rule_sets.items()])
    return df.select(*keep, F.inline(outs))


def rule_hit_counts(df: DataFrame, rules: Sequence[tuple[str, str]] = REPAIR_RULES,
                    text_col: str = "text", key: str | None = None) -> DataFrame:
    """For each rule, how many texts it fires on and how many matches it makes.

    Rules run in order; rule r is counted on the text as rules 1..r-1 left it.
    Null texts are skipped. One pass computes every rule's counts; the result
    is a single aggregate row turned into one row per rule. With ``key``,
    rows repeating a key are counted once: the regex work runs on the scan's
    partitions and only the small per-row counts go through the
    de-duplication shuffle.
    """
    keep = [key] if key else []
    staged = df.filter(F.col(text_col).isNotNull()).select(*keep, F.col(text_col).alias("t0"))
    aggs = []
    for i, (pattern, repl) in enumerate(rules, start=1):
        # Each intermediate text is its own projection, used twice, so it is computed once.
        staged = (staged
                  .withColumn(f"hits_{i}", F.size(F.regexp_extract_all(f"t{i - 1}", F.lit(pattern), 0)))
                  .withColumn(f"t{i}", F.regexp_replace(f"t{i - 1}", F.lit(pattern), F.lit(repl))))
        aggs += [F.count_if(F.col(f"hits_{i}") > 0).alias(f"rows_{i}"),
                 F.sum(f"hits_{i}").alias(f"matches_{i}")]
    hits = staged.select(*keep, *[f"hits_{i}" for i in range(1, len(rules) + 1)])
    if key:
        hits = hits.dropDuplicates([key])
    totals = hits.agg(*aggs)
    per_rule = F.array(*[F.struct(F.lit(i).alias("rule"),
                                  F.col(f"rows_{i}").cast("bigint").alias("n_rows"),
                                  F.coalesce(F.col(f"matches_{i}"), F.lit(0)).cast("bigint").alias("n_matches"))
                         for i in range(1, len(rules) + 1)])
    return totals.select(F.inline(per_rule))
