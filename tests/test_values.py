"""Hand-worked values of rule tables, label filters and schema reports, on rows made up for these tests."""

from __future__ import annotations

import pytest
from sentio.operators.rules import apply_rule_sets, rule_sets_from_table


def test_rules_run_in_order_of_position(spark):
    rules = spark.createDataFrame([("b", 2, "b+", "c"), ("b", 1, "a", "b"), ("b", 1, "a", "b"), ("a", 1, "(x)(y)", "$2$1")],
                                  "rule_set string, position int, pattern string, replacement string")
    posts = spark.createDataFrame([(1, "aab xy"), (2, None)], "example_id bigint, text string")
    found = {(r["example_id"], r["rule_set"]): r["rewritten"] for r in apply_rule_sets(posts, rule_sets_from_table(rules)).collect()}
    assert found == {(1, "a"): "aab yx", (1, "b"): "c xy", (2, "a"): None, (2, "b"): None}
