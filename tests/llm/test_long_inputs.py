"""Very long runs of one character and very long hosts take linear time; copies of a text stay together.

All texts, URLs and ids are made up for these tests.
"""

from __future__ import annotations

import time

import pytest

from sentio.llm import shards, substrings, toxicity, url_filter


@pytest.mark.parametrize("run", [".", " ", "$", "! ", "a$", "\n"])
def test_long_runs_take_seconds(run):
    text = run * (1_000_000 // len(run))
    start = time.perf_counter()
    kept, _ = substrings.cut_repeats(text, set())
    toxicity.fold(text)
    assert kept == text or "\n" in run
    assert time.perf_counter() - start < 20


def test_host_of_many_labels_is_judged(spark):
    host = "a." * 100_000 + "example.com"
    pages = spark.createDataFrame([(1, f"https://{host}/en/x"), (2, f"https://{host}.org/en/x"), (3, "https://com/en/")],
                                  "page_id bigint, url string")
    rules = spark.createDataFrame([("example.com", "/en/", "block"), ("com", "/", "allow")],
                                  "host string, path string, verdict string")
    start = time.perf_counter()
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules, "allow").collect()}
    assert found == {1: ("example.com/en/", "block"), 2: (None, "allow"), 3: ("com/", "allow")}
    assert time.perf_counter() - start < 60


def test_copies_with_different_metadata_share_a_shard(spark):
    rows = [(i, f"text number {i % 900} " + "x" * (i % 90), ["en", "de", "fr", None][i // 900]) for i in range(3600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = shards.shard(docs, ["lang", "doc_id"], depth=3)
    assert found.count() == 3600
    split = found.groupBy("text_crc32").agg({"shard": "min", "doc_id": "count"}).toDF("crc", "a", "n")
    most = found.groupBy("text_crc32").agg({"shard": "max"}).toDF("crc", "b")
    assert split.join(most, "crc").filter("a < b").count() == 0


def test_rows_with_a_shared_or_null_id_keep_their_first_copy(spark):
    line = "This made up line of words is repeated in several of the rows."
    rows = [(1, line), (5, f"{line}\nSomething new."), (5, f"{line}\nSomething else."), (None, f"{line}\nNo id."), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r["text"] or "") for r in substrings.remove_repeats(docs).collect())
    assert found == ["", "No id.", "Something else.", "Something new.", line]
