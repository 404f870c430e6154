"""Each operator against a brute-force version, a round trip or planted cases, with odd rows.

All texts, ids and vectors are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sentio.llm import (inner_products, neighbours, packing, piece_sampling, shards, simhash, substrings,
                        token_files, tokens, toxicity, url_filter, vectors)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank int, size string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [words(rng, rng.choice([3, 40, 200])) + "." for _ in range(60)]
    near = [base[i].replace(" ", "  ", 1) for i in range(5)]
    return [*base, *near, base[7], base[7], None, "", "   ", "\n\n", "x" * 5000, words(rng, 6000),
            "naïve 中文 😀 ▁ \t  it's!  <|endoftext|>"]


def table(spark, texts):
    """Documents with a repeated row, a null id, null columns and columns named like internal ones."""
    rows = [(i * 3, t, ["en", "de", None][i % 3], "s", None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here at all", None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected_ids(tokenizer, text: str | None, end: int) -> np.ndarray:
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_ids_are_those_of_whole_texts(tokenizer):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", " \n", "\t", "a", "Hello", "wörld", "'s", "don't", "12", ".", "...", "!?", "'", "é", "\u0301",
             "\u00a0", "\u3000", "中", "²", "<|endoftext|>", "_", "\x0b", "\x85", "\0", "😀",
             "x" * 70]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(5000))]
    encode = tokens.WordEncoder(tokens.tokenizer_json()).encode
    for _ in range(2):  # the second time from the cache
        found = encode(pa.array(texts), 1).to_pylist()
        assert found == [expected_ids(tokenizer, t, 1).tobytes() for t in texts]


def test_near_duplicates_match_all_pairs(docs):
    found = simhash.near_duplicates(docs).collect()
    prints = np.array([r["fingerprint"] for r in found], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    ids = np.array([math.inf if r["doc_id"] is None else r["doc_id"] for r in found])
    while not np.array_equal(lower := np.where(near, ids[None], np.inf).min(axis=1), ids):
        ids = lower
    assert len(found) == docs.count()
    assert [r["component_id"] for r in found] == [None if x == np.inf else x for x in ids]


def test_link_search_loses_no_close_fingerprint():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = []
    for c in centres:
        for _ in range(10):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            prints.append(c ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0)))
    prints = np.unique(np.array(prints, np.uint64))
    segment = np.repeat(np.arange(5), len(prints))
    a, b = simhash.link_buckets(segment, np.tile(prints, 5), 4)
    assert (np.bitwise_count(a ^ b) <= 64).all()
    place = {int(p): i for i, p in enumerate(prints)}
    root = simhash._merge(np.arange(len(prints)), np.array([place[int(x)] for x in a]), np.array([place[int(x)] for x in b]))
    left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    want = simhash._merge(np.arange(len(prints)), left, right)
    assert np.array_equal(root, want)


def test_one_of_each_near_duplicate_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns
    assert len(ids) == len(set(ids)) and 0 in ids and 7 * 3 in ids
    assert not {65 * 3, 66 * 3} & set(ids)


def test_texts_that_share_an_id_are_dropped_one_by_one(spark):
    rng = random.Random(8)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (4, None), (4, b)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (3, d), (4, None)])


def test_pasted_passage_is_cut_from_the_later_document(spark):
    rng = random.Random(2)
    passage = " ".join(words(rng, 12).capitalize() + "." for _ in range(5))
    rows = [(1, f"{words(rng, 30)} {passage} {words(rng, 30)}"), (2, f"{words(rng, 20)} {passage} {words(rng, 9)}"),
            (3, words(rng, 80)), (4, None), (5, "")]
    found = {r["doc_id"]: r for r in substrings.remove_repeats(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    text = dict(rows)
    assert found[1]["text"] == text[1] and found[3]["text"] == text[3]
    assert passage not in found[2]["text"]
    (span,) = found[2]["removed"]
    assert text[2][span["start"]:span["end"]].strip() == passage
    assert found[2]["text"] == text[2][:span["start"]] + text[2][span["end"]:]
    assert found[4]["text"] is None and found[5]["text"] == ""


def test_repeated_lines_are_cut_whatever_their_length(spark):
    rows = [(1, "alpha one\nAll rights reserved by us.\nbeta\nYes"), (2, "gamma\n  all rights  reserved by us.\ndelta\nyes\nnew"),
            (3, "Yes it is\nepsilon All rights reserved by us.\nzeta\nzeta")]
    found = {r["doc_id"]: r["text"] for r in substrings.remove_repeats(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1] == rows[0][1]
    assert found[2].split() == ["gamma", "delta", "new"]
    assert found[3] == "Yes it is\nepsilon All rights reserved by us.\nzeta\n"  # pieces of lines stay if they are short


def test_new_short_line_between_repeated_ones_stays():
    first = "This is a line of exactly nine words here.\nSo is this one, it has nine words too.\n"
    known = {d for line, inside in substrings.lines(first) for d in (line, *(u[3] for u in inside))} - {None}
    a, b = first.splitlines(keepends=True)
    assert substrings.cut_repeats(f"{a}Hi Bo\n{b}", known) == ("Hi Bo\n", [(0, len(a)), (len(a) + 6, len(a + b) + 6)])


def test_learned_lexicon_finds_disguised_terms(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        text = words(rng, 40)
        rows.append((i, f"{text} zorgon {words(rng, 5)}" if toxic else text))  # an invented insult
        labels.append((i, int(toxic)))
    rows += [(9001, words(rng, 10) + " Z0rg0n"), (9002, None), (9003, ""), (None, words(rng, 9))]
    found = toxicity.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                     spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    by_id = {r["doc_id"]: r for r in found}
    held = [(by_id[i]["predicted"], t) for i, t in labels if by_id[i]["held_out"]]
    assert len(found) == len(rows) and sum(a == b for a, b in held) / len(held) > 0.97
    assert by_id[9001]["predicted"] == 1 and by_id[9002]["score"] == by_id[9003]["score"] == 0
    assert by_id[12]["held_out"] == (zlib.crc32(b"12") % 5 == 0)


def test_long_toxic_word_is_learned_beside_clean_ones_that_begin_alike(spark):
    rng = random.Random(4)
    rows = [(f"{words(rng, 40)} {'motherzorgon' if i % 6 == 0 else 'motherland'} {words(rng, 5)}", int(i % 6 == 0))
            for i in range(300)]  # an invented insult
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert " motherzorgon " in lexicon.weights and " mother" not in lexicon.weights


def test_every_token_is_packed_once(docs, texts, tokenizer):
    pieces = packing.pack(docs).collect()
    by_doc: dict = {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"]), p["doc_tokens"]))
    for i, text in enumerate(texts[1:], 1):
        want = expected_ids(tokenizer, text, 1)
        assert b"".join(ids for _, ids, _ in sorted(by_doc[i * 3])) == want.tobytes()
        assert {n for _, _, n in by_doc[i * 3]} == {len(want)}
    filled: dict = {}
    for p in pieces:
        filled.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    for parts in filled.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 2048
    assert sum(sum(n for _, n in x) < 2048 for x in filled.values()) <= 1


def test_token_files_round_trip(spark, docs, texts, tokenizer, tmp_path):
    numbers = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], "<u4")
    assert np.array_equal(token_files.decode_numbers(*token_files.encode_numbers(numbers), 7), numbers)
    path = f"file://{tmp_path}/tokens"
    token_files.write_tokens(docs, path)
    found = token_files.read_tokens(spark, path).collect()
    assert len(found) == docs.count()
    for r in found:
        if r["doc_id"] is not None:
            assert bytes(r["ids"]) == expected_ids(tokenizer, texts[r["doc_id"] // 3], 2).tobytes()


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = ["http://example.com/en/1", "https://www.EXAMPLE.com/en/?q", "http://example.com", None, "no scheme/en/",
            "http://a.b.net/es/x#y", "http://badexample.com/en/", "ftp://com/", "http://x.com?/en/", "://", "http://net/fr/"]
    pages = spark.createDataFrame([(i % 9, u, "old") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(url_filter.PAGE_RULES + [(None, "/", "block")], "host string, path string, verdict string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {
        urls[0]: ("example.com", "/en/1", "example.com/en/", "block"),
        urls[1]: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        urls[2]: ("example.com", "", None, "allow"), urls[3]: ("", "", None, "allow"), urls[4]: ("", "", None, "allow"),
        urls[5]: ("a.b.net", "/es/x", "net/es/", "block"), urls[6]: ("badexample.com", "/en/", "com/", "allow"),
        urls[7]: ("com", "/", "com/", "allow"), urls[8]: ("x.com", "", None, "allow"), urls[9]: ("", "", None, "allow"),
        urls[10]: ("net", "/fr/", "net/fr/", "block")}


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(4)
    found = rng.normal(size=(900, 12)) * rng.lognormal(0, 1, (900, 1))
    found[100:400] = found[100]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    odd = [(5000, None), (5050, []), (5100, [float("nan")] * 12), (5150, [None] * 12), (None, [1.0] * 12), (5200, [1.0])]
    return found, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")


def test_rules_of_every_path_length_count(spark):
    assert url_filter.lengths_of(spark.range(10_001), "id") == list(range(10_001))


def test_largest_products_are_exact(embeddings):
    found, rows = embeddings
    from pyspark.sql import functions as F

    whole = vectors.valid_vectors(rows, "vec_id", "embedding").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    got = inner_products.largest_products(whole, vectors.query_set(whole, 20), 5).collect()
    numbers = np.floor(found * 256).astype(np.int64)
    want = set()
    for q in range(0, 900, 20):
        scores = numbers @ numbers[q]
        order = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in got} == want


def test_neighbours_reach_the_recall(embeddings):
    found, rows = embeddings
    valid = vectors.valid_vectors(rows, "vec_id", "embedding")
    got = neighbours.nearest(valid, vectors.query_set(valid, 20), 5).collect()
    units = found / np.linalg.norm(found, axis=1)[:, None]
    hits = 0
    for q in range(0, 900, 20):
        scores = np.round(units @ units[q], 12)
        best = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        hits += len(set(best) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hits / (45 * 5) >= 0.9


def test_many_neighbours_are_found_in_a_small_table(spark):
    rng = np.random.default_rng(6)
    vectors = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(100)],
                                    "id bigint, vector array<double>")
    found = neighbours.nearest(vectors, vectors.filter("id < 3"), 95).collect()
    assert Counter(r["query_id"] for r in found) == {0: 95, 1: 95, 2: 95}


def test_sampled_pieces_decode_and_repeat(docs):
    rows = piece_sampling.decode_pieces(piece_sampling.sample_pieces(docs, seed=1)).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in rows)
    again = {r["doc_id"]: r["pieces"] for r in piece_sampling.sample_pieces(docs.repartition(3), seed=1).collect()}
    assert all(again[r["doc_id"]] == r["pieces"] for r in rows)
    other = {r["doc_id"]: r["pieces"] for r in piece_sampling.sample_pieces(docs, seed=2).collect()}
    assert any(other[r["doc_id"]] != r["pieces"] for r in rows)


def test_samples_follow_the_lattice():
    pieces = piece_sampling.Pieces(piece_sampling.model_file())
    known = {s.decode(): i for i, s in enumerate(pieces.spelling) if len(s) and i >= 259}

    def ways(word):
        if not word:
            yield ()
        for n in range(1, len(word) + 1):
            if word[:n] in known:
                yield from ((known[word[:n]], *rest) for rest in ways(word[n:]))

    weight = {w: math.exp(sum(pieces.log_probability[i] for i in w)) for w in ways(" the")}
    n = 20_000
    ids, starts = piece_sampling.segment(["the"] * n, list(range(n)), pieces, 1.0)
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(starts, starts[1:]))
    assert all(abs(drawn[w] / n - p / sum(weight.values())) < 0.02 for w, p in weight.items())


def test_shards_are_even_and_numbered(docs, texts):
    rows = shards.shard(docs, ["lang", "n_chars"], depth=2).collect()
    assert len(rows) == docs.count()
    sizes: dict = {}
    for r in rows:
        sizes.setdefault(r["shard"], []).append(r)
    total = sum(r["size"] for r in rows)
    largest = max(r["size"] for r in rows)
    for part in sizes.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
        assert abs(sum(r["size"] for r in part) - total / 4) <= largest
    assert {r["size"] for r in rows if r["doc_id"] == 67 * 3} == {1}


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    pages = spark.createDataFrame([], "page_id bigint, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    none = vectors.valid_vectors(spark.createDataFrame([], "vec_id bigint, v array<float>"), "vec_id", "v")
    token_files.write_tokens(empty, f"file://{tmp_path}/none")
    for found in (simhash.near_duplicates(empty), substrings.remove_repeats(empty), packing.pack(empty),
                  toxicity.score_documents(empty, labels), url_filter.judge_urls(pages, rules),
                  shards.shard(empty, ["lang"], 2), piece_sampling.sample_pieces(empty),
                  inner_products.largest_products(none, none, 5), neighbours.nearest(none, none, 5),
                  token_files.read_tokens(spark, f"file://{tmp_path}/none")):
        assert found.count() == 0


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    import corpus_pipeline

    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert {i * 3 for i in range(5, 60)} <= packed
