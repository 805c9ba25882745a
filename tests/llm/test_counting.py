"""Periodic runs, clusters and token counts against brute-force versions on small made-up rows."""

import collections
import math
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelrank.llm import clusters, periods, tokens

SCHEMA = "doc_id long, text string, runs string, n_tokens string"


def plain_runs(words):
    """Runs by comparing all words with those one period earlier."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, q, b - a) for (a, b), q in found.items())


def collapsed(words, runs):
    dropped = {i for a, q, size in runs for i in range(a + q, a + size)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def repetitive():
    """Invented word sequences with repeats of many periods, also nested and side by side."""
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        letters = "abcdefghijklmnopqrst"[:rng.choice([1, 2, 3, 20])]
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.choice(letters) for _ in range(rng.randrange(1, 14))]
            words += part * rng.randrange(1, 9) + part[:rng.randrange(len(part) + 1)]
        texts.append(" ".join(words))
    # The Thue-Morse word has squares everywhere and no cube; simple hashes take its parts for equal.
    morse = " ".join("ab"[bin(i).count("1") % 2] for i in range(1 << 12))
    return texts + ["", None, "a", "éà " * 100, morse, "\n".join([morse[:127]] * 3)]


@pytest.mark.parametrize("strip", [7, 1000, 1 << 16])
def test_runs_match_a_plain_search(repetitive, strip, monkeypatch):
    monkeypatch.setattr(periods, "STRIP_WORDS", strip)
    runs, rest = periods.find_runs(pa.array(repetitive[:60] + repetitive[300:] if strip < 100 else repetitive))
    texts = repetitive[:60] + repetitive[300:] if strip < 100 else repetitive
    for text, found, kept in zip(texts, runs.to_pylist(), rest.to_pylist()):
        words = (text or "").split()
        want = plain_runs(words) if len(words) < 4000 else []
        assert [(r["start"], r["period"], r["length"]) for r in found] == want
        assert kept == collapsed(words, want)


def test_runs_of_odd_rows(spark):
    long_text = "some words of a very long text " * 50_000
    rows = [(1, None, "r", "t"), (2, "", "r", "t"), (None, "na " * 30, "r", "t"), (3, long_text, "r", "t"),
            (3, long_text, "r", "t")]
    got = periods.run_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    found = collections.Counter((r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got)
    assert found == {(1, 0, None, None, None, None): 1, (2, 0, None, None, None, None): 1,
                     (None, 1, 0, 30, 1, 30000): 1, (3, 1, 0, 350_000, 7, 50_000_000): 2}
    assert periods.run_summary(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_clusters(vectors, first, rounds):
    """Lloyd's algorithm with whole numbers of any size."""
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    best = lambda v, cs: min(range(len(cs)), key=lambda i: (distance(v, cs[i]), i))
    centroids = [list(c) for c in first]
    for _ in range(rounds):
        own = [best(v, centroids) for v in vectors]
        for c in range(len(centroids)):
            members = [v for v, o in zip(vectors, own) if o == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    return centroids, [(best(v, centroids), min(distance(v, c) for c in centroids)) for v in vectors]


def test_clusters_match_plain_whole_number_arithmetic(spark):
    rng = random.Random(8)
    # Few different coordinates make many vectors equally near to several centroids.
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.26, 1.0]) for _ in range(4)], "c") for i in range(400)]
    odd = [(900, None, "c"), (901, [1.0] * 3, "c"), (902, [1.0, None, 1.0, 1.0], "c"), (903, [math.nan] * 4, "c"),
           (904, [math.inf, 0.0, 0.0, 0.0], "c"), (905, [], "c"), (906, [1e300] * 4, "c")]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, cluster string")
    found = clusters.cluster_vectors(df.repartition(5), size=4, k=7)
    whole = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows}
    ids = [i for i, _, _ in rows + rows[:3]]
    first = clusters.first_centroids(df.where("vec_id < 900"), "vec_id", "embedding", 7, 1, 64).tolist()
    centroids, want = plain_clusters([whole[i] for i in ids], first, 3)
    assert found.centroids.tolist() == centroids
    assert collections.Counter(map(tuple, found.members.collect())) == collections.Counter(
        (i, *w) for i, w in zip(ids, want))


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert clusters.cluster_vectors(spark.createDataFrame([], schema)).members.count() == 0
    one = clusters.cluster_vectors(spark.createDataFrame([(None, [0.5] * 64)], schema))
    assert [tuple(r) for r in one.members.collect()] == [(None, 0, 0)]


def test_bisectors_agree_with_distances_at_the_largest_components():
    rng = np.random.default_rng(2)
    big = math.isqrt(2**60 // 64)
    values = rng.integers(-big, big, (200, 64))
    centroids = np.concatenate([values[:9], values[:2]])
    got = clusters.nearest(values, *clusters.bisectors(centroids))
    want = [min(range(11), key=lambda c: (sum((int(a) - int(b)) ** 2 for a, b in zip(v, centroids[c])), c))
            for v in values]
    assert got.tolist() == want


TEXTS = ["", None, "Hello, WORLD! it's 2024", "a<|endoftext|>b <|ENDOFTEXT|>", "İstanbul J̌ 가 ﬁn",
         "tab\tand\x1fsep\x85 　wide", "你好，世界", "new letters ࢏՘\U00012550 here", "'S'LL!!'s",
         "x" * 5000, "\U0001f600\U0001f469‍\U0001f680 ok", " ", "हिन्दी 12345"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_those_of_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(4)
    signs = [chr(c) for c in range(sys.maxunicode) if not 0xD800 <= c < 0xE000]
    texts = TEXTS + ["".join(rng.choice(signs[:rng.choice([128, 600, 70_000])]) for _ in range(60)) for _ in range(300)]
    df = spark.createDataFrame([(i, t, "r", "t") for i, t in enumerate(texts + ["long text. " * 100_000])], SCHEMA)
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(df, path).collect()}
    for i, text in enumerate(texts):
        assert got[i] == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids)), text
    assert tokens.count_tokens(df.limit(0), path).count() == 0


def test_a_full_cache_starts_again(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        counter = tokens.TokenCounter(file.read(), {"the": 1})
    text = "the invented word strunglebat and the others, strunglebat"
    assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    assert len(counter.cache) <= 3
