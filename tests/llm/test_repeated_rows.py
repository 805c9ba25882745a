"""Repeated rows and shared ids in the removal of repeated strings."""

import random

from reelrank.llm import repeats

SCHEMA = "doc_id long, text string"


def test_many_equal_rows_are_one_document(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh ") for _ in range(3000))
    rows = [(7, text + text[:500])] * 2000 + [(8, text), (6, text[1000:1200])]
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(6)).groupBy(
        "doc_id", "n_bytes", "n_removed", "n_spans").count().collect()
    # The copy of its own beginning goes from document 7, and what document 6 holds.
    assert sorted(map(tuple, found)) == [(6, 200, 0, 0, 1), (7, 3500, 700, 2, 2000), (8, 3000, 3000, 1, 1)]


def test_texts_without_ids_lose_only_their_own_repeats(spark):
    rng = random.Random(7)
    shared = "".join(rng.choice("ijklmnop ") for _ in range(150))
    # Made-up texts: each has 130 characters of its own, and every tenth ends with a common string.
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(130)) + shared * (i % 10 == 0) for i in range(30_000)]
    found = repeats.remove_repeats(spark.createDataFrame([(None, t) for t in texts], SCHEMA)).collect()
    kept = sorted(r.kept.decode() for r in found)
    removed = [r for r in found if r.n_removed]
    # One text keeps the common string; letters before it go too where an earlier text has the same ones.
    assert len(removed) == 2999 and all(150 <= r.n_removed < 165 and r.n_bytes == 280 for r in removed)
    assert [k for k in kept if len(k) == 280] and {k[:115] for k in kept} == {t[:115] for t in texts}
