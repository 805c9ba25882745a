"""Corpus operators against brute-force versions on small made-up documents."""

import collections
import hashlib
import itertools
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from reelrank.llm import (decontamination, language, licenses, mixing, passages, quality, repeats, sharding,
                          similarity, urls)

SCHEMA = "doc_id long, text string, lang string, source string, row string, size string"


def prose(rng, n, words=400):
    return " ".join("".join(rng.choice("aeioubcdfglmnprst") for _ in range(2 + rng.randrange(7)))
                    + rng.choice(["", "", "", "", ",", ". And"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: new prose, copies, edited copies, shared passages, odd and empty rows."""
    rng = random.Random(5)
    base = [prose(rng, 30 + 40 * i) for i in range(8)]
    words = base[5].split(" ")
    near = [" ".join("other" if j == 20 * i + 3 else w for j, w in enumerate(words)) for i in range(6)]
    passage = prose(rng, 70)
    mixed = [prose(rng, 20) + ".\n" + passage + ". " + prose(rng, 25) for _ in range(4)]
    return base + base[:3] + near + mixed + ["", None, None, "a", "one two", "one two", "A " * 150, "é" * 90,
                                             "...", "\n\n", "x\ty\r\n" * 30, "na na na hey " * 60]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "ab"[i % 2] if i % 5 else None, "r", "s") for i, t in enumerate(texts)]
    rows += [(None, texts[3], None, "a", "r", "s"), rows[4], rows[4]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_a_plain_count(docs, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(inside))

    ledger = quality.quality_ledger(docs)
    got = collections.Counter(tuple(r)[:6] for r in ledger.collect())
    want = collections.Counter((r.doc_id, *plain(r.text)) for r in docs.collect())
    assert got == want
    assert quality.quality_ledger(empty).count() == 0
    assert quality.passing_documents(docs).columns == docs.columns


def test_ablation_counts_what_each_rule_alone_removes(docs):
    ledger = quality.quality_ledger(docs)
    bits = [r.failed_rules for r in ledger.collect()]
    for row in quality.ablation(ledger).collect():
        bit = 1 << [name for name, _ in quality.RULES].index(row.rule)
        assert row.n_failed == sum(b & bit != 0 for b in bits)
        assert row.n_only_this == sum(b == bit for b in bits)


def test_similar_documents_match_all_pairs(docs, empty, texts):
    def shingles(text):
        words = [w for w in re.split(r"[\x00-\x2f:-@\[-`{-\x7f]+", (text or "").lower()) if w]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = [(r.doc_id, r.text, shingles(r.text)) for r in docs.collect()]
    near = lambda a, b: a[1] == b[1] or (len(a[2] & b[2]) >= 0.8 * len(a[2] | b[2]) > 0)
    want = collections.Counter((a[0], sum(near(a, b) for b in rows) - 1) for a in rows)
    found = similarity.similar_documents(docs).collect()
    assert collections.Counter((r.doc_id, r.n_links) for r in found) == want
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[0] == classes[8] == 0 and classes[11] == classes[16] == 5 and classes[7] == 7
    kept = similarity.distinct_documents(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(classes.values()) - {None})
    other = similarity.distinct_documents(docs.repartition(3, "text"))
    assert sorted(map(str, kept.collect())) == sorted(map(str, other.collect()))
    assert similarity.similar_documents(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_NODES", 2)
    near = spark.createDataFrame(list(enumerate(texts[5:17])), "doc_id long, text string")
    blocks = sorted(map(tuple, similarity.similar_documents(near).collect()))
    monkeypatch.undo()
    assert blocks == sorted(map(tuple, similarity.similar_documents(near).collect()))


@pytest.mark.parametrize("hot", [20_000, 1])
def test_removed_strings_match_a_window_by_window_scan(docs, empty, hot):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    seen, want = {}, collections.Counter()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = text.encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            if seen.setdefault(data[start:start + 100], (doc_id, start)) != (doc_id, start):
                gone[start:start + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc_id, len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]),
             hashlib.sha256(kept).hexdigest()] += 1
    found = repeats.remove_repeats(docs, hot=hot).collect()
    assert collections.Counter((*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in found) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_strings_that_agree_in_half_of_a_hash_stay(spark):
    # Made-up strings of 100 bytes around one phrase, found by search: their content hashes share the upper 32 bits.
    phrase = "apgxcaytkkvkfknflowvgcunsgjjibnx"
    rows = [(0, "qbszmfxxjnsqyrkjafodnalptejirzrduy" + phrase + "nhibbqnffqjmsrngagjuddtthmkpgcgckc"),
            (1, "zrvrgzqrcfngxxpbytglsuezqdmbmloahs" + phrase + "iavrpzzwaxnspdaqxqlyzjphoxpkyaevdr")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept.decode() for r in found} == dict(rows)


def test_shared_passages_are_found_after_their_first_document(docs, empty):
    found = passages.repeated_passages(docs).collect()
    assert {18, 19, 20} <= {r.doc_id for r in found} and 17 not in {r.doc_id for r in found}
    assert not {6, 7} & {r.doc_id for r in found}
    assert passages.repeated_passages(empty).count() == 0


def test_shared_passages_begin_and_end_inside_sentences(spark):
    rng = random.Random(8)
    new = lambda n: re.sub("[,.]| And", "", prose(rng, n))
    passage, other, long = new(40), new(35), new(300)
    edited = " ".join("edit" if i % 60 == 30 else w for i, w in enumerate(long.split(" ")))
    rows = [(0, f"{new(20)} {passage} {new(20)}"), (1, f"{new(7)} {passage} {new(50)}"), (2, f"{new(30)} {other} {new(9)}"),
            (3, f"{new(25)} {passage} {other} {new(25)}"), (4, long), (5, f"{new(12)} {edited} {new(12)}"), (6, new(400))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    taken = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: r.begin):
        taken[r.doc_id].append((r.first_doc_id, rows[r.doc_id][1][r.begin:r.begin + r["size"]]))
    assert taken.keys() == {1, 3, 5}
    assert taken[1] == [(0, passage)] and taken[3] == [(0, passage), (2, other)]
    assert " ".join(text for _, text in taken[5]) == edited


def test_shards_are_even_and_slots_gapless(docs, empty, spark):
    many = spark.range(5003).selectExpr("id as doc_id", "cast(null as string) as text", "'x' as shard")
    dealt = sharding.shard_documents(many.repartition(7), shards=40, bin_rows=10)
    assert dealt.columns == ["doc_id", "text", "shard", "shard_", "slot"]
    slots = collections.defaultdict(list)
    for row in dealt.collect():
        slots[row.shard_].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {125, 126} and len(slots) == 40
    assert sharding.shard_documents(docs).drop("shard", "slot").exceptAll(docs).count() == 0
    assert sharding.shard_documents(empty).count() == 0


def test_sizes_are_those_of_the_dealt_texts(docs, monkeypatch):
    deal = sharding.shard_documents
    monkeypatch.setattr(sharding, "shard_documents", lambda d: deal(d).withColumn("text", F.concat("text", F.lit("é"))))
    got = collections.Counter((r.doc_id, r["size"], r.text_crc32) for r in sharding.shard_sizes(docs).collect())
    texts = [(r.doc_id, b"" if r.text is None else (r.text + "é").encode()) for r in docs.collect()]
    assert got == collections.Counter((doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts)


def test_hypergeometric_draws_have_the_right_mean_and_bounds():
    import numpy as np
    rng = np.random.default_rng(1)
    draws = [sharding.hypergeometric(rng, 300, 700, 100) for _ in range(3000)]
    assert abs(np.mean(draws) - 30) < 0.4 and abs(np.var(draws) - 100 * .3 * .7 * 900 / 999) < 2
    assert sharding.hypergeometric(rng, 5, 0, 3) == 3 and sharding.hypergeometric(rng, 0, 5, 3) == 0


def test_mix_meets_its_targets_without_taking_more_than_twice(docs, empty):
    found = mixing.taken_words(docs).collect()
    assert len(found) == docs.count() and all(r.taken <= 2 * r.size for r in found)
    by_target = collections.defaultdict(int)
    for r in found:
        by_target[r.source_size, r.target] += r.taken
    assert len(by_target) == 3 and all(abs(taken - t) <= 1 for (_, t), taken in by_target.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.taken_words(docs).collect()))
    assert mixing.taken_words(empty).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.capped_targets([10, 100, 0], [5, 1, 1], 120, 2) == [20, 100, 0]


def test_benchmark_passages_are_found_with_replaced_words(spark, empty):
    rng = random.Random(9)
    items = [prose(rng, 25) for _ in range(5)]
    edited = items[1].split(" ")
    edited[6] = edited[14] = "changed"
    rows = [(0, prose(rng, 80) + " " + items[0] + " " + prose(rng, 9)), (1, "See: " + " ".join(edited)),
            (2, prose(rng, 300)), (3, None), (4, ""), (4, items[2].upper()), (5, " ".join(items[3].split(" ")[:8]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_passages(docs, bench).collect()}
    assert {(0, 0), (1, 1), (4, 2)} <= found and not {2, 3, 5} & {d for d, _ in found}
    assert {r.doc_id for r in decontamination.clean_documents(docs, bench).collect()} == {2, 3, 4, 5}
    assert decontamination.leaked_passages(empty, bench).count() == 0
    assert decontamination.clean_documents(docs, bench.limit(0)).count() == len(rows)


def test_benchmark_items_of_every_size_are_found_wherever_words_were_replaced(spark):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in range(1, 15)}  # invented words
    rows, expected = [], set()
    for size, item in items.items():
        allowed = 0 if size < 6 else min(size, 13) - -(-10 * min(size, 13) // 13)
        for replaced in range(allowed + 1 + (size < 13)):
            for places in itertools.combinations(range(size), replaced):
                text = ["before"] * (len(rows) % 3) + ["new" if i in places else w for i, w in enumerate(item)] + ["after"]
                if replaced <= allowed:
                    expected.add((len(rows), size))
                rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(size, " ".join(item)) for size, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_passages(docs, bench).collect()}
    assert found == expected
    kept = {r.doc_id for r in decontamination.clean_documents(docs, bench).collect()}
    assert kept == {i for i, _ in rows} - {i for i, size in expected if size >= 6}


def test_languages_are_told_apart_on_unseen_texts(spark, empty):
    rng = random.Random(2)
    letters = {"aa": "aeiklmnv", "bb": "ouprstzg"}  # two invented languages
    speak = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(3)) for _ in range(120))
    learn = spark.createDataFrame([(speak(x), x) for x in ("aa", "bb") * 40], "text string, lang string")
    filters = language.train_filters(learn)
    unseen = [(speak(x), x) for x in ("aa", "bb") * 20] + [(None, "und"), ("", "und"), ("12 3!", "und")]
    found = language.identify_language(spark.createDataFrame(unseen, "text string, want string"), filters, ["want"])
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in found.collect())
    nothing = language.train_filters(empty)
    assert {r.lang_pred for r in language.identify_language(learn, nothing, ["lang"]).collect()} == {"und"}


def test_license_notices(spark, empty):
    rng = random.Random(4)
    mit = licenses.TEMPLATES["MIT"][1]
    rows = [(0, prose(rng, 50) + "\nReleased under the MIT License. " + prose(rng, 30)), (1, prose(rng, 90)),
            (2, mit.replace("furnished", "given")), (3, None), (4, "Licensed under CC BY-NC 4.0.\n" * 2)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter((r.doc_id, r.license) for r in found) == {(0, "MIT"): 1, (2, "MIT"): 1, (4, "CC-BY-NC-4.0"): 2}
    text = rows[0][1].encode()
    assert [text[r.begin:r.begin + r["size"]] for r in found if r.doc_id == 0] == [b"Released under the MIT License"]
    assert licenses.find_licenses(empty).count() == 0


def test_every_notice_of_a_collection_is_found(spark):
    mit, bsd = licenses.TEMPLATES["MIT"][1], licenses.TEMPLATES["BSD"][0]
    full = ("The MIT License (MIT)\n\nCopyright (c) the authors\n\n" + mit + ", subject to the following conditions:\n\n"
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
            "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
            "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
            "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
            "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.\n\n")
    edited = mit.replace("free of charge", "without any fee").replace("persons", "people")
    short = "Released under the MIT License. "
    rows = [(0, full), (1, full * 2), (2, full * 5), (3, "the software " + (mit + ". ") * 3),
            (4, full + edited + ". " + mit), (5, "See the license. " + short * 3 + "More under the license. " + short),
            (6, full + bsd + ". " + full)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter((r.doc_id, r.license) for r in found) == {
        (0, "MIT"): 1, (1, "MIT"): 2, (2, "MIT"): 5, (3, "MIT"): 3, (4, "MIT"): 3, (5, "MIT"): 4, (6, "MIT"): 2, (6, "BSD"): 1}
    for r in found:
        notice = rows[r.doc_id][1].encode()[r.begin:r.begin + r["size"]].decode()
        assert notice in (mit, edited, bsd, short.strip(" ."))


def test_address_rules(spark):
    cases = {"http://a.org/x": ("org/", "allow"), "https://www.EXAMPLE.org/es/1?x": ("example.org/es/", "block"),
             "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
             "http://b.com/de/": ("com/de/", "block"), "http://b.com/fr": (None, "allow"), "http://a.net/org/": (None, "allow"),
             "http://x.net/login/?a": (None, "block"), "no address": (None, "allow"), None: (None, "allow"),
             "http://borg/": (None, "allow"), "http://a.org": (None, "allow")}
    pages = spark.createDataFrame([(u, "h") for u in cases] + [("http://a.org/x", "h")], "url string, host string")
    found = urls.judge_urls(pages)
    assert found.columns == ["url", "host", "host_", "path", "rule", "verdict", "pattern"]
    rows = found.collect()
    assert len(rows) == len(cases) + 1 and all((r["rule"], r.verdict) == cases[r.url] for r in rows)
    parts = {r.url: (r.host_, r.path) for r in rows}
    assert parts["https://www.EXAMPLE.org/es/1?x"] == ("www.example.org", "/es/1") and parts[None] == ("", "")


def test_columns_may_have_any_names(spark, docs):
    names = ["row", "class", "_row", "_first", "_key1", "_shard", "_bin", "_order", "_rank", "_time", "place", "document",
             "copies", "_taken_row", "a.b"]
    wide = docs.drop("row").select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    bench = spark.createDataFrame([(0, "one two three four five six seven eight")], "item_id long, text string")
    for kept in (quality.passing_documents(wide), similarity.distinct_documents(wide), mixing.mixed_documents(wide),
                 decontamination.clean_documents(wide, bench), sharding.shard_documents(wide).drop("shard", "slot")):
        assert kept.columns == wide.columns
        assert {tuple(r)[-len(names):] for r in kept.collect()} == {tuple(range(len(names)))}
