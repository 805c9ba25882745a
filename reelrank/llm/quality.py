"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  Its outcome is one bit of
``failed_rules`` beside the measurements it used, so a new policy (a set of
rules that must hold) or an ablation reads the ledger and never the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.frames import map_text
from reelrank.llm.words import WHITE_SPACE, span_hashes, split, text_bytes, windows

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_upper_words", "n_marked_words"]

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
REPEAT_WINDOW = 5

# Name and failure condition of each rule; the position is its bit and never changes.
RULES = [
    ("too_few_words", "n_words < 10"),
    ("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    ("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    ("odd_word_length", "word_chars > 25 * n_words or word_chars < 2 * n_words"),
    ("shouting", "n_words > 0 and 2 * n_upper_words > n_words"),
    ("broken_words", "2 * n_marked_words > n_words"),
    ("repeated_lines", "n_dup_lines > 5 and 4 * n_dup_lines > n_words"),
]

# Versioned policies: the rules that a kept document must not fail.
POLICIES = {
    "base": ["too_few_words", "repeated_phrases"],
    "v1": [name for name, _ in RULES],
}


def _sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: whether an equal one exists in its text, and whether one came before it."""
    order = np.lexsort((np.arange(len(text)), hashes, text))
    same = np.zeros(len(text) + 1, dtype=bool)
    same[1:-1] = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    some, later = np.zeros(len(text), dtype=bool), np.zeros(len(text), dtype=bool)
    some[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return some, later


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text, over its whole length."""
    data, offsets = text_bytes(texts)
    words = split(data, offsets, WHITE_SPACE)
    n_texts = words.n_texts
    # A code point has exactly one byte that is not a continuation byte.
    points = ((data & 0xC0) != 0x80) & ~WHITE_SPACE[data]

    first, hashes = windows(words, REPEAT_WINDOW)
    some, _ = _repeated(words.text[first], hashes)
    covered = np.zeros(len(words.text) + 1, dtype=np.int64)
    np.add.at(covered, first[some], 1)
    np.add.at(covered, first[some] + REPEAT_WINDOW, -1)
    in_repeat = np.cumsum(covered[:-1]) > 0

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, side="right") - 1
    next_break = np.concatenate([breaks, [len(data)]])[np.searchsorted(breaks, starts)]
    ends = np.minimum(next_break, offsets[text + 1])
    has_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    text, line = text[has_word], span_hashes(data, starts[has_word], ends[has_word])
    _, again = _repeated(text, line)

    upper = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    lower = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122))])
    n_upper = upper[words.end] - upper[words.start]
    shouted = (n_upper >= 2) & (lower[words.end] == lower[words.start])
    last = data[words.end - 1] if len(words.end) else data[:0]
    before = data[np.maximum(words.end - 2, 0)] if len(words.end) else data[:0]
    marked = (last == before) & (words.end - words.start > 2) & np.isin(last, np.frombuffer(b"!?#*$%&|<>~^=+_", np.uint8))

    count = lambda mask: np.bincount(words.text[mask], minlength=n_texts)
    return {
        "n_words": words.counts(),
        "word_chars": _sum_by_text(points, offsets),
        "n_symbols": _sum_by_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(text[again], minlength=n_texts),
        "n_repeat_words": count(in_repeat),
        "n_upper_words": count(shouted),
        "n_marked_words": count(marked),
    }


def policy_mask(policy: str) -> int:
    names = POLICIES[policy]
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in names)


def fails(policy: str, bits: str | Column = "failed_rules") -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.coalesce(F.col(bits) if isinstance(bits, str) else bits, F.lit(0)).bitwiseAND(
        F.lit(policy_mask(policy))) != 0


def quality_ledger(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, every measurement and ``failed_rules``.

    A null or empty text has no words and so fails ``too_few_words``.
    Repeated rows are judged alike, each by itself; other columns are ignored.
    """
    schema = T.StructType([docs.schema[id_column]] + [T.StructField(m, T.LongType()) for m in MEASURES])

    def work(block: pa.RecordBatch) -> dict:
        return {id_column: block.column(0), **measure(block.column(1))}

    return map_text(docs.select(id_column, "text"), schema, work).withColumn("failed_rules", failed_rules())


def failed_rules() -> Column:
    """One bit for each rule that a row's measurements fail."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, rule) in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule: documents failing it, and those that only this rule of ``policy`` removes.

    Documents are first counted by their bits, of which there are at most
    2 to the number of rules, whatever the size of the ledger.
    """
    counts = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, (name, _) in enumerate(RULES)])
    mask = F.lit(policy_mask(policy))
    return (counts.select("failed_rules", "n", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("failed_rules").bitwiseAND(F.col("bit")) != 0, F.col("n"))
                       .otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed_rules").bitwiseAND(mask) == F.col("bit"), F.col("n"))
                       .otherwise(0)).alias("n_only_this")))


def passing_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that fail no rule of ``policy``, with all their columns."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    schema = T.StructType([T.StructField("document", docs.schema)]
                          + [T.StructField(m, T.LongType()) for m in MEASURES])

    def work(block: pa.RecordBatch) -> dict:
        return {"document": block.column(0), **measure(block.column(1))}

    return map_text(whole, schema, work).where(~fails(policy, failed_rules())).select("document.*")
