"""Count the tokens of texts with a public byte-pair tokenizer.

A byte-pair tokenizer first cuts a text into pieces (words, numbers, runs of
signs) and encodes each piece by itself, so the length of a text is the sum of
its pieces' lengths.  Two tables answer for nearly all pieces: every worker gets
the lengths of the corpus's frequent pieces, and remembers those of the rarer
ones that it had to encode.  Pieces never leave the worker that reads the text.
"""

from __future__ import annotations

import json
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reelrank.llm.frames import map_text

# Texts that are looked through for frequent pieces, and how many of those are sent to the workers.
SAMPLE_TEXTS = 10_000
FREQUENT_PIECES = 1 << 15
# Encoded pieces that a worker remembers; it starts again when it has so many.
CACHED_PIECES = 1 << 18


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode`` does, without tokens that it would add around a text."""

    def __init__(self, spec: str, frequent: dict[str, int] | None = None):
        """``spec`` is the text of a tokenizer's JSON file, ``frequent`` the lengths of common pieces."""
        self.spec, self.frequent = spec, frequent or {}
        self._load()

    def _load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[str, int] = {}
        self.safe: dict[str, bool] = {}
        parts = json.loads(self.spec)
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.pattern = self._pattern(parts["pre_tokenizer"])

    def __reduce__(self):
        return type(self), (self.spec, self.frequent)

    @staticmethod
    def _pattern(cut: dict | None) -> regex.Pattern | None:
        """The expression that finds all pieces, if the tokenizer cuts texts by one alone."""
        steps = (cut or {}).get("pretokenizers", [])
        if [step["type"] for step in steps] != ["Split", "ByteLevel"]:
            return None
        split, spell = steps
        alone = split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]
        plain = not spell["use_regex"] and not spell["add_prefix_space"]
        return regex.compile(split["pattern"]["Regex"]) if alone and plain else None

    def _known(self, text: str) -> bool:
        """Whether both expression engines know all characters; newer ones can be letters to only one of them."""
        if text.isascii():
            return True
        for c in set(text):
            if c not in self.safe:
                self.safe[c] = unicodedata.ucd_3_2_0.category(c) != "Cn"
            if not self.safe[c]:
                return False
        return True

    def _encode(self, piece: str) -> int:
        """Tokens of a text that is already normalised."""
        parts = [(piece, None)] if self.tokenizer.pre_tokenizer is None \
            else self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        return sum(len(self.tokenizer.model.tokenize(part)) for part, _ in parts)

    def pieces(self, text: str) -> list[str] | None:
        """The pieces of ``text``; none if only the tokenizer itself can cut it."""
        if self.pattern is None or any(token in text for token in self.special):
            return None
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return self.pattern.findall(text) if self._known(text) else None

    def length(self, piece: str) -> int:
        if piece not in self.cache:
            if len(self.cache) >= CACHED_PIECES:
                self.cache.clear()
            self.cache[piece] = self._encode(piece)
        return self.cache[piece]

    def count(self, text: str) -> int:
        pieces = self.pieces(text)
        if pieces is None:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        lengths = list(map(self.frequent.get, pieces))
        if None not in lengths:
            return sum(lengths)
        rare = [piece for piece, n in zip(pieces, lengths) if n is None]
        return sum(filter(None, lengths)) + sum(map(self.length, rare))


def frequent_pieces(docs: DataFrame, counter: TokenCounter) -> dict[str, int]:
    """Lengths of the pieces that are most frequent in about ``SAMPLE_TEXTS`` texts.

    The choice saves time only: a piece that is missing here is encoded by the
    workers that meet it.
    """
    texts = docs.select("text").where("text is not null")
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def count(batches):
        for batch in batches:
            found = [piece for text in batch.column(0).to_pylist() for piece in shared.value.pieces(text) or []]
            counts = pa.array(found, pa.string()).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], ["piece", "n"])

    counted = texts.sample(share, seed=1).mapInArrow(count, "piece string, n long")
    top = (counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece")
           .limit(FREQUENT_PIECES).select("piece").toArrow())
    return {piece: counter.length(piece) for piece in top.column(0).to_pylist()}


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id") -> DataFrame:
    """Each document's id, its UTF-8 bytes (``n_bytes``) and its tokens (``n_tokens``).

    ``tokenizer_file`` is a JSON file of the library ``tokenizers``, read where
    this function is called and sent to the workers.  Counts equal those of the
    library for the whole text, whose length is not limited; strings of special
    tokens inside a text count as such tokens, and none are added around it.
    A null or empty text has no tokens.  Repeated rows are counted alike, each
    by itself; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    frequent = frequent_pieces(docs, TokenCounter(spec))
    # A broadcast value stays with its worker, and so do the pieces remembered there.
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(spec, frequent))
    schema = T.StructType([docs.schema[id_column], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def work(block: pa.RecordBatch) -> dict:
        texts = pc.fill_null(block.column(1), "")
        return {id_column: block.column(0), "n_bytes": pc.binary_length(texts),
                "n_tokens": [shared.value.count(text) for text in texts.to_pylist()]}

    return map_text(docs.select(id_column, "text"), schema, work)
