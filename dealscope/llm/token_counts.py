"""Token counts of whole texts for byte-level BPE tokenizers.

Such a tokenizer cuts a text into pre-tokens, a word with the space before it
for instance, and merges the bytes of each into tokens.  A pre-token that the
vocabulary holds usually ends as one token, but not always, because merges
apply in their order.  ``whole_tokens`` tries every vocabulary string once and
keeps those that do; texts then only look their pre-tokens up, and the merges
run for the rest alone.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.wordids import slices

# A pre-token never reaches across a space that a visible character follows.
BREAK = re.compile(r" (?=[^\s\x1c-\x1f])")
KEPT_CHUNKS = 800_000  # counts a worker remembers, about 110 MB
LONG_CHUNK = 80  # characters; longer ones hardly ever come again


def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings, in byte-level spelling, that the merges turn into one token."""
    tokenizer = _tokenizer(path)
    if tokenizer.normalizer or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge = tokenizer.model.tokenize
    return frozenset(s for s in tokenizer.get_vocab(with_added_tokens=False) if len(merge(s)) == 1)


class _Counter(dict):
    """Token count by chunk of text; counts a new chunk when asked for it."""

    def __init__(self, path: str, whole: frozenset[str]) -> None:
        super().__init__()
        self.tokenizer, self.whole = _tokenizer(path), whole
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None

    def count(self, chunk: str) -> int:
        pieces = [p for p, _ in self.split(chunk)]
        return sum(1 if p in self.whole else len(self.merge(p)) for p in pieces)

    def __missing__(self, rest: str) -> int:
        """Keys leave out the space in front of the chunk."""
        n = self.count(" " + rest)
        if len(rest) <= LONG_CHUNK:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[rest] = n
        return n

    def text(self, text: str) -> int:
        if not text:
            return 0
        if self.special and self.special.search(text):  # these are tokens of their own
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = BREAK.split(text)
        return self.count(first) + sum(map(self.__getitem__, rest))


@lru_cache(maxsize=4)
def _counter(path: str, whole: frozenset[str]) -> _Counter:
    return _Counter(path, whole)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of each text, without begin, end or other added tokens.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` in UTF-8,
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  A null text
    counts as empty; null and repeated ids are kept as they are.  ``tokenizer``
    is a tokenizer file that every executor can open.
    """
    whole = whole_tokens(tokenizer)

    def count(batches):
        import pyarrow as pa

        counter = _counter(tokenizer, whole)
        for batch in slices(batches, "text"):
            counts = [counter.text(t or "") for t in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                   "n_tokens": pa.array(counts, pa.int64())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
