"""Token ids of whole texts, one white-space-free word at a time.

A tokenizer that drops white space gives a text the ids of its words, one after
another.  Words repeat so often that each Python worker keeps the ids of the
words it has met and calls the tokenizer for new ones only.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

IDS = np.dtype("<u4")  # token ids as they are hashed, stored and exchanged
KEPT_WORDS = 500_000  # words a worker remembers, about 100 MB
LONG_WORD = 80  # bytes; longer ones hardly ever come again
WORDS_A_CALL = 256  # words given to the tokenizer at once
MARK = "|"  # stands between them

# In each line, small letters that no normalizer changes and the punctuation that may follow them; nothing in other lines.
PLAIN_WORD = re.compile(r"^(?:([a-zß-öø-ÿ]++)([!-/:-@\[-`{-~]*+)$|.*$)", re.MULTILINE)
# What a tokenizer must do with plain words for its own splitting to be left out.
SAMPLE = ["of", "the", "naïve", "straße", "àøÿ", "xqzjw"]


class WordIds:
    """Encodes texts, given in UTF-8, to little-endian 32-bit token ids."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.by_word = self._adds_up(" of\t\r\n\x0b\x0c the ", "of", "the")
        self.any_case = self._adds_up("The OF", "the", "of")
        self.mark = self._ids([MARK])[0]
        self.merges = self._without_splitting(path)

    def _ids(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, IDS).tobytes() for e in found]

    def _adds_up(self, text: str, *parts: str) -> bool:
        whole, *ids = self._ids([text, *parts])
        return whole == b"".join(ids)

    def _without_splitting(self, path: str):
        """The tokenizer's merges alone, which take half its time; None if it treats plain words otherwise."""
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        merges = Tokenizer.from_file(path)
        merges.normalizer = normalizers.Sequence([])
        merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        agree = (self.by_word and self.any_case and len(self.mark) == IDS.itemsize
                 and self._ids([MARK, *SAMPLE]) == self._ids([MARK, *SAMPLE], merges)
                 and all(self._adds_up(word + end, word, end) for word in SAMPLE for end in (",", "'", "...", "!)")))
        return merges if agree else None

    def look_up(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, asked of the tokenizer."""
        if not self.merges:
            return self._ids([w.decode("utf-8", "replace") for w in words])
        if not words:
            return []
        lines = b"\n".join(words).decode("utf-8", "replace")
        parts = PLAIN_WORD.findall(lines.lower())
        plain = [word for word, _ in parts if word]
        coded = []
        for i in range(0, len(plain), WORDS_A_CALL):
            row = self._ids([f" {MARK} ".join(plain[i:i + WORDS_A_CALL])], self.merges)[0]
            marks = np.flatnonzero(np.frombuffer(row, IDS) == np.frombuffer(self.mark, IDS)) * IDS.itemsize
            coded += [row[a:b] for a, b in zip([0, *(marks + IDS.itemsize).tolist()], [*marks.tolist(), len(row)])]
        ends = list({end for _, end in parts})
        end_ids = dict(zip(ends, self._ids(ends)))
        other = iter(self._ids([text for text, (word, _) in zip(lines.split("\n"), parts) if not word]))
        known = iter(coded)
        found = [next(known) + end_ids[end] if word else next(other) for word, end in parts]
        if len(coded) != len(plain) or len(found) != len(words):
            raise ValueError("the tokenizer does not keep words apart")
        return found

    def _remembered(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, all different; the tokenizer is asked for new ones only."""
        ids = list(map(self.known.get, words))
        new = [w for w, found in zip(words, ids) if found is None]
        if len(self.known) + len(new) > KEPT_WORDS:  # the words at hand are mostly the common ones
            self.known = {w: found for w, found in zip(words, ids) if found is not None}
        asked = self.look_up(new)
        self.known.update((w, found) for w, found in zip(new, asked) if len(w) <= LONG_WORD)
        rest = iter(asked)
        return [next(rest) if found is None else found for found in ids]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, without begin, end or other added tokens."""
        import pyarrow as pa
        import pyarrow.compute as pc

        if not self.by_word:
            return self.look_up(texts)
        if self.any_case:  # but added tokens count in their own spelling only
            small = [t.lower() for t in texts]
            texts = [t if any(a in s for a in self.added) else s for t, s in zip(texts, small)]
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        words = split.flatten().dictionary_encode()
        different = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary.view(pa.binary()))
        ids = self._remembered(pc.binary_join(different, b" ")[0].as_py().split(b" "))
        # Each word of the texts takes its ids from those of all different words, laid end to end.
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // IDS.itemsize
        starts, own = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.r_[0, np.cumsum(sizes[own])]
        places = np.arange(ends[-1]) + np.repeat(starts[own] - ends[:-1], sizes[own])
        data = np.frombuffer(b"".join(ids), IDS)[places].tobytes()
        cuts = (ends[split.offsets.to_numpy()] * IDS.itemsize).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4)
def word_ids(path: str) -> WordIds:
    """This process's encoder for the tokenizer file at ``path``."""
    return WordIds(path)


def as_bytes(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; null as empty."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.binary() if column.type != pa.large_string()
                                          else pa.large_binary()).to_pylist()]


def slices(batches, column: str, most: int = 4 << 20):
    """Cut Arrow batches into runs of rows whose ``column`` holds about ``most`` bytes at most."""
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
