"""Encoding and decoding of whole texts through a table of distinct words.

Texts are handled in blocks of some megabytes.  A block's distinct words are
dealt to tasks by a hash, so each word of the corpus meets its copies from all
other blocks and is encoded once.  Its ids go back to each block by the word's
position in the block's word list, where they are put in place of the words.
Decoding joins every id to its piece in the vocabulary.
"""

from __future__ import annotations

import zlib
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.token_files import pack_ids, unpack_ids
from dealscope.llm.wordids import IDS, as_bytes, slices, word_ids

BLOCK_BYTES = 16 << 20  # text in a block


def _blocks(docs: DataFrame, groups: int, words: bool) -> DataFrame:
    """One of the two halves of all blocks.

    With ``words``: per block and group of words, the distinct words with spaces
    between them.  Else: per block, its documents as positions in its word list,
    which is the groups' words one after another.
    """
    name = docs.schema["doc_id"].dataType.simpleString()
    fields = ("block long, word_group int, words binary" if words else
              f"block long, n_words int, doc_ids array<{name}>, sizes array<int>, positions binary")

    def split(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", BLOCK_BYTES):
            texts = [text.split() for text in as_bytes(batch["text"])]  # at ASCII white space, as bytes
            by_group: list[list[bytes]] = [[] for _ in range(groups)]
            for word in dict.fromkeys(chain.from_iterable(texts)):
                by_group[zlib.crc32(word) % groups].append(word)
            if words:
                some = [g for g in range(groups) if by_group[g]]
                yield pa.record_batch([pa.array([block] * len(some), pa.int64()), pa.array(some, pa.int32()),
                                       pa.array([b" ".join(by_group[g]) for g in some], pa.binary())],
                                      ["block", "word_group", "words"])
            else:
                place = {word: i for i, word in enumerate(chain.from_iterable(by_group))}
                sizes = list(map(len, texts))
                at = np.fromiter(map(place.__getitem__, chain.from_iterable(texts)), IDS, sum(sizes))
                yield pa.record_batch([pa.array([block]), pa.array([len(place)], pa.int32()),
                                       pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["doc_id"]),
                                       pa.array([sizes], pa.list_(pa.int32())), pa.array([pack_ids(at)], pa.binary())],
                                      ["block", "n_words", "doc_ids", "sizes", "positions"])
            block += 1

    return docs.mapInArrow(split, fields)


def code_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, and decode the ids again.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, the ``ids`` as
    little-endian 32-bit integers, and ``decoded``, the pieces of all ids with a
    space between them.  A null or empty text has no ids.  The tokenizer must drop
    white space and have no decoder of its own.  ``docs`` is read twice and must
    give the same rows in the same order, as a stored table does.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def encode(batches):
        import pyarrow as pa

        encoder, known = word_ids(tokenizer), {}
        if not encoder.by_word or encoder.tokenizer.decoder:
            raise ValueError(f"{tokenizer} keeps white space or has a decoder")
        for batch in batches:
            for block, group, words in zip(*(batch[c].to_pylist() for c in ("block", "word_group", "words"))):
                listed = words.split()
                new = [w for w in listed if w not in known]
                known.update(zip(new, encoder.look_up(new)))
                ids = [known[w] for w in listed]
                counts = np.fromiter(map(len, ids), IDS, len(ids)) // IDS.itemsize
                yield pa.record_batch([pa.array([block]), pa.array([group], pa.int32()),
                                       pa.array([pack_ids(counts)], pa.binary()),
                                       pa.array([pack_ids(np.frombuffer(b"".join(ids), IDS))], pa.binary())],
                                      ["block", "word_group", "counts", "ids"])

    def put_back(batches):
        import pyarrow as pa

        vocabulary = word_ids(tokenizer).tokenizer.get_vocab(with_added_tokens=True)
        pieces = {i: piece.encode() for piece, i in vocabulary.items()}
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch[c][row].as_py() for c in ("n_words", "sizes", "positions", "coded")}
                ids, decoded = [], []
                for part in sorted(block["coded"] or [], key=lambda part: part["word_group"]):
                    flat, ends = unpack_ids(part["ids"]), np.cumsum(unpack_ids(part["counts"])).tolist()
                    found = list(map(pieces.__getitem__, flat.tolist()))
                    for a, b in zip([0, *ends], ends):
                        ids.append(flat[a:b].tobytes())
                        decoded.append(b" ".join(found[a:b]))
                if len(ids) != block["n_words"]:
                    raise ValueError("the documents changed between two readings")
                places = unpack_ids(block["positions"]).tolist()
                ends = np.cumsum(block["sizes"]).tolist()
                for a in range(0, len(ends), 200):
                    own = [places[e - n:e] for e, n in zip(ends[a:a + 200], block["sizes"][a:a + 200])]
                    coded = [b"".join(map(ids.__getitem__, p)) for p in own]
                    # A word without ids, such as a lone zero-width mark, leaves no gap.
                    text = [b" ".join(filter(None, map(decoded.__getitem__, p))).decode() for p in own]
                    yield pa.record_batch([batch["doc_ids"][row].values[a:a + 200],
                                           pa.array([len(c) // IDS.itemsize for c in coded], pa.int64()),
                                           pa.array(coded, pa.binary()), pa.array(text, pa.string())],
                                          ["doc_id", "n_tokens", "ids", "decoded"])

    coded = (_blocks(rows, groups, words=True).repartition(groups, "word_group")
             .mapInArrow(encode, "block long, word_group int, counts binary, ids binary")
             .groupBy("block").agg(F.collect_list(F.struct("word_group", "counts", "ids")).alias("coded")))
    name = rows.schema["doc_id"].dataType.simpleString()
    return (_blocks(rows, groups, words=False).join(coded, "block", "left")
            .mapInArrow(put_back, f"doc_id {name}, n_tokens long, ids binary, decoded string"))
