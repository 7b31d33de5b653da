"""Byte-level BPE, written out: encoding by a queue of merges, decoding by lookup.

The vocabulary file is the JSON of a public byte-level tokenizer. A text is cut
at the vocabulary's special strings, then into pieces (a word with the space
before it, digits, symbols, white space), and each piece is merged on its own.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lakeshelf.llm.batches import id_lists, small_batches, strings

# The piece pattern that byte-level vocabularies of this kind are made with.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces kept with their ids by each Python worker, at most.
REMEMBERED_PIECES = 500_000
BATCH_BYTES = 2 << 20


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary's strings: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring symbols, lowest rank first and leftmost among equals.

    ``merges`` maps a pair of symbols to its rank and the merged symbol. The
    symbols form a doubly linked list; the queue holds one entry per pair that
    could merge, and an entry whose pair has changed since is skipped."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    queue = [(*merges[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapq.heapify(queue)
    while queue:
        rank, merged, i = heapq.heappop(queue)
        j = after[i]
        if j >= end or merges.get((symbols[i], symbols[j]), (-1,))[0] != rank:
            continue
        symbols[i], symbols[j] = merged, -1
        k = after[i] = after[j]
        if k < end:
            before[k] = i
            if found := merges.get((merged, symbols[k])):
                heapq.heappush(queue, (*found, i))
        h = before[i]
        if h >= 0 and (found := merges.get((symbols[h], merged))):
            heapq.heappush(queue, (*found, h))
    return [s for s in symbols if s >= 0]


class ByteBpe:
    """A byte-level vocabulary with its merges, and the pieces seen so far."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        letters = byte_letters()
        self.byte_ids = [vocabulary[letters[b]] for b in range(256)]
        bytes_of = {letter: b for b, letter in letters.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.token_bytes = [b""] * size
        for token, i in vocabulary.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(bytes_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self._encode_plain(part)
                        for part in self.special_pattern.split(text))

    def _encode_plain(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        known = self.known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > REMEMBERED_PIECES:
                known.clear()
            for piece in set(pieces).difference(known):
                ids = merge_pairs([self.byte_ids[b] for b in piece.encode()], self.merges)
                known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            return b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings for the ids, joined; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(tokenizer_file: str) -> ByteBpe:
    """One vocabulary per Python worker and file."""
    return ByteBpe(tokenizer_file)


def encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, ids)``: the token ids of every whole text.

    One row per input row, repeated rows too; NULL and empty texts give an
    empty list. Other columns are not read."""
    schema = StructType([docs.schema[id_column], StructField("ids", ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(tokenizer_file)
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            ids = id_lists([bpe.encode(text) for text in strings(batch[text_column])])
            yield pa.RecordBatch.from_arrays([batch[id_column], ids], [id_column, "ids"])

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer_file: str, id_column: str = "doc_id") -> DataFrame:
    """``(id_column, ids, decoded)``: every list in ``ids`` with the text it stands for.
    NULL and empty lists give an empty text."""
    schema = StructType([tokens.schema[id_column], tokens.schema["ids"], StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part["ids"].flatten().to_numpy().tolist()
                ends = np.cumsum(pc.fill_null(pc.list_value_length(part["ids"]), 0).to_numpy()).tolist()
                decoded = pa.array([bpe.decode(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.string())
                yield pa.RecordBatch.from_arrays([part[id_column], part["ids"], decoded], schema.names)

    return tokens.select(id_column, "ids").mapInArrow(run, schema)
