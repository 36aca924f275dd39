"""Packing tokenized documents into sequences of a fixed length.

Bounded-space best fit: each task keeps a fixed number of open sequences,
found through a bitset whose bit ``f`` is set while some open sequence has
``f`` tokens free. A piece goes where it leaves the least room; when it fits
nowhere a new sequence opens, and once all places are taken the fullest open
one closes first. Tokenizing and packing happen in the task that reads the
text, so nothing is shuffled and a lost task repeats to the same result.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hopvault.llm.textbytes import result_schema, text_blocks

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE ``tokenizer.json``, giving the ids that
    the ``tokenizers`` library gives at several times its speed.

    Such files spell bytes as characters: printable ones of Latin-1 stand for
    themselves, the others for the characters from U+0100 on. Added tokens
    are found as they are written.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = json.load(file)
    vocabulary = tokenizer["model"]["vocab"]
    added = {token["content"]: token["id"] for token in tokenizer.get("added_tokens", ())}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in shown}
    spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    ranks = {bytes(spelled[c] for c in token): rank for token, rank in vocabulary.items() if all(c in spelled for c in token)}
    for token in added:
        ranks.pop(token.encode(), None)
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@functools.lru_cache(maxsize=2)
def plain_tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def token_ids(text: str, tokenizer_file: str) -> np.ndarray:
    """The ids of a whole text, without any that mark its start or end."""
    try:
        return byte_level_encoder(tokenizer_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # Very long runs of white space overflow the faster encoder's pattern search.
        return np.array(plain_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids, np.uint32)


class OpenSequences:
    """The open sequences of one task, keyed by their free tokens."""

    def __init__(self, capacity: int, places: int, first_id: int) -> None:
        self.capacity, self.places, self.next_id = capacity, places, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_bits = self.n_open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.n_open == self.places:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: all full but the first."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 1024,
    end_id: int = 2,
    open_sequences: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: the document id, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit token ids), ``sequence_id`` and ``offset`` (its place there).

    Every document ends with ``end_id``, so a null or empty text is a piece of
    one token. Repeated rows are packed once each; an empty table gives no
    rows. Only documents longer than a sequence are cut.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenSequences(sequence_tokens, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first, last, _, _ in text_blocks(batch.column(1)):
                pieces = []
                for row, text in enumerate(batch.column(1)[first:last].to_pylist(), first):
                    ids = np.append(token_ids(text or "", tokenizer_file), end_id).astype("<u4")
                    pieces += [(row, i, start, length, ids[start : start + length].tobytes()) for i, (start, length) in enumerate(cut(len(ids), sequence_tokens))]
                pieces.sort(key=lambda piece: -piece[3])
                rows, numbers, starts, lengths, ids = zip(*pieces)
                sequences, offsets = zip(*map(opened.place, lengths))
                columns = [batch.column(0).take(pa.array(rows)), *map(pa.array, (numbers, starts, lengths, ids, sequences, offsets))]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target)], schema=target)

    rows = documents.select(id_column, text_column)
    schema, target = result_schema(rows, "piece int, start long, length long, ids binary, sequence_id long, offset long")
    return rows.mapInArrow(pack, schema)
