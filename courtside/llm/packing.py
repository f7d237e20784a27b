"""Tokenised documents packed into fixed-length training sequences.

Packing is online best-fit in bounded space: a task holds a fixed number of open
sequences in a bit set keyed by free space, puts each piece into the fullest one that
still takes it, and closes the fullest when it has to open another.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

#: The split of a text before byte-pair merging that goes with the vocabulary's ranks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2


def load_encoding(ranks_file: str):
    """The byte-level encoder of a rank file (`token rank` lines, tokens in base 64).

    Its special tokens are the added tokens of the tokenizer description beside it, which has the
    same name but ends in .json.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
    with open(os.path.splitext(ranks_file)[0] + ".json", "rb") as description:
        added = json.load(description)["added_tokens"]
    if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={token["content"]: token["id"] for token in added})


def text_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids.

    Runs of blanks so long that the rank file's encoder gives up on them are left to `tokenizers`, which
    gives the same ids but is slower.
    """
    from tokenizers import Tokenizer

    encoding, description = load_encoding(ranks_file), os.path.splitext(ranks_file)[0] + ".json"

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            return Tokenizer.from_file(description).encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, text: str = "text",
                 doc_id: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece; with `keep_ids` also `ids`.

    A document is its token ids and an end mark (id 2); null and empty texts are the end mark
    alone. Documents longer than `capacity` are cut into full pieces, the first taking the
    remainder. An added token's string, such as <|endoftext|>, is that one token wherever it
    stands in a text. `ids` and the checksum are over little-endian unsigned 32-bit ids.
    `ranks_file` and the description beside it must exist on every executor.
    """
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(ranks_file)
        for batch in batches:
            rows = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(body) if body else []
                ids.append(END)
                data, at = np.array(ids, dtype="<u4").tobytes(), 0
                for piece in range(-(-len(ids) // capacity)):
                    size = (len(ids) - 1) % capacity + 1 if piece == 0 else capacity
                    part = data[4 * at:4 * (at + size)]
                    rows.append((key, piece, at, size, zlib.crc32(part), *([part] if keep_ids else [])))
                    at += size
            columns = list(zip(*rows, strict=True)) or [[]] * (6 if keep_ids else 5)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=False)], names=names[:len(columns)])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(cut, fields)


class OpenSequences:
    """At most `limit` open sequences; bit f of `levels` is set while one has f tokens free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.levels, self.count, self.opened = 0, 0, 0
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequence = self.at[free].pop()
        if not self.at[free]:
            self.levels &= ~(1 << free)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of `length` tokens."""
        fitting = self.levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count >= self.limit:
                self._take((self.levels & -self.levels).bit_length() - 1)
            free, sequence, self.opened = self.capacity, self.opened, self.opened + 1
        left = free - length
        if left:
            self.at[left].append(sequence)
            self.levels |= 1 << left
            self.count += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, capacity: int = 1024, open_sequences: int = 1024,
         pieces_per_task: int = 400_000) -> DataFrame:
    """`pieces` (any columns, with `length` from 1 to `capacity`) plus `sequence_id` and `offset`.

    Pieces are dealt evenly to tasks and shuffled by hash, so neither their order in the
    table nor a source with many long texts matters; each task leaves at most
    `open_sequences` sequences partly filled. The order is fixed by the pieces themselves:
    a task that runs again gives the same result.
    """
    stored = materialize(pieces, "pieces")
    tasks = max(1, -(-stored.count() // pieces_per_task))
    plain = [F.col(f"`{c}`") for c in stored.columns]
    dealt = stored.repartition(tasks).sortWithinPartitions(F.xxhash64(*plain), "length")
    ordered = dealt.withColumn("sequence_id", F.spark_partition_id().cast("long") * (1 << 40))
    schema = ordered.withColumn("offset", F.lit(0).cast("long")).schema

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences)
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_pylist()
            placed = np.array([bins.place(n) for n in lengths], dtype=np.int64).reshape(-1, 2)
            base = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            columns = [*batch.columns[:-1], pa.array(base + placed[:, 0]), pa.array(placed[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "offset"])

    return ordered.mapInArrow(fill, schema)


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
