"""Packing documents into training sequences of a fixed length.

Every document's ids are cut into pieces of a sequence's length and one remainder. Pieces are
dealt at random into groups of bounded size, each packed on its own by first-fit decreasing: the
longest piece first, into the first sequence with room for it, which a tournament tree of free
room finds in a logarithmic number of steps. Random groups have the same mix of lengths, so they
pack as tightly as the whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.llm.near_duplicates import whole_groups
from thermaudit.llm.tables import corpus_table, pinned
from thermaudit.llm.tokens import task_encoder, tokenizer_bytes
from thermaudit.llm.words import text_slices

SEQUENCE = 2048
#: The id that ends every document.
END_ID = 1
#: Pieces in a group, on average.
GROUP_PIECES = 20_000
SEED = 7

_PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; no length is above `size`. Ties keep their order."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int(np.searchsorted(-lengths[order], -size, "right"))  # these need a sequence each
    sequence[order[:full]] = np.arange(full)
    rest = order[full:]
    leaves = 1 << max(0, int(len(rest) - 1).bit_length())
    room = [size] * (2 * leaves)  # a node has the most room below it
    for i, length in zip(rest.tolist(), lengths[rest].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[i], offset[i] = full + node - leaves, size - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def token_pieces(docs: DataFrame, size: int = SEQUENCE, tokenizer_folder: str | None = None) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document's ids, END_ID last, cut every
    `size` ids; the checksum is over unsigned 32-bit little-endian ids. A NULL text is empty and
    has the end id alone."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_bytes(tokenizer_folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(vocabulary.value)
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1)):
                first, ids = encoder.encode(data, offsets, END_ID)
                total = np.diff(first)
                pieces = -(-total // size)
                doc = np.repeat(np.arange(j - i), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, total[doc] - start)
                wide, begin = ids.astype("<u4"), first[doc] + start
                sums = [zlib.crc32(wide[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(i, j - i).take(pa.array(doc)),
                        "start": pa.array(start),
                        "length": pa.array(length),
                        "ids_crc32": pa.array(sums, pa.int64()),
                        "doc_tokens": pa.array(total[doc]),
                    }
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(run, _PIECE)


def _pack(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["pack"]):
            table = table.combine_chunks()
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = table.slice(a, b - a)
                sequence, offset = first_fit_decreasing(part["length"].to_numpy(), size)
                base = part["pack"][0].as_py() << 32
                part = part.drop_columns("pack").append_column("sequence_id", pa.array(base + sequence)).append_column("offset", pa.array(offset))
                yield from part.to_batches()

    return run


def pack_documents(docs: DataFrame, size: int = SEQUENCE, group_pieces: int = GROUP_PIECES, tokenizer_folder: str | None = None) -> DataFrame:
    """One row per piece (see `token_pieces`) with its sequence_id and its offset there. Pieces of
    a sequence follow each other without gaps from 0; what a sequence lacks is padding. Repeated
    rows are packed as separate documents."""
    pieces = pinned(token_pieces(docs, size, tokenizer_folder))  # groups are drawn once, whatever is run again
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("pack", F.floor(F.rand(SEED) * groups))
    return (
        dealt.repartition("pack")
        .sortWithinPartitions("pack", "doc_id", "start", "ids_crc32")
        .mapInArrow(_pack(size), f"{_PIECE}, sequence_id bigint, offset bigint")
    )


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of SEQUENCE ids."""
    return pack_documents(corpus_table(spark, folder, "documents"))
