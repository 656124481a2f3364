"""Sequence packing for training, with minimal padding and balanced compute cost.

Attention is masked per document, so a chunk of n tokens costs n + weight * n**2. Each task buffers
its partition's documents into bounded pools and packs one pool at a time, without a shuffle.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from typing import NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.llm.vocabulary import (
    PreTokenReducer,
    PreTokenizer,
    read_tokenizer_definition,
)
from duebook.llm.words import SLICE_BYTES, EncodedWords
from duebook.llm.workers import map_batches, iter_text_slices

MAX_SEQUENCE_TOKENS = 2048
# Cost of causal attention (2 d n**2) relative to the rest of a layer (24 d**2 n), for d = 1024.
ATTENTION_WEIGHT = 1 / (12 * 1024)

_TOKEN_ID_STRUCT = struct.Struct("<I")
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"token_ids": pa.binary()}
)


class DocumentChunk(NamedTuple):
    """A span of `length` tokens beginning at `start` in a document, at `offset` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 1,
    capacity: int = MAX_SEQUENCE_TOKENS,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_tokens: int = 1 << 21,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per chunk.

    The columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset`, `token_ids`
    as little-endian unsigned 32-bit integers, and their checksum `ids_crc32`. Each pool of about
    `pool_tokens` needs less than one sequence of padding in total. Sequence ids are unique but not
    consecutive, and are deterministic across task retries.

    `end_id` is appended to every document, so a null or empty text yields that one token. Long
    texts are split into chunks. Every row is packed, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = docs.sparkSession.sparkContext.broadcast(
        _CachingEncoder(read_tokenizer_definition(tokenizer_path))
    )
    eos_bytes = _TOKEN_ID_STRUCT.pack(end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            _TokenizedDocument(doc_id, token_ids + eos_bytes)
            for batch in iter_text_slices(batches)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.value(batch["text"])
            )
        )
        base_sequence_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(documents, pool_tokens):
            chunks = pack_balanced(
                [document.length for document in pool], capacity, attention_weight
            )
            yield from _iter_chunk_batches(pool, chunks, base_sequence_id)
            base_sequence_id += 1 + max(chunk.sequence for chunk in chunks)
            # Release this pool now, or it would stay in memory while the next one fills.
            del pool, chunks

    # Sort so that the pools do not depend on the row order within a partition.
    sorted_df = docs.select(F.col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    chunks_df = map_batches(sorted_df, pack_partition, from_arrow_schema(_CHUNK_SCHEMA))
    return chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = MAX_SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Group chunks into one row per `sequence_id`, with `doc_ids`, `lengths` and padded `token_ids`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.rpad(
                token_ids,
                capacity * _TOKEN_ID_STRUCT.size,
                F.lit(_TOKEN_ID_STRUCT.pack(pad_id)),
            ).alias("token_ids"),
        )
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> list[DocumentChunk]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough space.

    Uses the minimum number of sequences. A document that fits in none is split: it fills the
    emptiest sequence and the remainder is requeued. Ties go to the earlier document and sequence.
    """
    num_sequences = -(-sum(lengths) // capacity)
    used_tokens = [0] * num_sequences
    costs = [0.0] * num_sequences
    chunks = []
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    heapify(pending)
    # Lengths never increase, so a sequence stays a candidate until a chunk is assigned to it.
    candidates_by_cost: list[tuple[float, int]] = []
    others_by_usage = [(0, seq_index) for seq_index in range(num_sequences)]
    while pending:
        _, doc_index, start = heappop(pending)
        remaining = lengths[doc_index] - start
        while others_by_usage and others_by_usage[0][0] + remaining <= capacity:
            _, seq_index = heappop(others_by_usage)
            heappush(candidates_by_cost, (costs[seq_index], seq_index))
        _, seq_index = heappop(candidates_by_cost or others_by_usage)
        length = min(remaining, capacity - used_tokens[seq_index])
        chunks.append(
            DocumentChunk(doc_index, start, length, seq_index, used_tokens[seq_index])
        )
        used_tokens[seq_index] += length
        costs[seq_index] += length + attention_weight * length**2
        heappush(others_by_usage, (used_tokens[seq_index], seq_index))
        if length < remaining:
            heappush(pending, (length - remaining, doc_index, start + length))
    return chunks


class _TokenizedDocument(NamedTuple):
    doc_id: int | None
    token_ids: bytes

    @property
    def length(self) -> int:
        return len(self.token_ids) // _TOKEN_ID_STRUCT.size


Tokens = TypeVar("Tokens", _TokenizedDocument, DocumentChunk)


def _iter_pools(spans: Iterable[Tokens], pool_tokens: int) -> Iterator[list[Tokens]]:
    pool, num_tokens = [], 0
    for span in spans:
        pool.append(span)
        num_tokens += span.length
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _iter_chunk_batches(
    pool: list[_TokenizedDocument], chunks: list[DocumentChunk], base_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield a pool's rows in batches of about `SLICE_BYTES` of ids, as each is copied in transit."""
    for batch_chunks in _iter_pools(chunks, SLICE_BYTES // _TOKEN_ID_STRUCT.size):
        yield _build_chunk_batch(pool, batch_chunks, base_sequence_id)


def _build_chunk_batch(
    pool: list[_TokenizedDocument], chunks: list[DocumentChunk], base_sequence_id: int
) -> pa.RecordBatch:
    rows = []
    for doc_index, start, length, seq_index, offset in chunks:
        document = pool[doc_index]
        position = (base_sequence_id + seq_index, offset)
        token_ids = document.token_ids[
            start * _TOKEN_ID_STRUCT.size : (start + length) * _TOKEN_ID_STRUCT.size
        ]
        rows.append(
            (document.doc_id, start, length, document.length, *position, token_ids)
        )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHUNK_SCHEMA)))


class _CachingEncoder:
    """Encodes texts to token ids, calling the tokenizer library only for uncached words."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def __call__(self, texts: pa.Array) -> list[bytes]:
        return self._fold(texts).to_pylist()

    @cached_property
    def _fold(self) -> PreTokenReducer:
        pre_tokenizer = PreTokenizer(self._definition)

        def encode(pre_token: str) -> bytes:
            if pre_token in pre_tokenizer.special_ids:
                return _TOKEN_ID_STRUCT.pack(pre_tokenizer.special_ids[pre_token])
            return b"".join(
                [
                    _TOKEN_ID_STRUCT.pack(token.id)
                    for token in pre_tokenizer.model.tokenize(pre_token)
                ]
            )

        def concat_token_ids(words: EncodedWords, token_ids: pa.Array) -> pa.Array:
            ids_per_text = pa.LargeListArray.from_arrays(
                words.offsets, token_ids.take(words.codes)
            )
            return pc.binary_join(ids_per_text, pa.scalar(b"", token_ids.type))

        return PreTokenReducer(
            pre_tokenizer, encode, pa.large_binary(), concat_token_ids
        )
