"""Compact token-id files: frequency-ranked ids in byte-aligned variable length.

A file is a row of blocks. Each block ranks the ids that occur in it by
frequency, stores the rank table, and writes every id's rank in one to four
bytes. The lengths sit apart from the data, four to a control byte, so a block
is decoded by table lookup on whole arrays. Blocks are independent: a reader
needs nothing but the file, and a writer holds one block in memory.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from propspark.llm.binary_files import create, one_per_task, open_random
from propspark.llm.tokens import encoder
from propspark.llm.words import slices

MAGIC = b"TOKB"
BLOCK_IDS = 4_000_000
# Byte length of each of the four values that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    code = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    control[: len(values)] = code
    kept = np.arange(4) <= code[:, None]
    return (control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), (
        values.view(np.uint8).reshape(-1, 4)[kept].tobytes())


def unpack_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack_values`` wrote."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    begin = np.cumsum(length) - length
    raw = np.frombuffer(data, np.uint8)
    values = raw[begin].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(length > k)
        values[more] |= raw[begin[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def encode_block(doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One block: header, documents, rank table, control bytes, data bytes."""
    count = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    ranked = np.argsort(-count, kind="stable")[: np.count_nonzero(count)].astype("<u4")
    rank = np.zeros(len(count), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    control, data = pack_values(rank[ids])
    batch = pa.RecordBatch.from_arrays([doc_ids, pa.array(sizes, pa.int64())], ["id", "n"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    documents = sink.getvalue().to_pybytes()
    parts = (documents, ranked.tobytes(), control, data)
    return MAGIC + struct.pack("<5Q", len(ids), *map(len, parts)) + b"".join(parts)


def decode_blocks(stream) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token counts and token ids of each block of an open file."""
    while head := stream.read(len(MAGIC) + 40):
        if head[:4] != MAGIC:
            raise ValueError("not a block of token ids")
        n, *sizes = struct.unpack("<5Q", head[4:])
        documents, ranked, control, data = (stream.read(size) for size in sizes)
        table = pa.ipc.open_stream(documents).read_all().combine_chunks()
        ids = np.frombuffer(ranked, "<u4")[unpack_values(control, data, n)]
        yield table["id"].combine_chunks(), table["n"].to_numpy(), ids


def write_token_files(
    documents: DataFrame, tokenizer: str, folder: str, *, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[str, int]]:
    """Encode all texts and write them to ``folder`` in ascending id order.

    Every document ends with ``end_id``; null texts count as empty. Returns
    each file's URI and number of token ids, in order: one entry per task.
    Documents with equal ids are ordered by their texts; null ids come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, total = "", None, 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> None:
            nonlocal out, uri, total
            if held:
                if out is None:
                    uri, out = create(folder, ".tok")
                names, sizes, ids = zip(*held)
                out.write(encode_block(pa.concat_arrays(names), np.concatenate(sizes), np.concatenate(ids)))
                total += sum(map(len, ids))
                held.clear()

        for batch in batches:
            for part in slices(batch, text_col):
                ids, starts = encoder(tokenizer).encode(part.column(text_col))
                held.append((part.column(id_col), np.diff(starts) + 1, np.insert(ids, starts[1:], end_id)))
                if sum(len(h[2]) for h in held) >= BLOCK_IDS:
                    flush()
        flush()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "uri": [uri], "n": [total]})

    ordered = documents.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    written = ordered.mapInArrow(write, "part long, uri string, n long").collect()
    return [(r.uri, r.n) for r in sorted(written)]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]], id_type: str = "long") -> DataFrame:
    """Documents of token files: id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is over
    the document's ids as little-endian 32-bit integers.
    """
    rows, before = [], 0
    for uri, n in files:
        rows.append((uri, before))
        before += n

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist()):
                with open_random(uri) as stream:
                    for names, sizes, ids in decode_blocks(stream):
                        ends = np.cumsum(sizes)
                        raw = memoryview(ids.astype("<u4").tobytes())
                        crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [names, pa.array(start + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += len(ids)

    return one_per_task(spark, rows, "uri string, start long").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
