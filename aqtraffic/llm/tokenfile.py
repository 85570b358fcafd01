"""Token files: the ids of whole texts at the fewest bits that the vocabulary needs.

A file is a run of blocks. A block has a header of five numbers (its size in bytes, texts, ids, bits
an id, and a mark), the texts' ids and lengths, and the token ids packed without gaps; a line feed ends
it. The header's size leads to the next block, and a fixed width leads to any token of a block, so
numpy unpacks whole blocks at once, or only the part that is asked for.

Files are in ascending order of text id, by name and within. They are written and read by Spark, so
they may lie in any store. A file holds a bounded number of blocks, and a block the ids of about 2 MB
of text (or of one longer text).

Defined cases: null and empty texts have the end id alone; a null id is kept and comes first; rows
sharing an id follow each other; a table without rows gives files without blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import id_and_text, id_back, kept, new_folder, partitions, read
from .tokens import default_file, encoder
from .words import blocks

HEADER = np.dtype([("bytes", "<u8"), ("texts", "<u8"), ("ids", "<u8"), ("bits", "<u4"), ("mark", "<u4")])
MARK = 0x544F4B31
BLOCKS_A_FILE = 32


def _period(bits: int) -> tuple[int, int]:
    """After how many values, and 64-bit words, the packing repeats."""
    values = 64 // np.gcd(bits, 64)
    return int(values), int(values * bits // 64)


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers below ``2 ** bits`` as 64-bit words, without gaps."""
    per, words = _period(bits)
    rows = -(-len(values) // per)
    padded = np.zeros(rows * per, np.uint64)
    padded[: len(values)] = values
    padded, out = padded.reshape(rows, per), np.zeros((rows, words), np.uint64)
    for k in range(per):
        word, shift = divmod(k * bits, 64)
        out[:, word] |= padded[:, k] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= padded[:, k] >> np.uint64(64 - shift)
    return out.ravel()[: -(-len(values) * bits // 64)]


def unpack(packed: np.ndarray, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` values from number ``start`` on, touching only the words that hold them."""
    per, words = _period(bits)
    first, last = start // per, -(-(start + count) // per)
    part = packed[first * words: last * words]
    source = np.zeros((last - first) * words, np.uint64)
    source[: len(part)] = part
    source, out = source.reshape(-1, words), np.empty((last - first, per), np.uint64)
    for k in range(per):
        word, shift = divmod(k * bits, 64)
        out[:, k] = source[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            out[:, k] |= source[:, word + 1] << np.uint64(64 - shift)
    return (out.ravel()[start - first * per:][:count] & np.uint64((1 << bits) - 1)).astype(np.uint32)


def with_end(ids: np.ndarray, firsts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the end id after each."""
    return np.insert(ids, firsts[1:], end), firsts + np.arange(len(firsts))


def block(text_ids: np.ndarray, ids: np.ndarray, firsts: np.ndarray, bits: int) -> bytes:
    body = text_ids.astype("<i8").tobytes() + np.diff(firsts).astype("<u8").tobytes() + pack(ids, bits).astype("<u8").tobytes()
    return np.array([(HEADER.itemsize + len(body), len(text_ids), len(ids), bits, MARK)], HEADER).tobytes() + body


def read_blocks(content: bytes | memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each block of a file: text ids, where each text begins (and the end), the packed words, bits an id."""
    at = 0
    while at < len(content):
        head = np.frombuffer(content, HEADER, 1, at)[0]
        if head["mark"] != MARK:
            raise ValueError(f"no block begins at byte {at}")
        texts, from_ = int(head["texts"]), at + HEADER.itemsize
        text_ids = np.frombuffer(content, "<i8", texts, from_)
        firsts = np.append(0, np.cumsum(np.frombuffer(content, "<u8", texts, from_ + 8 * texts).astype(np.int64)))
        at += int(head["bytes"])
        yield text_ids, firsts, np.frombuffer(content[from_ + 16 * texts: at], "<u8"), int(head["bits"])
        at += 1  # the line feed


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end: int) -> None:
    """Encodes every whole text and writes token files to the new folder ``path``."""
    texts = id_and_text(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        bits = max(encode.size - 1, end).bit_length()
        for batch in batches:
            for first, last, data, bounds in blocks(batch, limit=2 << 20):
                ids, firsts = with_end(*encode.encode(data, bounds), end)
                yield pa.RecordBatch.from_arrays([pa.array([block(batch.column("id").slice(first, last - first).to_numpy(), ids, firsts, bits)], pa.binary())], ["block"])

    ordered = texts.repartitionByRange(partitions(texts.sparkSession), "id").sortWithinPartitions("id")
    ordered.mapInArrow(run, "block binary").select(F.col("block").cast("string")).write.option("maxRecordsPerFile", BLOCKS_A_FILE).text(path)


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """From the files of a folder: ``id``, ``start`` (ids of all texts before), ``n_tokens`` and ``ids_crc32`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # a reused worker may still hold the tables that it wrote the files with
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for text_ids, firsts, packed, bits in read_blocks(memoryview(content.as_buffer())):
                    ids = unpack(packed, bits, 0, int(firsts[-1])).astype("<u4")
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(text_ids), pa.string()), pa.array(text_ids.astype(np.int64)), pa.array(before + firsts[:-1]), pa.array(np.diff(firsts)), pa.array(sums, pa.int64())],
                        ["file", "id", "start", "n_tokens", "ids_crc32"])
                    before += int(firsts[-1])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.element_at(F.split("path", "/"), -1).alias("path"), "content")
    spans = kept(files.mapInArrow(run, "file string, id long, start long, n_tokens long, ids_crc32 long"), "token-spans")
    totals = spans.groupBy(F.col("file").alias("of")).agg(F.sum("n_tokens").alias("n"))  # one row a file
    # names hold the task's number and the file's number within it, whose digits may differ in count
    order = Window.orderBy(*(F.regexp_extract("of", r"^part-(\d+).*-c(\d+)", k).cast("long") for k in (1, 2)))
    before = totals.select("of", (F.sum("n").over(order) - F.col("n")).alias("before"))
    return spans.join(before, F.col("file") == F.col("of")).select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token files of ``documents``, and returns where each text lies in them, read from the files."""
    path = new_folder(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path, default_file(), end=2)
    return token_spans(spark, path).select(id_back().alias("doc_id"), "start", "n_tokens", "ids_crc32")
