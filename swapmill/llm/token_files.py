"""Store a corpus in Simple-8b files as one stream of token ids in ascending ``doc_id`` order.

A folder contains one ``.s8b`` file per task and a Parquet ``manifest`` that lists them. Each task
attempt writes to a unique file name and Spark commits the manifest last, so orphaned files from
lost executors are never read. A file consists of little-endian 64-bit values:

    words        the blocks produced by ``simple8b.encode_blocks``
    sections     2 * blocks + 1 offsets, in words: each block's codes, its escapes, and the end
    doc_ids      one per document
    doc_bounds   documents + 1 offsets, in token ids
    trailer      word, block and document counts, ids per block, code bits, and the MAGIC bytes
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapmill.llm import simple8b, text
from swapmill.llm.arrays import RaggedArray, sizes_to_offsets, iter_row_batches
from swapmill.llm.runtime import select_texts_with_id, prepare_session
from swapmill.llm.tokenizing import BATCH_BYTES, encoder_for, replace_invalid_utf8
from swapmill.store.files import FileSystem

MAGIC = b"S8BIDS01"

_TRAILER_STRUCT = struct.Struct("<5q8s")
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_IDS_PER_READ = 1 << 19


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 512,
    code_bits: int = 15,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new ``folder``.

    ``tokenizer_path`` is a JSON file for the ``tokenizers`` library; no special tokens are added.
    ``folder`` must be on a file system that PyArrow can access from every executor.

    Null or empty text is stored as just ``end_id``, and long text is not truncated. Rows with
    duplicate ids are all stored, ordered by text. Rows with a null id are dropped, and empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = FileSystem(spark, folder).absolute(folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = text.iter_text_slices(batches, BATCH_BYTES)
        if (first_slice := next(slices, None)) is None:
            return
        encoder = encoder_for(tokenizer_json.value)
        file_name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.s8b"
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as sink:
            writer = TokenFileWriter(sink, block_ids, code_bits)
            for batch, texts in chain([first_slice], slices):
                ids = encoder.encode(texts)
                terminated = RaggedArray(
                    np.insert(ids.values, ids.bounds[1:], end_id),
                    sizes_to_offsets(ids.sizes + 1),
                )
                writer.append(batch["doc_id"].to_numpy(), terminated)
            file_stats = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": file_name} | file_stats])

    texts_df = replace_invalid_utf8(select_texts_with_id(documents))
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with ``start`` set to the token count of all preceding files."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    return manifest.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` includes the end id and is a binary column of little-endian unsigned 32-bit integers.
    """
    folder = FileSystem(prepare_session(spark), folder).absolute(folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["start"])

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        read_manifest(spark, folder).select("file", "start").repartition(num_partitions)
    )
    return entries.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileWriter:
    """Streams documents to a single file, buffering only the token ids of the incomplete block."""

    def __init__(self, sink: pa.NativeFile, block_ids: int, code_bits: int):
        self._sink = sink
        self._block_ids = block_ids
        self._code_bits = code_bits
        self._pending = np.empty(0, np.uint32)
        self._section_sizes = []
        self._doc_ids = []
        self._doc_sizes = []

    def append(self, doc_ids: np.ndarray, ids: RaggedArray) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._doc_sizes.append(ids.sizes)
        buffered = np.concatenate([self._pending, ids.values])
        flush_size = len(buffered) - len(buffered) % self._block_ids
        self._write_blocks(buffered[:flush_size])
        self._pending = buffered[flush_size:]

    def finish(self) -> dict[str, int]:
        """Write the last block, the indexes and the trailer, and return the file's statistics."""
        self._write_blocks(self._pending)
        section_offsets = sizes_to_offsets(np.concatenate(self._section_sizes))
        doc_ids = np.concatenate(self._doc_ids)
        doc_bounds = sizes_to_offsets(np.concatenate(self._doc_sizes))
        self._sink.write(
            np.concatenate([section_offsets, doc_ids, doc_bounds])
            .astype("<i8")
            .tobytes()
        )
        counts = (section_offsets[-1], len(section_offsets) // 2, len(doc_ids))
        self._sink.write(
            _TRAILER_STRUCT.pack(*counts, self._block_ids, self._code_bits, MAGIC)
        )
        return {
            "first_doc_id": int(doc_ids[0]),
            "last_doc_id": int(doc_ids[-1]),
            "n_documents": len(doc_ids),
            "n_tokens": int(doc_bounds[-1]),
        }

    def _write_blocks(self, ids: np.ndarray) -> None:
        sections = simple8b.encode_blocks(ids, self._block_ids, self._code_bits)
        self._sink.write(sections.values.astype("<u8", copy=False).tobytes())
        self._section_sizes.append(sections.sizes)


class TokenFile:
    """Random-access reader for one file. Needs no Spark session, so data loaders can use it too."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer = source.read_at(
            _TRAILER_STRUCT.size, max(0, source.size() - _TRAILER_STRUCT.size)
        )
        if len(trailer) < _TRAILER_STRUCT.size or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        num_words, num_blocks, num_docs, self._block_ids, self._code_bits, _ = (
            _TRAILER_STRUCT.unpack(trailer)
        )
        indexes = self._numbers(num_words, 2 * num_blocks + 2 * num_docs + 2).view(
            "<i8"
        )
        parts = np.split(indexes, [2 * num_blocks + 1, 2 * num_blocks + 1 + num_docs])
        self._sections, self.doc_ids, self.doc_bounds = parts

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        start_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        offsets = self._sections[2 * start_block : 2 * end_block + 1]
        words = self._numbers(offsets[0], offsets[-1] - offsets[0])
        ids = simple8b.decode_blocks(
            RaggedArray(words, offsets - offsets[0]), self._code_bits
        )
        return ids[start - start_block * self._block_ids :][: end - start]

    def documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches in the ``read_token_files`` schema, given this file's offset in the stream."""
        for start_doc, end_doc in iter_row_batches(self.doc_bounds, _IDS_PER_READ):
            bounds = self.doc_bounds[start_doc : end_doc + 1]
            ids = RaggedArray(self.ids(bounds[0], bounds[-1]), bounds - bounds[0])
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start_doc:end_doc],
                    "start": bounds[:-1] + file_start,
                    "n_tokens": ids.sizes,
                    "ids": ids.to_binary(),
                }
            )

    def _numbers(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(8 * count, 8 * start), "<u8")


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
