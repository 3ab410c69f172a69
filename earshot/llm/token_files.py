"""Binary token files: concatenated token ids with Elias-Fano encoded document boundaries.

A dataset is a directory with ``shards/`` and a Parquet ``manifest`` that lists the shards in order.
Each shard starts with its token ids, so that a data loader can memory-map them::

    token ids | boundaries (Elias-Fano) | document ids (Elias-Fano) | footer

Every task attempt writes to unique file names, and Spark commits the manifest. Files from failed or
duplicate attempts are therefore never read, and a dataset without a manifest is incomplete.
"""

import re
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.llm import batches
from earshot.llm.columns import sanitize_text
from earshot.llm.elias_fano import EliasFano
from earshot.llm.tokenizing import ENCODE_SLICE_BYTES, Encoder
from earshot.sources.locations import Location, materialize

SHARD_TOKENS = 1 << 27
_SHARD_DOCUMENTS = 1 << 20
_READ_TOKENS = 1 << 20
_MAGIC = b"EFTOKEN1"
# Byte sizes of the token ids, boundaries, document ids and a single token id, then the magic bytes.
_FOOTER_FORMAT = "<QIIB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_WRITTEN_SHARD_SCHEMA = (
    "part int, number long, file string, n_documents long, n_tokens long"
)


class ShardReader:
    """Random-access reader for the documents in an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        token_bytes, boundary_bytes, doc_id_bytes, token_width, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._file = file
        self._id_type = np.dtype(f"<u{token_width}")
        self.bounds = EliasFano(file.read_at(boundary_bytes, token_bytes))
        self._names = EliasFano(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )
        self._n_unnamed = len(self) - len(self._names)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def doc_ids(self) -> pa.Array:
        """Return the document ids in storage order."""
        non_null_ids = pa.array(self._names.select(0, len(self._names)))
        return pa.concat_arrays([pa.nulls(self._n_unnamed, pa.int64()), non_null_ids])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents at indices ``start`` to ``stop - 1``."""
        start_byte, end_byte = (
            self.bounds[index] * self._id_type.itemsize for index in (start, stop)
        )
        return np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), self._id_type
        )

    def find(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this ``doc_id``."""
        index = bisect_left(self._names, doc_id)
        if index == len(self._names) or self._names[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self._n_unnamed + index, self._n_unnamed + index + 1)


def write_token_files(
    documents: DataFrame, path: str, encoder: Encoder, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode all documents into a new dataset at ``path``, in ascending order of ``doc_id``.

    ``path`` must be on a file system that all executors can access through PyArrow. A shard is
    closed once it reaches ``shard_tokens`` tokens; documents are never split across shards. A null
    text is treated as empty. Null ids sort first, and rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces an empty dataset.
    """
    spark = documents.sparkSession
    manifest_path = f"{path}/manifest"
    if Location(spark, manifest_path).exists():
        raise FileExistsError(f"{path} already holds a dataset")
    broadcast_encoder = batches.share(spark, encoder)
    shard_dir_uri = _resolve_shard_dir_uri(spark, path)

    def write_shards(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk
            for b in record_batches
            for chunk in batches.iter_slices(b.columns, ENCODE_SLICE_BYTES)
        )
        for shard_index, first_slice in enumerate(slices):
            partition_id = first_slice[2][:1]
            file_name = f"{partition_id[0].as_py():06d}-{shard_index:04d}-{uuid.uuid4().hex}.tokens"
            fs, shard_dir = FileSystem.from_uri(shard_dir_uri)
            fs.create_dir(shard_dir)
            with fs.open_output_stream(f"{shard_dir}/{file_name}") as file:
                sizes = _write_shard(
                    file,
                    chain([first_slice], slices),
                    broadcast_encoder.value,
                    shard_tokens,
                )
            yield pa.record_batch(
                {
                    "part": partition_id,
                    "number": [shard_index],
                    "file": [file_name],
                    **sizes,
                }
            )

    sort_keys = ("doc_id", F.xxhash64("text"))
    texts = documents.select(
        sanitize_text().alias("text"), F.col("doc_id").cast("long")
    )
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_df = sorted_df.withColumn("part", F.spark_partition_id())
    shards = materialize(partitioned_df.mapInArrow(write_shards, _WRITTEN_SHARD_SCHEMA))
    # There is only one row per file, so an unpartitioned window is acceptable.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part", "number"))
    start = (cumulative_tokens - F.col("n_tokens")).alias("start")
    shards.select("file", start, "n_documents", "n_tokens").write.parquet(manifest_path)


def _write_shard(
    file: pa.NativeFile,
    slices: Iterator[list[pa.Array]],
    encoder: Encoder,
    shard_tokens: int,
) -> dict[str, list[int]]:
    """Write document slices until the shard is full, and return its document and token counts."""
    doc_id_chunks = []
    bounds = [np.zeros(1, np.int64)]
    n_documents = 0
    n_tokens = 0
    for texts, doc_ids, _ in slices:
        token_ids, offsets = encoder.encode(texts)
        file.write(token_ids.tobytes())
        doc_id_chunks.append(doc_ids.drop_null().to_numpy().copy())
        bounds.append(n_tokens + offsets[1:])
        n_documents = n_documents + len(texts)
        n_tokens = n_tokens + len(token_ids)
        if n_tokens >= shard_tokens or n_documents >= _SHARD_DOCUMENTS:
            break
    indexes = [
        EliasFano.encode(np.concatenate(values)) for values in (bounds, doc_id_chunks)
    ]
    token_width = encoder.id_type.itemsize
    footer = struct.pack(
        _FOOTER_FORMAT, n_tokens * token_width, *map(len, indexes), token_width, _MAGIC
    )
    file.write(b"".join([*indexes, footer]))
    return {"n_documents": [n_documents], "n_tokens": [n_tokens]}


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's documents as ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's token offset in the dataset, and ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    shard_dir_uri = _resolve_shard_dir_uri(spark, path)

    def read_shards(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, shard_dir = FileSystem.from_uri(shard_dir_uri)
        for entry in (
            entry for batch in manifest_batches for entry in batch.to_pylist()
        ):
            with fs.open_input_file(f"{shard_dir}/{entry['file']}") as file:
                yield from _read_shard_documents(ShardReader(file), entry["start"])

    manifest = spark.read.parquet(f"{path}/manifest").select("file", "start")
    repartitioned_df = manifest.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shard_documents(
    shard: ShardReader, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = shard.doc_ids()
    bounds = shard.bounds.select(0, len(shard) + 1)
    batch_starts = batches.find_run_starts(bounds[:-1] // _READ_TOKENS).tolist()
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(shard)]):
        offsets = bounds[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:stop],
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": batches.split_to_binary_array(
                    shard.ids(start, stop).astype("<u4"), offsets - offsets[0]
                ),
            }
        )


def _resolve_shard_dir_uri(spark: SparkSession, path: str) -> str:
    """Return the shard directory's full URI, with ``s3a``/``s3n`` mapped to ``s3`` for PyArrow."""
    return re.sub(r"^s3[an]:", "s3:", Location(spark, f"{path}/shards").uri())
