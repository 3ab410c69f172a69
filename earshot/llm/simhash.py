"""SimHash near-deduplication: group documents whose fingerprints differ in only a few bits.

Fingerprints are deduplicated first, so any number of exact copies adds one row to the search. The
bits are split into ``radius + 1`` bands. By the pigeonhole principle, two fingerprints within the
radius match on a whole band and share its bucket. Oversized buckets are split recursively on their
remaining bits. Each bucket is searched by bit-sliced comparison and emits a spanning forest rather
than all pairs.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import with_computed_columns, find_run_starts
from earshot.llm.bit_slices import find_close_pairs
from earshot.llm.columns import let, sanitize_text, with_struct_fields, split_words
from earshot.operators.graphs import connected_components
from earshot.sources.locations import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
BUCKET_ROWS = 1 << 14
BLOCK_LINKS = 1 << 20
_EDGE_SCHEMA = "node long, root long"
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority vote of the document's shingle hashes.

    Shingles are word n-grams with A-Z lowercased, duplicates included, hashed by XXH64 with seed
    42. A shorter text is a single shingle. Tied bits are 0, as are all bits of a null or empty text.
    """
    hashes = F.struct(
        _shingle_hashes(sanitize_text(), shingle_words).alias("fingerprint")
    )
    hashed_df = with_struct_fields(documents, hashes, ["fingerprint"])
    return with_computed_columns(
        hashed_df, _majority_bits, "fingerprint long", F.col("fingerprint")
    )


def _shingle_hashes(text: Column, width: int) -> Column:
    def lowercase_ascii(text: Column) -> Column:
        translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
            translated
        )

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(word: Column, i: Column) -> Column:
            next_words = (F.get(words, i + offset) for offset in range(1, width))
            return F.xxhash64(F.concat_ws(" ", word, *next_words))

        n_shingles = F.greatest(F.size(words) - width + 1, F.lit(1))
        return F.transform(F.slice(words, 1, n_shingles), hash_shingle)

    return let(split_words(let(text, lowercase_ascii)), hash_shingles)


def _majority_bits(hashes: pa.Array) -> list[np.ndarray]:
    counts = pc.list_value_length(hashes).to_numpy()
    hash_bytes = hashes.flatten().to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    histograms = (
        np.bincount(bin_offsets + byte_column, minlength=256 * len(counts))
        for byte_column in hash_bytes.T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return [np.packbits(2 * votes > counts[:, None], bitorder="little").view("<i8")]


def find_duplicate_components(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_rows: int = BUCKET_ROWS,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Return ``doc_id, fingerprint`` and ``component_id``, the connected component's smallest id.

    Fingerprints are connected if their Hamming distance is at most ``radius``. The search is exact:
    ``bucket_rows`` and ``block_links`` only bound per-task memory. Every input row produces one
    output row, duplicates included. A row with a null id or fingerprint adds no edges.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    input_df = materialize(
        fingerprints.select(F.col("doc_id").cast("long"), "fingerprint")
    )
    nodes = materialize(
        input_df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    buckets = _assign_buckets(nodes, radius, bucket_rows).repartition("bucket")
    search = partial(_search_buckets, radius=radius)
    edges = materialize(
        buckets.sortWithinPartitions("bucket").mapInArrow(search, _EDGE_SCHEMA)
    )
    edge_blocks = edges.repartitionByRange(
        edges.count() // block_links + 1, "root", "node"
    )
    roots = connected_components(
        materialize(edge_blocks.mapInArrow(_contract_to_stars, _EDGE_SCHEMA))
    )
    labeled_nodes = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    # Materialize the lookup so that Spark can split skewed join partitions for hot fingerprints.
    joined_df = input_df.join(
        materialize(labeled_nodes.select("fingerprint", "root")), "fingerprint", "left"
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return joined_df.select("doc_id", "fingerprint", component_id)


def _assign_buckets(nodes: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Return ``bucket, fingerprint, node`` rows where any pair within ``radius`` shares a bucket."""
    pending_df, masks, assigned_dfs = (
        nodes.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.create_map(
            *(
                entry
                for mask in masks
                for entry in (_signed_long_literal(mask), _refine_masks(mask, radius))
            )
        )
        banded_df = pending_df.withColumn(
            "mask", F.explode(refined_masks[F.col("mask")])
        )
        banded_df = banded_df.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        can_split = F.bit_count(F.bitwise_not("mask")) > radius
        bucket_sizes = banded_df.groupBy("mask", "key").count()
        oversized_buckets = materialize(
            bucket_sizes.filter((F.col("count") > bucket_rows) & can_split)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        assigned_dfs.append(
            banded_df.join(oversized_buckets, ["mask", "key"], "anti")
            if masks
            else banded_df
        )
        if masks:
            pending_df = materialize(
                banded_df.join(oversized_buckets, ["mask", "key"], "semi")
            )
    combined_df = reduce(DataFrame.unionByName, assigned_dfs)
    return combined_df.select(
        F.xxhash64("mask", "key").alias("bucket"), "fingerprint", "node"
    )


def _refine_masks(mask: int, radius: int) -> Column:
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return F.array(
        *(
            _signed_long_literal(mask | sum(free_bits[band :: radius + 1]))
            for band in range(radius + 1)
        )
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit((bits + 2**63) % 2**64 - 2**63).cast("long")


def _search_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by bucket, buffering each batch's last bucket as it may be incomplete."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete, buffered = np.hsplit(rows, [find_run_starts(rows[0])[-1]])
        yield _build_spanning_forest(*complete, radius)
    yield _build_spanning_forest(*buffered, radius)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, nodes: np.ndarray, radius: int
) -> pa.RecordBatch:
    ids, indices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(ids))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    for left, right in find_close_pairs(
        fingerprints.astype(np.uint64), bucket_ends, radius
    ):
        roots = _merged(roots, indices[left], indices[right])
    return _to_edge_batch(ids, roots)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to stars, so the distributed loop needs fewer iterations."""
    edge_arrays = [[column.to_numpy() for column in batch.columns] for batch in batches]
    if edge_arrays:
        ids, indices = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
        yield _to_edge_batch(ids, _merged(np.arange(len(ids)), *np.split(indices, 2)))


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs by union-find and return each node's root (its smallest member index)."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _to_edge_batch(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = roots != np.arange(len(ids))
    return pa.record_batch({"node": ids[has_parent], "root": ids[roots[has_parent]]})


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all of its columns.

    Null and empty texts form one group. Rows with the same id and text are deduplicated; different
    texts with the same id are kept or dropped together. Rows with a null id cannot be identified,
    so they are all kept.
    """
    fingerprints = with_fingerprints(documents.select("doc_id", "text"), shingle_words)
    canonical_df = find_duplicate_components(fingerprints, radius).filter(
        F.col("doc_id") == F.col("component_id")
    )
    retained_df = documents.join(canonical_df.select("doc_id"), "doc_id", "semi")
    null_id_df = documents.filter(F.col("doc_id").isNull())
    return null_id_df.unionByName(retained_df.dropDuplicates(["doc_id", "text"]))
