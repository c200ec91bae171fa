"""Jaccard similarity self-join on word n-grams, using MinHash LSH with exact verification.

Exact duplicates are first collapsed into one weighted text. Texts that share a band hash form a
bucket, and every bucket is verified exhaustively, whatever its size: it is split into blocks, and
each pair of blocks (a tile) is sent to a task. A candidate pair is verified only once, in the first
band where it collides. Pairs are never shuffled; for each text, a tile emits only a link count and
one edge to its connected component.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.llm import documents
from viewtrail.llm.components import connected_components
from viewtrail.llm.shingles import LshBanding, compute_band_hashes, jaccard_matrix
from viewtrail.llm.staging import stage
from viewtrail.llm.tasks import Batches, iter_group_batches, slice_batches, map_batches
from viewtrail.operators.skew import (
    detect_hot_keys,
    lookup_join,
    get_shuffle_partitions,
)
from viewtrail.sources.store import Store

_TILE_KEY_COLUMNS = ("band", "bucket", "low_block", "high_block")
_LINK_RESULT_SCHEMA = "node long, parent long, links long"
_SLICE_BYTES = 1 << 19
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Link texts whose ``gram_words``-word shingles have Jaccard similarity >= ``similarity``.

    The banding is chosen so that a pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. A block holds about ``block_texts``
    texts or ``block_bytes`` of text, whichever is smaller.
    """

    gram_words: int = 5
    similarity: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 1024
    block_bytes: int = 4 << 20

    @cached_property
    def banding(self) -> LshBanding:
        """The number of LSH bands and rows per band derived from these settings."""
        return LshBanding.for_recall(self.similarity, self.recall, self.max_hashes)


def find_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Link similar documents and cluster them into connected components.

    Returns one row per ``doc_id``, with ``class_id`` (the smallest id in its cluster), ``n_links``
    (the number of other documents linked to it), ``kept`` (whether it represents the cluster), and
    ``text_hash``. Links have no false positives.

    Words are compared without normalization. A text shorter than one n-gram yields a single
    shorter n-gram, so it matches only texts with the same words; all texts without words form one
    cluster. Rows with a null id are dropped. Rows with the same id count once, and if their texts
    differ, the one with the smallest hash is used.
    """
    with Store.temporary(docs.sparkSession) as store:
        signatures = stage(_compute_signatures(docs, settings), store)
        texts = stage(_deduplicate_texts(signatures), store)
        buckets = stage(_find_candidate_buckets(texts, settings), store)
        matches = stage(
            _verify_candidates(_assign_tiles(docs, texts, buckets), settings), store
        )
        components = connected_components(matches.where("parent < node"), store)
        return stage(_build_dedup_results(signatures, texts, matches, components))


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`find_near_duplicates`, with all their columns."""
    representatives = (
        find_near_duplicates(docs, settings).where("kept").select("doc_id", "text_hash")
    )
    return documents.attach_documents(representatives, docs).select("document.*")


def _compute_signatures(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    hashed_docs = docs.select(
        documents.doc_id(),
        documents.text_hash(),
        F.unhex(F.sha2(documents.text_bytes(), 256)).alias("digest"),
        F.octet_length(documents.text_or_empty()).alias("n_bytes"),
        documents.text_bytes(),
    ).dropna(subset="doc_id")
    schema = f"{hashed_docs.drop('text').schema.toDDL()}, bands array<long>"
    signatures = map_batches(
        hashed_docs, _compute_batch_signatures, schema, settings=settings
    )
    return (
        signatures.groupBy("doc_id")
        .agg(F.min(F.struct("*")).alias("first"))
        .select("first.*")
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return each distinct text, with its smallest id as ``node`` and its count as ``copies``."""
    text_columns = (
        F.first(name).alias(name) for name in ("text_hash", "n_bytes", "bands")
    )
    copies = F.count("*").alias("copies")
    return signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"), copies, *text_columns
    )


def _explode_band_buckets(texts: DataFrame) -> DataFrame:
    return texts.select(
        "node", "n_bytes", F.posexplode("bands").alias("band", "bucket")
    )


def _find_candidate_buckets(
    texts: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return buckets with multiple texts, skipping any identical to a bucket in an earlier band."""
    size_in_blocks = F.greatest(
        F.col("size") / settings.block_texts, F.col("bytes") / settings.block_bytes
    )
    return (
        _explode_band_buckets(texts)
        .groupBy("band", "bucket")
        .agg(
            F.count("*").alias("size"),
            F.sum("n_bytes").alias("bytes"),
            F.struct(F.min("node"), F.bit_xor(F.xxhash64("node"))).alias("membership"),
        )
        .where("size > 1")
        .groupBy("size", "bytes", "membership")
        .agg(F.min("band").alias("band"), F.min_by("bucket", "band").alias("bucket"))
        .select("band", "bucket", "size", F.ceil(size_in_blocks).alias("blocks"))
    )


def _assign_tiles(docs: DataFrame, texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Replicate each text to every tile it belongs to."""
    join_keys = ["band", "bucket"]
    memberships = (
        lookup_join(
            _explode_band_buckets(texts),
            buckets,
            join_keys,
            detect_hot_keys(buckets, join_keys, "size"),
            "inner",
        )
        .groupBy("node")
        .agg(F.collect_list(F.struct(*join_keys, "blocks")).alias("seats"))
    )
    candidates = texts.join(memberships, "node").withColumn("doc_id", F.col("node"))
    block = F.col("block")
    other_block = F.col("other_block")
    return (
        documents.attach_documents(
            candidates, docs.select("doc_id", documents.text_bytes())
        )
        .select("node", "copies", "bands", "document.text", F.inline("seats"))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
            }
        )
        .withColumn("earlier_bands", F.slice("bands", 1, F.col("band")))
        .select(*_TILE_KEY_COLUMNS, "block", "node", "copies", "earlier_bands", "text")
    )


def _verify_candidates(tiles: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    partitioned_tiles = tiles.repartition(
        get_shuffle_partitions(tiles), *_TILE_KEY_COLUMNS
    )
    sorted_tiles = partitioned_tiles.sortWithinPartitions(*_TILE_KEY_COLUMNS, "node")
    return map_batches(
        sorted_tiles, _link_tiles, _LINK_RESULT_SCHEMA, settings=settings
    )


def _build_dedup_results(
    signatures: DataFrame, texts: DataFrame, matches: DataFrame, components: DataFrame
) -> DataFrame:
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    text_results = (
        texts.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            F.coalesce("parent", "node").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    doc_results = lookup_join(
        signatures,
        text_results,
        ["digest"],
        detect_hot_keys(texts, ["digest"], "copies"),
        "inner",
    )
    return doc_results.selectExpr(
        "doc_id", "class_id", "n_links", "doc_id = class_id kept", "text_hash"
    )


def _compute_batch_signatures(
    batches: Batches, settings: SimilarityJoinSettings
) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        hashes = compute_band_hashes(
            batch["text"], settings.gram_words, settings.banding
        )
        offsets = np.arange(len(batch) + 1) * settings.banding.bands
        bands = pa.ListArray.from_arrays(offsets, hashes.ravel())
        yield batch.drop_columns("text").append_column("bands", bands)


def _link_tiles(batches: Batches, settings: SimilarityJoinSettings) -> Batches:
    results = (
        _link_tile(tile, settings)
        for tile in iter_group_batches(batches, *_TILE_KEY_COLUMNS)
    )
    return map(pa.concat_batches, batched(filter(None, results), _TILES_PER_BATCH))


def _link_tile(
    tile: pa.RecordBatch, settings: SimilarityJoinSettings
) -> pa.RecordBatch | None:
    """Return each linked text's link count and smallest connected node within this tile."""
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in _TILE_KEY_COLUMNS[2:]
    )
    is_candidate = (blocks[left, None] != blocks[right]) | (left[:, None] < right)
    for hashes in tile["earlier_bands"].flatten().to_numpy().reshape(len(tile), -1).T:
        is_candidate &= hashes[left, None] != hashes[right]
    if not is_candidate.any():
        return None

    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    candidates = np.union1d(left[row_mask], right[column_mask])
    left = np.searchsorted(candidates, left[row_mask])
    right = np.searchsorted(candidates, right[column_mask])
    tile = tile.select(["node", "copies", "text"]).take(candidates)
    similarity = jaccard_matrix(tile["text"], left, right, settings.gram_words)
    match_rows, match_columns = np.nonzero(
        is_candidate[row_mask][:, column_mask] & (similarity >= settings.similarity)
    )
    src = np.append(left[match_rows], right[match_columns])
    dst = np.append(right[match_columns], left[match_rows])

    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    parents = tile["node"].take(_label_components(src, dst, len(tile)))
    result = pa.record_batch(
        {"node": tile["node"], "parent": parents, "links": link_counts}
    )
    return result.filter(link_counts > 0)


def _label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its component. The edge list must be symmetric."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
