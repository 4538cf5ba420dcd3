"""Near-duplicate embedding detection using an inverted file index with product quantisation (IVF-PQ).

Each distinct vector is encoded into one inverted list and probes its nearest lists as a query. Distance table
lookups prune members that are too far away, and the remaining candidates are verified by exact cosine similarity.
Pruning accounts for each member's quantisation error, so a match can only be missed if its list is not probed.

Lists are processed in tiles of bounded size to handle skew. Each tile emits one row per matched vector rather than
one row per pair.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.arrays import from_bytes, to_byte_buffers, to_list_array
from kerbside.llm.quantiser import Quantiser, fit_quantiser
from kerbside.operators.components import (
    connected_components,
    local_connected_components,
)
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import latest_per_key
from kerbside.workspace import materialize

MIN_COSINE = 0.93

_SAMPLES_PER_LIST = 8
_BATCH_ROWS = 1024

# Distance table lookups use single precision.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexConfig:
    """IVF-PQ index settings.

    The index is fitted on at most `sample_size` vectors, which also bounds the data sent to the executors. The number
    of lists is the square root of the largest label's vector count, limited by the sample size. `probes` defaults to
    twice the log2 of the number of lists. Each tile compares about `tile_size` queries with about as many members.
    """

    sample_size: int = 32_768
    subspaces: int = 16
    probes: int | None = None
    tile_size: int = 1024


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    design: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return each `vec_id` with `n_links`, `component_id` (the minimum ID in its connected component) and `kept`.

    Two vectors are linked if they have the same `label`, the same dimension, and a cosine similarity of at least
    `min_cosine`. A vector has no links if its ID, label or `embedding` is null, or if it is empty, all zeros or
    contains a null or non-finite value. Rows are deduplicated by ID, keeping the one with the greatest label and
    embedding.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    vectors = materialize(_prepare_vectors(embeddings), "vectors")
    distinct_vectors = (
        vectors.where(col("content").isNotNull())
        .groupBy("content", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("width", size("embedding")), "distinct"
    )
    edges = materialize(
        _find_similar_vectors(distinct_vectors.drop("content"), min_cosine, design),
        "links",
    )
    nodes = (
        distinct_vectors.select("content", "node", "copies")
        .transform(
            lookup,
            edges.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .transform(lookup, connected_components(edges), "node", "left")
    )
    component_id = coalesce("root", "node", "vec_id")
    return lookup(vectors, nodes, "content", "left").select(
        "vec_id",
        (coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by ID and add a `content` hash that is shared by exact duplicates and null for invalid vectors."""
    df = embeddings.select(col("vec_id").cast("bigint"), "label", "embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    digest = struct(
        *[
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        ]
    )
    return latest_per_key(df, ["vec_id"], ["label", "embedding"]).withColumn(
        "content", when(is_valid, digest)
    )


def _find_similar_vectors(
    distinct_vectors: DataFrame, min_cosine: float, design: IndexConfig
) -> DataFrame:
    """Return one row per tile and matched `node`, with its `links` count and its component root there as `other`."""
    schema = "node bigint, other bigint, links bigint"
    largest_group = (
        distinct_vectors.groupBy("label", "width")
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if largest_group is None:
        return distinct_vectors.sparkSession.createDataFrame([], schema)
    sample_df = (
        distinct_vectors.where(col("width") == largest_group.width)
        .orderBy(xxhash64("node"))
        .limit(design.sample_size)
    )
    sample = _to_unit_vectors(sample_df.select("embedding").toArrow()["embedding"])
    num_lists = max(
        min(math.isqrt(largest_group["count"]), len(sample) // _SAMPLES_PER_LIST), 1
    )
    probes = design.probes or max(math.ceil(2 * math.log2(num_lists)), 1)
    quantiser = fit_quantiser(sample, num_lists, design.subspaces)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(quantiser, min_cosine, tile)

    encoded_schema = (
        f"{distinct_vectors.schema.toDDL()}, lists array<int>, code binary, error float"
    )
    encoded = materialize(
        distinct_vectors.mapInArrow(
            partial(_encode_batches, quantiser, probes), encoded_schema
        ),
        "codes",
    )
    tiles = _assign_tiles(encoded, design.tile_size).groupBy(
        "label", "width", "list", "query_part", "member_part"
    )
    return tiles.applyInArrow(search_tile, schema)


def _encode_batches(
    quantiser: Quantiser, probes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width in batch["width"].unique():
            same_width_rows = batch.filter(pc.equal(batch["width"], width))
            for start in range(0, len(same_width_rows), _BATCH_ROWS):
                chunk = same_width_rows.slice(start, _BATCH_ROWS)
                vectors = _to_unit_vectors(chunk["embedding"])
                list_ids = quantiser.nearest_lists(vectors, probes).astype(np.int32)
                codes, errors = quantiser.encode(vectors, list_ids[:, 0])
                packed_codes = from_bytes(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                )
                column_names = [*chunk.column_names, "lists", "code", "error"]
                yield pa.record_batch(
                    [*chunk.columns, to_list_array(list_ids), packed_codes, errors],
                    column_names,
                )


def _assign_tiles(encoded: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each vector across tiles, as a member of its own `list` and as a query of each list it probes."""
    members = encoded.withColumns({"list": col("lists")[0], "is_query": lit(False)})
    queries = (
        encoded.drop("code", "error")
        .withColumn("list", explode("lists"))
        .withColumn("is_query", lit(True))
    )
    entries = members.unionByName(queries, allowMissingColumns=True).drop("lists")
    sides = {"query_part": col("is_query"), "member_part": ~col("is_query")}
    join_keys = ["label", "width", "list"]
    partition_counts = entries.groupBy(*join_keys).agg(
        *[ceil(count_if(cond) / tile_size).alias(side) for side, cond in sides.items()]
    )
    tiled = lookup(
        entries,
        materialize(partition_counts.where("member_part > 0"), "lists"),
        join_keys,
        "inner",
    )
    for side, is_on_side in sides.items():
        hash_partition = array(pmod(xxhash64("node"), side))
        all_partitions = sequence(lit(0), col(side) - 1)
        tiled = tiled.withColumn(
            side, explode(when(is_on_side, hash_partition).otherwise(all_partitions))
        )
    return tiled


def _search_tile(quantiser: Quantiser, min_cosine: float, tile: pa.Table) -> pa.Table:
    """Find similar pairs in a tile. Only the smaller node ID acts as the query, so no two tiles count the same pair."""
    queries = tile.filter(tile["is_query"])
    members = tile.filter(pc.invert(tile["is_query"]))
    query_nodes = queries["node"].to_numpy()
    member_nodes = members["node"].to_numpy()
    query_vectors = _to_unit_vectors(queries["embedding"])
    codes = to_byte_buffers(members["code"].combine_chunks())[0].reshape(
        len(members), -1
    )
    radius = math.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy()
    is_candidate = (
        quantiser.distances(query_vectors, tile["list"][0].as_py(), codes)
        <= radius**2 + _ROUNDING_TOLERANCE
    )
    is_candidate &= query_nodes[:, None] < member_nodes

    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    cosines = query_vectors[rows] @ _to_unit_vectors(members["embedding"])[columns].T
    row_idx, column_idx = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & (cosines >= min_cosine)
    )
    query_idx = rows[row_idx]
    member_idx = columns[column_idx]

    nodes, roots = local_connected_components(
        query_nodes[query_idx], member_nodes[member_idx]
    )
    endpoints = nodes.searchsorted(
        np.concatenate([query_nodes[query_idx], member_nodes[member_idx]])
    )
    neighbour_counts = np.concatenate(
        [
            members["copies"].to_numpy()[member_idx],
            queries["copies"].to_numpy()[query_idx],
        ]
    )
    return pa.table(
        {
            "node": nodes,
            "other": roots,
            "links": np.bincount(endpoints, neighbour_counts).astype(np.int64),
        }
    )


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise equal-length vectors into a float64 matrix, rescaling first to avoid overflow when squaring."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
