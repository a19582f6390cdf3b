"""Near-duplicate embedding detection by cosine similarity, using an inverted multi-index and exact verification.

Each distinct vector is indexed in one grid cell and probes its nearest cells. The number of probes is calibrated:
sampled vectors are compared with all rows by brute force, and enough cells are probed to reach the target recall
on their true neighbours. Vectors are compared in tiles of bounded size, and each tile returns link counts and a
spanning forest instead of the matching pairs.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from viewtally.llm.arrays import SpanningForest, get_list_lengths, to_list_array
from viewtally.llm.frames import bounded_sample, broadcast_if_small
from viewtally.llm.multi_index import MultiIndex, normalize_vectors
from viewtally.llm.workers import Columns, map_blocks, map_groups, with_computed_columns
from viewtally.operators.components import connected_components
from viewtally.workspace import staged, staging

MIN_COSINE = 0.93

_BLOCK_COMPONENTS = 1 << 18
_MIN_CENTROIDS = 8
_MAX_PROBE_TO_INDEXED_RATIO = 4
_PROBE_BATCH_SIZE = 128
_BAND_KEYS = ["label", "dimensions", "band"]
_TILE_KEYS = [*_BAND_KEYS, "part", "lane"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexSettings:
    """Training and layout settings for the index. All rows are indexed regardless of the sample sizes."""

    target_recall: float = 0.98
    # Maximum number of vectors used to train the codebooks. There are at least 16 per centroid.
    training_sample: int = 20_000
    # Number of training vectors compared with all rows to measure recall.
    recall_queries: int = 500
    # Target number of vectors per cell for the largest label. Comparing that many costs about as much as
    # shuffling one, so a finer grid would only replicate each vector to more cells.
    cell_size: int = 256
    # Approximate limit on vector components per task, applied separately to indexed and probe vectors.
    tile_components: int = 1 << 20
    seed: int = 0


@dataclass(frozen=True)
class SearchPlan:
    """A trained index, the number of cells to probe, the resulting recall against brute force, and the tile layout."""

    index: MultiIndex
    steps: int
    recall: float
    tile_size: int
    cells_per_band: int


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Rows with the same ``label`` are linked if the double-precision cosine similarity of their ``embedding`` is at
    least ``min_cosine``. There are no false positives; the index reaches at least the target recall and always links
    identical vectors.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different lengths are never linked. Duplicate rows and rows that share an id are counted and returned
    individually. Null ids are ignored when choosing a component's id, and a row with a null id is kept only if its
    component has no other id. Empty input produces empty output, and other columns are ignored.
    """
    content_hash = struct(
        xxhash64("label", "embedding").alias("a"),
        xxhash64("embedding", "label").alias("b"),
    )
    hashed_df = vectors.select(
        "vec_id",
        "label",
        "embedding",
        when(_is_comparable(), content_hash).alias("content"),
    )
    with staging(vectors.sparkSession) as stage:
        nodes_df = stage(
            hashed_df.filter(col("content").isNotNull())
            .groupBy("content", "label", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumns(
                {"node": monotonically_increasing_id(), "dimensions": size("embedding")}
            )
        )
        links_df = nodes_df.filter(col("copies") > 1).selectExpr(
            "node", "copies - 1 AS links", "node AS root"
        )
        if plan := fit_search_plan(nodes_df, min_cosine, settings):
            log.info("Visiting %d cells had a recall of %.4f", plan.steps, plan.recall)
            tiles_df = _assign_tiles(
                stage(_with_probe_cells(nodes_df, plan)),
                plan.cells_per_band,
                plan.tile_size,
            )
            compare = partial(_compare_tile, min_cosine)
            links_df = links_df.union(
                map_groups(
                    tiles_df, _TILE_KEYS, compare, "node long, links long, root long"
                )
            )
        components_df = staged(_find_connected_components(nodes_df, stage(links_df)))

    component_id = coalesce("component_id", "vec_id").cast("long")
    return hashed_df.join(broadcast_if_small(components_df), "content", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def fit_search_plan(
    nodes_df: DataFrame, min_cosine: float, settings: IndexSettings
) -> SearchPlan | None:
    """Train the index on distinct, comparable vectors and calibrate the probe count. Return None for empty input.

    The sample may have few true neighbours, or only very close ones, so the target recall must also be met in the
    worst case: synthetic neighbours generated around the sample at exactly ``min_cosine``.
    """
    max_label_count = nodes_df.groupBy("label").count().agg(F.max("count")).first()[0]
    if not max_label_count:
        return None
    hashed_df = nodes_df.select(
        "embedding",
        xxhash64("label", size("embedding")).alias("space"),
        xxhash64("label", "embedding").alias("identity"),
    )
    sample = (
        bounded_sample(hashed_df, col("identity"), settings.training_sample)
        .toArrow()
        .sort_by("identity")
    )
    embeddings = sample["embedding"].combine_chunks()
    rng = np.random.default_rng(settings.seed)
    lengths = get_list_lengths(embeddings)
    unit_vectors = normalize_vectors(
        embeddings, np.quantile(lengths, 0.5, method="lower")
    )
    target_centroids = max(
        math.ceil(math.sqrt(max_label_count / settings.cell_size)), _MIN_CENTROIDS
    )
    n_centroids = max(1, min(target_centroids, len(unit_vectors) // 16))
    index = MultiIndex.train(unit_vectors, n_centroids, rng)

    query_indices = np.flatnonzero(lengths == index.dimensions)[
        : settings.recall_queries
    ]
    queries_bc = nodes_df.sparkSession.sparkContext.broadcast(
        sample.take(query_indices)
    )
    count_probes = partial(_count_probes_to_true_neighbours, index, min_cosine)
    counts_df = map_blocks(
        hashed_df,
        lambda *block: count_probes(queries_bc.value, *block),
        "step long, n long",
        _BLOCK_COMPONENTS,
    )
    probe_counts, pair_counts = np.array(
        [(0, 0), *sorted(counts_df.groupBy("step").sum("n").collect())]
    ).T
    required_probes = probe_counts[
        np.searchsorted(
            pair_counts.cumsum(), settings.target_recall * pair_counts.sum()
        )
    ]
    borderline_probes = _count_probes_to_borderline_neighbours(
        index, rng.choice(unit_vectors, 2000), min_cosine, rng
    )
    n_probes = int(
        max(
            required_probes,
            np.quantile(borderline_probes, settings.target_recall, method="higher"),
        )
    )

    recall = (
        pair_counts[probe_counts <= n_probes].sum() / pair_counts.sum()
        if pair_counts.any()
        else np.mean(borderline_probes <= n_probes)
    )
    tile_size = math.ceil(settings.tile_components / index.dimensions)
    cells_per_band = max(
        1, tile_size * n_centroids**2 // (_MAX_PROBE_TO_INDEXED_RATIO * max_label_count)
    )
    return SearchPlan(index, n_probes, float(recall), tile_size, cells_per_band)


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _count_probes_to_true_neighbours(
    index: MultiIndex,
    min_cosine: float,
    queries: pa.Table,
    vectors: pa.ListArray,
    spaces: pa.Array,
    ids: pa.Array,
) -> Columns:
    """Find the queries' neighbours in a block by brute force and return a histogram of probes needed to reach them."""
    query_vectors = normalize_vectors(
        queries["embedding"].combine_chunks(), index.dimensions
    )
    unit_vectors = normalize_vectors(vectors, index.dimensions)
    is_neighbour = query_vectors @ unit_vectors.T >= min_cosine
    is_neighbour &= queries["space"].to_numpy()[:, None] == spaces.to_numpy()
    is_neighbour &= queries["identity"].to_numpy()[:, None] != ids.to_numpy()
    cells = index.nearest_cells(unit_vectors, 1)[:, 0]
    probe_counts = [
        index.steps_to(query_vectors[i], cells[is_neighbour[i]])
        for i in np.flatnonzero(is_neighbour.any(axis=1))
    ]
    return np.unique(
        np.concatenate([np.empty(0, np.int64), *probe_counts]), return_counts=True
    )


def _count_probes_to_borderline_neighbours(
    index: MultiIndex, unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    cells = index.nearest_cells(
        cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal, 1
    )
    return np.concatenate([*map(index.steps_to, unit_vectors, cells)])


def _with_probe_cells(nodes_df: DataFrame, plan: SearchPlan) -> DataFrame:
    index, n_probes = plan.index, plan.steps

    def find_probe_cells(vectors: pa.ListArray) -> Columns:
        cells = index.nearest_cells(
            normalize_vectors(vectors, index.dimensions), n_probes
        )
        return [to_list_array(np.full(len(vectors), n_probes), cells.ravel())]

    pruned_df = nodes_df.drop("content", "first_id")
    return with_computed_columns(
        pruned_df,
        col("embedding"),
        find_probe_cells,
        "cells array<int>",
        _BLOCK_COMPONENTS,
    )


def _assign_tiles(
    nodes_df: DataFrame, cells_per_band: int, tile_size: int
) -> DataFrame:
    """Assign each vector to its own cell's band as an indexed vector, and to each band it probes as a probe vector.

    A band is a range of cells, so one copy of a vector covers all its probes in that band. Skewed bands are salted:
    indexed vectors are hashed into ``part`` buckets and probe vectors into ``lane`` buckets, and each
    (``part``, ``lane``) combination forms a tile.
    """
    bands = array_distinct(
        transform("cells", lambda cell: floor(cell / cells_per_band))
    )
    indexed_df = nodes_df.withColumns({"band": bands[0], "resides": lit(True)})
    banded_df = indexed_df.unionByName(
        nodes_df.withColumns({"band": explode(bands), "resides": lit(False)})
    )
    is_indexed = col("resides")
    skewed_bands_df = staged(
        banded_df.groupBy(*_BAND_KEYS)
        .agg(
            *[
                ceil(count_if(condition) / tile_size).alias(name)
                for name, condition in (("parts", is_indexed), ("lanes", ~is_indexed))
            ]
        )
        .filter(col("parts") * col("lanes") > 1)
    )

    def explode_salts(bucket_count: str, is_salted_side: Column) -> Column:
        bucket_count = coalesce(col(bucket_count), lit(1))
        salt = array(pmod(xxhash64("node"), bucket_count))
        return explode(
            when(is_salted_side, salt).otherwise(sequence(lit(0), bucket_count - 1))
        )

    return (
        banded_df.join(broadcast_if_small(skewed_bands_df), _BAND_KEYS, "left")
        .withColumn("part", explode_salts("parts", is_indexed))
        .withColumn("lane", explode_salts("lanes", ~is_indexed))
        .drop("parts", "lanes")
    )


def _compare_tile(min_cosine: float, tile: pa.Table) -> Columns:
    """Return each linked node, the number of rows it links to in this tile, and its root in the spanning forest."""
    nodes, copies, is_indexed = (
        tile[name].to_numpy() for name in ("node", "copies", "resides")
    )
    unit_vectors = normalize_vectors(
        tile["embedding"].combine_chunks(), tile["dimensions"][0].as_py()
    )
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    assigned_cells = cells[:, 0]
    probe_rows = np.flatnonzero(~is_indexed)
    probe_order = np.argsort(cells[probe_rows], axis=None)
    probed_cells = cells[probe_rows].ravel()[probe_order]
    probe_rows = probe_rows[probe_order // cells.shape[1]]

    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    link_counts = np.zeros(len(unique_nodes), np.int64)
    forest = SpanningForest(len(unique_nodes))
    for cell in np.intersect1d(assigned_cells[is_indexed], probed_cells):
        indexed_rows = np.flatnonzero(is_indexed & (assigned_cells == cell))
        cell_start, cell_end = np.searchsorted(probed_cells, [cell, cell + 1])
        for start in range(cell_start, cell_end, _PROBE_BATCH_SIZE):
            probe_batch = probe_rows[start : min(start + _PROBE_BATCH_SIZE, cell_end)]
            is_link = (
                unit_vectors[probe_batch] @ unit_vectors[indexed_rows].T >= min_cosine
            )
            if not (has_link := is_link.any(axis=1)).any():
                continue
            probe_batch = probe_batch[has_link]
            is_link = is_link[has_link]
            # Vectors that probe each other's cells are compared twice; count only the probe from the lower node id.
            source_cells, source_indices = np.unique(
                assigned_cells[probe_batch], return_inverse=True
            )
            is_mutual = (cells[indexed_rows] == source_cells[:, None, None]).any(
                axis=2
            )[source_indices]
            is_link &= ~is_mutual | (nodes[probe_batch, None] < nodes[indexed_rows])
            link_counts[node_indices[probe_batch]] += is_link @ copies[indexed_rows]
            link_counts[node_indices[indexed_rows]] += copies[probe_batch] @ is_link
            probe_matches, indexed_matches = np.nonzero(is_link)
            forest.link(
                node_indices[probe_batch[probe_matches]],
                node_indices[indexed_rows[indexed_matches]],
            )
    return (
        unique_nodes[link_counts > 0],
        link_counts[link_counts > 0],
        unique_nodes[forest.roots()][link_counts > 0],
    )


def _find_connected_components(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``content``, ``n_links`` and ``component_id`` for each distinct vector with at least one link."""
    members_df = (
        links_df.groupBy("node")
        .agg(F.sum("links").alias("n_links"))
        .join(connected_components(links_df.select("node", "root")), "node", "left")
        .join(nodes_df.select("node", "content", "first_id"), "node")
        .withColumn("root", coalesce("root", "node"))
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return members_df.join(component_ids_df, "root").select(
        "content", "n_links", "component_id"
    )
