"""Exact k-nearest-neighbour join of two DataFrames that avoids a cross join.

Space is partitioned into cells with similar row counts. The first pass searches each query's own
cell, which gives an upper bound on the distance to its true neighbours. Only queries whose search
radius overlaps other cells are sent to those cells in a second pass, and the results are merged.

Task size stays bounded as the data grows. Only the first k duplicates of a point can ever be
neighbours, so the rest are not shuffled. An oversized cell is split into a grid of tiles at its own
quantiles, and the queries of a hot tile are salted across several tasks. Reference points are
shuffled in packed binary blocks, each of which belongs to one tile.

Queries are searched in spatially local batches. Between passes, a batch stores each query and
candidate point once for all metrics, and neighbours are stored as indices into those points.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.models.arrays import to_list_array, to_matrix, pack_runs, unpack_runs
from tripmill.models.neighbours.kdtree import (
    TOLERANCE_FACTOR,
    CellIndex,
    KdTree,
    Metric,
    argsort_candidates,
    expand_ranges,
)
from tripmill.operators.joins import BROADCAST_BYTES, salt_hot_keys
from tripmill.runtime import (
    checkpointed,
    run_in_parallel,
    measured,
    create_small_dataframe,
)

CELL_ROWS = 1 << 16
MIN_SEARCHES_PER_TASK = 1 << 15
SEARCHES_PER_TASK = 1 << 20
BATCH_QUERIES = 1 << 14
# Number of coordinates (rows x dimensions) a task buffers before packing its reference points.
PACK_CHUNK_SIZE = 1 << 21
MIN_CELLS, MAX_CELLS = 4, 1 << 15
# Cell boundaries are computed from a bounded sample. They do not affect exact results.
SAMPLE_PER_CELL, MIN_SAMPLE = 64, 4096

_ROW_SCHEMA = "cell long, row_id long, label double, fold int, point array<double>"
# One row per block of ``n_points`` packed points, with bounding box ``low`` to ``high``.
_PACK_SCHEMA = (
    "tile long, n_points long, low array<double>, high array<double>, packed binary"
)
# Messages emitted by the search passes. Each holds one of the following for a batch: completed
# results (``done``), the count ``n`` of searches with a given ``n_certain``, queries (``visitors``)
# for a remote ``tile``, or candidate indices (``picks``) into ``points``. Candidates from the local
# tile also carry the batch's pending ``queries``.
_MESSAGE_SCHEMA = (
    "batch string, tile long, n long, n_certain int, visitors binary, queries binary,"
    " picks binary, points binary"
)


class NeighbourResults(NamedTuple):
    """Completed searches, each with its query, metric and a row of ``k`` neighbour slots.

    Neighbours are sorted nearest first. ``present`` is false for unfilled slots.
    """

    queries: np.ndarray
    metric_nos: np.ndarray
    present: np.ndarray
    distances: np.ndarray
    row_ids: np.ndarray
    labels: np.ndarray


class ResultTransform(NamedTuple):
    """A function that tasks apply to completed searches, and its output schema."""

    of: Callable[[NeighbourResults], pa.Table]
    schema: str


def _build_neighbour_lists(found: NeighbourResults) -> pa.Table:
    columns = [
        array[found.present] for array in (found.distances, found.row_ids, found.labels)
    ]
    neighbours = pa.StructArray.from_arrays(columns, ["distance", "row_id", "label"])
    return pa.table(
        {name: found.queries[name].copy() for name in ("row_id", "fold", "label")}
        | {"metric_no": found.metric_nos.astype(np.int32)}
        | {"neighbours": to_list_array(neighbours, found.present.sum(axis=1))}
    )


NEIGHBOUR_LISTS = ResultTransform(
    _build_neighbour_lists,
    "row_id bigint, fold int, label double, metric_no int,"
    " neighbours array<struct<distance: double, row_id: bigint, label: double>>",
)


@dataclass(frozen=True)
class SearchConfig:
    """Neighbour search settings. ``metrics[fold]`` lists the distance metrics for that fold.

    ``scale`` weights the dimensions during spatial partitioning. With ``recall`` below 1, queries
    skip remote tiles as long as that fraction of all neighbours is guaranteed to be correct.

    A point may end in 1-based category codes, with 0 for no category. Each code represents
    ``n_categories`` one-hot dimensions, which are only expanded inside tasks.
    """

    k: int
    metrics: Sequence[Sequence[Metric]]
    scale: np.ndarray
    recall: float = 1.0
    cell_rows: int = CELL_ROWS
    searches_per_task: int = SEARCHES_PER_TASK
    n_categories: Sequence[int] = ()

    @property
    def n_numeric(self) -> int:
        return len(self.scale) - sum(self.n_categories)

    @property
    def n_metrics(self) -> int:
        return len(self.metrics[0])

    @property
    def row_layout(self) -> np.dtype:
        point = ("point", "f8", (self.n_numeric + len(self.n_categories),))
        return np.dtype([("row_id", "i8"), ("label", "f8"), point, ("fold", "i4")])

    @property
    def visitor_layout(self) -> np.dtype:
        """Record dtype of a query sent to a remote tile. A radius of -1 skips that metric."""
        per_metric = [
            ("radii", "f4", (self.n_metrics,)),
            ("n_certain", "i4", (self.n_metrics,)),
        ]
        point = ("point", self.row_layout["point"])
        return np.dtype([("query_no", "i4"), point, ("fold", "i4"), *per_metric])

    @property
    def pick_layout(self) -> np.dtype:
        """Record dtype of a search and its candidate indices in one tile, padded with -1."""
        return np.dtype([("search_no", "i4"), ("places", "i4", (self.k,))])

    def records(self, rows: pa.Table) -> np.ndarray:
        records = np.empty(len(rows), self.row_layout)
        for name in records.dtype.names if len(rows) else ():
            records[name] = (
                to_matrix(rows[name]) if name == "point" else rows[name].to_numpy()
            )
        return records

    def by_metric(
        self, folds: np.ndarray, metric_ids: np.ndarray
    ) -> Iterator[tuple[int, Metric, np.ndarray]]:
        """Group searches by fold and metric, yielding (fold, metric, search indices)."""
        group_keys = folds * self.n_metrics + metric_ids
        for key in np.unique(group_keys):
            fold, metric_id = divmod(int(key), self.n_metrics)
            yield fold, self.metrics[fold][metric_id], np.flatnonzero(group_keys == key)

    def expanded(self, points: np.ndarray) -> np.ndarray:
        """One-hot encode the category codes in ``points``, giving one column per dimension."""
        numeric, codes = np.hsplit(points, [self.n_numeric])
        indicators = (
            code[:, None] == np.arange(1, count + 1)
            for code, count in zip(codes.T, self.n_categories, strict=True)
        )
        return np.hstack([numeric, *indicators])


@dataclass(frozen=True)
class _Tiling:
    """Tree cells, each split into a grid along the numeric features at ``cuts[cell, feature]``.

    Unused split points are infinite. If tied values leave a grid box oversized, every box in that
    cell is hash-partitioned into ``parts[cell]`` tiles. Empty cells have zero parts.
    """

    tree: KdTree
    cuts: np.ndarray
    parts: np.ndarray
    n_tasks: int

    def with_box(self, df: DataFrame) -> DataFrame:
        """Add each row's grid ``box`` ID, unique across cells, and its cell's ``parts``."""
        cell_records = zip(
            range(len(self.parts)), self.cuts.tolist(), self.parts.tolist()
        )
        cells_df = create_small_dataframe(
            df.sparkSession,
            cell_records,
            "cell long, cuts array<array<double>>, parts long",
        )
        box, (_, n_features, n_cuts) = "cell", self.cuts.shape
        for i in range(n_features if n_cuts else 0):
            box = f"({box}) * {n_cuts + 1} + size(filter(cuts[{i}], cut -> cut < point[{i}]))"
        return df.join(F.broadcast(cells_df), "cell").selectExpr(
            *df.columns, "parts", f"{box} AS box"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to a ``tile`` in its ``cell``, or -1 if the cell is empty."""
        tile_expr = f"coalesce(box * {self.parts.max()} + pmod(hash(row_id), nullif(parts, 0)), -1)"
        return self.with_box(df).selectExpr(
            *df.drop("cell").columns, f"{tile_expr} AS tile"
        )

    def within(
        self, points: np.ndarray, metric: Metric, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the (point index, tile) pairs within each point's radius, ordered by point."""
        pairs = [(np.empty(0, np.int64),) * 2]
        pairs += self.tree.leaves_within(
            points, metric, radii**metric.p * TOLERANCE_FACTOR
        )
        point_idx, cells = map(np.concatenate, zip(*pairs))
        order = np.argsort(point_idx, kind="stable")
        point_idx, cells, boxes = point_idx[order], cells[order], cells[order]
        for i, cuts in enumerate(self.cuts.swapaxes(0, 1)):
            axis_radii = radii[point_idx] * TOLERANCE_FACTOR / metric.weights[i]
            bounds = (
                points[point_idx, i] - axis_radii,
                points[point_idx, i] + axis_radii,
            )
            first, last = (
                (cuts[cells] < bound[:, None]).sum(axis=1) for bound in bounds
            )
            pair_idx, boxes = expand_ranges(
                boxes * (cuts.shape[1] + 1) + first, last - first + 1
            )
            point_idx, cells = point_idx[pair_idx], cells[pair_idx]
        pair_idx, tiles = expand_ranges(boxes * self.parts.max(), self.parts[cells])
        return point_idx[pair_idx], tiles


def find_nearest_neighbours(
    reference_df: DataFrame,
    n_reference: int,
    queries: DataFrame,
    config: SearchConfig,
    transform: ResultTransform = NEIGHBOUR_LISTS,
) -> DataFrame:
    """Find the ``k`` nearest reference rows per query and metric, excluding the query's own fold.

    Both inputs have ``row_id``, ``fold``, ``label`` and the array ``point``. The result has the
    query's ``row_id``, ``fold`` and ``label``, ``metric_no``, and ``neighbours``: an array of
    (``distance``, ``row_id``, ``label``), nearest first, with ties broken by the lower ``row_id``.
    A custom ``transform`` can aggregate results inside the task to avoid materialising the lists.
    """
    tree = _build_partition_tree(reference_df, n_reference, config)

    @F.arrow_udf("long")
    def cell_id_udf(points: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(config.expanded(to_matrix(points))))

    def get_cell_ids(rows: pa.Table, points: np.ndarray) -> np.ndarray:
        return tree.leaf_of(points)

    reference_df, queries = run_in_parallel(
        reference_df.sparkSession,
        lambda: _pack_rows(
            _limit_duplicate_points(reference_df, config), get_cell_ids, config
        ),
        lambda: checkpointed(queries.withColumn("cell", cell_id_udf("point"))),
    )
    tiling = _build_tiling(reference_df, tree, config)
    # If no cell was split, each cell is already a tile and needs no repacking.
    if tiling.cuts.size:
        tiled_df = tiling.assign(_unpack_rows(reference_df, config))
        reference_df = _pack_rows(
            tiled_df, lambda rows, _: rows["tile"].to_numpy(), config
        )
    reference_df = reference_df.select("tile", "packed")
    cores = reference_df.sparkSession.sparkContext.defaultParallelism
    balanced_size = max(
        queries.count() * config.n_metrics // (2 * cores), MIN_SEARCHES_PER_TASK
    )
    task_size = min(config.searches_per_task, balanced_size)
    schema = StructType.fromDDL(
        f"{_MESSAGE_SCHEMA}, done array<struct<{transform.schema}>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def cogroup_by_tile(
        requests: DataFrame, salt_by: str, weight: str, func: Callable
    ) -> DataFrame:
        # Searches are CPU-heavy for their byte size, so partitions must not be coalesced by size.
        n_tasks = 2 * (tiling.n_tasks + cores)
        # Map a hot tile's salts to consecutive partitions; hashing them could cause collisions.
        task = F.expr(f"int(pmod(hash(tile) + salt, {n_tasks}))")
        keys = ["task", "tile", "salt"]
        requests, points = (
            side.withColumn("task", task)
            .repartitionById(n_tasks, "task")
            .groupBy(*keys)
            for side in salt_hot_keys(
                requests, reference_df, ["tile"], salt_by, task_size, weight
            )
        )
        return requests.cogroup(points).applyInArrow(func, schema)

    def search_local(key: tuple, query_table: pa.Table, points: pa.Table) -> pa.Table:
        tile, salt = key[1].as_py(), key[2].as_py()
        return _messages_to_table(
            _search_local_tile(
                tile, salt, query_table, points, config, tiling, transform
            ),
            arrow_schema,
        )

    first_pass = checkpointed(
        cogroup_by_tile(
            tiling.assign(queries), "row_id", str(config.n_metrics), search_local
        )
    )
    max_certain = _get_second_pass_threshold(first_pass, config)

    def search_remote(messages: pa.Table, points: pa.Table) -> pa.Table:
        return _messages_to_table(
            _search_remote_tile(messages, points, config, max_certain), arrow_schema
        )

    def merge_batch(messages: pa.Table) -> pa.Table:
        return transform.of(_merge_neighbours(messages, config))

    remote_df = first_pass.where(f"visitors IS NOT NULL AND n_certain <= {max_certain}")
    second_pass = cogroup_by_tile(
        remote_df.select("batch", "tile", "n", "visitors"), "batch", "n", search_remote
    )
    merged_df = (
        first_pass.where("picks IS NOT NULL")
        .union(second_pass)
        .select("batch", "queries", "picks", "points")
        .repartition(tiling.n_tasks + cores, "batch")
        .groupBy("batch")
        .applyInArrow(merge_batch, transform.schema)
    )
    return first_pass.select(F.inline("done")).union(merged_df)


def _get_second_pass_threshold(first_pass: DataFrame, config: SearchConfig) -> int:
    """Return the highest ``n_certain`` that still needs a second pass to meet the target recall."""
    if config.recall == 1:
        return config.k
    counts_df = first_pass.where("n IS NOT NULL AND visitors IS NULL")
    counts = dict(counts_df.groupBy("n_certain").sum("n").collect())
    error_budget = (1 - config.recall) * config.k * sum(counts.values())
    for n_certain, n_queries in sorted(counts.items(), reverse=True):
        error_budget -= (config.k - n_certain) * n_queries
        if error_budget < 0:
            return n_certain
    return -1


def _build_partition_tree(df: DataFrame, n_rows: int, config: SearchConfig) -> KdTree:
    n_cells = min(max(math.ceil(n_rows / config.cell_rows), MIN_CELLS), MAX_CELLS)
    fraction = min(max(n_cells * SAMPLE_PER_CELL, MIN_SAMPLE) / n_rows, 1.0)
    [points] = df.sample(fraction, seed=0).select("point").toArrow().columns
    sample = np.unique(config.expanded(to_matrix(points)), axis=0)
    leaf_size = max(math.ceil(len(sample) / n_cells), 4 * config.k)
    return KdTree(sample, config.scale, leaf_size, min_rows=config.k)


def _limit_duplicate_points(reference_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Keep the first ``k`` rows per point and fold. Only larger groups need to be sorted."""
    # Sorting by hash first avoids almost all comparisons of full points.
    hashed_df = reference_df.withColumn("hash", F.xxhash64("point", "fold"))
    features = (
        F.expr(f"point[{i}]")
        for i in range(config.n_numeric + len(config.n_categories))
    )
    row_num = F.row_number().over(
        Window.partitionBy("hash", "fold", *features).orderBy("row_id")
    )

    def keep_first_k(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("copy_no", row_num)
            .where(f"copy_no <= {config.k}")
            .drop("copy_no")
        )

    hot_keys = measured(
        hashed_df.groupBy("hash").count().where(f"count > {config.k}").select("hash")
    )
    if not hot_keys.n_rows:
        return reference_df
    if hot_keys.n_bytes > BROADCAST_BYTES:
        return keep_first_k(hashed_df).drop("hash")
    rare_df, hot_df = (
        hashed_df.join(F.broadcast(hot_keys.table), "hash", how)
        for how in ("anti", "semi")
    )
    return rare_df.union(keep_first_k(hot_df)).drop("hash")


def _pack_rows(
    df: DataFrame,
    get_tile_ids: Callable[[pa.Table, np.ndarray], np.ndarray],
    config: SearchConfig,
) -> DataFrame:
    """Pack rows into ``_PACK_SCHEMA``. ``get_tile_ids`` receives rows and their encoded points."""

    def pack_chunk(rows: pa.Table) -> pa.RecordBatch:
        records = config.records(rows)
        points = config.expanded(records["point"])
        tiles = get_tile_ids(rows, points)
        order, (tiles, counts) = tiles.argsort(), np.unique(tiles, return_counts=True)
        points, widths = points.take(order, 0), np.full_like(counts, points.shape[1])
        bounds = (
            to_list_array(
                ufunc.reduceat(points, counts.cumsum() - counts).ravel(), widths
            )
            for ufunc in (np.minimum, np.maximum)
        )
        columns = [tiles, counts, *bounds, pack_runs(records.take(order), counts)]
        return pa.record_batch(columns, ["tile", "n_points", "low", "high", "packed"])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) * len(config.scale) >= PACK_CHUNK_SIZE:
                yield pack_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield pack_chunk(pa.Table.from_batches(buffer))

    return checkpointed(df.mapInArrow(pack_partition, _PACK_SCHEMA))


def _unpack_rows(packed_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Unpack blocks into rows. Each block's tile must be a whole cell."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpack_runs(batch["packed"], config.row_layout)
            widths = np.full(len(rows), rows["point"].shape[1])
            yield pa.record_batch(
                {"cell": batch["tile"].to_numpy().repeat(batch["n_points"].to_numpy())}
                | {name: rows[name].copy() for name in ("row_id", "label", "fold")}
                | {"point": to_list_array(rows["point"].ravel(), widths)}
            )

    return packed_df.mapInArrow(unpack_partition, _ROW_SCHEMA)


def _build_tiling(packed_df: DataFrame, tree: KdTree, config: SearchConfig) -> _Tiling:
    """Refit each cell to the bounding box of its rows and split oversized cells."""
    extents_df = (
        packed_df.selectExpr(
            "tile", "n_points", "posexplode(arrays_zip(low, high)) AS (input, box)"
        )
        .groupBy("tile", "input")
        .agg(F.sum("n_points"), F.min("box.low"), F.max("box.high"))
    )
    cells, dims, counts, *bounds = (
        column.to_numpy() for column in extents_df.toArrow().columns
    )
    sizes = np.zeros(len(tree.child))
    boxes = np.zeros((2, len(tree.child), len(config.scale)))
    sizes[cells], boxes[:, cells, dims] = counts, bounds
    non_empty = np.flatnonzero(sizes)
    tree.refit_boxes(non_empty, *boxes[:, non_empty])
    n_tiles = np.ceil(sizes / (2 * config.cell_rows)).astype(np.int64)
    return _split_cells(_unpack_rows(packed_df, config), tree, n_tiles, config)


def _split_cells(
    df: DataFrame, tree: KdTree, n_tiles: np.ndarray, config: SearchConfig
) -> _Tiling:
    """Split each oversized cell into a grid. A few splits per feature yield many grid boxes."""
    n_bins = np.ceil(n_tiles ** (1 / config.n_numeric)).astype(np.int64)
    cuts = np.full((len(n_bins), config.n_numeric, n_bins.max() - 1), np.inf)
    tiling = _Tiling(tree, cuts, np.minimum(n_tiles, 1), int(n_tiles.sum()))
    if n_bins.max() == 1:
        return tiling
    probs = np.linspace(0, 1, 4 * n_bins.max() + 1).tolist()
    features = (F.col("point")[i] for i in range(config.n_numeric))
    quantiles = F.array(
        *(F.percentile_approx(col, probs, 10 * len(probs)) for col in features)
    )
    for cell, values in df.groupBy("cell").agg(quantiles).collect():
        quantile_idx = np.arange(1, n_bins[cell]) * (len(probs) - 1) // n_bins[cell]
        cuts[cell, :, : len(quantile_idx)] = np.array(values)[:, quantile_idx]
    parts = tiling.parts.copy()
    box_counts_df = tiling.with_box(df).groupBy("cell", "box").count()
    for cell, max_count in box_counts_df.groupBy("cell").max("count").collect():
        parts[cell] = math.ceil(max_count / (2 * config.cell_rows))
    return replace(tiling, parts=parts)


def _messages_to_table(messages: Iterator[dict], layout: pa.Schema) -> pa.Table:
    tables, flat_messages = [], []
    for message in messages:
        if "done" in message:
            rows = message["done"].to_struct_array().combine_chunks()
            columns = [pa.nulls(1, column.type) for column in layout][:-1]
            columns.append(to_list_array(rows, np.array([len(rows)])))
            tables.append(pa.table(columns, schema=layout))
        else:
            flat_messages.append(message)
    return pa.concat_tables(
        [*tables, pa.Table.from_pylist(flat_messages, layout)]
    ).combine_chunks()


class _Tile:
    """The reference ``rows`` of one tile, indexed for neighbour search."""

    def __init__(self, reference_table: pa.Table, config: SearchConfig):
        # Sort by row ID because the index breaks ties by position.
        rows = unpack_runs(reference_table["packed"], config.row_layout)
        self.rows = rows.take(rows["row_id"].argsort(kind="stable"))
        self._search = config
        points = config.expanded(self.rows["point"])
        self._index = CellIndex(points, config.scale) if len(points) else None

    def batches(self, queries: np.ndarray) -> list[np.ndarray]:
        """Split queries into spatially local batches, since nearby queries share neighbours."""
        if self._index:
            sort_keys = self._index.places_near(self._search.expanded(queries["point"]))
            queries = queries.take(np.lexsort((queries["row_id"], sort_keys)))
        else:
            queries = queries.take(queries["row_id"].argsort())
        return np.array_split(queries, math.ceil(len(queries) / BATCH_QUERIES))

    def nearest(
        self, queries: np.ndarray, metric_ids: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``k`` indices into ``rows`` and distances per search, padded with -1 and inf."""
        config = self._search
        indices = np.full((len(queries), config.k), -1, np.int32)
        distances = np.full(indices.shape, np.inf)
        if self._index:
            for fold, metric, group in config.by_metric(queries["fold"], metric_ids):
                points = config.expanded(queries["point"][group])
                mask = self.rows["fold"] != fold
                matches = self._index.nearest(
                    points, metric, config.k, radii[group], mask
                )
                slots = group[matches.owners], _rank_within_groups(matches.owners)
                indices[slots], distances[slots] = matches.rows, matches.distances
        return indices, distances

    def picks(self, search_ids: np.ndarray, indices: np.ndarray) -> dict:
        """Serialise candidates as a message's ``picks`` and its deduplicated ``points``."""
        used = np.zeros(len(self.rows) + 1, bool)
        used[indices] = True
        candidates = np.empty(len(indices), self._search.pick_layout)
        candidates["search_no"] = search_ids
        candidates["places"] = np.where(indices < 0, -1, used.cumsum()[indices] - 1)
        return {
            "picks": candidates.tobytes(),
            "points": self.rows.compress(used[:-1]).tobytes(),
        }


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based rank in its group. ``group_ids`` must be sorted ascending."""
    counts = np.bincount(group_ids)
    return np.arange(len(group_ids)) - (counts.cumsum() - counts).take(group_ids)


def _build_results(
    queries: np.ndarray,
    metric_ids: np.ndarray,
    indices: np.ndarray,
    distances: np.ndarray,
    points: np.ndarray,
) -> NeighbourResults:
    row_ids, labels = (
        np.append(points[name], 0).take(indices) for name in ("row_id", "label")
    )
    return NeighbourResults(
        queries, metric_ids, indices >= 0, distances, row_ids, labels
    )


def _search_local_tile(
    tile_id: int,
    salt: int,
    query_table: pa.Table,
    reference_table: pa.Table,
    config: SearchConfig,
    tiling: _Tiling,
    transform: ResultTransform,
) -> Iterator[dict]:
    """Search the queries' own tile. A search is complete if its radius overlaps no other tile."""
    if not len(query_table):
        return
    tile = _Tile(reference_table, config)
    for batch_id, batch in enumerate(tile.batches(config.records(query_table))):
        batch_key = {"batch": f"{tile_id}/{salt}/{batch_id}"}
        query_idx, metric_ids = np.indices((len(batch), config.n_metrics)).reshape(
            2, -1
        )
        queries = batch.take(query_idx)
        indices, distances = tile.nearest(
            queries, metric_ids, np.full(len(queries), np.inf)
        )
        searches, tiles, n_certain = _find_tiles_in_radius(
            tile_id, queries, metric_ids, distances, config, tiling
        )
        for value, count in zip(*np.unique(n_certain, return_counts=True), strict=True):
            yield {"n_certain": int(value), "n": int(count)}
        is_done = np.bincount(searches, minlength=len(queries)) == 0
        if is_done.any():
            subset = (
                arr.compress(is_done, 0)
                for arr in (queries, metric_ids, indices, distances)
            )
            yield {"done": transform.of(_build_results(*subset, tile.rows))}
        if is_done.all():
            continue
        is_pending = ~is_done.reshape(len(batch), -1).all(axis=1)
        pending = batch.compress(is_pending)
        search_ids = (is_pending.cumsum() - 1).take(
            query_idx
        ) * config.n_metrics + metric_ids
        candidates = tile.picks(search_ids[~is_done], indices[~is_done])
        yield batch_key | candidates | {"queries": pending.tobytes()}
        order = tiles.argsort(kind="stable")
        remote_tiles, starts = np.unique(tiles[order], return_index=True)
        for remote_tile, subset in zip(
            remote_tiles.tolist(), np.split(searches[order], starts[1:]), strict=True
        ):
            message = _build_query_message(
                pending,
                search_ids[subset],
                distances[subset, -1],
                n_certain[subset],
                config,
            )
            yield batch_key | message | {"tile": remote_tile}


def _find_tiles_in_radius(
    tile_id: int,
    queries: np.ndarray,
    metric_ids: np.ndarray,
    distances: np.ndarray,
    config: SearchConfig,
    tiling: _Tiling,
) -> tuple[np.ndarray, ...]:
    """Return the (search, remote tile) pairs within each search radius, and ``n_certain``.

    ``n_certain`` counts a search's neighbours closer than any remote tile; -1 if it has too few.
    """
    n_certain = np.where(distances[:, -1] < np.inf, config.k, -1)
    pairs = []
    for _, metric, group in config.by_metric(queries["fold"], metric_ids):
        points = config.expanded(queries["point"][group])
        query_idx, tiles = tiling.within(points, metric, distances[group, -1])
        query_idx = query_idx[tiles != tile_id]
        tiles = tiles[tiles != tile_id]
        pairs.append((group[query_idx], tiles))
        if config.recall < 1:
            uncertain = np.unique(query_idx[n_certain[group[query_idx]] >= 0])
            repeated_idx = uncertain.repeat(config.k)
            radius_idx, hit_tiles = tiling.within(
                points[repeated_idx], metric, distances[group[uncertain]].ravel()
            )
            np.subtract.at(
                n_certain,
                group[repeated_idx[np.unique(radius_idx[hit_tiles != tile_id])]],
                1,
            )
    return *map(np.concatenate, zip(*pairs)), n_certain


def _build_query_message(
    queries: np.ndarray,
    search_ids: np.ndarray,
    radii: np.ndarray,
    n_certain: np.ndarray,
    config: SearchConfig,
) -> dict:
    """Build a ``visitors`` message for a remote tile, storing each query once for all metrics."""
    query_idx, inverse = np.unique(search_ids // config.n_metrics, return_inverse=True)
    requests = np.zeros(len(query_idx), config.visitor_layout)
    requests["query_no"], requests["radii"] = query_idx, -1
    requests["point"], requests["fold"] = (
        queries["point"][query_idx],
        queries["fold"][query_idx],
    )
    slots = inverse, search_ids % config.n_metrics
    # Rounding a radius up is safe: it can only add candidates, which the merge discards.
    requests["radii"][slots] = np.nextafter(
        radii.astype(np.float32), np.float32(np.inf)
    )
    requests["n_certain"][slots] = n_certain * (config.recall < 1)
    return {
        "n": len(radii),
        "n_certain": int(n_certain.min()),
        "visitors": requests.tobytes(),
    }


def _search_remote_tile(
    messages: pa.Table,
    reference_table: pa.Table,
    config: SearchConfig,
    max_certain: int,
) -> Iterator[dict]:
    """Search a tile for queries sent from other tiles and yield the candidates for each batch."""
    if not len(messages):
        return
    tile = _Tile(reference_table, config)
    packed = messages["visitors"].to_pylist()
    requests = np.frombuffer(b"".join(packed), config.visitor_layout)
    needs_search = (requests["radii"] >= 0) & (requests["n_certain"] <= max_certain)
    request_idx, metric_ids = np.nonzero(needs_search)
    indices = np.empty((len(request_idx), config.k), np.int32)
    step = BATCH_QUERIES * config.n_metrics
    for start in range(0, len(request_idx), step):
        chunk = request_idx[start : start + step]
        chunk_metrics = metric_ids[start : start + step]
        radii = requests["radii"][chunk, chunk_metrics].astype(np.float64)
        indices[start : start + step], _ = tile.nearest(
            requests.take(chunk), chunk_metrics, radii
        )
    search_ids = requests["query_no"][request_idx] * config.n_metrics + metric_ids
    matched = np.flatnonzero(indices[:, 0] >= 0)
    ends = request_idx[matched].searchsorted(
        np.cumsum(list(map(len, packed))) // requests.itemsize
    )
    for batch, group in zip(
        messages["batch"].to_pylist(), np.split(matched, ends[:-1]), strict=True
    ):
        if len(group):
            yield {"batch": batch} | tile.picks(search_ids[group], indices[group])


def _merge_neighbours(messages: pa.Table, config: SearchConfig) -> NeighbourResults:
    """Merge a batch's candidates from all tiles, keeping the ``k`` nearest per pending search."""
    [packed] = messages["queries"].drop_null().to_pylist()
    candidates = [
        np.frombuffer(buf, config.pick_layout) for buf in messages["picks"].to_pylist()
    ]
    points = [
        np.frombuffer(buf, config.row_layout) for buf in messages["points"].to_pylist()
    ]
    offsets = np.cumsum([0, *map(len, points)])[:-1].repeat(list(map(len, candidates)))
    candidates = np.concatenate(candidates)
    points = np.concatenate(points)
    search_ids, inverse = np.unique(candidates["search_no"], return_inverse=True)
    query_idx, metric_ids = np.divmod(search_ids, config.n_metrics)
    queries = np.frombuffer(packed, config.row_layout).take(query_idx)
    query_points = config.expanded(queries["point"])
    ref_points = config.expanded(points["point"])
    indices = np.full((len(queries), config.k), -1)
    distances = np.full(indices.shape, np.inf)
    for _, metric, group in config.by_metric(
        queries["fold"][inverse], metric_ids[inverse]
    ):
        list_idx, slots = np.nonzero(candidates["places"][group] >= 0)
        list_idx = group[list_idx]
        searches = inverse[list_idx]
        rows = candidates["places"][list_idx, slots] + offsets[list_idx]
        pair_distances = metric.powered(
            query_points.take(searches, 0) - ref_points.take(rows, 0)
        ) ** (1 / metric.p)
        order = argsort_candidates(searches, pair_distances, points["row_id"][rows])
        ranks = _rank_within_groups(searches[order])
        top_k = order[ranks < config.k]
        ranks = ranks[ranks < config.k]
        indices[searches[top_k], ranks], distances[searches[top_k], ranks] = (
            rows[top_k],
            pair_distances[top_k],
        )
    return _build_results(queries, metric_ids, indices, distances, points)
