"""Distributed grouped prefix-filter similarity join (Bouros, Ge and Mamoulis, 2012).

1. Shingles are ordered by frequency. Two similar sets must share a shingle among their rarest
   ones, the *prefix*. Shingles unique to one document are excluded from the prefix.
2. Identical sets are deduplicated, and sets with the same size and prefix form a *group*.
3. Each prefix shingle selects a leader among its groups. Groups whose shingles select the same
   leader form a *cell*, so every candidate pair shares a cell while set replication stays low.
4. Cells are partitioned into *tiles* of bounded size. A task filters the group pairs in a tile,
   expands the rest into set pairs and verifies them. Candidates are never materialized as rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripmill.llm.columns import set_aside
from tripmill.llm.groups import with_group_aggregates
from tripmill.llm.jaccard.components import connected_components
from tripmill.llm.jaccard.shingles import rank_shingles
from tripmill.llm.jaccard.tiles import find_similar_pairs, merge_component_labels
from tripmill.operators.joins import salt_hot_keys
from tripmill.runtime import releasing_shuffles, stage_as_parquet

# A set's load is its shared shingle count plus SET_LOAD, bounding both bytes and sets per tile.
SET_LOAD = 1 << 10
TILE_LOAD = 1 << 18
# Tiles compared pairwise are larger by this factor to reduce set replication.
PAIRED_TILE_FACTOR = 4
ROWS_PER_SALT = 1 << 14


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join matching documents whose shingle sets are at least ``percent`` % similar.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    yields one shingle. Null or blank texts have no shingles and no matches, and rows with a null
    id have no matches either. Rows sharing an id count as one document with the matches of all
    their texts. Other columns are ignored. Shingles are compared by 57-bit hashes.
    """

    documents: DataFrame
    placed: DataFrame
    has_split_cells: bool
    percent: int
    tile_load: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        tile_load: int = TILE_LOAD,
    ) -> "JaccardJoin":
        """Index the ``text`` of all ``docs`` by shingles of ``width`` words."""
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and width must be positive"
            )
        keyed_docs = rank_shingles(docs, width, percent).withColumn(
            "set_key", _set_hash()
        )
        with releasing_shuffles(docs.sparkSession):
            documents = stage_as_parquet(keyed_docs)
        sets = stage_as_parquet(
            documents.filter("set_key IS NOT NULL")
            .groupBy("set_key", "size")
            .agg(F.min("doc_id").alias("set_id"), F.first("shared").alias("shared"))
            .select(
                "set_id",
                "size",
                "shared",
                F.xxhash64("size", _prefix(percent)).alias("group"),
            )
            .withColumn("load", F.size("shared") + SET_LOAD)
        )
        cells = stage_as_parquet(_assign_cells(sets, percent, tile_load))
        sets, salted_cells = salt_hot_keys(
            sets, cells, ["group"], "set_id", ROWS_PER_SALT
        )
        assigned_sets = sets.join(salted_cells, ["group", "salt"]).drop("group", "salt")
        has_split_cells = not cells.filter("n_tiles > 1").isEmpty()
        return cls(
            documents.drop("shared"), assigned_sets, has_split_cells, percent, tile_load
        )

    def members(self) -> DataFrame:
        """Map each candidate ``doc_id`` to ``set_id``, the smallest id with an identical set."""
        keyed_docs = self.documents.filter("set_key IS NOT NULL").select(
            "doc_id", "set_key"
        )
        return with_group_aggregates(
            keyed_docs, ["set_key"], "doc_id", set_id=F.min("doc_id")
        ).drop("set_key")

    def links(self) -> DataFrame:
        """Return ``left_id, right_id, jaccard`` for similar pairs of distinct sets in ``members``.

        Output is quadratic in the number of near-duplicates. ``components`` avoids listing pairs.
        """
        percent = self.percent
        sets = self.placed.withColumns(
            {"label": F.col("set_id"), "in_core": F.lit(False)}
        )
        pairs = self._tile_pairs(stage_as_parquet(sets)).applyInArrow(
            lambda tile: find_similar_pairs(tile, percent),
            "left_id long, right_id long, jaccard double",
        )
        return pairs.groupBy("left_id", "right_id").agg(
            F.max("jaccard").alias("jaccard")
        )

    def components(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and its component's smallest id."""
        roots = connected_components(self._merges(self._tiles()).union(self.members()))
        if self.has_split_cells:
            cross_tile_edges = stage_as_parquet(
                self._merges(self._tile_pairs(self._undecided(roots)))
            )
            if not cross_tile_edges.isEmpty():
                roots = connected_components(roots.union(cross_tile_edges))
        return self.documents.join(
            roots, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
        )

    def _merges(self, tiles: GroupedData) -> DataFrame:
        percent = self.percent
        return tiles.applyInArrow(
            lambda tile: merge_component_labels(tile, percent), "node long, root long"
        )

    def _tiles(self) -> GroupedData:
        """Hash-partition the sets of each cell into tiles, keeping the total work linear.

        The leader is replicated to every tile, and a sample of each tile to its parent in a binary
        tree. This connects most near-duplicates regardless of cluster size.
        """
        home_tile = F.pmod(F.xxhash64("set_id"), F.col("n_tiles"))
        is_sampled = F.pmod(F.xxhash64("set_id", "cell"), F.lit(16)) == 0
        target_tiles = (
            F.when(
                F.col("set_id") == F.col("leader"),
                F.sequence(F.lit(0), F.col("n_tiles") - 1),
            )
            .when(
                is_sampled & (home_tile > 0),
                F.array(home_tile, F.shiftright(home_tile, 1)),
            )
            .otherwise(F.array(home_tile))
        )
        label = F.col("set_id").alias("label")
        tile = F.explode(target_tiles).alias("tile")
        return self.placed.select("cell", tile, label, "size", "shared").groupBy(
            "cell", "tile"
        )

    def _undecided(self, roots: DataFrame) -> DataFrame:
        """Return sets in split cells with multiple components, flagging the largest as *core*."""
        labelled_sets = stage_as_parquet(
            self.placed.filter("n_tiles > 1")
            .join(roots, F.col("set_id") == F.col("node"), "left")
            .withColumn("label", F.coalesce("root", "set_id"))
            .select("cell", "set_id", "label", "size", "shared", "load")
        )
        cores = (
            labelled_sets.groupBy("cell", "label")
            .count()
            .groupBy("cell")
            .agg(
                F.max(F.struct("count", "label")).label.alias("core"),
                F.count("*").alias("parts"),
            )
            .filter("parts > 1")
        )
        labelled_sets, cores = salt_hot_keys(
            labelled_sets, cores, ["cell"], "set_id", self.tile_load, weight="load"
        )
        in_core = F.col("label") == F.col("core")
        return stage_as_parquet(
            labelled_sets.join(cores, ["cell", "salt"]).withColumn("in_core", in_core)
        )

    def _tile_pairs(self, sets: DataFrame) -> GroupedData:
        """Group by tile pair to co-locate any two sets of a cell, unless both are in its core."""
        in_core = F.col("in_core")
        load_aggs = {
            name: F.sum(F.when(condition, F.col("load")).otherwise(0))
            for name, condition in (("loose_load", ~in_core), ("core_load", in_core))
        }
        sets = with_group_aggregates(sets, ["cell"], "set_id", **load_aggs)
        n_noncore_tiles, n_core_tiles = (
            F.ceil(F.col(name) / PAIRED_TILE_FACTOR / self.tile_load)
            for name in load_aggs
        )
        id_hash = F.xxhash64("set_id")
        home_tile = F.when(
            in_core, n_noncore_tiles + F.pmod(id_hash, n_core_tiles)
        ).otherwise(F.pmod(id_hash, n_noncore_tiles))
        n_paired_tiles = F.when(in_core, n_noncore_tiles).otherwise(
            n_noncore_tiles + n_core_tiles
        )
        replicated_sets = sets.withColumn(
            "met", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1))
        )
        pair_keys = [
            F.least(home_tile, "met").alias("first"),
            F.greatest(home_tile, "met").alias("second"),
        ]
        keyed_sets = replicated_sets.select(
            "cell", *pair_keys, "set_id", "label", "size", "shared"
        )
        return keyed_sets.groupBy("cell", "first", "second")


def _set_hash() -> Column:
    """Return a 128-bit hash for deduplicating sets, or null if the set cannot have a match."""
    # A set with a unique shingle differs from all others, so include its doc_id in the hash.
    discriminator = F.when(F.size("shared") < F.col("size"), F.col("doc_id"))
    hash_parts = (
        F.xxhash64(F.lit(part), "size", discriminator, "shared").alias(part)
        for part in ("a", "b")
    )
    return F.when(F.size("shared") > 0, F.struct(*hash_parts))


def _prefix(percent: int) -> Column:
    return F.expr(
        f"slice(shared, 1, size(shared) - int((size * {percent} + 99) div 100) + 1)"
    )


def _assign_cells(sets: DataFrame, percent: int, tile_load: int) -> DataFrame:
    """Return ``group, cell, n_tiles``, with a ``leader`` set id on each cell's leader group."""
    groups = sets.groupBy("group", "size", _prefix(percent).alias("prefix")).agg(
        F.count("*").alias("n_sets"),
        F.min("set_id").alias("first_set"),
        F.sum("load").alias("load"),
        F.min(F.size("shared")).alias("n_shared"),
    )
    # The group with the lowest fraction of unique shingles is most likely the original.
    scaled_unique_ratio = F.floor(1023 * (1 - F.col("n_shared") / F.col("size")))
    rank = F.shiftleft(scaled_unique_ratio, 52) + F.shiftrightunsigned("group", 12)
    postings = stage_as_parquet(groups.withColumn("rank", rank)).select(
        F.explode("prefix").alias("shingle"),
        "group",
        "rank",
        "n_sets",
        "first_set",
        "load",
    )
    assigned_postings = with_group_aggregates(
        postings, ["shingle"], "group", cell=F.min("rank"), met=F.sum("n_sets")
    )
    leader = F.when(F.col("cell") == F.col("rank"), F.col("first_set")).alias("leader")
    cells = stage_as_parquet(
        assigned_postings.filter("met > 1")
        .select("cell", "group", leader, "load")
        .distinct()
    )
    cells_with_load = with_group_aggregates(
        cells, ["cell"], "group", cell_load=F.sum("load")
    )
    n_tiles = F.ceil(F.col("cell_load") / tile_load).alias("n_tiles")
    return cells_with_load.select("group", "cell", n_tiles, "leader")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, keep the one whose text sorts first. Null-id rows are all kept.
    """
    duplicates = (
        JaccardJoin.of(docs, width, percent)
        .components()
        .filter("doc_id != component_id")
    )
    canonical_docs = docs.filter("doc_id IS NOT NULL").join(
        duplicates.select("doc_id"), "doc_id", "anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    ranked_docs = canonical_docs.select(*set_aside(docs), row_number.alias("place"))
    return docs.filter("doc_id IS NULL").union(
        ranked_docs.filter("place = 1").drop("place")
    )
