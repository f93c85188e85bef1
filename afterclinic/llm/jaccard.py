"""Exact Jaccard similarity join on the word shingle sets of documents.

1. Deduplicate identical sets.
2. Assign each set to a few blocks. Matching sets share one of their rarest shingles (prefix
   filtering), so the first document containing that shingle serves as the blocking key. A set is a
   probe in a block only if it could be the smaller set of a matching pair there, so boilerplate
   that is too small a fraction of its documents to cause a match adds no comparisons.
3. Split each block into tiles of bounded size. A tile compares a strip (a hash bucket of sets) from
   one size band with a strip from that band and the adjacent ones. Sets in other bands differ too
   much in size to match.
4. Filter candidate pairs in each tile using only set sizes and hashed bitmaps, which give an upper
   bound on the overlap (Sandes, Teodoro and Melo, 2020). Each pair is compared in only one block,
   no matter how many it shares.
5. Verify the remaining candidates by intersecting their sorted shingle arrays. Only these sets have
   their arrays shuffled.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from afterclinic.llm import shingles
from afterclinic.llm.support.chunks import (
    CHUNK_BYTES,
    join_annotations,
    store_in_chunks,
    select_texts,
)
from afterclinic.llm.support.columns import doc_id_sort_key, restore_input_columns
from afterclinic.llm.support.components import EDGE_SCHEMA, connected_components
from afterclinic.llm.support.repeats import report_duplicate_keys, shard_route
from afterclinic.llm.support.skew import join_salted, with_group_aggregates
from afterclinic.llm.support.tables import store
from afterclinic.llm.tiles import (
    LINKS_SCHEMA,
    CANDIDATES_SCHEMA,
    TILE_KEY,
    all_links,
    screen,
    spanning_links,
)
from afterclinic.operators.joins import join_lookup

# Fixed overhead added to each set's shingle count, to bound the number of small sets per strip.
_SET_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    A document's set contains its distinct word n-grams of length `shingle_words`, taken from the
    untruncated text with A-Z lowercased. A shorter text yields a single shingle. A text that is
    null or has no words yields an empty set, which matches nothing. Each input row is a separate
    document, even if its `doc_id` is null or duplicated, so duplicate rows match each other. Null
    IDs sort last. Other columns do not affect matching. Empty input produces empty results.

    Attributes:
        strip_weight: Approximate number of shingles on each side of a tile.
    """

    shingle_words: int = 5
    percent: int = 75
    strip_weight: int = 2**18
    chunk_bytes: int = CHUNK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent between 1 and 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's min ID)."""
        chunks = store_in_chunks(docs.select("doc_id", "text"), self.chunk_bytes)
        component_id = col("head.doc_id").alias("component_id")
        return self._classes(chunks).select("place.doc_id", "n_shingles", component_id)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest ID in each connected component, preserving all columns."""
        chunks = store_in_chunks(docs, self.chunk_bytes)
        duplicates = self._classes(chunks).filter(col("place.row") != col("head.row"))
        flagged = join_annotations(
            chunks, duplicates.select("place.row", lit(True).alias("copy")), "copy"
        )
        return restore_input_columns(flagged.filter(isnull("copy")))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets and the document-to-set mapping.

        Unlike `components`, this is inherently quadratic in the size of a near-duplicate cluster.

        Returns:
            The matching pairs (`left_id`, `right_id`, `jaccard`), with each set identified by its
            lowest document ID, and a mapping from each row's `doc_id` to its `set_id`.
        """
        chunks = store_in_chunks(docs.select("doc_id", "text"), self.chunk_bytes)
        documents, sets = self._describe(chunks)
        postings = self._seats(sets).withColumn("lead", col("probe"))
        edges = store(self._compare(chunks, sets, postings, all_links, LINKS_SCHEMA))
        for side in ("node", "other"):
            sort_keys = sets.select(
                col("node").alias(side), col("first").alias(f"{side}_place")
            )
            edges = join_salted(
                edges, sort_keys, [side], "other" if side == "node" else "node"
            )
        sort_key_cols = "node_place", "other_place"
        edges = edges.select(
            least(*sort_key_cols)["doc_id"].alias("left_id"),
            greatest(*sort_key_cols)["doc_id"].alias("right_id"),
            "jaccard",
        )
        members = _with_representative(
            documents, sets.withColumnRenamed("first", "head")
        )
        return edges, members.select("place.doc_id", col("head.doc_id").alias("set_id"))

    def _classes(self, chunks: DataFrame) -> DataFrame:
        """Assign each document to a connected component.

        The first pass compares each block with one strip of probes per band. This fully covers
        most blocks and connects the majority of a large near-duplicate cluster. Pairs within that
        component cannot change the result, so the second pass compares only the sets outside it
        with the rest of the block.

        Returns:
            Each document's sort key (`place`), `n_shingles`, and the sort key of its component's
            representative (`head`).
        """
        documents, sets = self._describe(chunks)
        postings = self._seats(sets)

        def find_edges(postings_with_leads: DataFrame) -> DataFrame:
            return self._compare(
                chunks, sets, postings_with_leads, spanning_links, EDGE_SCHEMA
            )

        num_strips = ceil(F.sum("weight") / self.strip_weight).alias("strips")
        large_bands = (
            postings.filter("probe")
            .groupBy("block", "band")
            .agg(num_strips)
            .filter("strips > 1")
        )
        strips_by_band = map_from_entries(collect_list(struct("band", "strips"))).alias(
            "strips"
        )
        large_blocks = store(large_bands.groupBy("block").agg(strips_by_band))
        in_first_strip = (
            zeroifnull(_node_bucket(try_element_at("strips", col("band")))) == 0
        )
        postings = join_lookup(
            postings, large_blocks, "block", "left", spread_by=["node"]
        )
        postings = postings.withColumn("lead", col("probe") & in_first_strip)
        labels = connected_components(find_edges(postings))

        if large_blocks.count():
            remaining = postings.filter(isnotnull("strips") & ~col("lead")).drop(
                "strips"
            )
            new_edges = store(
                find_edges(_assign_block_leads(store(_with_labels(remaining, labels))))
            )
            if new_edges.count():
                labels = connected_components(labels.union(new_edges))

        labeled_sets = store(
            _with_labels(sets.select("fingerprint", "first", "node"), labels)
        )
        representatives = with_group_aggregates(
            labeled_sets, ["label"], "node", [F.min("first").alias("head")]
        )
        return _with_representative(documents, representatives)

    def _describe(self, chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compute the size, fingerprint and blocks of each document and distinct matchable set."""
        route = shard_route(chunks)
        shingle_words = self.shingle_words
        percent = self.percent
        texts = select_texts(chunks)
        reports = report_duplicate_keys(
            texts, partial(shingles.owned_shingles, shingle_words), route
        )

        def compute_signatures(chunk: pa.Table, report: pa.Table) -> pa.Table:
            return shingles.compute_signatures(
                chunk, report, route, shingle_words, percent
            )

        cogrouped = texts.groupBy("chunk").cogroup(reports.groupBy("to"))
        documents = store(
            cogrouped.applyInArrow(compute_signatures, shingles.SIGNATURE_SCHEMA)
        )
        documents = documents.withColumn("place", doc_id_sort_key("doc_id", "row"))
        matchable = documents.filter(size("blocks") > 0)
        by_signature = matchable.groupBy(
            "fingerprint", "n_shingles", "blocks", "probed", "bitmap"
        )
        sets = by_signature.agg(F.min("place").alias("first")).withColumn(
            "node", col("first.row")
        )
        return documents, store(sets)

    def _seats(self, sets: DataFrame) -> DataFrame:
        """Return one posting per set and block. Matching sets are at most one size band apart."""
        band = floor(log("n_shingles") / math.log(100.001 / self.percent))
        return sets.withColumn("block", explode("blocks")).select(
            "node",
            "block",
            band.alias("band"),
            (col("n_shingles") + _SET_WEIGHT).alias("weight"),
            array_contains("probed", col("block")).alias("probe"),
        )

    def _compare(
        self,
        chunks: DataFrame,
        sets: DataFrame,
        postings: DataFrame,
        verify_pairs: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Filter pairs that include a `lead`, then run `verify_pairs` on each tile's candidates."""
        percent = self.percent
        tiles = self._tiles(sets, postings).groupBy(TILE_KEY)
        candidates = tiles.applyInArrow(
            lambda tile: screen(percent, tile), CANDIDATES_SCHEMA
        )
        tile_assignments = collect_list(struct(*TILE_KEY, "seat", "partners")).alias(
            "seats"
        )
        by_row = candidates.groupBy(col("node").alias("row")).agg(tile_assignments)
        texts = join_annotations(select_texts(chunks), by_row, "seats").filter(
            isnotnull("seats")
        )
        texts = texts.select(col("row").alias("node"), "seats", "text")
        shingled_schema = f"{texts.drop('text').schema.toDDL()}, shingles binary"
        shingled = texts.mapInArrow(
            partial(shingles.with_sets, self.shingle_words), shingled_schema
        )
        by_tile = shingled.select("node", "shingles", inline("seats")).groupBy(TILE_KEY)
        return by_tile.applyInArrow(lambda tile: verify_pairs(percent, tile), schema)

    def _tiles(self, sets: DataFrame, postings: DataFrame) -> DataFrame:
        """Assign sets to tiles, pairing each `lead` with every similarly sized set in its block."""
        with_grids = join_salted(
            postings, self._grids(postings), ["block", "band"], "node"
        )
        posting = struct(
            "block", col("band").alias("own_band"), "probe", "lead", "grids"
        )
        by_node = (
            with_grids.groupBy("node")
            .agg(collect_list(posting).alias("seats"))
            .join(sets, "node")
        )
        grid_members = by_node.select("*", inline("seats")).select("*", inline("grids"))
        # Include a set from a lower band than the grid's leads only if it is a non-lead probe.
        grid_members = grid_members.filter("band <= own_band OR (probe AND NOT lead)")

        stride = col("n_columns")
        column_index = _node_bucket(col("n_columns"))
        is_grid_lead = col("lead") & (col("band") == col("own_band"))
        row_start = _node_bucket(col("n_rows")) * stride
        row_tiles = when(
            is_grid_lead, sequence(row_start, row_start + stride - 1)
        ).otherwise(array())
        column_tiles = sequence(column_index, col("n_rows") * stride - 1, stride)

        def select_earlier_blocks(blocks_col: str) -> Column:
            return F.filter(blocks_col, lambda block: block < col("block")).alias(
                blocks_col
            )

        return grid_members.withColumn(
            "tile", explode(array_union(row_tiles, column_tiles))
        ).select(
            *TILE_KEY,
            "node",
            "n_shingles",
            "bitmap",
            "probe",
            "lead",
            select_earlier_blocks("blocks"),
            select_earlier_blocks("probed"),
            (
                is_grid_lead & col("tile").between(row_start, row_start + stride - 1)
            ).alias("left"),
            (col("tile") % stride == column_index).alias("right"),
        )

    def _grids(self, postings: DataFrame) -> DataFrame:
        """Return the tile grids for each block and band, including those of adjacent bands.

        A grid has one row per strip of a band's leads and one column per strip of their candidates.
        Texts that combine passages from many other texts co-occur in many blocks, so grids with
        the same sets in the same roles are deduplicated.
        """
        band_stats = postings.groupBy("block", "band").agg(
            count("*").alias("sets"),
            F.sum("weight").alias("weight"),
            F.sum(when(col("lead"), col("weight"))).alias("lead_weight"),
            struct(F.min("node"), bit_xor(xxhash64("node", "probe"))).alias("members"),
        )
        band_window = Window.partitionBy("block").orderBy("band").rangeBetween(-1, 1)
        grid = struct(
            "band",
            ceil(col("lead_weight") / self.strip_weight).alias("n_rows"),
            ceil(F.sum("weight").over(band_window) / self.strip_weight).alias(
                "n_columns"
            ),
        )
        has_pairs = isnotnull("lead_weight") & (F.sum("sets").over(band_window) > 1)
        member_hashes = collect_list("members").over(band_window)
        band_stats = band_stats.withColumns(
            {"grid": grid, "has_pairs": has_pairs, "around": member_hashes}
        )
        distinct_grids = (
            band_stats.filter("has_pairs")
            .groupBy("grid", "around")
            .agg(F.min("block").alias("block"))
        )
        bands = explode(sequence(col("grid.band") - 1, col("grid.band") + 1))
        by_band = distinct_grids.withColumn("band", bands).groupBy("block", "band")
        return by_band.agg(collect_list("grid").alias("grids"))


def _node_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("node"), num_buckets)


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _assign_block_leads(postings: DataFrame) -> DataFrame:
    """Mark as leads the sets outside each block's largest component, or its probes if fewer."""
    component_sizes = postings.groupBy("block", "label").agg(
        count("*").alias("sets"), count_if("probe").alias("probes")
    )
    largest = F.max(struct("sets", "label"))
    has_fewer_outside = F.sum("sets") - largest["sets"] < F.sum("probes")
    largest_labels = component_sizes.groupBy("block").agg(
        when(has_fewer_outside, largest["label"]).alias("bulk")
    )
    joined = join_salted(postings, largest_labels, ["block"], "node")
    return store(
        joined.withColumn("lead", coalesce(col("label") != col("bulk"), "probe"))
    )


def _with_representative(documents: DataFrame, representatives: DataFrame) -> DataFrame:
    representatives = representatives.select("fingerprint", "head")
    joined = join_salted(documents, representatives, ["fingerprint"], "row", "left")
    return joined.select("place", "n_shingles", coalesce("head", "place").alias("head"))
