"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets before making any comparisons.
2. Index each set by its terms, the (coordinate, value) pairs. Two sets can reach the required number of collisions only
   if their prefixes (their rarest terms) overlap, so prefix filtering skips the long posting lists of boilerplate.
3. Combine prefix posting lists with the same leader into a candidate group of distinct documents. Each task merges its
   lists, counts collisions, verifies candidates on the full sets and emits one edge per document rather than all pairs.
4. Split groups that are too large for one task into chunks. Comparing each chunk with the leader and part of the next
   chunk connects a large cluster of near duplicates in linear time. Only documents outside that core component are
   then compared with every chunk. The documents compared together in one task form a tile.
5. If many documents are outside the core, as with a common template, first prune those that have too many unique
   shingles to reach the similarity threshold.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.batches import map_batch_slices
from loanlens.llm.components import EDGE_SCHEMA, connected_components, with_components
from loanlens.llm.lookups import skew_join, prefilter_by_keys, anti_join
from loanlens.llm.signatures import MinHashConfig
from loanlens.workspace import Stage, stage, staging

CHUNK_SHINGLES = 200_000
# Minimum average number of documents per chunk, regardless of text length. Smaller chunks would only add more tiles.
MIN_CHUNK_DOCUMENTS = 2
# Fixed per-document overhead, added to the shingle count when sizing chunks.
DOCUMENT_WEIGHT = 200
# A group of up to WHOLE_CHUNKS chunks is a single tile. In larger groups, one in MEMBERS_PER_BRIDGE members is
# assigned to two adjacent tiles.
WHOLE_CHUNKS, MEMBERS_PER_BRIDGE = 2, 4
# Above this many non-core chunks, counting every shingle once is cheaper than replicating each chunk to all of them.
LARGE_GROUP_CHUNKS = 8


def find_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    text_col: str = "text",
    id_col: str = "doc_id",
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component. Text is split on ASCII whitespace, and only A-Z is
    lowercased. A text shorter than the shingle size yields one shingle. Null or blank texts yield none and never match.
    Rows with a null id never match and are kept. Rows that share an id are treated as one document with the edges of
    all its texts. Long texts are not truncated, and other columns are ignored. Runs eagerly and materializes the result.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
    )
    max_doc_weight = math.ceil(chunk_shingles / MIN_CHUNK_DOCUMENTS)
    with staging(docs.sparkSession) as keep:
        signatures = keep(
            map_batch_slices(
                texts,
                method.sign,
                "doc_id long, n_shingles long, digest binary, terms array<long>",
            )
        )
        valid_signatures = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = keep(
            valid_signatures.groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("size"),
                F.least(
                    F.min("n_shingles") + DOCUMENT_WEIGHT, F.lit(max_doc_weight)
                ).alias("weight"),
                F.first("terms").alias("terms"),
            )
            .withColumn("set_no", F.monotonically_increasing_id())
        )
        duplicate_sets = distinct_sets.where("size > 1").select(
            "digest", "size", F.col("doc_id").alias("root")
        )
        exact_edges = skew_join(
            valid_signatures.select("digest", F.col("doc_id").alias("node")),
            duplicate_sets,
            "digest",
            sizes=duplicate_sets,
        )

        members = keep(
            _build_candidate_groups(
                _shared_prefix_terms(distinct_sets, method, keep), keep
            )
        )
        n_chunks = _chunk_count(F.col("total_weight"), chunk_shingles)
        edges = _link_tiles(
            keep(_tile_adjacent_chunks(members, n_chunks)), texts, method
        )
        components = connected_components(
            edges.unionByName(exact_edges.select("node", "root"))
        )

        large_groups = members.where(n_chunks > WHOLE_CHUNKS).drop("total_weight")
        if not large_groups.isEmpty():
            large_groups = keep(
                with_components(large_groups, components, "doc_id").withColumnRenamed(
                    "component_id", "node"
                )
            )
            unresolved = _with_core_components(large_groups, keep)
            if not unresolved.where(
                F.col("outer_weight") > LARGE_GROUP_CHUNKS * chunk_shingles
            ).isEmpty():
                unresolved = _with_core_components(
                    keep(
                        _prune_by_jaccard_bound(
                            large_groups, signatures, texts, method, keep
                        )
                    ),
                    keep,
                )
            edges = _link_tiles(
                keep(_tile_non_core_members(unresolved, chunk_shingles)), texts, method
            )
            components = connected_components(components.unionByName(edges))
        return stage(
            with_components(
                signatures.select("doc_id", "n_shingles"), components, "doc_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, method, text_col, id_col)
        .where("NOT kept")
        .select(F.col("doc_id").alias(id_col))
    )
    return anti_join(docs, duplicate_ids, id_col)


def _shared_prefix_terms(
    distinct_sets: DataFrame, method: MinHashConfig, keep: Stage
) -> DataFrame:
    """Return each set's prefix terms that also occur in other sets. Terms unique to a set fill its prefix first."""
    postings = distinct_sets.select("set_no", F.explode("terms").alias("term"))
    shared_terms = keep(
        postings.groupBy("term").agg(F.count("*").alias("size")).where("size > 1")
    )
    n_unique_terms = method.coordinates - F.size("rarest_first")
    prefixes = (
        skew_join(postings, shared_terms, "term", sizes=shared_terms)
        .groupBy("set_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "term"))).alias("rarest_first")
        )
        .where(n_unique_terms < method.prefix_length)
        .join(distinct_sets.select("set_no", "doc_id", "weight"), "set_no")
        .select(
            "doc_id",
            "weight",
            F.struct(n_unique_terms.alias("own_terms"), "doc_id").alias("rank"),
            F.explode(
                F.slice("rarest_first.term", 1, method.prefix_length - n_unique_terms)
            ).alias("term"),
        )
    )
    return keep(prefixes)


def _build_candidate_groups(prefixes: DataFrame, keep: Stage) -> DataFrame:
    """Group documents by the leaders of their posting lists, with one row per leader and document.

    A list's leader is the member with the fewest unique terms, which keeps the number of groups small.
    """
    term_stats = prefixes.groupBy("term").agg(
        F.min("rank")["doc_id"].alias("leader"), F.count("*").alias("size")
    )
    term_leaders = keep(term_stats.where("size > 1"))
    members = keep(
        skew_join(prefixes, term_leaders, "term", sizes=term_leaders)
        .select("leader", "doc_id", "weight")
        .distinct()
    )
    group_totals = keep(
        members.groupBy("leader").agg(
            F.count("*").alias("size"), F.sum("weight").alias("total_weight")
        )
    )
    return skew_join(members, group_totals, "leader", sizes=group_totals).drop("size")


def _tile_adjacent_chunks(members: DataFrame, n_chunks: Column) -> DataFrame:
    """Assign members to tiles: either an entire small group, or one chunk plus the leader and part of the next chunk."""
    n_tiles = F.when(n_chunks > WHOLE_CHUNKS, n_chunks).otherwise(1)
    chunk = F.pmod(F.xxhash64("doc_id"), n_tiles)
    is_bridge = F.pmod(F.hash("doc_id"), MEMBERS_PER_BRIDGE) == 0
    member_tiles = F.sequence(
        F.greatest(chunk - is_bridge.cast("int"), F.lit(0)), chunk
    )
    tiles = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), n_tiles - 1)
    ).otherwise(member_tiles)
    assignments = members.withColumn("chunk", F.explode(tiles))
    return assignments.select(
        "doc_id",
        F.col("doc_id").alias("node"),
        F.struct("leader", "chunk").alias("tile"),
    )


def _with_core_components(members: DataFrame, keep: Stage) -> DataFrame:
    """Filter to groups with multiple components, adding the core (highest-weight) component and the non-core weight."""
    cores = keep(
        members.groupBy("leader", "node")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("size"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("weight", "node")).alias("core"),
            (F.sum("weight") - F.max("weight")).alias("outer_weight"),
            F.sum("size").alias("size"),
        )
    )
    return skew_join(members, cores, "leader", sizes=cores).where("outer_weight > 0")


def _prune_by_jaccard_bound(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    method: MinHashConfig,
    keep: Stage,
) -> DataFrame:
    """Drop members that cannot reach the Jaccard threshold, using an exact bound.

    Shingles unique to one member can only increase the union. A set with ``n_unique`` of them can only match sets of at
    most ``(size - n_unique) / threshold - n_unique`` shingles (its ``reach``). The smaller set of a matching pair always
    satisfies its own bound, so a member whose bound is below the smallest such set in its group has no match there.
    """

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = method.sets(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(shingle_sets.owners),
                "shingle": shingle_sets.values.view(np.int64),
            }
        )

    doc_ids = keep(members.select("doc_id").distinct())
    unique_shingles = (
        map_batch_slices(
            prefilter_by_keys(texts, doc_ids, "doc_id").join(doc_ids, "doc_id"),
            explode_shingles,
            "doc_id long, shingle long",
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
    )
    # Texts that share a doc_id are indistinguishable here, so none of their shingles count as unique.
    n_unique = F.when(F.count("n_shingles") == 1, F.count("shingle")).otherwise(0)
    size_bounds = (
        signatures.select("doc_id", "n_shingles")
        .unionByName(unique_shingles, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.min("n_shingles").alias("n_shingles"),
            (
                F.round((F.max("n_shingles") - n_unique) / method.threshold) - n_unique
            ).alias("reach"),
        )
    )
    member_bounds = keep(members.join(size_bounds, "doc_id"))
    min_size = F.min(F.when(F.col("n_shingles") <= F.col("reach"), F.col("n_shingles")))
    group_limits = keep(
        member_bounds.groupBy("leader").agg(
            min_size.alias("smallest"), F.count("*").alias("size")
        )
    )
    return (
        skew_join(member_bounds, group_limits, "leader", sizes=group_limits)
        .where("smallest <= reach")
        .select(members.columns)
    )


def _tile_non_core_members(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Assign members to tiles so that each non-core member is compared with every other member of its group."""
    in_core = F.col("node") == F.col("core.node")
    doc_hash = F.xxhash64("doc_id")
    n_outer_chunks, n_core_chunks = (
        _chunk_count(F.col(weight), chunk_shingles)
        for weight in ("outer_weight", "core.weight")
    )
    chunk = F.when(in_core, n_outer_chunks + F.pmod(doc_hash, n_core_chunks)).otherwise(
        F.pmod(doc_hash, n_outer_chunks)
    )
    paired_chunks = F.sequence(
        F.lit(0),
        F.when(in_core, n_outer_chunks).otherwise(n_outer_chunks + n_core_chunks) - 1,
    )
    tile = F.struct(
        "leader",
        F.least(chunk, "other").alias("chunk"),
        F.greatest(chunk, "other").alias("other"),
    )
    return members.withColumn("other", F.explode(paired_chunks)).select(
        "doc_id", "node", tile.alias("tile")
    )


def _link_tiles(tiles: DataFrame, texts: DataFrame, method: MinHashConfig) -> DataFrame:
    tile_texts = prefilter_by_keys(texts, tiles, "doc_id").join(tiles, "doc_id")
    return tile_texts.groupBy("tile").applyInArrow(
        lambda docs: method.link(docs), EDGE_SCHEMA
    )


def _chunk_count(weight: Column, chunk_shingles: int) -> Column:
    return F.ceil(weight / chunk_shingles)
