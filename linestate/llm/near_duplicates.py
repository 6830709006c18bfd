"""Groups of near-duplicate documents, by b-bit MinHash with confirmation on full shingle sets.

Documents that share a band are candidates. Listing all their pairs would be quadratic in a large
group of copies, so links are sought in an order that skips pairs already known to be connected:

1. Documents with identical sets collapse to the one with the smallest id.
2. Each member of a band's bucket is compared with the bucket's smallest member, its pivot.
3. In buckets that still span several components, the members outside the largest component are
   compared with all members of other components.

A comparison first estimates the similarity from the packed signatures, and only documents that
pass get their texts fetched. Both steps work in tiles of bounded size and emit no pairs but the
links that join two components. No bucket is capped or skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.llm import arrays
from linestate.llm.minhash import MinHash, build_shingle_sets
from linestate.llm.runtime import (
    Batches,
    map_batches,
    map_partitions,
    hint_shuffle_hash,
    store,
    stores_only_result,
)
from linestate.llm.texts import deduplicate_documents, select_deduplicated_texts
from linestate.operators.graphs import connected_components
from linestate.operators.grouping import hash_salt, salted_left_join, with_group_totals

# One side of a tile holds about this many shingles, a document counting for 512 more than it has.
TILE_SHINGLES = 1 << 19
_DOCUMENT_WEIGHT = 512

_LINKS_PER_TASK = 1 << 20
_LINKS = "low long, high long"


def _compute_sketches(
    batch: pa.RecordBatch, shingle_words: int, minhash: MinHash
) -> pa.RecordBatch:
    sets = build_shingle_sets(batch["text"], shingle_words)
    minima = minhash.minima(sets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(members) for members in sets],
            "set_digest": [xxhash.xxh3_128_digest(members) for members in sets],
            "bands": arrays.matrix_to_list_array(minhash.band_keys(minima)),
            "signature": [
                signature.tobytes() for signature in minhash.signatures(minima)
            ],
        }
    )


def _build_edge_batch(
    low: np.ndarray | list[int], high: np.ndarray | list[int]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())}
    )


@dataclass(frozen=True)
class _TileComparator:
    """What is done within a tile: its probes are compared with its targets."""

    shingle_words: int
    threshold: Fraction
    minhash: MinHash

    def _candidates(self, tiles: pa.Array) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Each tile's rows, a probe in it, and the targets that its size and signature allow."""
        members = tiles.flatten()
        component, size, probes, is_probe, is_target = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("component", "n_shingles", "probes", "is_probe", "is_target")
        )
        packed, _ = arrays.flatten_bytes(members.field("signature"))
        signatures = packed.view(np.uint64).reshape(len(members), -1)
        least_estimate = self.minhash.least_estimate(float(self.threshold))
        least_size = -(-size * self.threshold.numerator // self.threshold.denominator)
        offsets = arrays.lengths_to_offsets(tiles.value_lengths()).tolist()
        tile_of = arrays.offsets_to_row_indices(offsets)
        for probe in np.flatnonzero(is_probe):
            tile = slice(offsets[tile_of[probe]], offsets[tile_of[probe] + 1])
            # Two members that both probe meet twice, and are compared once.
            is_open = is_target[tile] & (
                ~probes[tile] | (component[tile] > component[probe])
            )
            is_open &= (size[tile] >= least_size[probe]) & (
                size[probe] >= least_size[tile]
            )
            targets = tile.start + np.flatnonzero(is_open)
            if len(targets):
                estimates = self.minhash.estimate(
                    signatures[probe], signatures[targets]
                )
                if (estimates >= least_estimate).any():
                    yield tile, probe, targets[estimates >= least_estimate]

    def screen(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """The members that have a candidate in their tile."""
        members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
        has_candidate = np.zeros(len(members), bool)
        for _, probe, targets in self._candidates(tiles["members"]):
            has_candidate[probe] = has_candidate[targets] = True
        return members.filter(has_candidate)

    def _are_similar(self, own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(other) for other in others])
        shingles = np.concatenate(others)
        is_shared = own.take(np.searchsorted(own, shingles), mode="clip") == shingles
        shared = np.add.reduceat(is_shared, arrays.lengths_to_offsets(sizes)[:-1])
        union = len(own) + sizes - shared
        return shared * self.threshold.denominator >= union * self.threshold.numerator

    def confirm(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Links between components, as few as connect whatever the full sets connect."""
        members = tiles["members"].flatten()
        sets = build_shingle_sets(members.field("text"), self.shingle_words)
        component = members.field("component").to_numpy().copy()
        low = []
        high = []
        for tile, probe, targets in self._candidates(tiles["members"]):
            targets = targets[component[targets] != component[probe]]
            if len(targets):
                similar = self._are_similar(
                    sets[probe], [sets[target] for target in targets]
                )
                for other in set(component[targets[similar]].tolist()):
                    low.append(component[probe])
                    high.append(other)
                    component[tile][component[tile] == other] = component[probe]
        return _build_edge_batch(low, high)


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash a group's probes into row blocks and all its members into column blocks.

    A member goes to every tile of its row as a probe, and to every tile of its column as a target.
    """
    weight = F.col("n_shingles") + _DOCUMENT_WEIGHT
    blocks = {
        "rows": F.ceil(F.sum(F.when(F.col("probes"), weight)) / tile_shingles),
        "columns": F.ceil(F.sum(weight) / tile_shingles),
    }
    row, column = (F.pmod(F.xxhash64("doc_id"), F.col(name)) for name in blocks)

    def each(name: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(name) - 1)

    in_row = F.transform(each("columns"), lambda other: row * F.col("columns") + other)
    in_column = F.transform(
        each("rows"), lambda other: other * F.col("columns") + column
    )
    tiles = F.when(F.col("probes"), F.array_union(in_row, in_column)).otherwise(
        in_column
    )
    return (
        with_group_totals(members, "group", blocks, "doc_id")
        .withColumn("tile", F.explode(tiles))
        .withColumn("is_probe", F.col("probes") & (F.expr("tile div columns") == row))
        .withColumn("is_target", F.col("tile") % F.col("columns") == column)
        .drop(*blocks)
    )


def _group_by_tile(members: DataFrame) -> DataFrame:
    gathered = F.collect_list(F.struct(*members.columns)).alias("members")
    return members.groupBy("group", "tile").agg(gathered).select("members")


def _find_duplicate_edges(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    comparison: _TileComparator,
    tile_shingles: int,
) -> DataFrame:
    """Compare, in each ``group``, every member that ``probes`` with those of other components."""
    signed = members.join(
        sketches.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    tiled = _assign_tiles(store(signed, "group-members"), tile_shingles)
    fields = ", ".join(f"`{name}` {kind}" for name, kind in tiled.dtypes)
    screened = store(
        map_batches(_group_by_tile(tiled), comparison.screen, fields), "screened"
    )
    # Repeated signatures compress so well that their files look small enough for a broadcast.
    with_texts = screened.hint("merge").join(texts, "doc_id")
    return store(
        map_batches(_group_by_tile(with_texts), comparison.confirm, _LINKS), "links"
    )


def _select_candidate_texts(texts: DataFrame, followers: DataFrame) -> DataFrame:
    """The texts of the documents that share a bucket, so that the corpus is shuffled only once."""
    candidates = followers.select(
        F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    return store(
        texts.join(hint_shuffle_hash(candidates), "doc_id", "left_semi"),
        "candidate-texts",
    )


def _contract_edges(batches: Batches) -> Batches:
    """Replace a task's links by a star around the smallest node of each of their components."""
    ends = [np.stack([batch["low"], batch["high"]]) for batch in batches]
    nodes, ends = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *ends]), return_inverse=True
    )
    root = np.arange(len(nodes))
    ends = ends.reshape(2, -1)
    while (root[ends[0]] != root[ends[1]]).any():
        np.minimum.at(root, root[ends].max(axis=0), root[ends].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    yield _build_edge_batch(nodes[root[is_leaf]], nodes[is_leaf])


def _find_components(links: DataFrame) -> DataFrame:
    """Each linked ``doc_id`` but the smallest, and its ``component``.

    Contracting bounded shares of the links first saves most passes of the distributed search.
    """
    shares = links.repartition(1 + links.count() // _LINKS_PER_TASK)
    stars = map_partitions(shares, _contract_edges, _LINKS)
    return connected_components(stars, "low", "high").withColumnRenamed(
        "node", "doc_id"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    found = rows.join(components, "doc_id", "left")
    return found.withColumn("component", F.coalesce("component", "doc_id"))


def _build_pivot_groups(followers: DataFrame) -> DataFrame:
    """For each pivot, itself as the probe and the other members of all its buckets."""
    both = F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    members = followers.select(F.col("pivot").alias("group"), both).distinct()
    is_pivot = F.col("doc_id") == F.col("group")
    return members.withColumns({"component": F.col("doc_id"), "probes": is_pivot})


def _find_unresolved_groups(followers: DataFrame, components: DataFrame) -> DataFrame:
    """The buckets with several components; members outside the largest one probe."""
    members = followers.filter("members > 2").select(
        F.col("bucket").alias("group"), "doc_id"
    )
    members = store(_with_component(members, components), "bucket-components")
    largest = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    found = salted_left_join(members, largest, "group", salt=hash_salt("doc_id", 64))
    probes = (F.col("component") != F.col("largest.component")).alias("probes")
    return found.filter("parts > 1").select(*members.columns, probes)


@stores_only_result
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Each ``doc_id`` with ``n_shingles``, its ``component_id``, and whether it is ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets is ``threshold`` or
    more. A component is all that links reach, and is named after its smallest id, which is kept.
    ``tile_shingles`` bounds the memory of a task and has no effect on the result.

    A text that is null or has no words has an empty set and is linked with nothing. Rows without
    an id are left out; of rows that share one, the greatest text counts. Other columns are ignored,
    texts of any length count whole, and an empty table gives no rows.
    """
    comparison = _TileComparator(
        shingle_words, Fraction(threshold).limit_denominator(10**6), minhash
    )
    texts = select_deduplicated_texts(docs)
    sketches = map_batches(
        texts,
        lambda batch: _compute_sketches(batch, shingle_words, minhash),
        "doc_id long, n_shingles long, set_digest binary, bands array<long>, signature binary",
    )
    sketches = store(sketches, "sketches")

    def follow(rows: DataFrame, key: str) -> DataFrame:
        totals = {"pivot": F.min("doc_id"), "members": F.count("*")}
        shared = with_group_totals(rows, key, totals, "doc_id", having="members > 1")
        return store(shared.filter("doc_id != pivot"), "followers")

    worded = sketches.filter("n_shingles > 0")
    copies = follow(worded.select("doc_id", "set_digest"), "set_digest")
    originals = worded.join(copies, "doc_id", "left_anti")
    followers = follow(
        originals.select("doc_id", F.explode("bands").alias("bucket")), "bucket"
    )
    candidate_texts = _select_candidate_texts(texts, followers)

    def links_in(groups: DataFrame) -> DataFrame:
        return _find_duplicate_edges(
            groups, sketches, candidate_texts, comparison, tile_shingles
        )

    components = _find_components(links_in(_build_pivot_groups(followers)))
    further = links_in(_find_unresolved_groups(followers, components))
    components = _find_components(
        further.union(components.select("component", "doc_id"))
    )

    documents = sketches.join(
        copies.select("doc_id", "pivot"), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("pivot", "doc_id").alias("original"))
    by_original = components.withColumnRenamed("doc_id", "original")
    found = salted_left_join(
        documents, by_original, "original", salt=hash_salt("doc_id")
    )
    component = F.coalesce("component", "original")
    kept = (component == F.col("doc_id")).alias("kept")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), kept)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows that ``near_duplicate_groups`` keeps, one per id, with all their columns."""
    kept = (
        near_duplicate_groups(docs, shingle_words, threshold)
        .filter("kept")
        .select("doc_id")
    )
    return deduplicate_documents(docs).join(
        hint_shuffle_hash(kept), "doc_id", "left_semi"
    )
