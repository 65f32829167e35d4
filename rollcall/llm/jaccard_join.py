"""Exact Jaccard similarity self-join on word shingles using vertical partitioning.

Implements the method of Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data
Analytics" (2017). Shingles are globally ordered from rare to common, and the ordering is partitioned
into fragments. Each document is split into one segment per fragment, so no shingle is replicated. The
overlap of two documents is computed independently in each fragment, then summed per pair.

Candidate pairs are pruned with filters that produce no false negatives:

- documents with identical sets are deduplicated to one representative before the join;
- a set is dropped if too many of its shingles occur in no other set;
- two documents must share a shingle early in the ordering, and have enough shingles after it (the prefix
  and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008);
- the Hamming distance between their signatures, which hold one parity bit per hash bucket, must not
  exceed the allowed symmetric difference of the sets (Sandes et al., "Bitmap Filter", 2020).

Shingles are compared as 64-bit hashes, and whole sets as 128-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rollcall.llm.batches import (
    to_list_array,
    map_text_batches,
    sizes_to_offsets,
    run_starts,
)
from rollcall.llm.frames import (
    join_with_auto_broadcast,
    keep_ids,
    compute_num_partitions,
    select_document_texts,
)
from rollcall.llm.words import compute_shingle_sets
from rollcall.operators.graphs import with_connected_component
from rollcall.operators.lookups import lookup
from rollcall.session import materialize, passing_table
from rollcall.tasks import Columns, columns_of, map_groups

# Shingles are ordered by log2 frequency bucket, then by hash. Each bucket is split into 2^FRAGMENT_BITS fragments.
FRAGMENT_BITS = 1

# Fraction of hashes screened for exclusive shingles, as a multiple of the exclusive fraction a matching document may have.
SCREEN_FACTOR = 2.0
SHINGLES_PER_SCREEN_TASK = 2_000_000

# Compare all remaining pairs once there are at most this many per prefix entry.
PAIRS_PER_ENTRY = 100
ENTRIES_PER_BLOCK = 2000

SIGNATURE_LONGS = 16


class JaccardJoin:
    """Find document pairs whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains the
    distinct n-grams of ``words`` words in its full text, or a single shingle if it has fewer words.
    Null texts and texts without words have an empty set and never match. Empty input returns no rows,
    and extra columns are ignored. Documents with a null id are dropped, and duplicate ids are resolved
    by keeping the greatest text.

    Attributes:
        members: One row per document with ``doc_id``, ``n_shingles`` and ``representative``, the minimum
            id with an identical set, or the document's own id if its set is empty.
    """

    def __init__(self, docs: DataFrame, words: int = 5, percent: int = 80):
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 100 percent."
            )
        self._percent = percent
        docs = select_document_texts(docs)
        set_summaries = materialize(_summarize_shingle_sets(docs, words))
        self.members = set_summaries.drop("owner")

        representatives = set_summaries.filter(
            "doc_id = representative AND n_shingles > 0"
        )
        exclusive_counts = _count_exclusive_shingles(
            docs,
            words,
            min(1.0, SCREEN_FACTOR * (100 - percent) / 100),
            representatives,
        )
        # If two sets collide on the 64-bit digest, its count cannot be attributed to either set.
        unambiguous_count = F.when(
            F.count("*").over(Window.partitionBy("owner")) == 1, F.col("own")
        )
        screened = representatives.join(exclusive_counts, "owner", "left").withColumn(
            "own", F.zeroifnull(unambiguous_count)
        )
        is_candidate = self._reaches(
            F.col("n_shingles") - F.col("own"), F.col("n_shingles")
        )
        candidate_docs = keep_ids(docs, screened.filter(is_candidate).select("doc_id"))

        with passing_table(_compute_shingles(candidate_docs, words)) as shingles:
            self._signatures = materialize(shingles.select("doc_id", "signature"))
            self._segments = materialize(
                _segments(shingles).filter(
                    self._reaches(F.col("shared"), F.col("size"))
                )
            )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives, with ``left_id < right_id``, and their ``similarity``.

        A large cluster of near-duplicates produces many pairs. ``components`` avoids computing most of them.
        """
        return self._verified(
            self._open_pairs(materialize(self._unsettled(self._prefix_entries())))
        )

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        Documents that are already connected need not be compared. Documents sharing a shingle are therefore
        first compared with a single anchor, which connects a cluster of near-duplicates in a linear number
        of comparisons. This repeats while it prunes enough pairs, and then all remaining pairs that could
        merge two components are compared.
        """
        entries = self._prefix_entries().withColumn("is_outsider", F.lit(True))
        labels = self._segments.select(
            "doc_id", F.col("doc_id").alias("component")
        ).distinct()
        prev_n_pairs = float("inf")
        while True:
            anchors = _select_anchors(entries)
            labels = _merge_components(
                labels, self._verified(self._pairs(entries, anchors, ["shingle"]))
            )
            entries = materialize(
                self._unsettled(
                    join_with_auto_broadcast(
                        entries.drop("component"), labels, ["doc_id"]
                    )
                )
            )
            n_entries, n_pairs = entries.agg(
                F.count("*"), F.sum(F.when(F.col("is_outsider"), F.col("listed")))
            ).first()
            if (
                not n_entries
                or n_pairs <= PAIRS_PER_ENTRY * n_entries
                or 2 * n_pairs > prev_n_pairs
            ):
                break
            prev_n_pairs = n_pairs
            entries = lookup(
                entries,
                anchors.select("shingle", "doc_id"),
                ["shingle", "doc_id"],
                "anti",
            )
        if n_entries:
            labels = _merge_components(
                labels, self._verified(self._open_pairs(entries))
            )

        labelled = lookup(
            self.members, labels.toDF("representative", "component"), ["representative"]
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "representative").alias("component_id"),
        )

    def _reaches(self, overlap: Column, union: Column) -> Column:
        return 100 * overlap >= self._percent * union

    def _prefix_entries(self) -> DataFrame:
        """Build the prefix index: one row per document and shingle that could be its first in common with a match.

        ``rest`` is the number of the document's shingles from that shingle to the end of the global ordering.
        """
        min_overlap = F.ceil(F.col("size") * self._percent / 100)
        prefix_segments = self._segments.filter(F.col("rest") >= min_overlap)
        prefix = F.slice("shingles", 1, (F.col("rest") - min_overlap + 1).cast("int"))
        entries = prefix_segments.select(
            "doc_id", "size", "rest", F.posexplode(prefix).alias("place", "shingle")
        )
        suffix_length = (F.col("rest") - F.col("place")).alias("rest")
        return entries.select(
            "shingle",
            "doc_id",
            "size",
            suffix_length,
            F.col("doc_id").alias("component"),
        )

    def _pairs(
        self,
        entries: DataFrame,
        other_entries: DataFrame,
        join_keys: list[str],
        *overlap_bounds: Column,
    ) -> DataFrame:
        """Return cross-component pairs that could match if a shared prefix shingle is their first in common."""
        is_candidate = F.col("component") != F.col("other.component")
        for overlap in (F.least("rest", "other.rest"), *overlap_bounds):
            is_candidate &= self._reaches(
                overlap, F.col("size") + F.col("other.size") - overlap
            )
        other = F.struct(
            *[name for name in other_entries.columns if name not in join_keys]
        ).alias("other")
        joined = lookup(
            entries,
            other_entries.select(*join_keys, other),
            join_keys,
            "inner",
            is_candidate,
        )
        id_cols = ["doc_id", "other.doc_id"]
        return joined.select(
            F.least(*id_cols).alias("left_id"), F.greatest(*id_cols).alias("right_id")
        ).distinct()

    def _open_pairs(self, unresolved_entries: DataFrame) -> DataFrame:
        """Return all remaining candidate pairs, salting long posting lists and replicating ``is_outsider`` rows to each block."""
        entries = lookup(unresolved_entries, self._signatures, ["doc_id"], "inner")
        n_blocks = F.ceil(F.col("listed") / ENTRIES_PER_BLOCK)
        salted = entries.withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks))
        replicated = entries.filter("is_outsider").withColumn(
            "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )

        signature = F.col("signature")
        other_signature = F.col("other.signature")
        hamming_distance = sum(
            F.bit_count(signature[i].bitwiseXOR(other_signature[i]))
            for i in range(SIGNATURE_LONGS)
        )
        max_overlap = (F.col("size") + F.col("other.size") - hamming_distance) / 2
        return self._pairs(salted, replicated, ["shingle", "block"], max_overlap)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the similarity threshold."""
        pairs = materialize(pairs)
        segments = keep_ids(
            self._segments,
            pairs.select(F.explode(F.array(*pairs.columns)).alias("doc_id")).distinct(),
        )

        def alias_segments(side: str) -> DataFrame:
            segment = F.struct("size", "shingles").alias(side)
            return segments.select(
                "fragment", F.col("doc_id").alias(f"{side}_id"), segment
            )

        with_left = lookup(pairs, alias_segments("left"), ["left_id"], "inner")
        joined = lookup(
            with_left, alias_segments("right"), ["fragment", "right_id"], "inner"
        )
        fragment_overlap = F.size(F.array_intersect("left.shingles", "right.shingles"))
        combined_size = (F.col("left.size") + F.col("right.size")).alias("sizes")
        pair_overlaps = joined.groupBy("left_id", "right_id", combined_size).agg(
            F.sum(fragment_overlap).alias("overlap")
        )
        overlap = F.col("overlap")
        union = F.col("sizes") - F.col("overlap")
        return pair_overlaps.filter(self._reaches(overlap, union)).select(
            *pairs.columns, (overlap / union).alias("similarity")
        )

    def _unsettled(self, entries: DataFrame) -> DataFrame:
        """Return the prefix entries that could still merge two components.

        For each shingle, ``is_outsider`` flags entries outside its largest component. Every remaining
        candidate pair includes such an entry. ``listed`` is the length of the shingle's posting list.
        """
        entries = entries.drop("listed", "is_outsider")
        component_stats = entries.groupBy("shingle", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.max_by("component", F.struct("n", "component")).alias("largest"),
            F.sum("n").alias("listed"),
            F.min("size").alias("least_size"),
            F.count("*").alias("components"),
        )
        is_candidate = self._reaches(
            F.col("rest"), F.col("size") + F.col("least_size") - F.col("rest")
        )
        unresolved = lookup(
            entries,
            shingle_stats.filter("components > 1"),
            ["shingle"],
            "inner",
            is_candidate,
        )
        return unresolved.select(
            *entries.columns,
            "listed",
            (F.col("component") != F.col("largest")).alias("is_outsider"),
        )


def _summarize_shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Return ``n_shingles``, ``representative`` and ``owner`` (a 64-bit digest of the set) for each ``doc_id``."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], words)
        return batch["doc_id"], *columns_of(
            (len(shingles), xxh3_128_digest(shingles), _hash_shingle_set(shingles))
            for shingles in shingle_sets
        )

    summaries = materialize(
        map_text_batches(
            docs,
            summarize_batch,
            "doc_id long, n_shingles long, digest binary, owner long",
        )
    )
    representatives = (
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    members = lookup(summaries, representatives.filter("n > 1"), ["digest"])
    return members.select(
        "doc_id",
        "n_shingles",
        F.coalesce("first", "doc_id").alias("representative"),
        "owner",
    )


def _hash_shingle_set(shingles: np.ndarray) -> int:
    return xxh3_64_intdigest(shingles) - 2**63


def _count_exclusive_shingles(
    docs: DataFrame, words: int, sample_fraction: float, representatives: DataFrame
) -> DataFrame:
    """Return ``own`` for each ``owner``: a lower bound on the number of its shingles that occur in no other set.

    The first ``sample_fraction`` of the hash space is range-partitioned, and each task finds the shingles
    with a single owner in its range. A batch emits each shingle at most twice, however many sets contain
    it, and truncates it to 32 bits: a collision can only lower the bound. The counts are then partitioned
    by owner across the same number of tasks and summed.
    """
    spark = docs.sparkSession
    (expected_shingles,) = representatives.agg(
        F.sum("n_shingles") * sample_fraction
    ).first()
    n_tasks = compute_num_partitions(spark, expected_shingles, SHINGLES_PER_SCREEN_TASK)
    range_width = np.uint64(max(1, int(sample_fraction * 2**63) // n_tasks))

    def partition_shingles(batch: pa.RecordBatch) -> Columns:
        sets_by_owner = {
            _hash_shingle_set(shingles): shingles
            for shingles in compute_shingle_sets(batch["text"], words)
        }
        shingles = np.concatenate(list(sets_by_owner.values())) >> np.uint64(1)
        owners = np.repeat(
            list(sets_by_owner),
            [len(shingle_set) for shingle_set in sets_by_owner.values()],
        )
        indices = np.flatnonzero(shingles < range_width * np.uint64(n_tasks))
        indices = indices[np.argsort(shingles[indices])]
        indices = np.sort(
            np.delete(
                indices,
                2 + np.flatnonzero(shingles[indices[2:]] == shingles[indices[:-2]]),
            )
        )
        return _group_values_by_task(
            shingles[indices] // range_width,
            shingles[indices].astype(np.int32),
            owners[indices],
        )

    def count_exclusive(group: pa.Table) -> Columns:
        short_hashes, owners = _flatten_task_values(group)
        order = np.argsort(short_hashes)
        owners = owners[order]
        starts = run_starts(short_hashes[order])
        has_one_owner = np.minimum.reduceat(owners, starts) == np.maximum.reduceat(
            owners, starts
        )
        owners, counts = np.unique(owners[starts[has_one_owner]], return_counts=True)
        return _group_values_by_task(owners % n_tasks, owners, counts)

    def sum_counts(group: pa.Table) -> Columns:
        owners, counts = _flatten_task_values(group)
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return owners, np.bincount(owner_indices, counts).astype(np.int64)

    n_partitions = min(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    partitioned = map_text_batches(
        docs, partition_shingles, "task int, tags array<int>, owners array<long>"
    ).repartitionById(n_partitions, "task")
    partial_counts = map_groups(
        partitioned,
        "task",
        count_exclusive,
        "task int, owners array<long>, counts array<int>",
    )
    return map_groups(
        partial_counts.repartitionById(n_partitions, "task"),
        "task",
        sum_counts,
        "owner long, own long",
    )


def _group_values_by_task(task_ids: np.ndarray, *columns: np.ndarray) -> Columns:
    """Group values into one row of arrays per task, which shuffles much faster than one row per value."""
    order = np.argsort(task_ids, kind="stable")
    offsets = [*run_starts(task_ids[order]), len(order)]
    return task_ids[order][offsets[:-1]], *(
        to_list_array(column[order], offsets) for column in columns
    )


def _flatten_task_values(group: pa.Table) -> list[np.ndarray]:
    return [
        column.combine_chunks().flatten().to_numpy() for column in group.columns[1:]
    ]


def _compute_shingles(docs: DataFrame, words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch["text"], words)
        sizes = [len(shingles) for shingles in shingle_sets]
        shingles = to_list_array(
            np.concatenate(shingle_sets).view(np.int64), sizes_to_offsets(sizes)
        )
        return (
            batch["doc_id"],
            sizes,
            shingles,
            list(map(_compute_signature, shingle_sets)),
        )

    return map_text_batches(
        docs,
        shingle_batch,
        "doc_id long, size long, shingles array<long>, signature array<long>",
    )


def _compute_signature(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * SIGNATURE_LONGS
    return np.packbits(
        np.bincount(shingles.view(np.int64) % n_bits, minlength=n_bits) & 1
    ).view(np.int64)


def _segments(shingle_sets: DataFrame) -> DataFrame:
    """Return, for each ``doc_id`` and ``fragment``, the sorted ``shingles`` that also occur in another document.

    ``size`` is the size of the full set, ``shared`` is the shingle count across all of the document's
    segments, and ``rest`` is the count in this and all later segments.
    """
    doc_shingles = shingle_sets.select("doc_id", F.explode("shingles").alias("shingle"))
    frequency_bucket = F.floor(F.log2("count")).cast("int")
    fragment = F.shiftleft(frequency_bucket, FRAGMENT_BITS) + F.shiftright(
        "shingle", 64 - FRAGMENT_BITS
    ).cast("int")
    shingle_fragments = (
        doc_shingles.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", fragment.alias("fragment"))
    )

    with_fragment = lookup(
        doc_shingles, shingle_fragments, ["shingle"], "inner"
    ).repartition("doc_id")
    segments = with_fragment.groupBy("doc_id", "fragment").agg(
        F.sort_array(F.collect_list("shingle")).alias("shingles")
    )
    doc_window = Window.partitionBy("doc_id")
    n_shingles = F.sum(F.size("shingles"))
    suffix_window = doc_window.orderBy(F.desc("fragment"))
    with_counts = segments.withColumns(
        {"shared": n_shingles.over(doc_window), "rest": n_shingles.over(suffix_window)}
    )
    return join_with_auto_broadcast(
        with_counts, shingle_sets.select("doc_id", "size"), ["doc_id"]
    )


def _select_anchors(entries: DataFrame) -> DataFrame:
    """For each shingle, select the likely original: the ``is_outsider`` entry with the lowest fraction of rarer shingles."""
    rank_key = F.struct(F.col("rest") / F.col("size"), "doc_id")
    anchor = F.max_by(F.struct("doc_id", "size", "rest", "component"), rank_key).alias(
        "anchor"
    )
    return (
        entries.filter("is_outsider")
        .groupBy("shingle")
        .agg(anchor)
        .select("shingle", "anchor.*")
    )


def _merge_components(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``new_edges``."""
    edges = labels.union(new_edges.select("left_id", "right_id"))
    return materialize(
        with_connected_component(labels.select("doc_id"), "doc_id", edges, "component")
    )
