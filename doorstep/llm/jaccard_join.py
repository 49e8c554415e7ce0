"""Near-duplicate detection using an exact, size-aware Jaccard similarity join on word shingles.

Similar sets share two of their rarest shingles (see ``shingles.py``), so the problem reduces to an
overlap join on those prefixes. The join is split by prefix size (Deng, Tao and Li, 2018): small
prefixes enumerate their 2-subsets and join on them, while large prefixes scan the inverted lists of
their shingles. The size boundary minimises the estimated cost. Every candidate pair is verified
against the full sets.

Groups are computed without enumerating all their pairs. Identical texts are deduplicated first.
Each member of an inverted list is then compared with that list's leader, which connects most of a
large group. A final exhaustive pass compares only sets in different components, so no link between
groups is missed.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from doorstep.llm.frames import coalesce_to_empty, unique_column_name
from doorstep.llm.shingles import BLOCK_BYTES, build_ordered_shingle_sets
from doorstep.operators.components import connected_components
from doorstep.scratch import materialize, materialize_steps

# Relative cost: a subset adds a row to several shuffles; a scanned posting is one join comparison.
_POSTINGS_PER_SUBSET = 32
# Longer prefixes always scan. This caps the subsets per set and the rows in the cost estimate.
_MAX_ENUMERATED_LENGTH = 128


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **tuning: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and the ``component_id`` of its group.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``threshold``. A group is a connected component, identified by its smallest ``doc_id``.

    A null, empty or blank text has no shingles and forms its own group. Long texts are not
    truncated. Each input row produces one output row, based on its own text. A null id is linked
    like any other, but becomes the ``component_id`` only if the group has no non-null id. Other
    columns are ignored. ``tuning`` is passed to ``SizeAwareJoin``.
    """
    groups = _cluster_distinct_texts(docs, width, threshold, tuning)
    component_id = when(col("size") > 0, col("component_id")).otherwise(col("doc_id"))
    return (
        docs.select("doc_id", _text_digest().alias("digest"))
        .join(groups, "digest")
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **tuning: int
) -> DataFrame:
    """Keep the representative document of each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows with the same id and text are deduplicated to one.
    """
    row_key_col, representative_col, row_num_col = (
        unique_column_name(docs, name) for name in ("identity", "keeper", "copy")
    )
    representatives = (
        _cluster_distinct_texts(docs, width, threshold, tuning)
        .filter("names_group")
        .select(
            struct(col("component_id").alias("doc_id"), "digest").alias(
                representative_col
            )
        )
    )
    is_blank = ~coalesce_to_empty("text").rlike(r"[^\x20\x09-\x0D]")
    return (
        docs.withColumn(row_key_col, struct("doc_id", _text_digest().alias("digest")))
        .join(representatives, col(row_key_col) == col(representative_col), "left")
        .filter(isnotnull(representative_col) | is_blank)
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(row_key_col).orderBy(row_key_col)),
        )
        .filter(col(row_num_col) == 1)
        .drop(row_key_col, representative_col, row_num_col)
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **tuning: int
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_a``, ``doc_b`` and ``similarity``.

    Each text is represented by its smallest ``doc_id``. The output grows quadratically with group
    size; use ``find_near_duplicate_groups`` if only the groups are needed.
    """

    def compute_pairs() -> DataFrame:
        texts = deduplicate_texts(docs)
        pairs = SizeAwareJoin(texts, width, threshold, **tuning).all_links()
        for side in "ab":
            doc_ids = texts.select(
                col("set_id").alias(side), col("first_id").alias(f"doc_{side}")
            )
            pairs = pairs.join(doc_ids, side)
        return pairs.select("doc_a", "doc_b", "similarity")

    return materialize_steps(docs.sparkSession, compute_pairs)


def _text_digest() -> Column:
    return unhex(sha2(coalesce_to_empty("text"), 256))


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Materialize each distinct text with a ``set_id`` and its smallest doc id (``first_id``)."""
    texts = docs.groupBy(coalesce_to_empty("text").alias("text")).agg(
        F.min("doc_id").alias("first_id")
    )
    derived_columns = {
        "set_id": monotonically_increasing_id(),
        "digest": _text_digest(),
        "n_bytes": octet_length("text"),
    }
    return materialize(texts.withColumns(derived_columns))


def _cluster_distinct_texts(
    docs: DataFrame, width: int, threshold: float, tuning: dict
) -> DataFrame:
    """Return ``digest``, ``size``, ``component_id`` and ``names_group`` for each distinct text.

    ``names_group`` is true for the group's representative text.
    """

    def compute_clusters() -> DataFrame:
        texts = deduplicate_texts(docs)
        join = SizeAwareJoin(texts, width, threshold, **tuning)
        texts_with_size = texts.select("set_id", "digest", "first_id").join(
            join.sizes(), "set_id"
        )
        members = materialize(_with_component(texts_with_size, join.components()))
        min_member = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
            "first"
        )
        representatives = materialize(members.groupBy("component").agg(min_member))
        return members.join(representatives, "component").select(
            "digest",
            "size",
            col("first.first_id").alias("component_id"),
            (col("first.digest") == col("digest")).alias("names_group"),
        )

    return materialize_steps(docs.sparkSession, compute_clusters)


def _with_component(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    return labelled.withColumn("component", coalesce("component", "set_id"))


class SizeAwareJoin:
    """Jaccard similarity self-join over materialized texts.

    ``boundary`` and ``block_bytes`` affect performance only, never the result.
    """

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        threshold: float,
        boundary: int | None = None,
        block_bytes: int = BLOCK_BYTES,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._sets = build_ordered_shingle_sets(
            texts, width, self._threshold, block_bytes
        )
        self._matchable = self._sets.filter(col("scan_cost") > 0)
        self.boundary = self._cheapest_boundary() if boundary is None else boundary

    def sizes(self) -> DataFrame:
        return self._sets.select("set_id", "size")

    def all_links(self) -> DataFrame:
        """Return all similar pairs of sets as ``a``, ``b`` and ``similarity``."""
        singletons = self._matchable.withColumn("component", col("set_id"))
        return self._verify(self._pairs_across_components(singletons))

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each linked set (``node``)."""
        initial_labels = connected_components(self._verify(self._pairs_with_leaders()))
        labelled = materialize(
            _with_component(self._matchable.drop("shingles"), initial_labels)
        )
        new_edges = materialize(
            self._verify(self._pairs_across_components(labelled)).select("a", "b")
        )
        return (
            initial_labels
            if new_edges.isEmpty()
            else connected_components(new_edges.union(initial_labels))
        )

    def _cheapest_boundary(self) -> int:
        """Return the prefix length cutoff for subset enumeration that minimises estimated cost."""
        length = F.size("prefix")
        extra_cost = _POSTINGS_PER_SUBSET * length * (length - 1) / 2 - col("scan_cost")
        enumerable_sets = self._matchable.filter(length <= _MAX_ENUMERATED_LENGTH)
        cost_by_length = dict(
            enumerable_sets.groupBy(length).agg(F.sum(extra_cost)).collect()
        )
        costs = list(
            accumulate(
                cost_by_length.get(n, 0) for n in range(_MAX_ENUMERATED_LENGTH + 1)
            )
        )
        return costs.index(min(costs))

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether the Jaccard index, overlap / (size_sum - overlap), meets the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= size_sum * numerator

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Build an inverted-list entry per prefix shingle and, for small prefixes, per 2-subset.

        ``room`` is an upper bound on the overlap, assuming ``key`` is the first key two sets share.
        Two entries in a list are a candidate pair only if at least one has ``scans`` set. Only an
        ``anchor`` entry has a high enough bound to be the smaller set of a similar pair.
        """
        prefix, size = col("prefix"), col("size")
        is_small = F.size(prefix) <= self.boundary
        n_shared = size - col("n_unshared")
        # Sets that can match on a single shingle must scan, as 2-subsets would miss that match.
        scans_shingles = ~is_small | self._suffices(lit(1), size + 1)

        def build_entry(key: Column, max_overlap: Column, scans: Column) -> Column:
            return struct(
                key.alias("key"), max_overlap.alias("room"), scans.alias("scans")
            )

        def build_subset_entries(second: Column, index: Column) -> Column:
            preceding = F.slice(prefix, 1, when(is_small, index).otherwise(0))
            return transform(
                preceding,
                lambda first: build_entry(
                    xxhash64(first, second), n_shared - index + 1, lit(True)
                ),
            )

        shingles = transform(
            prefix,
            lambda shingle, i: build_entry(shingle, n_shared - i, scans_shingles),
        )
        subsets = when(is_small, flatten(transform(prefix, build_subset_entries)))
        entries = sets.select("*", inline(concat(shingles, coalesce(subsets, array()))))
        is_anchor = self._suffices(col("room"), 2 * size)
        return entries.drop("prefix", "shingles").withColumn("anchor", is_anchor)

    def _may_link(self) -> Column:
        """Check whether an entry forms a candidate pair with the one in the ``other_`` columns."""
        max_overlap = least("room", "other_room")
        is_scanned = col("scans") | col("other_scans")
        return is_scanned & self._suffices(max_overlap, col("size") + col("other_size"))

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair sets with their inverted lists' leaders (anchors with the fewest rarer shingles)."""
        entries = self._entries(self._matchable)
        fields = [
            col(name).alias(f"other_{name}")
            for name in ("size", "set_id", "room", "scans")
        ]
        leader = F.min(struct(col("size") - col("room"), *fields)).alias("leader")
        leaders = materialize(
            entries.filter("anchor")
            .groupBy("key")
            .agg(leader)
            .select("key", "leader.*")
        )
        joined = entries.join(leaders, "key")
        return joined.filter(self._may_link() & (col("set_id") != col("other_set_id")))

    def _pairs_across_components(self, sets: DataFrame) -> DataFrame:
        """Pair sets with smaller anchors from other components in the same inverted list.

        Entries are first joined to per-component summaries of each list, so pairs within a
        component are never generated.
        """
        entries = self._entries(sets)
        columns = ("set_id", "component", "size", "room", "scans")
        anchors = entries.filter("anchor").select(
            "key", *[col(name).alias(f"other_{name}") for name in columns]
        )
        aggregations = {"other_size": F.min, "other_room": F.max, "other_scans": F.max}
        summaries = anchors.groupBy("key", "other_component").agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
        )
        is_cross_component = col("component") != col("other_component")
        is_smaller = array("other_size", "other_set_id") < array("size", "set_id")
        return (
            entries.join(summaries, "key")
            .filter(
                is_cross_component
                & (col("other_size") <= col("size"))
                & self._may_link()
            )
            .drop(*aggregations)
            .join(anchors, ["key", "other_component"])
            .filter(self._may_link() & is_smaller)
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs against their full shingle sets.

        The other set is joined last because it may be the leader of many sets.
        """
        sets = self._matchable.select("set_id", "shingles")
        size_sum = (F.size("shingles") + F.size("other_shingles")).cast("long")
        overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
        return (
            materialize(candidates.select("set_id", "other_set_id").distinct())
            .join(sets, "set_id")
            .join(sets.toDF("other_set_id", "other_shingles"), "other_set_id")
            .filter(self._suffices(overlap, size_sum))
            .select(
                col("set_id").alias("a"),
                col("other_set_id").alias("b"),
                (overlap / (size_sum - overlap)).alias("similarity"),
            )
        )
