"""Exact Jaccard similarity self-join over word shingles, using grouped prefix filtering.

When each set's shingles are sorted from rarest to most common, two similar sets must share at least one
shingle in their prefixes. The join has five steps.

1. Count each document's exclusive shingles (found in no other document). Prune documents whose prefix is all exclusive.
2. Deduplicate the remaining documents that have identical shingle sets.
3. Sort each set by document frequency, and group the sets that have the same size and prefix.
4. Join the groups on prefix shingles, and prune the pairs with size, positional and bitmap filters.
5. Expand group pairs to member pairs, filter them by signature, and verify the remainder on the full sets.

Shingles are compared by their 64-bit hashes. Each shingle toggles one bit of its set's bitmap, so the Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and
Melo, 2020). A signature is a bitmap whose length scales with the set, so it stays selective for long documents
that share a template. None of the filters produces false negatives.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termloom.functions.numbers import bit_mask, integer_divide
from termloom.llm.columns import byte_count, pack_rows, unpack_rows, whole_text
from termloom.llm.own_shingles import count_exclusive_shingles
from termloom.llm.shingles import build_shingle_sets
from termloom.llm.tasks import slabs
from termloom.operators.graphs import connected_components
from termloom.operators.joins import attach, broadcast_if_small
from termloom.workspace import materialize

# A bitmap is stored as four longs. A group of sets is summarised by the bitwise AND and OR of their bitmaps.
_ALL_BITS, _ANY_BITS = ([f"{prefix}{i}" for i in range(4)] for prefix in ("all", "any"))

# Minimum number of signature bits for each shingle of a set that may be missing from a matching set.
_BITS_PER_DIFFERENCE = 16


class JaccardJoin:
    """Find documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``n_words`` forms a single
    shingle; a null or blank text has no shingles and matches nothing. The threshold is inclusive. Rows with the
    same ``doc_id`` are treated as one document, represented by the largest of their sets; rows with a null id
    are dropped. Empty input gives empty output, and other columns are ignored. A very long text needs about
    fifteen times its size in memory.
    """

    def __init__(self, docs: DataFrame, n_words: int = 5, threshold: float = 0.8):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n_words must be at least 1, and threshold above 0 and at most 1"
            )
        self._n_words = n_words
        self._above, self._below = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")

        self._counted = materialize(count_exclusive_shingles(docs, n_words))
        may_match = (col("n_own") < self._prefix_length()) | (col("n_rows") > 1)
        candidate_ids = self._counted.filter((col("size") > 0) & may_match).select(
            "doc_id"
        )
        self._copies, self._sets = self._distinct_sets(
            docs.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
        )
        self._members, self._entries = self._prefix_groups()

    def classes(self) -> DataFrame:
        """Return ``doc_id, n_rows, n_shingles, component_id``, labelling each connected component by its minimum id.

        Pairs that are already connected are not verified, so a large cluster of near-duplicates costs about one
        comparison per member. The first pass compares sets with one leader per group and per prefix shingle. The
        second verifies every candidate pair that still spans two components.
        """
        initial_edges = materialize(self._verified(self._leader_pairs()))
        components = _find_components(initial_edges)
        extra_edges = materialize(self._verified(self._candidates(components)))
        if not extra_edges.isEmpty():
            components = _find_components(
                components.toDF("left", "right").union(
                    extra_edges.select("left", "right")
                )
            )
        labels = attach(self._copies, components, "set_id", "left")
        return self._counted.join(labels, "doc_id", "left").select(
            "doc_id",
            "n_rows",
            col("size").alias("n_shingles"),
            coalesce("component", "set_id", "doc_id").alias("component_id"),
        )

    def links(self) -> DataFrame:
        """Return ``left, right, jaccard`` for every matching pair of distinct sets, using :meth:`membership` ids."""
        return self._verified(
            self._candidates(
                self._members.select("set_id", col("set_id").alias("component"))
            )
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id, set_id``, where ``set_id`` is the minimum id of documents with the same non-empty set."""
        joined = self._counted.join(self._copies, "doc_id", "left")
        return joined.select("doc_id", coalesce("set_id", "doc_id").alias("set_id"))

    def _prefix_length(self) -> Column:
        """Return one plus the maximum number of a set's shingles that can be missing from a matching set."""
        return (
            integer_divide(col("size") * (self._below - self._above), self._below) + 1
        )

    def _is_enough(self, overlap: Column) -> Column:
        return self._below * overlap >= self._above * (
            col("left_size") + col("right_size") - overlap
        )

    def _bitmaps_allow(self) -> Column:
        """Check whether a match is possible, given the bits in which every left set differs from every right set."""

        def count_exclusive_bits(side: str, other: str) -> Column:
            pairs = (
                (col(f"{side}_{all_col}"), f"{other}_{any_col}")
                for all_col, any_col in zip(_ALL_BITS, _ANY_BITS)
            )
            return sum(
                bit_count(all_col.bitwiseAND(bitwise_not(any_col)))
                for all_col, any_col in pairs
            )

        min_distance = count_exclusive_bits("left", "right") + count_exclusive_bits(
            "right", "left"
        )
        return self._is_enough(
            integer_divide(
                col("left_n_shared") + col("right_n_shared") - min_distance, 2
            )
        )

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``doc_id, set_id`` per document and ``set_id, size, shingles, signature`` per distinct set."""
        n_words = self._n_words
        bits_per_shingle = _BITS_PER_DIFFERENCE * (1 - self._above / self._below)

        @arrow_udf("shingles array<long>, signature array<long>")
        def shingle_texts(texts: pa.Array) -> pa.Array:
            shingled_chunks = (
                build_shingle_sets(chunk, n_words) for chunk in slabs(texts)
            )
            fields = zip(
                *(
                    (sets.as_lists(), sets.signatures(bits_per_shingle))
                    for sets in shingled_chunks
                )
            )
            return pa.StructArray.from_arrays(
                list(map(pa.concat_arrays, fields)), ["shingles", "signature"]
            )

        shingled = (
            docs.select("doc_id", shingle_texts(whole_text()).alias("set"))
            .select("doc_id", "set.*")
            .withColumns(
                {
                    "size": size("shingles").cast("long"),
                    "digest": struct(
                        xxhash64(lit(1), "shingles"), xxhash64(lit(2), "shingles")
                    ),
                    "row_id": monotonically_increasing_id(),
                }
            )
        )
        shingled = materialize(shingled)
        largest_sets = shingled.groupBy("doc_id").agg(
            F.max(struct("size", "digest", "row_id")).alias("set")
        )
        largest_sets = materialize(
            largest_sets.select("doc_id", "set.digest", "set.row_id")
        )
        representatives = largest_sets.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), min_by("row_id", "doc_id").alias("row_id")
        )
        representatives = materialize(representatives)
        doc_to_set = attach(
            largest_sets.drop("row_id"), representatives.drop("row_id"), "digest"
        ).drop("digest")
        sets = shingled.join(
            broadcast_if_small(representatives.drop("digest")), "row_id"
        )
        return doc_to_set, materialize(
            sets.select("set_id", "size", "shingles", "signature")
        )

    def _prefix_groups(self) -> tuple[DataFrame, DataFrame]:
        """Return members (``group, set_id``) and prefix entries (``group, size, n_shared, shingle, previous, room``).

        Both include bitmap columns. ``room`` is the number of shingles from the current one to the end of the set.
        Shingles exclusive to one set sort first and cannot match, so they shorten the prefix without being listed,
        and sets that differ only in those shingles share a group. A group's id is its minimum ``set_id``.
        """
        postings = self._sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        frequencies = (
            postings.groupBy("shingle")
            .agg(count("*").alias("n_sets"))
            .filter(col("n_sets") > 1)
        )
        # Materialize first so that adaptive query execution can split partitions skewed by a very common shingle.
        shared = postings.join(materialize(frequencies), "shingle")
        long_index = pmod(shiftright("shingle", 32), len(_ALL_BITS))
        shared = shared.groupBy("set_id", "size").agg(
            count("*").alias("n_shared"),
            sort_array(collect_list(struct("n_sets", "shingle")))["shingle"].alias(
                "prefix"
            ),
            *(
                bit_xor(
                    when(long_index == i, bit_mask(col("shingle"))).otherwise(0)
                ).alias(name)
                for i, name in enumerate(_ALL_BITS)
            ),
        )
        length = (self._prefix_length() - (col("size") - col("n_shared"))).cast("int")
        prefixes = materialize(
            shared.filter(length > 0).withColumn("prefix", F.slice("prefix", 1, length))
        )
        prefixes = prefixes.withColumns(
            {any_col: col(all_col) for all_col, any_col in zip(_ALL_BITS, _ANY_BITS)}
        )

        group_key = ["size", "n_shared", "prefix"]
        groups = materialize(
            prefixes.groupBy(*group_key).agg(
                F.min("set_id").alias("group"), *_bitmap_aggregates()
            )
        )
        members = materialize(
            attach(prefixes, groups.select(*group_key, "group"), group_key).drop(
                *group_key
            )
        )
        entries = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        position = col("place")
        entries = entries.withColumns(
            {
                "previous": get("prefix", position - 1),
                "room": col("n_shared") - position,
            }
        )
        return members, entries.drop("prefix", "place")

    def _leader_pairs(self) -> DataFrame:
        """Pair each set with its group's representative, and each group with the leaders of its prefix shingles.

        A shingle's leader is the group in which that shingle has the earliest position.
        """
        entries = self._entries
        earliest = min_by(
            struct("*"), struct(col("size") - col("room"), "group")
        ).alias("leader")
        leaders = (
            entries.groupBy("shingle")
            .agg(earliest, count("*").alias("n_groups"))
            .filter(col("n_groups") > 1)
        )
        leaders = materialize(leaders.select("leader.*"))
        joined = _prefix_columns(entries, "left", keep="shingle").join(
            _prefix_columns(leaders, "right", keep="shingle"), "shingle"
        )
        group_pairs = self._plausible(joined).select("left_group", "right_group")
        return self._alike(group_pairs.union(self._members.select("group", "set_id")))

    def _candidates(self, components: DataFrame) -> DataFrame:
        """Return all pairs of sets that pass the filters and are in different ``components`` (``set_id, component``).

        Each group is split into subgroups by component. For each shingle, the subgroups of the largest component
        appear on only one side of the join, so pairs within that component are never generated.
        """
        members = self._members.join(components, "set_id", "left")
        members = materialize(
            members.withColumn("component", coalesce("component", "set_id"))
        )
        subgroups = members.groupBy("group", "component").agg(*_bitmap_aggregates())
        subgroups = materialize(
            self._entries.drop(*_ALL_BITS, *_ANY_BITS).join(subgroups, "group")
        )
        component_counts = (
            subgroups.groupBy("shingle", "component").count().groupBy("shingle")
        )
        shared_shingles = component_counts.agg(
            F.max(struct("count", "component")).alias("largest"), count("*").alias("n")
        )
        shared_shingles = shared_shingles.filter(col("n") > 1).select(
            "shingle", col("largest.component").alias("largest")
        )
        subgroups = attach(subgroups, materialize(shared_shingles), "shingle")
        subgroups = subgroups.withColumn(
            "waits", col("component") == col("largest")
        ).drop("largest")

        right_entries = _prefix_columns(
            subgroups.filter(~col("waits")), "right", keep="shingle"
        )
        joined = self._plausible(
            attach(
                _prefix_columns(subgroups, "left", keep="shingle"),
                right_entries,
                "shingle",
            )
        )
        joined = joined.filter(
            col("left_waits") | (col("left_component") < col("right_component"))
        )
        pairs = joined.drop("left_waits", "right_waits").distinct()
        for side in ("left", "right"):
            pairs = pairs.drop(*(f"{side}_{name}" for name in _ALL_BITS + _ANY_BITS))
            pairs = pairs.join(
                _prefix_columns(members, side), [f"{side}_group", f"{side}_component"]
            )
            pairs = pairs.filter(self._bitmaps_allow())
        return self._alike(pairs.select("left_set_id", "right_set_id"))

    def _plausible(self, joined: DataFrame) -> DataFrame:
        """Keep entry pairs that may be joined on their first common shingle and pass the positional and bitmap filters."""
        may_be_first = coalesce(
            col("left_previous") != col("right_previous"), lit(True)
        )
        joined = joined.filter(
            may_be_first
            & self._is_enough(least("left_room", "right_room"))
            & self._bitmaps_allow()
        )
        return joined.drop(
            "shingle", "left_previous", "right_previous", "left_room", "right_room"
        )

    def _alike(self, pairs: DataFrame) -> DataFrame:
        """Return deduplicated ``left, right`` pairs of distinct sets that pass the signature filter."""
        pairs = self._with_sets(_canonicalise_pairs(pairs).distinct(), "signature")
        length = least(size("left_signature"), size("right_signature"))
        pairs = pairs.withColumns(
            {"length": length, "longs": concat("left_signature", "right_signature")}
        )

        def add_differing_bits(total: Column, position: Column) -> Column:
            folded_indices = sequence(position, size("longs") - 1, col("length"))
            bits = aggregate(
                folded_indices,
                lit(0).cast("long"),
                lambda acc, i: acc.bitwiseXOR(col("longs")[i]),
            )
            return total + bit_count(bits)

        hamming_distance = aggregate(
            sequence(lit(0), col("length") - 1), lit(0), add_differing_bits
        )
        # The explode blocks predicate pushdown, which would inline the columns above and recompute them for each long.
        pairs = pairs.withColumn("unmatched", explode(array(hamming_distance)))
        max_overlap = integer_divide(
            col("left_size") + col("right_size") - col("unmatched"), 2
        )
        return pairs.filter(self._is_enough(max_overlap)).select("left", "right")

    def _with_sets(self, pairs: DataFrame, column: str) -> DataFrame:
        for side in ("right", "left"):
            side_sets = _prefix_columns(
                self._sets.select("set_id", "size", column), side
            )
            pairs = pairs.join(
                side_sets.withColumnRenamed(f"{side}_set_id", side), side
            )
        return pairs

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return ``left, right, jaccard`` for the pairs whose exact similarity meets the threshold."""
        pairs = self._with_sets(pairs, "shingles")
        overlap = size(array_intersect("left_shingles", "right_shingles")).cast("long")
        jaccard = overlap / (col("left_size") + col("right_size") - overlap)
        return pairs.filter(self._is_enough(overlap)).select(
            "left", "right", jaccard.alias("jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum ``doc_id`` in each :class:`JaccardJoin` component.

    Rows with no words or a null id match nothing and are kept. Among rows with the same id, the one with the
    longest text is kept. All columns are preserved.
    """
    clusters = JaccardJoin(docs, n_words, threshold).classes()
    is_first = col("doc_id") == col("component_id")
    duplicate_ids = materialize(
        clusters.filter(~is_first | (col("n_rows") > 1)).select(
            "doc_id", is_first.alias("stays")
        )
    )
    packed = pack_rows(docs, doc_id=col("doc_id").cast("long"))
    deduplicated = packed.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_ids = duplicate_ids.filter("stays")
    if not repeated_ids.isEmpty():
        longest_row = max_by("row", struct(byte_count("row.text"), "row.text")).alias(
            "row"
        )
        deduplicated = deduplicated.unionByName(
            packed.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(longest_row)
        )
    return unpack_rows(deduplicated)


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.select("left", "right").toDF("node", "other")
    ).toDF("set_id", "component")


def _bitmap_aggregates() -> list[Column]:
    return [bit_and(name).alias(name) for name in _ALL_BITS] + [
        bit_or(name).alias(name) for name in _ANY_BITS
    ]


def _prefix_columns(df: DataFrame, side: str, keep: str | None = None) -> DataFrame:
    return df.toDF(*(name if name == keep else f"{side}_{name}" for name in df.columns))


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        least(*pairs.columns).alias("left"), greatest(*pairs.columns).alias("right")
    )
    return ordered.filter(col("left") != col("right"))
