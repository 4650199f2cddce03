"""Exact and near-duplicate line removal using only DataFrame operations.

Lines whose SimHash fingerprint is neither repeated nor close to another are skipped, and lines that
are identical after normalisation are deduplicated. The rest are bucketed by key and verified against
each bucket's first line, its leader. This connects a group of near-duplicates in a linear number of
comparisons. If many lines remain outside a bucket's largest group, one of them becomes the next
leader. Any remaining cross-group pairs within a bucket are compared last, so the groups are the same
as those from comparing all candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.llm.corpus import documents, materialise_filter_keys
from tundish.llm.edit_distance import within_edits
from tundish.llm.neighbours import find_fingerprints_with_neighbours
from tundish.llm.pigeonhole import (
    bucket_key,
    cheapest_sections,
    covering_masks,
    hamming_distance,
)
from tundish.operators.graphs import connected_components, first_neighbour
from tundish.operators.grouping import union_all
from tundish.operators.skew import HotKeys, lookup, lookup_materialized
from tundish.session import applied
from tundish.sources.scratch import materialized, materialize_and_count

_LETTERS = r"\p{L}\p{M}\p{N}"

# Listing Latin-1 characters explicitly gives a table lookup, which is faster than Unicode classes.
_LATIN1_ALPHANUMERICS = "".join(filter(str.isalnum, map(chr, range(256))))

_POSITION_COLUMNS = ["doc_id", "number"]

# A line's initial ``place`` (global position) is its doc_id times this, plus its line number.
_MAX_LINES_PER_DOCUMENT = 1 << 31

# The largest count that fits in the top four bits of a signed long.
_HASHES_PER_BATCH = 7

# The line count above which a new leader saves many comparisons, and the fraction of those lines a
# pass must get below for another to run. Both affect only when a pair is compared, not the result.
_HOT_BUCKET_MIN_LINES = 32
_HOT_BUCKET_SHRINK_RATIO = 0.95

# A larger corpus has more keys per fingerprint. This limits how many are on disk at a time.
MASKS_PER_PASS = 16

# Shuffle files are never read again once a step is materialised. By default, Spark keeps them until
# the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as near-duplicates.

    Lines whose fingerprints are within Hamming distance ``max_bits`` are candidates. They match if
    their edit similarity (1 - edit distance / longer length) is at least ``min_similarity``.
    Buckets are compared in chunks of ``part_lines`` lines, which does not affect the result.
    """

    min_similarity: float = 0.8
    max_bits: int = 8
    part_lines: int = 1_024

    def allowed_edits(self, length: Column, other_length: Column) -> Column:
        edits = F.greatest(length, other_length) * (1 - self.min_similarity)
        return F.floor(edits + 1e-9).cast("int")

    def shortest_match(self, length: Column) -> Column:
        return length - self.allowed_edits(length, length)

    def is_possible(self, line: Column, other: Column) -> Column:
        """Check whether two lines could match, using only their fingerprints and lengths."""
        lengths = line["length"], other["length"]
        is_close = (
            hamming_distance(line["fingerprint"], other["fingerprint"]) <= self.max_bits
        )
        return is_close & (
            F.abs(lengths[0] - lengths[1]) <= self.allowed_edits(*lengths)
        )


def remove_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines, keeping the first of each connected group by ``doc_id`` and position.

    Text is split on line feeds, and lines are compared on their lowercased alphanumeric words.
    Lines with no words, such as blank lines, are always kept. Returns each document's remaining
    ``text``, ``n_lines`` and ``n_removed``. Null or empty text counts as one blank line; the
    package's other rules for malformed rows also apply.
    """
    docs = documents(docs)
    with applied(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _remove_lines(docs, _find_duplicate_lines(docs, match))


def _find_duplicate_lines(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the ``doc_id`` and ``number`` of the lines to remove."""
    lines = materialized(_fingerprint_lines(docs))
    fingerprints, n_fingerprints = materialize_and_count(
        _aggregate_fingerprints(lines, match)
    )
    candidate_keys = _filter_candidate_fingerprints(fingerprints, n_fingerprints, match)
    filter_keys = materialise_filter_keys(
        candidate_keys.union(
            fingerprints.filter("is_repeated").select("fingerprint")
        ).distinct()
    )
    lines = materialized(lines.join(filter_keys, "fingerprint", "left_semi"))

    distinct_lines = materialized(_get_first_occurrences(lines))
    exact_duplicates = lines.join(
        distinct_lines, _POSITION_COLUMNS, "left_anti"
    ).select(*_POSITION_COLUMNS)
    candidates = _renumber_positions(
        distinct_lines.join(candidate_keys, "fingerprint", "left_semi")
    )
    return exact_duplicates.union(
        _find_near_duplicate_lines(docs, candidates, n_fingerprints, match)
    )


def _aggregate_fingerprints(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return one row per fingerprint, flagging those that repeat or are shared by different texts.

    Lines of two fingerprints can match only if their ``shortest`` to ``longest`` ranges overlap.
    """
    digests_differ, lengths_differ = (
        F.min(name) < F.max(name) for name in ("digest", "length")
    )
    return lines.groupBy("fingerprint").agg(
        (F.count("*") > 1).alias("is_repeated"),
        (digests_differ | lengths_differ).alias("is_shared"),
        match.shortest_match(F.min("length")).alias("shortest"),
        F.max("length").alias("longest"),
    )


def _filter_candidate_fingerprints(
    fingerprints: DataFrame, n_fingerprints: int, match: LineMatchConfig
) -> DataFrame:
    """Return a superset of the fingerprints with a candidate match, so only those need bucket keys.

    Filtering is not worth the cost if the corpus is small enough for its keys to fit in one pass, or
    large enough to use the widest keys, which have far fewer chance collisions than any bit block.
    """
    n_sections = cheapest_sections(n_fingerprints, match.max_bits)
    if (
        n_sections == 1
        or len(covering_masks(match.max_bits, n_sections)) <= MASKS_PER_PASS
    ):
        return fingerprints.select("fingerprint")
    shared = fingerprints.filter("is_shared").select("fingerprint")
    return find_fingerprints_with_neighbours(fingerprints, match.max_bits).union(shared)


def _renumber_positions(lines: DataFrame) -> DataFrame:
    """Renumber ``place`` as a long, preserving order. Longs join and sort faster than decimals."""
    ordered = materialized(lines.drop("place")).orderBy(*_POSITION_COLUMNS)
    return materialized(ordered.withColumn("place", F.monotonically_increasing_id()))


def _find_near_duplicate_lines(
    docs: DataFrame, lines: DataFrame, n_corpus: int, match: LineMatchConfig
) -> DataFrame:
    """Return the ``doc_id`` and ``number`` of the distinct lines that are not first in their group."""
    members = materialized(
        _bucket_members(lines.drop(*_POSITION_COLUMNS), match, n_corpus)
    )
    candidates = materialized(
        lines.join(members.select("place").distinct(), "place", "left_semi")
    )
    texts = materialized(_get_line_texts(docs, candidates))

    leader_edges = _verify_pairs(_pair_with_leaders(members, match), texts, match)
    components = _find_label_components(leader_edges)
    labelled = materialized(
        _relabel_lines(members.withColumn("label", F.col("place")), components)
    )
    mixed_lines, edges = _reduce_hot_buckets(labelled, texts, match)
    edges.append(
        _verify_pairs(_find_cross_group_pairs(mixed_lines, match), texts, match)
    )

    representatives = candidates.select("place", F.col("place").alias("label"))
    for label_mapping in (components, _find_label_components(union_all(edges))):
        joined = representatives.join(label_mapping, "label", "left")
        label = F.coalesce("component", "label").alias("label")
        representatives = joined.groupBy(label).agg(F.min("place").alias("place"))
    return candidates.join(representatives, "place", "left_anti").select(
        *_POSITION_COLUMNS
    )


def get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the ``fingerprint``, ``length`` and first ``place`` of each distinct normalised line."""
    return _get_first_occurrences(_fingerprint_lines(docs)).drop("number")


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    doc_offset = F.col("doc_id").cast("decimal(20, 0)") * _MAX_LINES_PER_DOCUMENT
    return (
        lines.groupBy("digest", "fingerprint", "length")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(doc_offset + F.col("number")).alias("place"),
        )
        .withColumn("number", (F.col("place") - doc_offset).cast("int"))
        .drop("digest")
    )


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Compute the ``digest``, ``length`` and ``fingerprint`` of every non-empty normalised line.

    The fingerprint is the bitwise majority of the line's distinct word hashes. If a line has too many
    words for :func:`_aggregate_simhash`, its SimHash is precomputed and passed in as a single hash.
    """
    words = F.when(F.col("text") != "", F.split("text", " "))
    word_hashes = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
    hashed_lines = _normalise_lines(_explode_lines(docs)).select(
        "doc_id",
        "number",
        F.xxhash64("text").alias("digest"),
        F.length("text").alias("length"),
        word_hashes.alias("ballots"),
    )
    hashes = F.col("ballots")
    hashes = F.when(
        F.size(hashes) >= 1 << 15, F.array(_simhash_from_array(hashes))
    ).otherwise(hashes)
    return _aggregate_simhash(hashed_lines.withColumn("ballots", hashes))


def _aggregate_simhash(lines: DataFrame) -> DataFrame:
    """Replace the hashes in ``ballots`` with their SimHash ``fingerprint``, dropping rows with none.

    Higher-order array functions are interpreted, so bits are counted in an aggregation, which uses
    codegen. Each batch of hashes is summed in 4-bit lanes, and each line's batches in 16-bit lanes.
    """
    line_columns = lines.drop("ballots").columns
    n_hashes = F.col("n_votes")
    batch_starts = F.when(
        n_hashes > 0, F.sequence(F.lit(0), n_hashes - 1, F.lit(_HASHES_PER_BATCH))
    )
    batch_hashes = {
        f"ballot_{n}": F.coalesce(
            F.get("ballots", F.col("start").cast("int") + n), F.lit(0)
        )
        for n in range(_HASHES_PER_BATCH)
    }
    batch_counts = {
        f"tally_{bit}": sum(
            _extract_lane_bits(F.col(hash_column), bit, 4)
            for hash_column in batch_hashes
        )
        for bit in range(4)
    }
    lane_counts = [
        F.sum(F.shiftright(count_column, shift).bitwiseAND(0xF * _lane_mask(16)))
        for shift in range(0, 16, 4)
        for count_column in batch_counts
    ]
    return (
        lines.withColumn("n_votes", F.size("ballots").cast("long"))
        .withColumn("start", F.explode(batch_starts))
        .withColumns(batch_hashes)
        .withColumns(batch_counts)
        .groupBy(*line_columns, "n_votes")
        .agg(_majority_bits(lane_counts, n_hashes).alias("fingerprint"))
        .drop("n_votes")
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = F.posexplode_outer(F.split("text", "\n"))
    return docs.select("doc_id", lines.alias("number", "line"))


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Add a ``text`` column with each line's lowercased words separated by single spaces.

    For speed, the regex matches a whole clause at a time and tries Latin-1 characters first.
    """
    clause_pattern = f"(?! )(?:[ {_LATIN1_ALPHANUMERICS}]+|[{_LETTERS}]+)++"
    text = F.col("text")
    clauses = F.regexp_extract_all(F.lower("line"), F.lit(clause_pattern), 0)
    single_spaced = F.when(
        text.contains("  "), F.regexp_replace(text, " {2,}", " ")
    ).otherwise(text)
    return lines.withColumn("text", F.rtrim(F.concat_ws(" ", clauses))).withColumn(
        "text", single_spaced
    )


def _lane_mask(width: int) -> int:
    return sum(1 << bit for bit in range(0, 64, width))


def _extract_lane_bits(value: Column, bit: int, width: int) -> Column:
    """Extract every ``width``-th bit, starting at ``bit``, into the lowest bit of each lane."""
    return F.shiftright(value, bit).bitwiseAND(_lane_mask(width))


def _pack_lane_bits(low_bits: Iterable[Column]) -> Column:
    """Pack the values into one long, moving the n-th value's lowest lane bits to bit n of each lane."""
    shifted = (F.shiftleft(value, bit) for bit, value in enumerate(low_bits))
    return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)


def _majority_bits(lane_counts: list[Column], n_hashes: Column) -> Column:
    """Return the bits set in over half the hashes, biasing counts so a majority sets the lane's top bit."""
    width = len(lane_counts)
    bias = ((1 << width - 1) - 1 - F.shiftright(n_hashes, 1)) * _lane_mask(width)
    # Offset by the minimum long so that the highest lane cannot overflow.
    min_long = F.lit(-(1 << 63))
    biased_counts = (
        (bias.bitwiseOR(min_long) + counts).bitwiseXOR(min_long)
        for counts in lane_counts
    )
    return _pack_lane_bits(
        _extract_lane_bits(counts, width - 1, width) for counts in biased_counts
    )


def _simhash_from_array(hashes: Column) -> Column:
    """Compute the SimHash (bitwise majority) of a hash array of any size."""

    def count_lane_bits(bit: int) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            hashes, zero, lambda acc, x: acc + _extract_lane_bits(x, bit, 32)
        )

    return _majority_bits([count_lane_bits(bit) for bit in range(32)], F.size(hashes))


def _bucket_members(
    lines: DataFrame, match: LineMatchConfig, n_corpus: int = 0
) -> DataFrame:
    """Assign lines to each ``bucket`` in which they have a candidate match.

    If the lines were filtered from ``n_corpus`` fingerprints, the key width is based on that total.
    Narrower keys would put many groups into one bucket.
    """
    fingerprints = lines.groupBy("fingerprint").agg(
        (F.count("*") > 1).alias("is_shared")
    )
    fingerprints, n_fingerprints = materialize_and_count(fingerprints)
    n_sections = cheapest_sections(max(n_fingerprints, n_corpus), match.max_bits)
    masks = list(dict.fromkeys(covering_masks(match.max_bits, n_sections)))
    bucket = bucket_key(F.col("fingerprint"), F.col("mask"))

    def build_bucket_keys(selected_masks: list[int]) -> DataFrame:
        # Filtering nulls here makes both sides of the self-join identical, so they reuse one shuffle.
        df = fingerprints.select("fingerprint").filter(F.isnotnull("fingerprint"))
        df = df.withColumn("mask", F.explode(F.lit(selected_masks).cast("array<long>")))
        return df.withColumn("bucket", bucket)

    def filter_with_neighbours(df: DataFrame) -> DataFrame:
        """Keep rows with a neighbour in their bucket. Recomputing ``bucket`` cuts the shuffle by a third."""
        left, right = (df.drop("bucket").alias(side) for side in ("own", "other"))
        a = F.col("own.fingerprint")
        b = F.col("other.fingerprint")
        same_bucket = bucket_key(a, F.col("own.mask")) == bucket_key(
            b, F.col("other.mask")
        )
        is_close = hamming_distance(a, b).between(1, match.max_bits)
        # Force a sort-merge join: the planner estimates one row per fingerprint and would broadcast far too many.
        matched = left.join(right.hint("merge"), same_bucket & is_close, "left_semi")
        return matched.withColumn("bucket", bucket)

    hot_keys = HotKeys.of(
        build_bucket_keys(masks), "bucket", n_fingerprints * len(masks)
    )
    n_passes = math.ceil(len(masks) / MASKS_PER_PASS)
    pass_results = (
        hot_keys.apart(
            build_bucket_keys(masks[n::n_passes]),
            hot=lambda df: df,
            ordinary=filter_with_neighbours,
        )
        for n in range(n_passes)
    )
    candidates = _deduplicate_buckets(
        union_all(materialized(df.drop("mask")) for df in pass_results)
    )
    # Lines that share a fingerprint need only one common bucket.
    shared = fingerprints.filter("is_shared").select(
        "fingerprint", F.col("fingerprint").alias("bucket")
    )
    return lines.join(candidates.unionByName(shared), "fingerprint")


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct set of fingerprints, identified by a checksum of their hashes.

    Similar lines collide under many masks and would otherwise be paired and labelled once per mask.
    """
    # Sum the 32-bit halves separately so the totals fit in longs, which are much faster than decimals.
    hashed = F.xxhash64("fingerprint")
    signature = {
        "lowest": F.min("fingerprint"),
        "upper": F.sum(F.shiftright(hashed, 32)),
        "lower": F.sum(F.shiftright(F.shiftleft(hashed, 32), 32)),
    }
    buckets = members.groupBy("bucket").agg(
        *(value.alias(name) for name, value in signature.items())
    )
    distinct_buckets = buckets.groupBy(*signature).agg(F.min("bucket").alias("bucket"))
    return lookup_materialized(members, distinct_buckets.select("bucket"), "bucket")


def _get_line_texts(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``place`` and normalised ``text`` of the lines at the given positions."""
    doc_ids = materialise_filter_keys(positions.select("doc_id").distinct())
    join_key = F.xxhash64(*_POSITION_COLUMNS)
    lines = _explode_lines(docs.join(doc_ids, "doc_id", "left_semi")).withColumn(
        "key", join_key
    )
    lines = lines.join(
        materialise_filter_keys(positions.select(join_key.alias("key"))),
        "key",
        "left_semi",
    )
    return _normalise_lines(lines.join(positions, _POSITION_COLUMNS)).select(
        "place", "text"
    )


def _pair_with_leaders(members: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return candidate pairs between each line and the leader (first line) of each of its buckets."""
    line = F.struct("place", "fingerprint", "length")
    # Aggregate each field separately, since the minimum of a struct would force a sort of all members.
    fields = (
        F.min_by(name, "place").alias(name)
        for name in ("place", "fingerprint", "length")
    )
    leaders = members.groupBy("bucket").agg(F.struct(*fields).alias("leader"))
    with_leaders = lookup(members, leaders, "bucket")
    a, b = F.col("leader.place"), F.col("place")
    pairs = with_leaders.filter(
        (a < b) & match.is_possible(line, F.col("leader"))
    ).select(a, b, a, b)
    return pairs.toDF("place_a", "place_b", "a", "b").distinct()


def _mixed(labelled: DataFrame, match: LineMatchConfig, has_leaders: bool) -> DataFrame:
    """Return the lines in buckets with multiple groups, with the largest group's label as ``main``.

    If ``has_leaders`` is set, drop each bucket's first line, which was already compared with the rest.
    """
    groups = labelled.groupBy("bucket", "label").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    is_singleton_leader = F.lit(has_leaders) & (F.min_by("size", "first") == 1)
    buckets = groups.groupBy("bucket").agg(
        F.min("first").alias("first"),
        F.max_by("label", "size").alias("main"),
        F.ceil(F.sum("size") / match.part_lines).alias("n_parts"),
        (F.sum("size") - F.max("size")).alias("n_outside"),
        (F.count("*") - is_singleton_leader.cast("int")).alias("n_groups"),
    )
    mixed_lines = lookup(
        labelled, buckets.filter("n_groups > 1").drop("n_groups"), "bucket"
    )
    return (mixed_lines.filter("place > first") if has_leaders else mixed_lines).drop(
        "first"
    )


def _reduce_hot_buckets(
    labelled: DataFrame, texts: DataFrame, match: LineMatchConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Merge groups in hot buckets and return the remaining :func:`_mixed` lines and the new edges.

    A bucket is hot if many lines are outside its largest group. Each pass compares these residual
    lines with a leader sampled from them by hash, which is likely to be in their largest cluster.
    Passes continue while the number of residual lines shrinks enough.

    Buckets that are not hot are excluded from later passes. Their labels stay valid, since a label
    is always the ``place`` of a line in the same group.
    """
    is_hot = F.col("n_outside") > _HOT_BUCKET_MIN_LINES
    is_residual = is_hot & (F.col("label") != F.col("main"))
    prev_n_residual = math.inf
    cold_dfs = []
    edges = []
    while True:
        mixed_lines = _mixed(labelled, match, has_leaders=not edges)
        mixed_lines, n_residual = materialize_and_count(mixed_lines, is_residual)
        if not 0 < n_residual < prev_n_residual * _HOT_BUCKET_SHRINK_RATIO:
            return union_all([*cold_dfs, mixed_lines]), edges
        cold_dfs.append(mixed_lines.filter(~is_hot))
        hot_lines = materialized(mixed_lines.filter(is_hot))
        residual_lines = hot_lines.filter(is_residual).select(
            "bucket", _labelled_line_struct().alias("other")
        )
        sample_hash = F.xxhash64(F.lit(n_residual), "other.place")
        leaders = residual_lines.groupBy("bucket").agg(
            F.min_by("other", sample_hash).alias("one")
        )
        pairs = _filter_candidate_edges(
            lookup(residual_lines, leaders, "bucket"), match
        )
        edges.append(_verify_pairs(pairs, texts, match))
        labelled = materialized(
            _relabel_lines(
                hot_lines.select(*labelled.columns), _find_label_components(edges[-1])
            )
        )
        prev_n_residual = n_residual


def _find_cross_group_pairs(
    mixed_lines: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Return the remaining candidate pairs that could merge two groups, with their group labels.

    Every such pair includes a line outside the bucket's largest group. The join is salted, with
    these few lines replicated to every salt, so that a large bucket is spread across tasks.
    """
    line = _labelled_line_struct()
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    salt = F.pmod(F.xxhash64("place"), "n_parts").alias("part")
    residual_lines = mixed_lines.filter("label != main").select(
        "bucket", all_salts, line.alias("one")
    )
    salted_lines = mixed_lines.select("bucket", salt, line.alias("other"))
    # A single join key sorts faster than two columns.
    join_key = F.xxhash64("bucket", F.col("part").cast("long")).alias("key")
    joined = residual_lines.select(join_key, "one").join(
        salted_lines.select(join_key, "other"), "key"
    )
    return _filter_candidate_edges(joined, match)


def _labelled_line_struct() -> Column:
    return F.struct("place", "fingerprint", "length", "label")


def _filter_candidate_edges(line_pairs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the positions and labels of cross-group (``one``, ``other``) pairs that could match."""
    left, right = F.col("one"), F.col("other")
    a = F.least(left, right)
    b = F.greatest(left, right)
    pairs = line_pairs.filter(
        (left["label"] != right["label"]) & match.is_possible(left, right)
    )
    pairs = pairs.select(a["place"], b["place"], a["label"], b["label"])
    return pairs.toDF("place_a", "place_b", "a", "b").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Return the labels ``a`` and ``b`` of the pairs that meet the edit similarity threshold."""
    pairs, n_pairs = materialize_and_count(pairs)
    joined = pairs
    for side in ("a", "b"):
        side_texts = texts.toDF(f"place_{side}", f"text_{side}")
        joined = HotKeys.of(pairs, f"place_{side}", n_pairs).lookup(joined, side_texts)
    max_edits = match.allowed_edits(F.length("text_a"), F.length("text_b"))
    compared = within_edits(joined, "text_a", "text_b", max_edits).select(
        "a", "b", "is_within"
    )
    return materialized(compared).filter("is_within").drop("is_within")


def _find_label_components(edges: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``label`` that appears in an edge."""
    return connected_components(edges, first_neighbour).toDF("label", "component")


def _relabel_lines(labelled: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` with its component from :func:`_find_label_components`, if any."""
    joined = lookup(labelled, components, "label", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the given duplicate lines from the documents.

    Unchanged documents are selected by an anti-join on id, which can avoid shuffling their text.
    """
    removals = duplicates.repartition("doc_id").groupBy("doc_id")
    removals = materialized(removals.agg(F.collect_list("number").alias("removed")))
    changed_ids = materialise_filter_keys(removals.select("doc_id"))
    split_text = F.split("text", "\n")
    lines = F.col("lines")

    changed = docs.join(changed_ids, "doc_id", "left_semi").join(removals, "doc_id")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    deduplicated = changed.withColumn("lines", split_text).select(
        "doc_id",
        F.concat_ws("\n", F.transform(retained_indices, lambda i: lines[i])).alias(
            "text"
        ),
        F.size(lines).alias("n_lines"),
        F.size("removed").alias("n_removed"),
    )
    unchanged = docs.join(changed_ids, "doc_id", "left_anti")
    return deduplicated.union(
        unchanged.select("doc_id", "text", F.size(split_text), F.lit(0))
    )
