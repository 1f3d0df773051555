"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar sets are grouped, and each group stores the union of its tokens. A query's overlap with that
union is an upper bound on its overlap with any member, so only groups whose bound reaches the
threshold are scanned (Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021).

1. Prefilter: treat all other sets as one group. A set with too many private tokens (tokens found
   in no other set) cannot match, which eliminates most of a corpus.
2. Grouping: each remaining set selects an anchor among the sets it shares min-hashes with, and
   sets are split by anchor into groups of bounded size. Sets connected to their anchor by matches
   within a group form a family. A family belongs to one connected component however many groups it
   spans, so its groups are never compared with each other.
3. Candidate generation: probe the token-group matrix with each member's rarest tokens to find
   candidate groups in other families. A set size filter also applies, which avoids comparing pages
   that only share a template.
4. Verification: check each query against the union of each candidate group, and compare it with
   the members only if the bound reaches the threshold.

Grouping affects only performance. Every pruning step uses an upper bound, so no match is lost.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    mode,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.components import connected_components
from halfstar.llm.shingle_sets import (
    choose_probes,
    count_private,
    open_groups,
    pack_postings,
    profile,
    split_pieces,
    whole_sets,
)
from halfstar.llm.sparse_join import join_sparse, split_by_bloom_filter
from halfstar.operators.joins import join_lookup
from halfstar.sources.scratch import (
    materialize,
    materialize_with_totals,
    short_lived_shuffles,
    get_stored_row_count,
    tidy,
)

# The prefilter samples this multiple of the largest private token fraction a matching set can have.
PREFILTER_MARGIN = 1.5
TOKENS_PER_BUCKET = 1 << 19
N_MIN_HASHES = 8

# Target number of tokens per group. Each set counts as at least MIN_SET_WEIGHT tokens.
GROUP_TOKENS = 1 << 15
MIN_SET_WEIGHT = 256

_GROUP_CONTENTS_SCHEMA = (
    "nodes ARRAY<BIGINT>, sets ARRAY<ARRAY<BIGINT>>, union ARRAY<BIGINT>"
)


@tidy
def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents into components connected by at least ``percent`` Jaccard similarity.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Each document is represented
    by its set of shingles; a text shorter than ``shingle_words`` words is a single shingle.
    Shingles, sets and texts are compared by 64-bit hashes.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the component), ``is_first`` (true for the component's representative document) and
    ``text_id`` (the hash of the text).

    Null or blank text has an empty set and forms its own component. Long texts are not truncated.
    Null ids sort last. Rows with the same id and text get the same result. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    texts = docs.select("doc_id", xxhash64("text").alias("text_id"), "text")
    with short_lived_shuffles(docs.sparkSession):
        members, linkable = _prefilter_sets(texts, shingle_words, percent)
        groups = _form_groups(texts, members, linkable, shingle_words, percent)
        roots = connected_components(_find_links(groups, percent))

    roots = roots.select(col("node").alias("set_id"), "root")
    with_roots = join_lookup(members, roots, "set_id").withColumn(
        "root", coalesce("root", "set_id")
    )
    with_roots = materialize(with_roots)
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    first_docs = with_roots.filter(col("n_shingles") > 0).groupBy("root")
    first_docs = first_docs.agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    ).filter(col("n") > 1)
    first_key = coalesce("first", sort_key)
    return join_lookup(with_roots, materialize(first_docs.drop("n")), "root").select(
        "doc_id",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
        "text_id",
    )


@tidy
def without_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per component, given ``components`` from :func:`near_duplicates`."""
    key = struct("doc_id", "text_id").alias("key")
    duplicate_keys = (
        components.filter(col("n_shingles") > 0).groupBy(key, "is_first").count()
    )
    duplicate_keys = materialize(
        duplicate_keys.filter(~col("is_first") | (col("count") > 1)).drop("count")
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_id"), struct("*").alias("whole")
    )
    rows = rows.select(key, "whole")
    deduped = join_sparse(rows, duplicate_keys, "key", "anti")
    repeated_first_keys = materialize(duplicate_keys.filter("is_first"))
    if get_stored_row_count(repeated_first_keys):
        deduped = deduped.unionByName(
            join_sparse(rows, repeated_first_keys, "key", "semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("whole.*")


@tidy
def _prefilter_sets(
    texts: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the sets with enough shared tokens to possibly match.

    Private tokens are counted in only part of the hash range, so the count is a lower bound.
    """
    sample_fraction = min(1.0, PREFILTER_MARGIN * max(100 - percent, 1) / 100)
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_id BIGINT, set_id BIGINT, "
        "n_shingles BIGINT, tokens ARRAY<BIGINT>"
    )
    profiles, totals = materialize_with_totals(
        texts.mapInArrow(partial(profile, shingle_words, sample_fraction), schema),
        tokens=F.sum(F.size("tokens")),
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil((totals["tokens"] or 0) / TOKENS_PER_BUCKET), 4 * n_partitions
    )
    private_counts = (
        profiles.select("set_id", "tokens")
        .mapInArrow(
            partial(pack_postings, n_buckets),
            "bucket BIGINT, codes ARRAY<INT>, holders ARRAY<BIGINT>",
        )
        .groupBy("bucket")
        .applyInArrow(count_private, "set_id BIGINT, n_private BIGINT")
    )
    members = materialize(profiles.drop("tokens"))
    size = col("n_shingles")
    n_private = col("n_private")
    linkable = (
        members.select("set_id", "n_shingles", lit(0).alias("n_private"))
        .unionByName(private_counts, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(F.max(size).alias("n_shingles"), F.sum(n_private).alias("n_private"))
        .filter((size > 0) & (100 * (size - n_private) >= percent * size))
    )
    return members, materialize(linkable)


@tidy
def _form_groups(
    texts: DataFrame,
    members: DataFrame,
    linkable: DataFrame,
    shingle_words: int,
    percent: int,
) -> DataFrame:
    """Return one row per ``group`` with its ``family``, member ``sets`` and their token ``union``.

    Members already known to be connected have the same value in ``nodes``.
    """
    selected_ids = members.join(linkable, "set_id", "left_semi").groupBy("set_id")
    selected_ids = selected_ids.agg(F.min("text_id").alias("text_id"))
    sets = materialize(
        _compute_selected_sets(
            texts, selected_ids, get_stored_row_count(linkable), shingle_words
        )
        .dropDuplicates(["set_id"])
        .join(linkable, "set_id")
    )
    anchored = materialize(_choose_anchors(sets))
    n_splits = ceil(F.sum(greatest("n_shingles", lit(MIN_SET_WEIGHT))) / GROUP_TOKENS)
    anchors = materialize(
        anchored.groupBy("anchor").agg(least(n_splits, count("*")).alias("n"))
    )
    assignments = join_lookup(anchored, anchors, "anchor")
    assignments = assignments.select(
        "set_id", "anchor", pmod("set_id", "n").alias("piece")
    )
    anchor_sets = anchors.join(sets, col("anchor") == col("set_id")).select(
        "anchor",
        explode(sequence(lit(0), col("n") - 1)).alias("piece"),
        col("tokens").alias("anchor_tokens"),
    )

    splits = sets.join(assignments, "set_id").groupBy("anchor", "piece")
    splits = splits.agg(collect_list(struct("set_id", "tokens")).alias("members"))
    groups = splits.join(anchor_sets, ["anchor", "piece"]).mapInArrow(
        partial(split_pieces, percent),
        f"anchor BIGINT, piece BIGINT, linked BOOLEAN, set_ids ARRAY<BIGINT>, {_GROUP_CONTENTS_SCHEMA}",
    )
    group_id = xxhash64("anchor", "piece", "linked")
    family_id = when(col("linked"), col("anchor")).otherwise(group_id)
    return materialize(groups.withColumns({"group": group_id, "family": family_id}))


def _compute_selected_sets(
    texts: DataFrame, selected_ids: DataFrame, n_ids: int, shingle_words: int
) -> DataFrame:
    """Compute full shingle sets for ``selected_ids`` plus Bloom filter false positives, without shuffling text."""
    return split_by_bloom_filter(
        texts.select("text_id", "text"), selected_ids, "text_id", n_ids
    ).possible.mapInArrow(
        partial(whole_sets, shingle_words, N_MIN_HASHES),
        "set_id BIGINT, tokens ARRAY<BIGINT>, min_hashes ARRAY<BIGINT>",
    )


def _choose_anchors(sets: DataFrame) -> DataFrame:
    """Assign each set the most frequent anchor candidate across its min-hashes.

    A min-hash's candidate is the set with the lowest fraction of private tokens, which tends to be
    the original among its copies.
    """
    sort_key = struct((col("n_private") / col("n_shingles")).alias("oddity"), "set_id")
    set_hashes = sets.select(
        "set_id",
        "n_shingles",
        sort_key.alias("standing"),
        explode("min_hashes").alias("hash"),
    )
    anchor_candidates = set_hashes.groupBy("hash").agg(
        F.min("standing").alias("nominee")
    )
    return (
        join_lookup(set_hashes.drop("standing"), materialize(anchor_candidates), "hash")
        .groupBy("set_id", "n_shingles")
        .agg(mode("nominee", deterministic=True)["set_id"].alias("anchor"))
    )


def _find_links(groups: DataFrame, percent: int) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same connected components as all matching set pairs."""
    candidates = _prune_group_members(groups, percent)
    query_groups = candidates.select("group", "nodes", "sets").toDF(
        "asker", "query_nodes", "queries"
    )
    group_pairs = (
        _find_candidate_pairs(candidates)
        .join(query_groups, "asker")
        .join(candidates, "group")
    )
    cross_group_edges = group_pairs.select(
        "query_nodes", "queries", "nodes", "sets", "union"
    ).mapInArrow(partial(open_groups, percent), "a BIGINT, b BIGINT")
    return cross_group_edges.union(
        groups.select(inline(arrays_zip("set_ids", "nodes")))
    )


@tidy
def _prune_group_members(groups: DataFrame, percent: int) -> DataFrame:
    """Keep only the group members that share enough tokens with other families to possibly match."""
    group_tokens = groups.select("group", "family", explode("union").alias("token"))
    cross_family_tokens = materialize(
        group_tokens.groupBy("token")
        .agg(
            count("*").alias("n_groups"),
            (F.min("family") < F.max("family")).alias("several"),
        )
        .filter("several")
        .drop("several")
    )
    rarest_first = sort_array(collect_list(struct("n_groups", "token")))["token"]
    return materialize(
        group_tokens.join(cross_family_tokens, "token")
        .groupBy("group")
        .agg(rarest_first.alias("shared"))
        .join(groups.select("group", "family", "nodes", "sets"), "group")
        .mapInArrow(
            partial(choose_probes, percent),
            "group BIGINT, family BIGINT, smallest BIGINT, largest_match BIGINT, "
            f"probes ARRAY<BIGINT>, {_GROUP_CONTENTS_SCHEMA}",
        )
    )


def _find_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Find pairs of groups in different families with a shared probe token and compatible set sizes.

    The group with fewer members is the query side, returned as ``asker``.
    """
    sort_key = struct(F.size("nodes").alias("size"), "group")
    # Each group needs a set no larger than the other's largest match, so at least one group in a
    # valid pair passes the size filter against itself.
    is_self_compatible = col("smallest") <= col("largest_match")
    size_filter = expr("smallest <= other_match AND other_smallest <= largest_match")
    probes = candidates.select(
        explode("probes").alias("token"),
        "family",
        "smallest",
        "largest_match",
        sort_key.alias("one"),
    )
    other_probes = probes.toDF(
        "token", "other_family", "other_smallest", "other_match", "other"
    )
    # Join at the family level first to avoid generating group pairs within a large family.
    family_bounds = probes.groupBy("token", col("family").alias("other_family")).agg(
        F.min("smallest").alias("other_smallest"),
        F.max("largest_match").alias("other_match"),
        every(is_self_compatible).alias("all_open"),
    )
    family = col("family")
    other_family = col("other_family")
    return (
        probes.filter(is_self_compatible)
        .join(family_bounds, "token")
        .filter(
            size_filter
            & when(col("all_open"), family < other_family).otherwise(
                family != other_family
            )
        )
        .drop("other_smallest", "other_match")
        .join(other_probes, ["token", "other_family"])
        .filter(size_filter)
        .select(least("one", "other")["group"], greatest("one", "other")["group"])
        .toDF("asker", "group")
        .distinct()
    )
