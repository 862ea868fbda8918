"""Exact Jaccard similarity self-join of documents on word shingles, using a token-group matrix.

Similar sets of shingles (tokens) are partitioned into groups of bounded size, each stored with the union of its tokens.
The token-group matrix determines which pairs of groups must be compared. A set's overlap with a group's union is an
upper bound on its overlap with any member, so groups that cannot match are pruned (Li, Yu and Koudas, 2021). Grouping
quality affects only the cost, never the result. Document pairs are never materialised as rows.

A cluster of near-duplicates can span thousands of groups. When only connected components are needed, those groups are
first compared along a spanning tree. Each resulting component is regrouped as one *supergroup* (the `party` column),
whose groups do not need to be compared with each other.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from matinee.functions.columns import parse_exprs
from matinee.kernels.arrays import mix64, lengths_to_offsets, unnest
from matinee.llm.components import connected_components
from matinee.llm.documents import (
    ROW_KEY_COLUMNS,
    map_text_batches,
    release_memory,
    row_key,
    unique_column_name,
    join_annotations,
)
from matinee.llm.kernels.segments import list_column, segment_reduce, struct_column
from matinee.llm.kernels.set_groups import (
    Group,
    from_column,
    summarise_links,
    to_column,
)
from matinee.llm.kernels.words import Words, shingle_sets
from matinee.llm.spans import DIGEST_COLUMNS
from matinee.operators.joins import skew_join
from matinee.operators.ranking import top_per_group
from matinee.sources.scratch import materialise, temporary_tables

SHINGLE_WORDS = 5
THRESHOLD = 0.8

GROUP_SETS = 512
GROUP_BYTES = 2 << 20
# For clusters with up to this many groups, comparing all group pairs is cheaper than a spanning-tree pass.
SMALL_FAMILY_GROUPS = 4
# Fraction of tokens counted by the prefilter, as a multiple of the fraction a match may be missing (1 - threshold).
SCREEN_MARGIN = 1.5

PROFILE_SCHEMA = "struct<size: bigint, digest_high: bigint, digest_low: bigint, screened: array<bigint>>"
GROUP_SCHEMA = """struct<tokens: array<bigint>, set_ids: array<bigint>, copies: array<bigint>, sizes: array<bigint>,
    places: array<int>>"""
SUPERGROUP_SCHEMA = "struct<weight: bigint, name: bigint>"
LINK_COLUMNS = ["set_id", "n_links", "reaches"]
LINK_SCHEMA = "set_id bigint, n_links bigint, reaches bigint"


def link_similar(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Link similar documents and return (doc_id, n_shingles, component_id, n_links) for every row of `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct shingles of
    `shingle_words` words, or a single shingle if it has fewer words; shingles are compared by 64-bit hash. Two rows are
    linked if their Jaccard similarity is at least `threshold`. `component_id` is the smallest ID in the row's connected
    component.

    Text that is null or has no words is never linked. Duplicate rows are linked like any other identical texts, and
    null IDs are ignored when choosing the smallest. Long texts are not truncated, other columns are ignored, and empty
    input produces an empty result.
    """
    return _cluster_documents(
        docs, shingle_words, threshold, group_sets, _find_all_links
    ).select("doc_id", "n_shingles", "component_id", "n_links")


def similar_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Like `link_similar`, but without `n_links`. Cost is linear in the size of a connected near-duplicate cluster."""
    return _cluster_documents(
        docs, shingle_words, threshold, group_sets, _find_spanning_links
    ).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the lowest row key in each `link_similar` component, deduplicated to a single row."""
    with temporary_tables(docs.sparkSession) as persist:
        clustered = _cluster_documents(
            docs, shingle_words, threshold, GROUP_SETS, _find_spanning_links
        )
        duplicate_keys = persist(
            clustered.groupBy(*ROW_KEY_COLUMNS, "is_first")
            .count()
            .filter("count > 1 OR NOT is_first")
        )
    canonical_duplicates = join_annotations(
        docs, duplicate_keys.filter("is_first").select(*ROW_KEY_COLUMNS), "inner"
    )
    rank_column = unique_column_name(docs, "listing")
    deduplicated = top_per_group(
        canonical_duplicates, ["doc_id", "text"], ["doc_id"], 1, rank_column
    ).drop(rank_column)
    return join_annotations(
        docs, duplicate_keys.select(*ROW_KEY_COLUMNS), "left_anti"
    ).union(deduplicated)


def _cluster_documents(
    docs: DataFrame,
    width: int,
    min_similarity: float,
    group_sets: int,
    find_links: Callable[..., DataFrame],
) -> DataFrame:
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            f"Shingles need a word, and the threshold must be in (0, 1]; got {width} and {min_similarity}."
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    with temporary_tables(docs.sparkSession) as persist:
        profiles = materialise(_compute_profiles(docs, width, threshold))
        sets = materialise(_select_candidate_sets(profiles, threshold))
        links = materialise(find_links(docs, sets, width, threshold, group_sets))
        return persist(_join_components_to_rows(profiles, sets, links))


def _find_all_links(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction, group_sets: int
) -> DataFrame:
    """Return `LINK_COLUMNS` for all links except those between two groups in the same supergroup."""
    groups = materialise(
        _build_groups(docs, materialise(_assign_groups(sets, group_sets)), width)
    )
    return _links(
        groups,
        _candidate_group_pairs(
            materialise(_select_probes(groups, threshold)), threshold
        ),
        threshold,
    )


def _find_spanning_links(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction, group_sets: int
) -> DataFrame:
    """Return enough links to produce the same connected components as the full similarity graph."""
    large_cluster_sets = materialise(
        _assign_groups(sets, group_sets).filter(f"n_groups > {SMALL_FAMILY_GROUPS}")
    )
    if large_cluster_sets.isEmpty():
        return _find_all_links(docs, sets, width, threshold, group_sets)
    tree_edges = large_cluster_sets.filter("part > 0").selectExpr(
        "group_id AS guest_id", "xxhash64(anchor, part div 2) AS host_id"
    )
    tree_links = _links(
        materialise(_build_groups(docs, large_cluster_sets, width)),
        tree_edges.distinct(),
        threshold,
    )
    components = connected_components(tree_links.select("set_id", "reaches")).toDF(
        "set_id", "reaches"
    )
    remaining_links = _find_all_links(
        docs,
        materialise(_assign_supergroups(sets, components, group_sets)),
        width,
        threshold,
        group_sets,
    )
    return remaining_links.unionByName(components, allowMissingColumns=True)


def _assign_supergroups(
    sets: DataFrame, components: DataFrame, group_sets: int
) -> DataFrame:
    """Assign a dedicated supergroup (`party`) and `anchor` to each component that needs more than one group."""
    sets_with_roots = (
        sets.drop("party")
        .join(components, "set_id", "left")
        .withColumn("reaches", coalesce("reaches", "set_id"))
    )
    supergroups = (
        sets_with_roots.groupBy("reaches")
        .agg(_n_groups(group_sets), F.sum("size").alias("weight"))
        .filter("n_groups > 1")
        .selectExpr("reaches", "struct(weight, reaches AS name) AS party")
    )
    anchor = expr("nvl2(party, xxhash64(party), anchor)")
    return (
        skew_join(sets_with_roots, supergroups, "reaches", "left")
        .withColumn("anchor", anchor)
        .drop("reaches")
    )


def _compute_profiles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute the size and 128-bit digest of each row's shingle set, plus its tokens in the prefilter hash range."""
    max_prefilter_hash = (
        math.floor(min(SCREEN_MARGIN * (1 - threshold), 1) * (2**64 - 1)) - 2**63
    )

    def profile_batch(texts: list[bytes]) -> pa.Array:
        tokens, offsets = _compute_shingles(texts, width)
        prefilter_indices = np.flatnonzero(tokens <= max_prefilter_hash)
        return struct_column(
            size=np.diff(offsets),
            digest_high=segment_reduce(tokens, offsets),
            digest_low=segment_reduce(mix64(tokens.view(np.uint64)), offsets).view(
                np.int64
            ),
            screened=list_column(
                np.searchsorted(prefilter_indices, offsets), tokens[prefilter_indices]
            ),
        )

    return docs.select(
        "doc_id",
        *row_key(),
        octet_length("text").alias("n_bytes"),
        map_text_batches(profile_batch, PROFILE_SCHEMA).alias("profile"),
    ).selectExpr(
        "* EXCEPT (profile)", "profile.*", "monotonically_increasing_id() AS entry"
    )


def _select_candidate_sets(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct set that could have a duplicate or match, with its blocking key, the `anchor` token.

    A token unique to one row cannot contribute to any overlap, so rows with too many such tokens are pruned. The anchor
    is the smallest token in the frequency bucket that holds the most of the row's shared tokens. Near-duplicates
    therefore get the same anchor regardless of their individual edits or boilerplate.
    """
    tokens = profiles.selectExpr("entry", "explode(screened) AS token")
    shared_tokens = (
        tokens.groupBy("token")
        .count()
        .filter("count > 1")
        .selectExpr("token", "int(log(4, count)) AS frequency")
    )
    anchors = (
        skew_join(tokens, shared_tokens, "token")
        .groupBy("entry", "frequency")
        .agg(*parse_exprs("count(*) AS n", "min(token) AS token"))
        .groupBy("entry")
        .agg(
            *parse_exprs(
                "sum(n) AS n_shared", "max_by(token, n * 64 + frequency) AS anchor"
            )
        )
    )
    return (
        profiles.filter("size > 0")
        .withColumn("n_unscreened", expr("size - size(screened)"))
        .join(anchors, "entry", "left")
        .filter(
            f"(n_unscreened + coalesce(n_shared, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
        )
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            *parse_exprs(
                "min(entry) AS set_id",
                "count(*) AS copies",
                "min(doc_id) AS lowest_id",
                "max(n_bytes) AS n_bytes",
            ),
            *parse_exprs(
                "max(size) AS size", "coalesce(min(anchor), digest_high) AS anchor"
            ),
            F.min(struct(*ROW_KEY_COLUMNS)).alias("first_row"),
        )
        .withColumn("party", lit(None).cast(SUPERGROUP_SCHEMA))
    )


def _n_groups(group_sets: int) -> Column:
    return expr(
        f"ceil(greatest(count(*) / {group_sets}, sum(n_bytes) / {GROUP_BYTES})) AS n_groups"
    )


def _assign_groups(sets: DataFrame, group_sets: int) -> DataFrame:
    """Add each set's `group_id`. Anchors over the set or byte limit are split into `n_groups`, indexed by `part`."""
    return (
        skew_join(sets, sets.groupBy("anchor").agg(_n_groups(group_sets)), "anchor")
        .withColumn("part", expr("pmod(digest_low, n_groups)"))
        .withColumn("group_id", xxhash64("anchor", "part"))
        .drop(*DIGEST_COLUMNS, "lowest_id", "n_bytes", "size")
    )


def _build_groups(docs: DataFrame, assignments: DataFrame, width: int) -> DataFrame:
    """Build (group_id, party, members) rows from the materialised output of `_assign_groups`."""

    def build_group_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = to_column(
                [
                    _group_from_members(member_list.values, width)
                    for member_list in batch["members"]
                ]
            )
            yield batch.drop_columns("members").append_column("members", members)
        release_memory()

    annotations = assignments.select(
        "first_row.*", "set_id", "copies", "group_id", "party"
    )
    return (
        join_annotations(docs.select("doc_id", "text"), annotations, "inner")
        .groupBy("group_id", "party")
        .agg(expr("collect_set(struct(set_id, copies, text)) AS members"))
        .mapInArrow(
            build_group_batches,
            f"group_id bigint, party {SUPERGROUP_SCHEMA}, members {GROUP_SCHEMA}",
        )
    )


def _group_from_members(members: pa.StructArray, width: int) -> Group:
    set_ids, copies, texts = members.flatten()
    tokens, offsets = _compute_shingles(texts.cast(pa.binary()).to_pylist(), width)
    unique_tokens, token_indices = np.unique(tokens, return_inverse=True)
    return Group(
        unique_tokens,
        np.asarray(set_ids),
        np.asarray(copies),
        np.diff(offsets),
        token_indices.astype(np.int32),
    )


def _compute_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return shingle_sets(words.hashes(), words.offsets, width)


def _links(groups: DataFrame, visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Find links within each group and across each candidate group pair (guest_id, host_id) in `visits`."""

    def find_links_within(group: Group) -> np.ndarray:
        return summarise_links(group.inner_links(threshold), group, group)

    def find_links_between(left: Group, right: Group) -> np.ndarray:
        return summarise_links(left.links_to(right, threshold), left, right)

    for side in ("guest", "host"):
        aliased_groups = groups.selectExpr(
            f"group_id AS {side}_id", f"members AS {side}"
        )
        visits = visits.join(aliased_groups.hint("merge"), f"{side}_id")
    multi_member_groups = groups.filter("size(members.set_ids) > 1").select("members")
    intra_group_links = multi_member_groups.mapInArrow(
        partial(_iter_link_batches, find_links_within), LINK_SCHEMA
    )
    return intra_group_links.unionByName(
        visits.select("guest", "host").mapInArrow(
            partial(_iter_link_batches, find_links_between), LINK_SCHEMA
        )
    )


def _candidate_group_pairs(probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair groups that share a probe token and pass the set size filter. `guest` has the lower supergroup weight.

    Each token's highest-weight supergroup is removed from the `guest` side before the join, so pairs within it are
    never generated, even as intermediate rows.
    """
    max_supergroups = probes.groupBy("token").agg(F.max("party").alias("heaviest"))
    return (
        skew_join(probes, max_supergroups, "token")
        .filter("party < heaviest")
        .alias("guest")
        .join(probes.alias("host"), "token")
        .filter("guest.party < host.party")
        .filter(
            f"guest.largest * {threshold.denominator} >= host.smallest * {threshold.numerator}"
        )
        .filter(
            f"host.largest * {threshold.denominator} >= guest.smallest * {threshold.numerator}"
        )
        .selectExpr("guest.group_id AS guest_id", "host.group_id AS host_id")
        .distinct()
    )


def _select_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Select the token-group matrix entries that can produce a match. Frequent tokens are rarely selected.

    A group without a supergroup is treated as its own supergroup.
    """

    @arrow_udf("array<bigint>")
    def select_probe_tokens(
        members: pa.Array, shared_tokens: pa.Array, shared_counts: pa.Array
    ) -> pa.Array:
        (offsets, tokens), (_, counts), probes = (
            unnest(shared_tokens),
            unnest(shared_counts),
            [],
        )
        for group, start, end in zip(from_column(members), offsets, offsets[1:]):
            group_counts = np.ones(len(group.tokens), np.int64)
            group_counts[np.searchsorted(group.tokens, tokens[start:end])] = counts[
                start:end
            ]
            probes.append(group.probes(group_counts, threshold))
        return list_column(
            lengths_to_offsets(list(map(len, probes))), np.concatenate(probes)
        )

    matrix = groups.selectExpr("group_id", "explode(members.tokens) AS token")
    token_counts = matrix.groupBy("token").count().filter("count > 1")
    shared_by_group = (
        skew_join(matrix, token_counts, "token")
        .groupBy("group_id")
        .agg(expr("collect_list((token, count)) AS shared"))
    )
    group_probes = groups.join(shared_by_group, "group_id").select(
        "group_id",
        expr(
            "coalesce(party, struct(bigint(size(members.places)) AS weight, group_id AS name)) AS party"
        ),
        array_min("members.sizes").alias("smallest"),
        array_max("members.sizes").alias("largest"),
        select_probe_tokens.asNondeterministic()(
            "members", "shared.token", "shared.count"
        ).alias("tokens"),
    )
    return group_probes.selectExpr("* EXCEPT (tokens)", "explode(tokens) AS token")


def _iter_link_batches(
    compare: Callable[..., np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.concatenate(list(map(compare, *map(from_column, batch.columns))))
        yield pa.record_batch(list(rows.T), LINK_COLUMNS)
    release_memory()


def _join_components_to_rows(
    profiles: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Join each distinct set's component and link count back to the original rows."""
    roots = connected_components(links.select("set_id", "reaches")).toDF(
        "set_id", "root"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets_with_roots = materialise(
        sets.join(roots, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .withColumns(
            {
                "root": coalesce("root", "set_id"),
                "n_links": expr("coalesce(n_links, 0) + copies - 1"),
            }
        )
    )
    canonical_rows = sets_with_roots.groupBy("root").agg(
        *parse_exprs("min(lowest_id) AS component_id", "min(first_row) AS kept_row")
    )
    set_components = skew_join(sets_with_roots, canonical_rows, "root").select(
        *DIGEST_COLUMNS, "component_id", "kept_row", "n_links"
    )
    return profiles.join(set_components, DIGEST_COLUMNS, "left").selectExpr(
        "doc_id",
        *ROW_KEY_COLUMNS,
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(kept_row = (row_id, row_mark), true) AS is_first",
    )
