"""An exact Jaccard self-join on word shingles that exploits relations between sets to prune comparisons.

This is a distributed implementation of two ideas from Wang, Qin, Lin, Zhang and Chang (2017):

* Inverted lists are split into blocks by set size and ordered by position, so that a probe skips the rest of
  a block at the first entry which fails the position filter.
* A set's matches are computed incrementally from those of a highly similar set, using the tokens that differ.

Identical sets are deduplicated, and sets that are close to a common pivot are clustered into a *family*. Every other
set is a singleton family. The index stores families, so a group of near-duplicates is one entry, while documents that
only share boilerplate keep their own prefixes and positions. Pairs that pass those filters are then checked against
bitmap signatures (Sandes, Teodoro and Melo, 2020), which also distinguish sets made up entirely of frequent tokens.
Families and filters only affect performance; they never drop a matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reelcast.llm.arrays import (
    lengths_to_offsets,
    fields,
    pack_list_array,
    unpack_list_array,
)
from reelcast.llm.components import connected_components
from reelcast.llm.expressions import total
from reelcast.llm.fetching import join_texts
from reelcast.llm.rows import ROW_KEY, to_keyed_rows, restore_columns
from reelcast.llm.set_kernels import (
    Sets,
    Signatures,
    cluster_by_pivot,
    link_block,
    shingle_sets,
    find_size_compatible_pairs,
)
from reelcast.llm.steps import stored
from reelcast.llm.words import chunk_batches, make_text_udf

Batches = Iterator[pa.RecordBatch]

# Sets with the same leader are split into up to three tiers: those guaranteed to match each other, those that may, and
# those with too many unique tokens to match a set of their size. The `circle` column encodes both leader and tier.
_CORE, _LOOSE, _REMOTE = _TIERS = range(3)

_SET_TYPE = "struct<node: bigint, copies: bigint, size: bigint, tokens: array<bigint>>"
_BLOCK_SCHEMA = f"family bigint, block bigint, may_link boolean, signature array<bigint>, slack double, sets array<{_SET_TYPE}>"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join. The last two do not affect the result.

    Attributes:
        shingle_words: number of words per shingle.
        threshold: minimum Jaccard similarity for two sets to be linked.
        block_sets: approximate number of a family's sets to verify together; fewer if the sets are large.
        segment_entries: longer inverted lists are split into segments of this many entries.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    block_sets: int = 1024
    segment_entries: int = 2**13

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.block_sets, self.segment_entries) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes must be positive"
            )


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Link documents whose shingle sets meet the similarity threshold and compute the connected components.

    A set contains a text's distinct word shingles, with ASCII letters lowercased; a text shorter than a shingle
    counts as one shingle. Shingles are compared by 64-bit hash.

    Returns one row per input row: ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in its component;
    and ``n_links``, the number of other rows it links to. Other input columns are ignored, even if their names clash.

    Null texts and texts without words have an empty set and no links. Long texts are not truncated.
    The threshold is inclusive. Each row is compared by its own text, so duplicate rows link to each other.
    Rows with a null id are linked as usual, but ``component_id`` is null only if all ids in the component are null.
    Empty input gives empty output.
    """
    return _assign_components(to_keyed_rows(docs), settings).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`jaccard_components`, with all its columns.

    Rows with the same id and text are deduplicated, even if the text has no words.
    """
    rows = to_keyed_rows(docs)
    duplicate_keys = stored(
        _assign_components(rows, settings)
        .where("struct(doc, version) != head")
        .select(ROW_KEY)
    )
    return restore_columns(
        rows.join(duplicate_keys, ROW_KEY, "anti").dropDuplicates(ROW_KEY), docs, {}
    )


def _assign_components(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's results and its component's ``head`` key. Identical sets are ``copies`` of one ``node``."""
    summary_udf = make_text_udf(
        partial(_summarize_shingle_sets, width=settings.shingle_words),
        "digest bigint, size bigint",
    )
    summaries = rows.select(
        *ROW_KEY,
        col("row.doc_id").cast("bigint").alias("doc_id"),
        summary_udf("text").alias("set"),
    )
    members = stored(summaries.select(*ROW_KEY, "doc_id", "set.*"))
    distinct_sets = stored(
        members.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min(struct(*ROW_KEY)).alias("head"),
            F.min("doc_id").alias("least_id"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    sets = _order_tokens_by_frequency(
        _build_token_sets(
            rows, _filter_candidate_sets(rows, distinct_sets, settings), settings
        ),
        settings,
    )
    links = _find_links(sets, settings)

    linked_nodes = stored(
        connected_components(links.select("node", "other"))
        .join(
            links.groupBy("node").agg(F.sum("linked_copies").alias("linked_copies")),
            "node",
        )
        .join(distinct_sets.select("node", "head", "least_id"), "node")
    )
    roots = stored(
        linked_nodes.groupBy("root").agg(
            F.min("head").alias("root_head"), F.min("least_id").alias("root_id")
        )
    )
    resolved = distinct_sets.join(
        linked_nodes.drop("head", "least_id").join(roots, "root"), "node", "left"
    ).selectExpr(
        "digest",
        "size",
        "coalesce(root_head, head) AS head",
        "coalesce(root_id, least_id) AS least_id",
        "copies - 1 + coalesce(linked_copies, 0) AS n_links",
    )
    return members.join(stored(resolved), ["digest", "size"], "left").selectExpr(
        *ROW_KEY,
        "head",
        "doc_id",
        "size AS n_shingles",
        "coalesce(least_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _filter_candidate_sets(
    rows: DataFrame, distinct_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Prune distinct sets whose prefix provably contains only tokens that occur in no other set.

    Such a set would appear only in singleton inverted lists, which is true of most sets. The check needs only
    the tokens in a fraction of the hash range somewhat larger than the prefix fraction. Inconclusive sets are kept.
    """
    hash_fraction = min(1, Fraction(3, 2) * (1 - settings.threshold))
    emit_postings = partial(
        _emit_postings,
        width=settings.shingle_words,
        highest=int(hash_fraction * (2**64 - 1)) - 2**63,
    )
    unique_token_counts = stored(
        rows.select("text")
        .mapInArrow(emit_postings, "token bigint, digest bigint")
        .groupBy("token")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
        .where("digest = other")
        .groupBy("digest")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    return stored(
        distinct_sets.join(unique_token_counts, "digest", "left").where(
            _meets_min_overlap(max_overlap, settings)
        )
    )


def _build_token_sets(
    rows: DataFrame, distinct_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    def tokenize(texts: pa.Array) -> dict[str, pa.Array]:
        return {"tokens": pack_list_array(*shingle_sets(texts, settings.shingle_words))}

    texts = join_texts(
        distinct_sets.select("head.*", "node", "copies", "size"), rows
    ).dropDuplicates(ROW_KEY)
    tokens = make_text_udf(tokenize, "tokens array<bigint>")("text")["tokens"]
    return stored(texts.select("node", "copies", "size", tokens.alias("tokens")))


def _order_tokens_by_frequency(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Sort each set's shared ``tokens`` by ascending frequency and assign it a similar set as ``leader``.

    A token's leader is one of the sets containing it, chosen by hash. A set takes the most common leader in its prefix.
    ``led`` counts the set's tokens with that leader, and ``pivot_size`` counts all shared tokens with that leader.
    """
    postings = sets.select("node", explode("tokens").alias("token"))
    leader = min_by("node", xxhash64("node")).alias("leader")
    token_stats = postings.groupBy("token").agg(count("*").alias("n"), leader)
    shared_tokens = stored(token_stats.where("n > 1"))
    ordered_sets = (
        postings.join(shared_tokens, "token")
        .groupBy("node")
        .agg(collect_list(struct("n", "token", "leader")).alias("shared"))
        .join(sets.drop("tokens"), "node")
        .where(_meets_min_overlap(F.size("shared"), settings))
        .mapInArrow(
            partial(_order_tokens_and_elect_leaders, threshold=settings.threshold),
            "node bigint, copies bigint, size bigint, tokens array<bigint>, leader bigint, led bigint",
        )
    )
    return stored(
        ordered_sets.join(
            stored(shared_tokens.groupBy("leader").agg(count("*").alias("pivot_size"))),
            "leader",
        )
    )


def _find_links(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``(node, linked_copies, other)`` edges that preserve connectivity and sum to each set's link count.

    Two sets with the same leader share at least ``led + led - pivot_size`` tokens. Sets for which this bound always
    meets the threshold form a core: a single family whose links are counted without any pairwise comparison.
    The other tiers are split into blocks, and each block is clustered into families by actual token overlap.
    """
    size = col("size")
    n_shared = F.size("tokens").cast("bigint")
    is_core = _max_partner_size(2 * col("led") - col("pivot_size"), settings) >= size
    tier = (
        when(is_core, _CORE)
        .when(_max_partner_size(n_shared, settings) >= size, _LOOSE)
        .otherwise(_REMOTE)
    )
    sets = sets.withColumn("circle", col("leader") * len(_TIERS) + tier)
    group_stats = stored(
        sets.groupBy("circle").agg(
            ceil(
                F.sum(_set_cost(col("tokens"), settings)) / settings.block_sets**2
            ).alias("n_blocks"),
            F.sum("copies").alias("circle_copies"),
            F.min("node").alias("first_node"),
            ((col("circle") % len(_TIERS) == _CORE) & (count("*") > 1)).alias(
                "is_core"
            ),
        )
    )
    members = sets.join(group_stats, "circle")
    blocks = stored(
        members.groupBy(
            "first_node", "is_core", pmod(xxhash64("node"), col("n_blocks"))
        )
        .agg(collect_list(struct("node", "copies", "size", "tokens")).alias("sets"))
        .mapInArrow(
            partial(_form_families, threshold=settings.threshold), _BLOCK_SCHEMA
        )
        .withColumn(
            "load",
            total(transform("sets.tokens", lambda tokens: _set_cost(tokens, settings))),
        )
    )
    self_pairs = blocks.where("may_link").selectExpr("family", "family AS partner")
    verified_links = _verify(
        blocks,
        _find_candidate_family_pairs(blocks, settings).unionByName(self_pairs),
        settings,
    )
    core_links = members.where("is_core").selectExpr(
        "node", "circle_copies - copies", "first_node"
    )
    return stored(verified_links.union(core_links))


def _find_candidate_family_pairs(
    blocks: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return pairs of distinct families that pass the prefix, length, position and signature filters."""
    n_shared = F.size("tokens")
    prefix = F.slice("tokens", 1, (n_shared - _min_overlap(settings) + 1).cast("int"))
    size_bounds = (F.min("size").alias("size"), F.max("reach").alias("reach"))
    entries = stored(
        blocks.select("family", inline("sets"))
        .select(
            "family",
            "size",
            n_shared.alias("n_shared"),
            posexplode(prefix).alias("position", "token"),
        )
        .withColumn(
            "reach", _max_partner_size(col("n_shared") - col("position"), settings)
        )
        .groupBy("token", "family")
        .agg(*size_bounds)
    )
    # Tokens of a shared passage occur in the same families, so keying lists by a hash of those families merges them.
    list_stats = entries.groupBy("token").agg(
        bit_xor(xxhash64("family")).alias("list"),
        count("*").alias("n"),
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
    )
    candidate_entries = entries.join(
        stored(list_stats.where("n > 1 AND least <= most")), "token"
    )
    merged_entries = stored(
        candidate_entries.where("reach >= least AND size <= most")
        .groupBy("list", "n", "family")
        .agg(*size_bounds)
    )
    signatures = stored(
        blocks.groupBy("family").agg(
            *(F.max(name).alias(name) for name in ("signature", "slack"))
        )
    )
    # Each task handles a pair of segments from one list, so every entry is replicated once per segment.
    n_segments = ceil(col("n") / settings.segment_entries)
    own_segment = pmod(xxhash64("family"), n_segments)
    other_segment = col("segment")
    return (
        merged_entries.join(signatures, "family")
        .withColumn("segment", explode(sequence(lit(0).cast("bigint"), n_segments - 1)))
        .groupBy(
            "list",
            "n",
            least(own_segment, other_segment),
            greatest(own_segment, other_segment),
        )
        .agg(
            collect_list(struct("family", "size", "reach", "signature", "slack")).alias(
                "entries"
            )
        )
        .select("entries")
        .mapInArrow(_probe_inverted_lists, "family bigint, partner bigint")
        .distinct()
    )


def _verify(blocks: DataFrame, pairs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compare the blocks of candidate family pairs, shuffling the smaller block to the larger in bounded batches."""
    block_pairs = (
        stored(pairs)
        .join(blocks.selectExpr("family", "struct(load, block) AS one"), "family")
        .join(
            blocks.selectExpr("family AS partner", "struct(load, block) AS other"),
            "partner",
        )
        .where("family != partner OR one <= other")
        .selectExpr("greatest(one, other).block AS block", "least(one, other) AS guest")
    )
    cumulative_load = F.sum("guest.load").over(
        Window.partitionBy("block").orderBy("guest")
    )
    batch_id = ceil(cumulative_load / settings.block_sets**2).alias("batch")
    batched_pairs = block_pairs.select(
        "block", col("guest.block").alias("guest"), batch_id
    )
    batches = stored(
        batched_pairs.join(blocks.selectExpr("block AS guest", "sets"), "guest")
        .groupBy("block", "batch")
        .agg(flatten(collect_list("sets")).alias("partners"))
    )
    compare = partial(_compare, threshold=settings.threshold)
    tasks = batches.join(blocks, "block").select("sets", "partners")
    return tasks.mapInArrow(compare, "node bigint, linked_copies bigint, other bigint")


def _set_cost(tokens: Column, settings: JoinSettings) -> Column:
    """Estimate a set's cost as one row of its block's overlap matrix plus its token count."""
    return settings.block_sets + F.size(tokens).cast("bigint")


def _min_overlap(settings: JoinSettings) -> Column:
    """Return the minimum number of tokens a set must share with any match: ``ceil(size * threshold)``."""
    numerator, denominator = settings.threshold.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _meets_min_overlap(n_tokens: Column, settings: JoinSettings) -> Column:
    return n_tokens >= _min_overlap(settings)


def _max_partner_size(overlap: Column, settings: JoinSettings) -> Column:
    """Return the largest partner size for which ``overlap`` still meets the threshold."""
    numerator, denominator = settings.threshold.as_integer_ratio()
    max_combined_size = call_function(
        "div", overlap.cast("bigint") * (numerator + denominator), lit(numerator)
    )
    return max_combined_size - col("size")


def _compute_set_digests(sizes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(tokens))[lengths_to_offsets(sizes)])


def _summarize_shingle_sets(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    sizes, tokens = shingle_sets(texts, width)
    return {
        "digest": pa.array(_compute_set_digests(sizes, tokens)),
        "size": pa.array(sizes),
    }


def _emit_postings(batches: Batches, width: int, highest: int) -> Batches:
    for batch in chunk_batches(batches):
        sizes, tokens = shingle_sets(batch["text"], width)
        in_range = tokens <= highest
        yield pa.record_batch(
            {
                "token": tokens[in_range],
                "digest": np.repeat(_compute_set_digests(sizes, tokens), sizes)[
                    in_range
                ],
            }
        )


def _order_tokens_and_elect_leaders(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        sorted_tokens = []
        leaders = []
        leader_token_counts = []
        for size, shared in zip(batch["size"].to_pylist(), batch["shared"]):
            frequencies, tokens, token_leaders = fields(
                shared.values, "n", "token", "leader"
            )
            order = np.lexsort((tokens, frequencies))
            leader_ids, counts = np.unique(
                token_leaders[order[: int(len(order) - size * threshold) + 1]],
                return_counts=True,
            )
            sorted_tokens.append(tokens[order])
            leaders.append(leader_ids[counts.argmax()])
            leader_token_counts.append(np.count_nonzero(token_leaders == leaders[-1]))
        passthrough_columns = {name: batch[name] for name in ("node", "copies", "size")}
        yield pa.record_batch(
            passthrough_columns
            | {"tokens": sorted_tokens, "leader": leaders, "led": leader_token_counts}
        )


def _form_families(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        rows, members = [], []
        for first_node, is_core, block in zip(
            *fields(batch, "first_node", "is_core"), batch["sets"]
        ):
            sets = Sets.of(block.values)
            # Pivots would differ between the blocks of a core, so a core gets no pivot and therefore no signature.
            single_cluster = [(np.arange(len(sets.nodes)), np.zeros(0, np.int64))]
            for indices, pivot in (
                single_cluster if is_core else cluster_by_pivot(sets, threshold)
            ):
                block_id = sets.nodes[indices].min()
                may_link = not is_core and sets.may_link(indices, threshold)
                rows.append(
                    (
                        first_node if is_core else block_id,
                        block_id,
                        may_link,
                        *sets.signature(indices, pivot, threshold),
                    )
                )
                members.append(block.values.take(indices))
        columns = [
            *map(pa.array, zip(*rows)),
            pack_list_array(list(map(len, members)), pa.concat_arrays(members)),
        ]
        yield pa.record_batch(
            columns, ["family", "block", "may_link", "signature", "slack", "sets"]
        )


def _probe_inverted_lists(batches: Batches) -> Batches:
    for batch in batches:
        lengths, entries = unpack_list_array(batch["entries"])
        families, sizes, max_partner_sizes, slacks = fields(
            entries, "family", "size", "reach", "slack"
        )
        signatures = Signatures(entries.field("signature"))
        for probes, candidates in find_size_compatible_pairs(
            np.repeat(np.arange(len(batch)), lengths), sizes, max_partner_sizes
        ):
            within_slack = (
                signatures.distances(probes, candidates)
                <= slacks[probes] + slacks[candidates]
            )
            left = families[probes[within_slack]]
            right = families[candidates[within_slack]]
            yield pa.record_batch(
                {"family": np.minimum(left, right), "partner": np.maximum(left, right)}
            )


def _compare(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        tasks = zip(batch["sets"], batch["partners"])
        links = [
            link_block(Sets.of(block.values), Sets.of(partners.values), threshold)
            for block, partners in tasks
        ]
        yield pa.record_batch(
            [np.concatenate(parts) for parts in zip(*links)],
            ["node", "linked_copies", "other"],
        )
