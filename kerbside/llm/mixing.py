"""Mix sources to target weights with a splitting tree, using only SQL functions.

Each source is treated as a stream of words: its documents in a seeded random order, repeated for as
many epochs as its target requires. The stream is split into blocks, giving the source an exact
quota. A binary tree over the output shards divides the quotas by multivariate hypergeometric
sampling, which is equivalent to a full shuffle of all blocks but needs only counts (Sanders et al.,
"Efficient Parallel Random Sampling", 2018). Each shard then shuffles its permuted blocks locally.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.ordering import ROW_KEY, to_keyed_rows, with_exclusive_prefix_sum
from kerbside.llm.words import WORD_COUNT
from kerbside.operators.joins import join_on, lookup_join
from kerbside.session import materialize

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = (1 << 61) - 1
_LEVELS_PER_SHUFFLE = 6


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``share`` of all words, using no document over ``max_repeats`` times.

    A block contains the documents that start within a range of ``block_words`` words in a source's
    stream. Every shard except the last contains ``shard_blocks`` blocks.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 2_048
    shard_blocks: int = 512
    seed: int = 0


class MixPlan(NamedTuple):
    """The sampling plan for a mix, without the document text.

    ``documents`` has every input row with its ``size`` in words, its ``start`` offset in its
    source's stream, and that source's ``source_size`` and ``target``. ``draws`` has one row per
    sampled copy, with the same ``row_key`` and ``start``, a ``shard`` and a ``position`` within it.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan how often each document is sampled, and into which shards, based on its ``source``.

    ``weights`` has ``source`` and ``weight`` columns. A null source is treated like any other.
    Sources without a positive weight and texts without words are not sampled. Duplicate rows count
    as separate documents. Documents are never split, so a source deviates from its target by at
    most half its longest document. The plan depends only on the rows and the config. Each tree node
    stores all sources in one row, which scales to thousands of sources but not millions.
    """
    sizes = materialize(
        docs.selectExpr(
            f"{ROW_KEY} AS row_key", "doc_id", "source", f"{WORD_COUNT} AS size"
        )
    )
    targets = materialize(compute_source_targets(sizes, weights, config))
    hashed = sizes.selectExpr("*", f"xxhash64({config.seed}, row_key.rank) AS lot")
    streams = with_exclusive_prefix_sum(
        hashed, "start", "size", ["source"], ["lot", "row_key"]
    )
    documents = materialize(lookup_join(streams.drop("lot"), targets, ["source"]))

    total_blocks = targets.selectExpr("coalesce(sum(quota), 0)").first()[0]
    block_shards = split_quotas(targets, total_blocks, config).selectExpr(
        "shard",
        "source",
        "explode(sequence(first_turn, first_turn + blocks - 1)) AS turn",
    )
    local_order = f"xxhash64({config.seed}, row_key.rank, epoch), row_key, start, epoch"
    # block_shards is exploded from one row, so Spark would underestimate its size and broadcast it.
    assigned = join_on(
        _sample_documents_by_epoch(documents, config),
        block_shards.hint("merge"),
        ["source", "turn"],
        "inner",
    )
    draws = assigned.selectExpr(
        "row_key",
        "start",
        "shard",
        f"row_number() OVER (PARTITION BY shard ORDER BY {local_order}) - 1 AS position",
    )
    return MixPlan(documents, draws, -(-total_blocks // config.shard_blocks))


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the full rows sampled by :func:`plan_mix`, in training order, one partition per shard.

    A row is shuffled to each shard only once, however often it or its duplicates appear there.
    """
    plan = plan_mix(docs, weights, config)
    shard_positions = plan.draws.groupBy("shard", "row_key").agg(
        *to_aliased_columns(positions="collect_list(position)")
    )
    return (
        to_keyed_rows(docs)
        .dropDuplicates(["row_key"])
        .join(shard_positions, "row_key")
        .repartitionById(max(plan.shards, 1), "shard")
        .selectExpr("row", "explode(positions) AS position")
        .sortWithinPartitions("position")
        .select("row.*")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the ``source_size``, ``target`` in words and ``quota`` in blocks of each ``source``.

    Any excess over a source's cap is redistributed by weight until no source exceeds its cap.
    Sources reach their caps in order of ``cap / weight``, so a single pass in that order finds the
    final number of words per unit of weight.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*to_aliased_columns(weight="max(weight)"))
    )
    totals = sizes.groupBy("source").agg(*to_aliased_columns(source_size="sum(size)"))
    cap_window = "ORDER BY cap / weight, source ROWS BETWEEN"
    return (
        join_on(totals, positive_weights, ["source"], "left")
        .selectExpr(
            "*", f"IF(weight IS NULL, 0, {config.max_repeats} * source_size) AS cap"
        )
        .selectExpr(
            "*",
            f"{config.share}D * sum(source_size) OVER () AS budget",
            f"sum(cap) OVER ({cap_window} UNBOUNDED PRECEDING AND CURRENT ROW) - cap AS capped_words",
            f"sum(weight) OVER ({cap_window} CURRENT ROW AND UNBOUNDED FOLLOWING) AS free_weight",
        )
        .selectExpr(
            "source",
            "source_size",
            "least(cap, weight * max((budget - capped_words) / free_weight) OVER ()) AS target",
        )
        .selectExpr("*", f"ceil(target / {config.block_words}) AS quota")
    )


def split_quotas(targets: DataFrame, total_blocks: int, config: MixConfig) -> DataFrame:
    """Distribute each source's ``quota`` across the shards. The quotas sum to ``total_blocks``.

    Each row assigns a ``shard`` a number of consecutive ``blocks`` from the permuted order of a
    ``source``, starting at index ``first_turn``. Every block is assigned exactly once.
    """
    nodes = targets.filter("quota > 0").selectExpr(
        "0L AS low",
        f"{total_blocks}L AS high",
        "sort_array(collect_list(struct(source, 0L AS first_turn, quota AS blocks))) AS quotas",
    )
    depth = (max(total_blocks - 1, 0) // config.shard_blocks).bit_length()
    for level in range(1, depth + 1):
        nodes = _split_nodes(nodes, config.shard_blocks << (depth - level), config.seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            n_partitions = min(
                1 << level, nodes.sparkSession.sparkContext.defaultParallelism
            )
            nodes = nodes.repartition(n_partitions, "low")
    return nodes.selectExpr(
        f"int(low DIV {config.shard_blocks}) AS shard", "inline(quotas)"
    )


def _split_nodes(nodes: DataFrame, left_blocks: int, seed: int) -> DataFrame:
    """Split each node, which covers output blocks ``[low, high)``, into its two children.

    The left child's share is sampled without replacement, one source at a time.
    """
    sample_expr = _sample_hypergeometric(
        "urn.pool", "quota.blocks", "urn.wanted", f"{seed}, low, high, quota.source"
    )
    left_shares = f"""aggregate(
        quotas,
        struct(high - low AS pool, middle - low AS wanted, array_repeat(0L, 0) AS shares),
        (urn, quota) -> transform(array({sample_expr}), share -> struct(
            urn.pool - quota.blocks AS pool,
            urn.wanted - share AS wanted,
            array_append(urn.shares, share) AS shares))[0],
        urn -> urn.shares)"""

    def build_child_quotas(first_index: str, n_blocks: str) -> str:
        quota_expr = f"struct(quota.source AS source, {first_index} AS first_turn, {n_blocks} AS blocks)"
        child_quotas = f"zip_with(quotas, shares, (quota, share) -> {quota_expr})"
        return f"filter({child_quotas}, part -> part.blocks > 0)"

    left = build_child_quotas("quota.first_turn", "share")
    right = build_child_quotas("quota.first_turn + share", "quota.blocks - share")
    return (
        nodes.selectExpr("*", f"least(low + {left_blocks}, high) AS middle")
        .selectExpr("*", f"{left_shares} AS shares")
        .selectExpr(
            f"stack(2, low, middle, {left}, middle, high, {right}) AS (low, high, quotas)"
        )
        .filter("low < high")
    )


def _sample_hypergeometric(
    population: str, successes: str, draws: str, seed: str
) -> str:
    """Build SQL that samples the number of ``successes`` in ``draws`` items from ``population``.

    Uses the Gumbel-max trick, keyed by ``seed``, which needs only the ratio of adjacent
    probabilities. Outcomes beyond ``max_deviation`` have a combined probability below 1e-21.
    """
    mean = f"double({draws}) * {successes} / {population}"
    max_deviation = f"5 * sqrt(least({successes}, {draws}))"
    lower_bound = f"greatest(0, {draws} + {successes} - {population}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {max_deviation}))"
    noise = (
        f"-ln(-ln((shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {1 << 52}))"
    )
    ratio = f"double({successes} - k) * ({draws} - k) / (k + 1) / ({population} - {successes} - {draws} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(0L AS outcome, double('-inf') AS margin),
        (best, k) -> struct(
            IF({noise} > best.margin, k, best.outcome) AS outcome,
            greatest({noise}, best.margin) - ln({ratio}) AS margin),
        best -> best.outcome)"""


def _sample_documents_by_epoch(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row for each ``epoch`` in which a document's midpoint falls within the target.

    ``turn`` is the index of the document's block in the source's permuted order.
    """
    epochs = "ceil((target - start - size / 2) / source_size)"
    block = f"(epoch * source_size + start) DIV {config.block_words}"
    shift = f"xxhash64({config.seed}, source)"
    return (
        documents.filter("size > 0 AND start + size / 2 < target")
        .selectExpr("*", f"explode(sequence(0, {epochs} - 1)) AS epoch")
        .selectExpr(
            "row_key",
            "start",
            "source",
            "epoch",
            f"bigint(pmod(CAST({block} AS decimal(17)) * {_STRIDE}BD + {shift}, quota)) AS turn",
        )
    )
