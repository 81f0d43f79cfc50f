"""Detect coordinated IPs from lockstep views, duplicate review texts and overlapping viewed items."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from shopstream.functions.text import normalized
from shopstream.operators.events import (
    mark_blocked_ips,
    filter_non_null_ip,
    with_parsed_item_id,
    with_event_time,
)
from shopstream.operators.graphs import (
    ITERATIONS_PER_PLAN,
    BipartiteGraph,
    connected_components,
)
from shopstream.operators.joins import join_group_aggregates, lookup_join
from shopstream.operators.spam import with_text_key
from shopstream.scratch import materialize

# Moments with more than _LARGE_MEETING IPs trigger MinHash clustering (_SQUAD_SAMPLES samples) before pairing.
_LARGE_MEETING = 64
_SQUAD_SAMPLES = 4


def lockstep_pairs(views: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return IP pairs that viewed the same item in the same second (a "moment") at least `min_shared` times.

    A self-join on moment is quadratic for popular items, where unrelated IPs often co-occur. Instead,
    `_pairs_cooccurring_twice` generates only candidates that co-occur repeatedly, and each is verified by
    looking up the less active IP's moments among those of the more active IP. The result is exact.
    If `min_shared` is below 3, chance co-occurrences matter, so every co-occurring pair is a candidate.
    """
    visits = _shared_visits(views, min_shared)
    return _confirmed(visits, _candidate_pairs(visits, min_shared, _pairs), min_shared)


def _candidate_pairs(
    visits: DataFrame, min_shared: int, pair_fn: Callable[..., DataFrame]
) -> DataFrame:
    return (
        _pairs_cooccurring_twice(visits, pair_fn)
        if min_shared >= 3
        else pair_fn(visits, visits, "moment")
    )


def _confirmed(visits: DataFrame, candidates: DataFrame, min_shared: int) -> DataFrame:
    """Return the candidate pairs that share at least `min_shared` moments."""
    quiet, busy = (
        visits.select(col("visitor").alias(side), "moment")
        for side in ("quiet", "busy")
    )
    candidate_moments = lookup_join(quiet, materialize(candidates.distinct()), "quiet")
    cooccurrences = candidate_moments.join(busy, ["busy", "moment"], "left_semi")

    ip_cols = "quiet.ip", "busy.ip"
    pairs = cooccurrences.groupBy(
        least(*ip_cols).alias("ip_a"), greatest(*ip_cols).alias("ip_b")
    ).agg(
        count("*").alias("shared_moments"),
        count_distinct("moment.item_id").alias("shared_items"),
    )
    return pairs.filter(col("shared_moments") >= min_shared)


def _shared_visits(views: DataFrame, min_shared: int) -> DataFrame:
    """Return each IP's distinct moments with more than one view, for IPs with at least `min_shared` of them.

    The `moment` struct sorts by view count (`crowd`) and the `visitor` struct by moment count (`moments`).
    """
    keys = ["item_id", "second"]
    events = with_parsed_item_id(with_event_time(filter_non_null_ip(views))).select(
        "ip", *keys
    )
    counts = (
        events.groupBy(*keys).agg(count("*").alias("crowd")).filter(col("crowd") > 1)
    )
    moment = struct("crowd", *keys).alias("moment")
    shared = materialize(
        join_group_aggregates(events, counts, keys, size="crowd")
        .distinct()
        .select("ip", moment)
    )

    per_ip = shared.groupBy("ip").agg(
        count("*").alias("moments"), F.max("moment").alias("fullest")
    )
    eligible = join_group_aggregates(
        shared, per_ip.filter(col("moments") >= min_shared), "ip", size="moments"
    )
    is_largest = (col("moment") == col("fullest")).alias("is_fullest")
    return materialize(
        eligible.select(struct("moments", "ip").alias("visitor"), "moment", is_largest)
    )


def _pairs_cooccurring_twice(
    visits: DataFrame, pair_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return pairs that share at least two moments after dropping each IP's largest (prefix filtering).

    This includes every pair that shares three moments. An IP with m moments is joined directly on a moment
    only if it has at most m * m views. For hotter keys, it is cheaper to join on a composite key of that moment
    and each of the IP's smaller moments, which matches only IPs present at both. The cost of chance matches
    for an IP is therefore bounded in terms of its own m.
    """
    prefix_visits = visits.filter(~col("is_fullest"))
    is_hot_key = col("moment.crowd") > F.pow("visitor.moments", 2)

    cooccurrences = pair_fn(prefix_visits, prefix_visits.filter(~is_hot_key), "moment")
    direct_pairs = (
        cooccurrences.groupBy("quiet", "busy")
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )

    other_moments = prefix_visits.select("visitor", col("moment").alias("emptier"))
    joined = lookup_join(
        other_moments,
        prefix_visits.filter(is_hot_key).select("visitor", "moment"),
        "visitor",
    )
    moment_pairs = materialize(joined.filter(col("emptier") < col("moment")))
    return direct_pairs.union(pair_fn(moment_pairs, moment_pairs, "emptier", "moment"))


def _pairs(quiet: DataFrame, busy: DataFrame, *keys: str) -> DataFrame:
    """Join `quiet` and `busy` visitors on `keys`, keeping pairs where the `quiet` visitor sorts first."""
    matched = lookup_join(
        quiet.select(col("visitor").alias("quiet"), *keys),
        busy.select(col("visitor").alias("busy"), *keys),
        keys,
    )
    return matched.filter(col("quiet") < col("busy")).select("quiet", "busy")


def _pairs_across_clusters(quiet: DataFrame, busy: DataFrame, *keys: str) -> DataFrame:
    """Return `_pairs` across different clusters (`squad`), joining to clusters first to skip intra-cluster pairs."""
    cluster_id = col("visitor.squad").alias("squad")
    matched = lookup_join(
        quiet.select("visitor", *keys), busy.select(*keys, cluster_id).distinct(), keys
    )
    cross_cluster = matched.filter(col("squad") != col("visitor.squad"))
    return _pairs(
        cross_cluster, busy.select("visitor", *keys, cluster_id), *keys, "squad"
    )


def posting_rings(
    reviews: DataFrame, blocked: DataFrame, min_length: int = 40
) -> DataFrame:
    """Return IPs connected by shared review texts, each with its ring's smallest IP, size and blocked count.

    Texts shorter than `min_length` are ignored because they can match by chance. Linking each poster of a
    text to its smallest IP gives the same connected components as linking every pair.
    """
    is_long = length(normalized("review_text")) >= min_length
    posts = materialize(
        with_text_key(filter_non_null_ip(reviews).filter(is_long))
        .select("text_key", "ip")
        .distinct()
    )
    hubs = (
        posts.groupBy("text_key")
        .agg(F.min("ip").alias("b"), count("*").alias("ips"))
        .filter(col("ips") > 1)
    )
    return _build_rings(
        join_group_aggregates(posts, hubs, "text_key", size="ips").select(
            col("ip").alias("a"), "b"
        ),
        blocked,
    )


def lockstep_rings(
    views: DataFrame, blocked: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Return IPs connected by `lockstep_pairs`, each with its ring's smallest IP, size and blocked count.

    A ring needs only enough edges to stay connected, which avoids enumerating all pairs within a botnet.
    IPs with identical moment sets are reduced to one representative. For moments that still have many IPs,
    those matching on a sample of `min_shared` moments are guaranteed to be connected and form a cluster.
    Only IPs in different clusters are then paired. The result is exact.
    """
    visits = _shared_visits(views, min_shared).withColumn("ip", col("visitor.ip"))
    edges = materialize(_link_identical_visit_sets(visits))
    visits = materialize(
        lookup_join(visits, edges.select(col("a").alias("ip")), "ip", "left_anti")
    )
    pair_fn = _pairs

    hot_keys = materialize(
        visits.groupBy("moment").count().filter(col("count") > _LARGE_MEETING)
    )
    if not hot_keys.isEmpty():
        clusters = _cluster_by_minhash(
            join_group_aggregates(visits, hot_keys, "moment", size="count"), min_shared
        ).toDF("ip", "squad")
        visitor = col("visitor").withField("squad", coalesce("squad", "ip"))
        visits = materialize(
            lookup_join(visits, clusters, "ip", "left").withColumn("visitor", visitor)
        )
        edges = edges.union(clusters)
        pair_fn = _pairs_across_clusters
    pairs = _confirmed(
        visits, _candidate_pairs(visits, min_shared, pair_fn), min_shared
    )
    return _build_rings(edges.union(pairs.select("ip_a", "ip_b")), blocked)


def _link_identical_visit_sets(visits: DataFrame, *group_cols: str) -> DataFrame:
    """Return edges from each IP `a` to the smallest IP `b` with the same moment set, compared by 128-bit digest."""
    digest = struct(
        *(bit_xor(xxhash64(lit(seed), "moment")) for seed in range(2))
    ).alias("digest")
    digests = materialize(visits.groupBy("ip", *group_cols).agg(digest))
    hubs = (
        digests.groupBy("digest")
        .agg(F.min("ip").alias("b"), count("*").alias("ips"))
        .filter(col("ips") > 1)
    )
    return (
        join_group_aggregates(digests, hubs, "digest", size="ips")
        .select(col("ip").alias("a"), "b")
        .filter("a != b")
    )


def _cluster_by_minhash(visits: DataFrame, min_shared: int) -> DataFrame:
    """Return connected components of IPs whose `min_shared` lowest-hashing moments match in any sample."""
    samples = visits.select(
        "ip", "moment", explode(lit(list(range(_SQUAD_SAMPLES)))).alias("sample")
    )
    window = Window.partitionBy("ip", "sample")
    ranked = samples.withColumn(
        "place", row_number().over(window.orderBy(xxhash64("sample", "moment")))
    )
    bottom_k = ranked.filter(col("place") <= min_shared).withColumn(
        "size", count("*").over(window)
    )
    return connected_components(
        _link_identical_visit_sets(bottom_k.filter(col("size") == min_shared), "sample")
    )


def _build_rings(edges: DataFrame, blocked: DataFrame) -> DataFrame:
    members = materialize(
        mark_blocked_ips(
            connected_components(edges).withColumnRenamed("node", "ip"), blocked
        )
    )
    rings = members.groupBy("component").agg(
        F.min("ip").alias("ring_id"),
        count("*").alias("ring_size"),
        count_if("is_blocked").alias("blocked_members"),
    )
    enriched = join_group_aggregates(members, rings, "component", size="ring_size")
    return enriched.select("ip", "ring_id", "ring_size", "blocked_members")


def suspicion_scores(
    views: DataFrame, blocked: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each IP from 0 to 1 by propagating suspicion from blocked IPs through the items they viewed.

    Blocked IPs are fixed at 1 and all others start at 0. Each iteration sets an item's score to the mean
    score of its viewers, then sets each unblocked IP's score to `damping` times the mean score of its items.
    """
    edges = materialize(
        with_parsed_item_id(filter_non_null_ip(views))
        .select("ip", "item_id")
        .distinct()
    )
    ips = mark_blocked_ips(
        edges.groupBy("ip").agg(count("*").alias("item_count")),
        blocked.select("ip").distinct(),
    )
    # Iterate on a materialized numeric surrogate key, which is negative for blocked IPs.
    ips = materialize(ips.withColumn("number", monotonically_increasing_id()))
    ips = ips.withColumn(
        "visitor", when(col("is_blocked"), -1 - col("number")).otherwise(col("number"))
    )
    indexed_edges = join_group_aggregates(edges, ips, "ip", size="item_count").select(
        "visitor", "item_id"
    )
    graph = BipartiteGraph(indexed_edges, "visitor", "item_id")
    ip_score = (
        when(col("visitor") < 0, 1.0)
        .otherwise(damping * avg("taint"))
        .alias("suspicion")
    )
    item_score = avg("suspicion").alias("taint")

    scores = ips.select("visitor", col("is_blocked").cast("double").alias("suspicion"))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        items = graph.carry(scores, "visitor").groupBy("item_id").agg(item_score)
        scores = graph.carry(items, "item_id").groupBy("visitor").agg(ip_score)
    return ips.join(scores, "visitor").select(
        "ip", "is_blocked", "item_count", "suspicion"
    )
