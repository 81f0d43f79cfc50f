import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from shopstream.operators import graphs, networks
from shopstream.operators.graphs import connected_components
from shopstream.plans.reviews import spam_rings
from shopstream.schemas import IPS, VIEWS
from tests.tables import make_df, collect_sorted_rows, read_table_rows, view


def merge_overlapping_groups(groups):
    """Merge overlapping groups into sorted connected components, excluding singletons."""
    components = []
    for group in groups:
        overlapping = [other for other in components if other & set(group)]
        components = [other for other in components if other not in overlapping] + [
            set(group).union(*overlapping)
        ]
    return sorted(sorted(members) for members in components if len(members) > 1)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(600)]
    edges += [(1_999, leaf) for leaf in range(1_000, 1_300)]
    edges += [
        (rng.randint(2_000, 2_400), rng.randint(2_000, 2_400)) for _ in range(220)
    ]
    edges += [(5_000, 5_000), (1, 0)]
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        members[component].append(node)
    assert sorted(members.values()) == merge_overlapping_groups(edges)


def test_spam_rings(spark, medium_shop, odd_shop):
    for data_dir in (medium_shop, odd_shop):
        ips_by_text = defaultdict(set)
        for row in read_table_rows(data_dir, "item_reviews"):
            text = (row["review_text"] or "").strip(" ").lower()
            if row["ip"] is not None and len(text) >= 40:
                ips_by_text[text].add(row["ip"])
        blocked_ips = {row["ip"] for row in read_table_rows(data_dir, "blocked_ips")}
        rings = merge_overlapping_groups(ips_by_text.values())
        expected = [
            (ip, ring[0], len(ring), len(blocked_ips & set(ring)))
            for ring in rings
            for ip in ring
        ]
        assert collect_sorted_rows(spam_rings(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize("min_shared", [1, 2, 3, 4])
def test_lockstep_pairs_are_exact_on_skewed_data(spark, min_shared):
    rng = random.Random(2)
    visit_keys = [(item, second) for item in range(6) for second in range(10)]
    weights = [1 / (rank + 1) for rank in range(len(visit_keys))]
    volumes = [2, 4, 6, 9, 60]
    visits_by_ip = {
        f"ip {i}": set(rng.choices(visit_keys, weights, k=rng.choice(volumes)))
        for i in range(150)
    }
    views = [
        view(ip, second + 0.5, str(item))
        for ip, visits in visits_by_ip.items()
        for item, second in visits
    ] * 2
    shared = {
        pair: visits_by_ip[pair[0]] & visits_by_ip[pair[1]]
        for pair in combinations(sorted(visits_by_ip), 2)
    }
    expected = [
        (*pair, len(visits), len(dict(visits)))
        for pair, visits in shared.items()
        if len(visits) >= min_shared
    ]
    assert (
        collect_sorted_rows(
            networks.lockstep_pairs(make_df(spark, views, VIEWS), min_shared)
        )
        == expected
    )


def test_lockstep_pairs_exclude_flash_sale_visitors(spark):
    sale_views = [
        view(f"visitor {i}", second) for i in range(30_000) for second in (0, 1)
    ]
    bot_views = [view(ip, second) for ip in ("a", "b") for second in (0, 1, 2)]
    assert collect_sorted_rows(
        networks.lockstep_pairs(make_df(spark, sale_views + bot_views, VIEWS))
    ) == [("a", "b", 3, 1)]


def test_candidate_generation_prunes_unrelated_visitors_of_popular_item(spark):
    rng = random.Random(3)
    seconds_by_ip = {
        f"visitor {i}": sorted(rng.sample(range(120), 4)) for i in range(9_000)
    }
    ips_by_triple = defaultdict(list)
    for ip in sorted(seconds_by_ip):
        for triple in combinations(seconds_by_ip[ip], 3):
            ips_by_triple[triple].append(ip)
    expected = sorted(
        {pair for ips in ips_by_triple.values() for pair in combinations(ips, 2)}
    )

    views = make_df(
        spark,
        [
            view(ip, second)
            for ip, seconds in seconds_by_ip.items()
            for second in seconds
        ],
        VIEWS,
    )
    assert (
        collect_sorted_rows(networks.lockstep_pairs(views).select("ip_a", "ip_b"))
        == expected
    )
    naive_pair_count = 120 * math.comb(9_000 * 4 // 120, 2)
    assert (
        networks._pairs_cooccurring_twice(
            networks._shared_visits(views, 3), networks._pairs
        ).count()
        < naive_pair_count / 50
    )


def test_lockstep_rings_are_exact_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    seconds_by_ip = {f"twin {i}": {0, 1, 2, 3} for i in range(600)}
    seconds_by_ip |= {
        f"ragged {i}": set(rng.sample(range(10, 40), 20)) for i in range(600)
    }
    seconds_by_ip |= {
        f"stray {i}": set(rng.sample(range(2, 200), 5)) for i in range(100)
    }
    seconds_by_ip["bridge"] = {0, 1, 2, *list(seconds_by_ip["stray 0"])[:3]}
    candidate_counts = []
    original_confirmed = networks._confirmed

    def confirmed_spy(visits, candidates, min_shared):
        candidate_counts.append(candidates.count())
        return original_confirmed(visits, candidates, min_shared)

    monkeypatch.setattr(networks, "_confirmed", confirmed_spy)
    views = make_df(
        spark,
        [
            view(ip, second)
            for ip, seconds in seconds_by_ip.items()
            for second in seconds
        ],
        VIEWS,
    )
    members = defaultdict(list)
    for ip, ring_id, _, _ in collect_sorted_rows(
        networks.lockstep_rings(views, make_df(spark, [], IPS))
    ):
        members[ring_id].append(ip)
    neighbors = (
        [ip for ip in seconds_by_ip if len(seconds & seconds_by_ip[ip]) >= 3]
        for seconds in seconds_by_ip.values()
    )
    assert sorted(members.values()) == merge_overlapping_groups(neighbors)
    assert sum(candidate_counts) < 10 * len(seconds_by_ip)


def test_suspicion_scores_converge(spark):
    views = make_df(spark, [view("bad"), view("near"), view("far", item="2")], VIEWS)
    scores = collect_sorted_rows(
        networks.suspicion_scores(
            views, make_df(spark, [("bad",)], IPS), iterations=12, damping=0.5
        )
    )
    assert scores == [
        ("bad", True, 1, 1.0),
        ("far", False, 1, 0.0),
        ("near", False, 1, pytest.approx(1 / 3)),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_suspicion_scores_join_adjacency_lists_and_split_high_degree_nodes(
    spark, monkeypatch
):
    join_key_counts = []
    original_join = graphs.salted_join

    def salted_join_spy(rows, values, keys, *args, **kwargs):
        join_key_counts.append(
            [count for _, count in rows.groupBy(*keys).count().collect()]
        )
        return original_join(rows, values, keys, *args, **kwargs)

    monkeypatch.setattr(graphs, "salted_join", salted_join_spy)
    degrees = {"hub": 1_000} | {f"visitor {i}": 100 for i in range(10, 59)}
    views = make_df(
        spark,
        [
            view(ip, item=str(item))
            for ip, count in degrees.items()
            for item in range(count)
        ],
        VIEWS,
    )
    hub, *others = collect_sorted_rows(
        networks.suspicion_scores(
            views, make_df(spark, [("hub",)] * 2, IPS), iterations=1
        )
    )
    assert hub == ("hub", True, 1_000, 1.0)
    assert others == [
        (ip, False, 100, pytest.approx(0.85 / 50)) for ip in list(degrees)[1:]
    ]
    rows_per_ip, rows_per_item = join_key_counts
    assert sorted(rows_per_ip) == [1] * 49 + [4]
    assert rows_per_item == [1] * 1_000
