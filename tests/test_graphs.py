"""Test graph and similarity operators against brute-force results on adversarial inputs."""

import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhall.operators import communities, graphs, joins
from tallyhall.operators.communities import find_communities
from tallyhall.operators.similarity import find_similar_sets
from tests.support import create_df, sorted_rows


def reference_shortest_distances(sources, edges):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances, frontier, depth = {}, set(sources), 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {dst for src in frontier for dst in successors[src]} - set(
            distances
        ), depth + 1
    return distances


def path_edges(start, end):
    return [(node, node + 1) for node in range(start, end)]


@pytest.fixture
def spools(monkeypatch):
    """Record the intermediate tables written by the graph operators (two per iteration)."""
    written_dfs, original_spool = [], graphs.spool
    monkeypatch.setattr(
        graphs, "spool", lambda df: written_dfs.append(df) or original_spool(df)
    )
    return written_dfs


def assert_distances(spark, edges_by_graph, **options):
    edges = create_df(
        spark,
        [
            (graph_id, *edge)
            for graph_id, edges in edges_by_graph.items()
            for edge in edges
        ],
        "g int, src int, dst int",
    )
    sources = create_df(
        spark,
        [(graph_id, node) for graph_id in edges_by_graph for node in (0, 1)],
        "g int, node int",
    )
    assert sorted_rows(
        graphs.shortest_distances(edges, sources, ["g"], **options)
    ) == sorted(
        (graph_id, node, distance)
        for graph_id, edges in edges_by_graph.items()
        for node, distance in reference_shortest_distances((0, 1), edges).items()
        if distance > 0
    )


@pytest.mark.parametrize("rows_per_task", [1000, 25, 0])
def test_shortest_distances_on_random_graphs_with_cycles_and_duplicate_edges(
    scattered, rows_per_task
):
    rng = random.Random(2)
    edge_counts = [rng.randint(5, 45) for _ in range(300)]
    assert_distances(
        scattered,
        {
            graph_id: [(rng.randrange(18), rng.randrange(18)) for _ in range(count)]
            for graph_id, count in enumerate(edge_counts)
        },
        rows_per_task=rows_per_task,
    )


def test_shortest_distances_on_long_path_converge_in_few_iterations(spark, spools):
    terminal_clique = [(src, dst) for src in range(500, 504) for dst in range(500, 504)]
    unreachable_cycle = [*path_edges(900, 902), (902, 900), (901, 503)]
    assert_distances(
        spark, {0: [*path_edges(0, 500), *terminal_clique, *unreachable_cycle]}
    )
    assert len(spools) < 2 * 15


def test_deep_ladder_graph_needs_no_iterations_after_hub_edges_are_pruned(
    spark, spools
):
    ladder = [
        (2 * level + i, 2 * level + 2 + j)
        for level in range(200)
        for i in (0, 1)
        for j in (0, 1)
    ]
    ladder_with_hubs = [
        *ladder,
        *[(hub, leaf) for hub in (0, 3) for leaf in range(1000, 4000)],
    ]
    assert_distances(spark, {0: ladder, 1: ladder_with_hubs}, rows_per_task=1000)
    assert len(spools) < 10


def test_connected_components_of_long_path_star_self_loop_and_pair(spark, spools):
    components = [
        path_edges(0, 400),
        [(1000, leaf) for leaf in range(1001, 1200)],
        [(2000, 2000)],
        [(3001, 3000), (3000, 3001)],
    ]
    edges_df = create_df(
        spark,
        [edge for component in components for edge in component],
        "src int, dst int",
    )
    component_nodes = [
        {node for edge in component for node in edge} for component in components
    ]
    assert sorted_rows(
        graphs.relabel_by_min_node(graphs.connected_components(edges_df))
    ) == sorted(
        (node, min(nodes), len(nodes)) for nodes in component_nodes for node in nodes
    )
    assert len(spools) < 2 * 20


def test_page_rank_with_salted_hub_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
    rng = random.Random(3)
    weights = Counter(
        [(0, node) for node in range(1, 60)]
        + [(rng.randrange(30), rng.randrange(60)) for _ in range(120)]
    )
    out_weights = Counter(src for src, _ in weights.elements())
    ranks = [1 / 60] * 60
    for _ in range(4):
        contributions = [
            sum(rank for node, rank in enumerate(ranks) if not out_weights[node]) / 60
        ] * 60
        for (src, dst), weight in weights.items():
            contributions[dst] += ranks[src] * weight / out_weights[src]
        ranks = [0.15 / 60 + 0.85 * contribution for contribution in contributions]

    edges_df = create_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "src int, dst int, weight int",
    )
    assert [
        rank for _, rank in sorted_rows(graphs.page_rank(edges_df, iterations=4))
    ] == pytest.approx(ranks, rel=1e-12)


def test_common_neighbours_with_hub_node(scattered):
    rng = random.Random(4)
    edges = {(20, node) for node in range(21, 60)} | set(
        rng.sample(list(combinations(range(60), 2)), 150)
    )
    neighbours = {
        node: {endpoint for edge in edges if node in edge for endpoint in edge} - {node}
        for node in range(60)
    }
    assert sorted_rows(
        graphs.count_common_neighbours(create_df(scattered, edges, "src int, dst int"))
    ) == sorted(
        (src, dst, len(neighbours[src] & neighbours[dst])) for src, dst in edges
    )


def test_planted_communities_are_recovered_despite_hub_node(spark):
    rng = random.Random(5)
    nodes, community_size, hub = range(240), 12, -1
    expected_pairs = [
        pair
        for pair in combinations(nodes, 2)
        if pair[0] // community_size == pair[1] // community_size
    ]
    edges = [
        *[(*pair, rng.randint(1, 3)) for pair in expected_pairs if rng.random() < 0.7],
        *[(node, hub, 4) for node in nodes],
        *[(node, rng.choice(nodes), 1) for node in nodes],
    ]
    communities_df = find_communities(
        create_df(spark, edges, "src int, dst int, weight int")
    )
    labels = dict(sorted_rows(communities_df.select("node", "label")))
    predicted_pairs = {
        pair for pair in combinations(nodes, 2) if labels[pair[0]] == labels[pair[1]]
    }
    true_positives = len(predicted_pairs.intersection(expected_pairs))
    assert true_positives / len(predicted_pairs) > 0.9
    assert true_positives / len(expected_pairs) > 0.9
    assert communities_df.filter("inner_weight > weight").isEmpty()


def test_communities_converge_with_each_member_connected_to_its_community(spark):
    rng = random.Random(7)
    isolated_edges = [(node, node + 1, 1) for node in range(1000, 1080, 2)]
    edges = [
        (rng.randrange(150), rng.randrange(150), 1) for _ in range(220)
    ] + isolated_edges
    edges = create_df(spark, edges, "src int, dst int, weight int")
    assignments = find_communities(edges).collect()
    community_sizes = Counter(row.label for row in assignments)
    assert all(
        row.inner_weight > 0 for row in assignments if community_sizes[row.label] > 1
    )
    assert sum(size == 1 for size in community_sizes.values()) <= 4
    with pytest.raises(RuntimeError, match="still rising"):
        find_communities(edges, max_iterations=1)


def test_communities_propagate_only_label_changes_and_match_full_recomputation(
    spark, monkeypatch
):
    rng = random.Random(9)
    nodes, community_size = range(1200), 12
    intra_community_pairs = [
        pair
        for pair in combinations(nodes, 2)
        if pair[0] // community_size == pair[1] // community_size
    ]
    pairs = {pair for pair in intra_community_pairs if rng.random() < 0.6} | {
        tuple(sorted(rng.sample(nodes, 2))) for _ in nodes
    }
    edges_df = create_df(
        spark, [(*pair, 1) for pair in pairs], "src int, dst int, weight int"
    )
    message_counts = []

    @contextmanager
    def counting_join(rows, key):
        with joins.repeated_join(rows, key) as join:
            yield lambda values_df: message_counts.append(
                join(values_df).count()
            ) or join(values_df)

    with monkeypatch.context() as patch:
        patch.setattr(communities, "repeated_join", counting_join)
        assignments = sorted_rows(find_communities(edges_df))
    num_directed_edges = 2 * len(pairs)
    assert len(message_counts) > 12
    assert sum(message_counts) < 8 * num_directed_edges

    monkeypatch.setattr(communities, "_MAX_DRIFT", 0.0)
    assert assignments == sorted_rows(find_communities(edges_df))


def assert_similar_sets(spark, sets, threshold, min_size):
    memberships = [
        (set_id, item) for set_id, items in enumerate(sets) for item in items
    ]
    similar_pairs = sorted_rows(
        find_similar_sets(
            create_df(spark, memberships * 2, "set_id int, item int"),
            threshold,
            min_size,
        )
    )
    overlaps = (
        (a, b, len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
    )
    assert similar_pairs == [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size * threshold.denominator >= union_size * threshold.numerator
        and min(len(sets[a]), len(sets[b])) >= min_size
    ]
    return similar_pairs


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(4, 5), 5), (Fraction(1, 3), 1)]
)
def test_similar_sets_match_brute_force_across_set_sizes(
    scattered, threshold, min_size
):
    rng = random.Random(6)
    base_sets = [set(rng.sample(range(60), rng.randint(3, 30))) for _ in range(25)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randint(0, 3)))
        for _ in range(140)
    ]
    sets += [set(range(100, 108))] * 60 + [
        set(range(100, 110)),
        set(range(100, 111)),
        {200},
        {200, 201},
        {201, 202},
    ]
    for size in range(35, 400, 5):
        items = rng.sample(range(1000, 2500), size)
        sets += [set(items), set(items[: size * 4 // 5]), set(items[size // 10 :])]
    assert_similar_sets(scattered, sets, threshold, min_size)


def test_similar_sets_include_pairs_at_threshold_when_all_items_are_frequent(scattered):
    rng = random.Random(8)
    item_lists = [[0, *rng.sample(range(1, 40), 9)] for _ in range(700)]
    similar_pairs = assert_similar_sets(
        scattered,
        [set(items[:size]) for items in item_lists for size in (10, 8)],
        Fraction(4, 5),
        5,
    )
    assert {(a, a + 1, 8, 0.8) for a in range(0, 1400, 2)} <= set(similar_pairs)
