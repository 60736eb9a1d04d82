"""Tests that compare graph algorithms with brute-force results on adversarial graphs."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    collect_by_key,
    create_df,
    create_mined_notes_df,
    note,
    settings,
    shuffled_bytes,
    sql,
    task,
    collect_tuples,
    write_tables,
)
from vaultloom.graph import cocitation, communities
from vaultloom.graph.cocitation import related_notes
from vaultloom.graph.communities import find_communities
from vaultloom.graph.components import connected_components
from vaultloom.graph.reach import search
from vaultloom.graph.task_trees import task_tree_roots
from vaultloom.queries import links, links_sql, notes_sql
from vaultloom.reports.tags import tag_pairs
from vaultloom.schemas import TASK_DETAILS
from vaultloom.sources.scratch import materialize


def linking(name, targets, head=""):
    return note(name, head + " ".join(f"[[{target}]]" for target in targets))


def modularity(edges, labels):
    edge_labels = [
        (labels[a], labels[b]) for a, b in edges | {(b, a) for a, b in edges}
    ]
    internal_fraction = sum(a == b for a, b in edge_labels) / len(edge_labels)
    return internal_fraction - sum(
        (degree / len(edge_labels)) ** 2
        for degree in Counter(a for a, _ in edge_labels).values()
    )


def test_connected_components_merges_long_chains_across_small_batches(spark):
    edges = (
        spark.range(1_500)
        .filter("id % 500 != 499")
        .selectExpr("id AS src", "id + 1 AS dst")
    )
    labels = collect_by_key(connected_components(edges, edges_per_batch=200))
    assert len(labels) == 1_500
    assert (
        len(set(labels.values()))
        == len({(v // 500, label) for v, label in labels.items()})
        == 3
    )


def test_pagerank_matches_exact_solution(spark, messy_data):
    scores = collect_by_key(links.note_rank(spark, messy_data))
    index = {path: i for i, path in enumerate(scores)}
    adjacency = np.zeros((len(index), len(index)))
    for source, target in collect_tuples(sql(messy_data, links_sql.NOTE_EDGES)):
        adjacency[index[target], index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
    assert list(scores.values()) == pytest.approx(exact, rel=0.01)


def test_search_traverses_long_bidirectional_chain(spark, tmp_path):
    files = [
        linking(f"Day {day}", [f"Day {day - 1}", f"Day {day + 1}"])
        for day in range(500)
    ]
    files += [
        linking(name, ["Day 0"], "taskid: 1\n") for name in ("Start b", "Start a")
    ]
    data_dir = write_tables(
        tmp_path, note_files=[*files, note("Apart")], active_tasks=[task("1", "x")]
    )
    hops = collect_by_key(links.hops_from_active_work(spark, data_dir))
    assert hops == {
        **{
            f"/vault/Day {day}.md": (day + 1, "/vault/Start a.md") for day in range(500)
        },
        **{f"/vault/Start {name}.md": (0, f"/vault/Start {name}.md") for name in "ab"},
        "/vault/Apart.md": (None, None),
    }


def test_search_result_is_independent_of_block_size(spark):
    ladder_edges = [
        (v, v + step) for v in range(40) for step in (-2, 2, 3 if v % 10 == 8 else -1)
    ]
    edges = spark.createDataFrame(ladder_edges, "src long, dst long")
    frontier = spark.createDataFrame(
        [(0, 1, 7), (1, 1, 9)], "vertex long, hops int, start long"
    )
    expected = {v: (v // 2 + 1, 9 if v % 2 and v < 11 else 7) for v in range(42)}
    for block_vertices in (7, 1_000):
        assert (
            collect_by_key(search(frontier, edges.filter("dst >= 0"), block_vertices))
            == expected
        )


def test_search_traverses_long_chain_with_many_unreachable_edges(spark):
    chain = spark.range(6_000).selectExpr("id AS src", "id + 1 AS dst")
    unreachable_edges = spark.range(150_000).selectExpr(
        "7000 + id % 50000", "pmod(hash(id), 57000)"
    )
    frontier = spark.createDataFrame([(0, 0, 0)], "vertex long, hops int, start long")
    assert collect_by_key(search(frontier, chain.union(unreachable_edges))) == {
        v: (v, 0) for v in range(6_001)
    }


def test_search_iteration_shuffles_only_visited_blocks(spark):
    other_edges = spark.range(400_000).selectExpr("id % 200000 AS src", "id")
    other_edges = other_edges.selectExpr(
        "src", "src div 200 * 200 + pmod(hash(id), 200) AS dst"
    )
    frontier = spark.createDataFrame([(0, 0, 0)], "vertex long, hops int, start long")
    shuffle_sizes = []
    for hops in (1, 9):
        chain = spark.range(hops).selectExpr(
            "id * 2000 AS src", "(id + 1) * 2000 AS dst"
        )
        with shuffled_bytes(spark) as bytes_written:
            result = search(
                frontier, chain.union(other_edges.filter("src % 2000 != 0")), 200
            )
        assert collect_by_key(result) == {
            2000 * hop: (hop, 0) for hop in range(hops + 1)
        }
        shuffle_sizes += bytes_written
    assert shuffle_sizes[1] < 1.1 * shuffle_sizes[0]


def test_search_prefers_shorter_path_found_later_with_join_fallback(spark, monkeypatch):
    monkeypatch.setattr("vaultloom.graph.reach.MAX_PUSHED_KEYS", 0)
    shortcut = [(0, 10), (10, 7), (9, 20)]
    edges = spark.createDataFrame(
        [(v, v + 1) for v in range(9)] + shortcut, "src long, dst long"
    )
    frontier = spark.createDataFrame([(0, 0, 0)], "vertex long, hops int, start long")
    expected = {v: v for v in range(7)} | {10: 1, 7: 2, 8: 3, 9: 4, 20: 5}
    assert collect_by_key(search(frontier, edges, 10).drop("start")) == expected
    assert search(frontier.limit(0), edges, 10).isEmpty()


def generate_planted_communities(seed, intra_folder_prob):
    """Generate 8 folders of 250 notes, with three links per note, mostly within its folder."""
    rng = random.Random(seed)

    def sample_target(source):
        same_folder = rng.random() < intra_folder_prob
        return (
            source // 250 * 250 + rng.randrange(250)
            if same_folder
            else rng.randrange(2_000)
        )

    vertex_ids = rng.sample(range(2_000), 2_000)
    directed_edges = [
        (vertex_ids[n], vertex_ids[sample_target(n)])
        for n in range(2_000)
        for _ in range(3)
    ]
    edges = {edge for a, b in directed_edges if a != b for edge in ((a, b), (b, a))}
    return edges, {vertex_ids[n]: n // 250 for n in range(2_000)}


@pytest.mark.parametrize(
    "own_share, seeds, block_vertices",
    [(0.95, 5, 2048), (0.9, 5, 2048), (0.7, 5, 2048), (0.9, 1, 700)],
)
def test_communities_reach_planted_partition_modularity(
    spark, own_share, seeds, block_vertices
):
    def compute_modularity_gain(seed):
        edges, folders = generate_planted_communities(seed, own_share)
        edges_df = spark.createDataFrame(sorted(edges), "src long, dst long")
        result = find_communities(
            materialize(edges_df.selectExpr("*", "1L AS weight")), block_vertices
        )
        return modularity(edges, collect_by_key(result.drop("degree"))) - modularity(
            edges, folders
        )

    with ThreadPoolExecutor(seeds) as pool:
        assert min(pool.map(compute_modularity_gain, range(seeds))) > -1e-12


def test_group_moves_by_total_weight_even_when_individual_edges_are_weakest(spark):
    edge_rows = [(0, 1, 100), (0, 50, 2), (1, 50, 2), (60, 61, 100_000)]
    edge_rows += [(neighbor % 2, neighbor, 3) for neighbor in range(10, 50)]
    symmetric_edges = edge_rows + [(dst, src, weight) for src, dst, weight in edge_rows]
    edges = spark.createDataFrame(symmetric_edges, "src long, dst long, weight long")
    labels = communities._compute_degrees(edges).selectExpr(
        "src AS vertex", "degree", "if(src = 1, 0, src) AS label"
    )
    total_weight = float(sum(weight for *_, weight in symmetric_edges))
    new_labels = communities._move_vertices(
        communities._Blocks.of(edges, 2), labels, total_weight, 0
    )
    assert collect_by_key(
        new_labels.filter("vertex < 2").select("vertex", "label")
    ) == {0: 50, 1: 50}


def test_communities_match_cliques_in_ring_of_cliques(spark, tmp_path):
    files = [
        linking(
            f"{clique}-{member}", [f"{clique}-{other}" for other in range(5)] + bridge
        )
        for clique in range(6)
        for member in range(5)
        for bridge in [[f"{(clique + 1) % 6}-1"] if member == 0 else []]
    ]
    result = links.note_communities(
        spark, write_tables(tmp_path, note_files=[*files, note("Apart")])
    )
    assert collect_by_key(result) == {
        **{file["path"]: (file["path"][:-4] + "0.md", 5) for file in files},
        "/vault/Apart.md": ("/vault/Apart.md", 1),
    }


def test_finds_communities_in_dense_graph_with_small_initial_merge_gains(
    spark, tmp_path
):
    rng = random.Random(0)
    names = [f"{block}-{member:03}" for block in range(3) for member in range(150)]
    files = [
        linking(
            name,
            [n for n in names if rng.random() < (0.6 if n[0] == name[0] else 0.02)],
        )
        for name in names
    ]
    result = links.note_communities(spark, write_tables(tmp_path, note_files=files))
    assert collect_by_key(result) == {
        f"/vault/{n}.md": (f"/vault/{n[0]}-000.md", 150) for n in names
    }


def test_communities_exceed_folder_modularity_and_are_independent_of_partitioning(
    spark, medium_data
):
    community = collect_by_key(links.note_communities(spark, medium_data).drop("size"))
    component = collect_by_key(sql(medium_data, links_sql.NOTE_COMPONENTS).drop("size"))
    assert all(component[path] == component[label] for path, label in community.items())

    edges = set(collect_tuples(sql(medium_data, links_sql.NOTE_EDGES)))
    folder = {path: path.rpartition("/")[0].split("/")[2:3] for path in community}
    folder_modularity = modularity(
        edges, {path: tuple(name) for path, name in folder.items()}
    )
    assert modularity(edges, community) > folder_modularity + 0.2

    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_by_key(links.note_communities(spark, medium_data).drop("size"))
            == community
        )


@pytest.mark.parametrize("hub_links, hubs_per_name", [(5, 16), (5, 2), (1, 3)])
def test_related_notes_are_exact_for_any_hub_settings(
    spark, tmp_path, hub_links, hubs_per_name
):
    rng = random.Random(0)
    names = [f"N{i}" for i in range(400)]
    sizes = 400, 300, 200, 70, 60, 30, 25, 12, 9, *[4, 3, 2] * 40
    link_sets = [rng.sample(names, size) for size in sizes]
    files = list(map(linking, names, link_sets + link_sets[2:12] + [[]] * 250))
    result = related_notes(
        create_mined_notes_df(spark, files),
        hub_links=hub_links,
        hubs_per_name=hubs_per_name,
    )
    assert_matches_sql(
        result, write_tables(tmp_path, note_files=files), links_sql.RELATED_NOTES
    )


@pytest.mark.parametrize("hubs, most_of_plain", [(20, 1), (3, 0.5)])
def test_hub_handling_generates_no_more_rows_than_naive_pairing(
    spark, monkeypatch, hubs, most_of_plain
):
    rng = random.Random(0)
    names = [f"N{i}" for i in range(600)]
    files = list(
        map(linking, names, [rng.sample(names, 300) for _ in range(hubs)] + [[]] * 600)
    )
    pair_dfs, original_total = [], cocitation._total
    monkeypatch.setattr(
        cocitation,
        "_total",
        lambda pairs: pair_dfs.append(pairs) or original_total(pairs),
    )
    related_notes(create_mined_notes_df(spark, files))
    assert 0 < sum(pairs.count() for pairs in pair_dfs) <= most_of_plain * hubs * 300**2


def test_tag_pairs_are_complete_across_tiles(spark, tmp_path):
    sizes = enumerate([0, 1, 3, 3, 4, 11])
    files = [
        note(f"N{n}", " ".join(f"#t{tag}" for tag in range(size))) for n, size in sizes
    ]
    result = tag_pairs(create_mined_notes_df(spark, files), tile_size=3)
    assert_matches_sql(
        result, write_tables(tmp_path, note_files=files), notes_sql.TAG_PAIRS
    )


def test_task_tree_roots_handles_deep_broken_and_cyclic_chains(spark):
    parents = {str(depth): str(depth - 1) if depth else None for depth in range(70)}
    parents |= dict(
        lost="missing",
        below_lost="lost",
        own="own",
        a="b",
        b="c",
        c="a",
        below_cycle="a",
    )
    tasks = [
        task(task_id, "x", parent_id=parent) for task_id, parent in parents.items()
    ]
    assert collect_by_key(task_tree_roots(create_df(spark, TASK_DETAILS, tasks))) == {
        **{str(depth): ("0", depth, "rooted") for depth in range(70)},
        "lost": ("lost", 0, "broken"),
        "below_lost": ("lost", 1, "broken"),
        **dict.fromkeys(["own", "a", "b", "c", "below_cycle"], (None, None, "cycle")),
    }
