"""Test fuzzy title matching and director graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from reelscope.operators import near_duplicates
from reelscope.operators.centrality import team_influence
from reelscope.operators.components import connected_groups
from reelscope.plans.quality import relisted_movies
from reelscope.queries import defects, people
from reelscope.storage.frames import create_local_df
from tests.helpers import (
    NAN,
    EXCLUDED_DIRECTORS,
    assert_same_rows,
    clean_rows,
    deduplicate_rows,
    is_present,
    raw_movies,
    parse_tags,
    collect_tuples,
)


def one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def reference_connected_components(teams):
    neighbors = defaultdict(set)
    for team in teams:
        for member in team:
            neighbors[member].update(team)
    rows = {}
    for root in sorted(neighbors):
        if root not in rows:
            component = frontier = {root}
            while (
                frontier := set().union(*(neighbors[member] for member in frontier))
                - component
            ):
                component = component | frontier
            rows.update(
                {member: (member, root, len(component)) for member in component}
            )
    return list(rows.values())


def assert_solves_pagerank(result, teams):
    edges = Counter(pair for team in teams for pair in permutations(team, 2))
    degrees = Counter(src for src, _ in edges)
    node_index = {name: i for i, name in enumerate(degrees)}
    weights = np.zeros((len(node_index), len(node_index)))
    for (src, dst), weight in edges.items():
        weights[node_index[src], node_index[dst]] = weight
    exact_ranks = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(node_index), 0.15),
    )

    assert sorted(row[:2] for row in result) == sorted(degrees.items())
    assert [row[2] for row in result] == pytest.approx(
        [exact_ranks[node_index[row[0]]] for row in result], rel=0.01
    )


def director_teams(catalog):
    return [
        parse_tags(movie["directors"], EXCLUDED_DIRECTORS)
        for movie in clean_rows(catalog.raw)
    ]


def make_teams_df(spark, teams):
    return create_local_df(spark, [(team,) for team in teams], "team array<string>")


def test_relisted_movies_match_all_pairs_comparison(spark, catalog):
    blocks = defaultdict(list)
    for movie in deduplicate_rows(catalog.raw):
        title, directors = (
            (movie[column] or "").strip(" ").lower()
            for column in ("title", "directors")
        )
        if (
            movie["movie_id"] is not None
            and title
            and directors
            and is_present(movie["year"])
        ):
            blocks[movie["year"], directors].append((movie["movie_id"], title))
    expected = []
    for block in map(sorted, blocks.values()):
        for i, (movie_id, title) in enumerate(block):
            for earlier_id, earlier_title in block[:i]:
                if title == earlier_title or (
                    min(len(title), len(earlier_title)) >= 6
                    and one_edit_apart(title, earlier_title)
                ):
                    expected.append((movie_id, earlier_id, int(title != earlier_title)))
                    break

    assert {distance for _, _, distance in expected} == {0, 1}
    assert_same_rows(
        collect_tuples(defects.relisted_movies(spark, catalog.folder)), expected
    )


def test_title_matching_edge_cases(spark):
    long_title = "word " * 80 + "end"
    titles = [
        *("abcdef", "abcdeg", "abcdhg"),
        *("uvwxy", "uvwxyz"),
        *("mnopqr", "nmopqr", "nopqrs"),
        *(
            long_title,
            long_title.replace("end", "and"),
            long_title.replace("end", "xyz"),
        ),
    ]
    matches_df = relisted_movies(
        raw_movies(spark, *[{"title": title, "directors": "Ann"} for title in titles])
    )
    assert sorted(collect_tuples(matches_df)) == [(2, 1, 1), (3, 2, 1), (10, 9, 1)]


@pytest.mark.parametrize(("small_group", "min_length"), [(1, 2), (3, 5), (64, 6)])
def test_matches_are_independent_of_small_group_threshold(
    spark, monkeypatch, small_group, min_length
):
    monkeypatch.setattr(near_duplicates, "SMALL_GROUP", small_group)
    rng, alphabet, records = random.Random(3), "abé字😀", []
    for block, size in enumerate([*range(1, 7)] * 20 + [63, 64, 65, 66, 400]):
        block_texts = []
        while len(block_texts) < size:
            random_text = "".join(rng.choices(alphabet, k=rng.randint(0, 14)))
            text = (
                rng.choice(block_texts)
                if block_texts and rng.random() < 0.5
                else random_text
            )
            edit_pos = rng.randint(0, len(text))
            block_texts.append(
                text[:edit_pos]
                + rng.choice(["", *alphabet])
                + text[edit_pos + rng.randint(0, 1) :]
            )
        records += [(block, text) for text in block_texts]
    rng.shuffle(records)

    expected, seen_by_block = [], defaultdict(list)
    for key, (block, text) in enumerate(records):
        for earlier_key, earlier_text in seen_by_block[block]:
            if text == earlier_text or (
                min(len(text), len(earlier_text)) >= min_length
                and one_edit_apart(text, earlier_text)
            ):
                expected.append((key, earlier_key, int(text != earlier_text)))
                break
        seen_by_block[block].append((key, text))

    df = create_local_df(
        spark,
        [(key, *row) for key, row in enumerate(records)],
        "id long, block long, text string",
    )
    assert (
        sorted(
            collect_tuples(
                near_duplicates.find_earliest_match(
                    df, "id", "text", ["block"], min_length
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("others", [0, 100])
def test_matching_is_null_safe_on_block_and_text_and_ignores_null_keys(spark, others):
    rows = [
        (1, None, "abcdef"),
        (2, None, "abcdeg"),
        (2, None, "abcdeg"),
        (None, None, "abcdef"),
        (3, "b", "abcdef"),
    ]
    rows += [
        (4, None, None),
        (5, None, None),
        (6, None, ""),
        (7, None, ""),
        (8, "b", None),
    ]
    rows += [(100 + i, None, str(i)) for i in range(others)]
    df = create_local_df(spark, rows, "id long, block string, text string")
    matches_df = near_duplicates.find_earliest_match(df, "id", "text", ["block"])
    assert sorted(collect_tuples(matches_df)) == [(2, 1, 1), (5, 4, 0), (7, 6, 0)]


def test_relisted_movies_skip_duplicate_ids_and_incomplete_rows(spark):
    overrides = [
        {"year": 0.0},
        {"year": -0.0, "title": " HARBOR "},
        {},
        {"movie_id": 3, "year": 0.0},
    ]
    overrides += 2 * [{"movie_id": None}, {"year": None}, {"year": NAN}]
    overrides += 2 * [
        {column: value} for column in ("title", "directors") for value in (None, " ")
    ]
    movies_df = raw_movies(
        spark,
        *[
            {"title": "Harbour", "directors": "Ann", **override}
            for override in overrides
        ],
    )
    assert collect_tuples(relisted_movies(movies_df)) == [(2, 1, 1)]


def test_codirector_groups_match_breadth_first_search(spark, catalog):
    result = collect_tuples(people.codirector_groups(spark, catalog.folder))
    assert_same_rows(result, reference_connected_components(director_teams(catalog)))


def test_connected_components_on_long_chain_and_star_graph(spark):
    teams = [[f"c{i:04}", f"c{i + 1:04}"] for i in range(1000)] + [
        ["hub", f"s{i}"] for i in range(500)
    ]
    teams += [["alone"], []]
    assert_same_rows(
        collect_tuples(connected_groups(make_teams_df(spark, teams), "team")),
        reference_connected_components(teams),
    )


def test_director_influence_matches_exact_pagerank(spark, catalog):
    assert_solves_pagerank(
        collect_tuples(people.director_influence(spark, catalog.folder)),
        director_teams(catalog),
    )


def test_influence_converges_on_star_graph_and_large_overlapping_teams(spark):
    teams = [["hub", f"s{i}"] for i in range(300)] + [["hub", "s0"]] * 50
    teams += [[f"m{i}" for i in range(start, start + 60)] for start in (0, 30, 45)] + [
        ["m0", "hub"],
        ["alone"],
    ]
    assert_solves_pagerank(
        collect_tuples(team_influence(make_teams_df(spark, teams), "team")), teams
    )
