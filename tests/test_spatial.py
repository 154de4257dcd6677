"""Test clustering, connected components and proximity joins against brute-force results."""

import random

import numpy as np
import pytest

from odograph.functions.geo import EARTH_RADIUS_KM
from odograph.operators.clustering import dbscan
from odograph.operators.components import with_connected_components
from odograph.operators.proximity import join_within_place_radius
from tests.comparison import assert_same_rows
from tests.samples import create_df

POSITION_TYPES = {"id": "string", "latitude": "double", "longitude": "double"}
DEGREES_PER_KM = 180 / np.pi / EARTH_RADIUS_KM


def points(spark, positions, **extra_columns):
    rows = [
        {"id": f"{i:06d}", "latitude": lat, "longitude": lon}
        | {name: values[i] for name, values in extra_columns.items()}
        for i, (lat, lon) in enumerate(positions)
    ]
    return create_df(
        spark, rows, POSITION_TYPES | dict.fromkeys(extra_columns, "double")
    )


def pairwise_distances_km(left, right):
    def to_unit_vectors(positions):
        lat, lon = np.radians(positions).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chords = np.linalg.norm(
        to_unit_vectors(left)[:, :, None] - to_unit_vectors(right)[:, None], axis=0
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1))


def brute_force_dbscan(positions, eps_km, min_points):
    is_neighbour = pairwise_distances_km(positions, positions) <= eps_km
    is_core = is_neighbour.sum(axis=1) >= min_points
    noise_label = len(positions)
    labels, prev_labels = np.where(is_core, np.arange(noise_label), noise_label), None
    while not np.array_equal(labels, prev_labels):
        prev_labels, labels = labels, np.where(
            is_neighbour & is_core, labels, noise_label
        ).min(axis=1)
    return [
        (
            (f"{i:06d}", "noise", None)
            if label == noise_label
            else (f"{i:06d}", "core" if is_core[i] else "border", f"{label:06d}")
        )
        for i, label in enumerate(labels)
    ]


def assert_clusters_match_brute_force(spark, positions, **options):
    clustered_df = dbscan(points(spark, positions), "id", 0.2, 5, **options)
    expected = brute_force_dbscan(positions, 0.2, 5)
    assert_same_rows(
        clustered_df.select("id", "point_role", "cluster_id").collect(), expected
    )
    return expected


def test_dbscan_handles_pole_and_antimeridian(spark):
    rng = random.Random(0)
    positions = [
        (90 - abs(rng.gauss(0, 0.008)), rng.uniform(-180, 180)) for _ in range(250)
    ]
    positions += [
        (rng.gauss(-27, 0.006), rng.gauss(0, 0.006) % 360 - 180) for _ in range(400)
    ]
    positions += [(0.0, 0.0)] * 5 + [(1.0, 1.0)] * 4
    expected = assert_clusters_match_brute_force(spark, positions)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}


@pytest.mark.parametrize(("has_bridge", "clusters"), [(False, 2), (True, 1)])
def test_dense_clusters_just_beyond_eps_merge_only_with_bridge_point(
    spark, has_bridge, clusters
):
    def diagonal_position(along_km, across_km):
        scale = DEGREES_PER_KM / np.sqrt(2)
        return (along_km + across_km) * scale, (along_km - across_km) * scale

    offsets_km = np.linspace(0, 0.25, 200)
    positions = [
        diagonal_position(along, across)
        for across in (0, 0.204)
        for along in offsets_km
    ]
    positions += [diagonal_position(0.1, 0.1999)] * has_bridge
    expected = assert_clusters_match_brute_force(spark, positions, few_points=4)
    assert len({cluster for _, _, cluster in expected}) == clusters


def test_duplicate_positions_are_clustered_without_subdivision(spark, monkeypatch):
    monkeypatch.setattr("odograph.operators.clustering._MAX_HALVINGS", 0)
    gap_degrees = 0.2000001 * DEGREES_PER_KM
    assert_clusters_match_brute_force(
        spark, [(0.0, 0.0)] * 40 + [(gap_degrees, 0.0)] * 40
    )
    jittered = [
        (lat, 1e-9 * step) for lat in (0.0, gap_degrees) for step in range(1, 41)
    ]
    with pytest.raises(ArithmeticError):
        assert_clusters_match_brute_force(spark, jittered)


def test_dbscan_avoids_pairwise_comparison_in_dense_hotspot(spark):
    hotspot_df = spark.range(200_000).selectExpr(
        "format_string('%06d', id) AS id",
        "id % 1000 * 4e-6 AS latitude",
        "0D AS longitude",
    )
    cluster_sizes_df = (
        dbscan(hotspot_df, "id", 0.2, 5).groupBy("point_role", "cluster_id").count()
    )
    assert_same_rows(cluster_sizes_df.collect(), [("core", "000000", 200_000)])


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain_df = spark.range(999).selectExpr("id AS source", "id + 1 AS target")
    star_df = spark.range(1000, 2000).selectExpr("id AS source", "1500L AS target")
    labelled_nodes = with_connected_components(
        spark.range(2002), chain_df.union(star_df), "id"
    ).collect()
    members = {}
    for node, component in sorted(labelled_nodes):
        members.setdefault(component, []).append(node)
    assert list(members.values()) == [
        list(range(1000)),
        list(range(1000, 2000)),
        [2000],
        [2001],
    ]


def test_proximity_join_handles_widely_varying_radii(spark):
    rng = random.Random(0)
    positions = [
        (min(rng.gauss(lat, 0.02), 90), rng.gauss(lon + 180, 0.02) % 360 - 180)
        for lat, lon in [(0, 0), (90, 0), (-27, 180)] * 60
    ]
    centres = positions[:40]
    radii_km = [rng.choice([0.01, 0.7, 2, 50, 12_000]) for _ in centres]
    joined_df = join_within_place_radius(
        points(spark, positions), points(spark, centres, reach_km=radii_km)
    )
    actual = [(int(row.id), int(row.place.id)) for row in joined_df.collect()]
    assert_same_rows(
        actual,
        np.argwhere(pairwise_distances_km(positions, centres) <= radii_km).tolist(),
    )
