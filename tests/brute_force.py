"""Brute-force reference implementations of the graph and geospatial algorithms."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

from tests.builders import haversine_metres


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def _columns_match(left: dict, right: dict, *columns: str) -> bool:
    return all(
        left[column] is not None and left[column] == right[column] for column in columns
    )


def matches(rows: list[dict]) -> list[tuple]:
    """Return pairs of nearby sale listings on different portals with equal bedroom counts and similar prices."""
    return sorted(
        (left["row_id"], right["row_id"], haversine_metres(left, right))
        for left, right in combinations(sorted(rows, key=lambda row: row["row_id"]), 2)
        if left["listing_source"] != right["listing_source"]
        and _columns_match(left, right, "bedrooms")
        and abs(left["price"] - right["price"])
        <= max(left["price"], right["price"]) / 20
        and haversine_metres(left, right) <= 50
    )


def relistings(rows: list[dict]) -> list[tuple]:
    """Find the predecessor of each sale listing, assuming every listing was observed on a single day."""
    results = []
    for row in rows:
        candidates = [
            (other["run_date"], other["row_id"])
            for other in rows
            if _columns_match(row, other, "listing_source", "bedrooms", "agent")
            and 1 <= (row["run_date"] - other["run_date"]).days <= 60
            and haversine_metres(row, other) <= 50
        ]
        if candidates:
            previous_date, previous_id = max(candidates)
            results.append(
                (row["row_id"], previous_id, (row["run_date"] - previous_date).days)
            )
    return sorted(results)


def nearest(rows: list[dict], k: int, radius_m: int) -> list[tuple]:
    """Return (row ID, rank, neighbour ID, distance) for the k nearest same-portal neighbours within ``radius_m``."""
    results = []
    for row in rows:
        candidates = (
            other
            for other in rows
            if other is not row and _columns_match(row, other, "listing_source")
        )
        closest = sorted(
            (haversine_metres(row, other), other["row_id"]) for other in candidates
        )[:k]
        results += [
            (row["row_id"], rank, neighbour_id, distance_m)
            for rank, (distance_m, neighbour_id) in enumerate(closest, 1)
            if distance_m <= radius_m
        ]
    return sorted(results)


def hotspots(rows: list[dict], radius_m: int, min_neighbours: int) -> list[tuple]:
    """Return (row ID, point type, cluster ID) using the textbook definition of DBSCAN."""
    by_id = {row["row_id"]: row for row in rows}
    neighbours = {
        row_id: {
            other_id
            for other_id in by_id
            if haversine_metres(by_id[row_id], by_id[other_id]) <= radius_m
        }
        for row_id in by_id
    }
    core_ids = {
        row_id for row_id in neighbours if len(neighbours[row_id]) >= min_neighbours
    }
    cluster_ids = components(
        (core_id, other_id)
        for core_id in core_ids
        for other_id in neighbours[core_id] & core_ids
    )

    results = []
    for row_id in sorted(neighbours):
        reachable_clusters = [
            cluster_ids[core_id] for core_id in neighbours[row_id] & core_ids
        ]
        point_type = (
            "core"
            if row_id in core_ids
            else "border" if reachable_clusters else "noise"
        )
        results.append((row_id, point_type, min(reachable_clusters, default=None)))
    return results
