"""Compare the optimized algorithms with iterative and all-pairs reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from kerbside.analytics.anomalies import compute_distance_outlier_thresholds
from kerbside.analytics.duplicates import group_near_duplicate_trips
from kerbside.analytics.flows import compute_zone_page_rank
from kerbside.layers.fact import build_base_facts
from kerbside.schemas import DROPOFF, PICKUP
from tests.rows import parse_timestamp, bronze_trips, make_trip, values

pytestmark = pytest.mark.usefixtures("spark")


def make_resent_trip(
    vendor: int | None, pickup_offset: int, dropoff_offset: int
) -> dict:
    start = parse_timestamp("2026-03-10 23:30:00")
    timestamps = {
        PICKUP: start + timedelta(seconds=pickup_offset),
        DROPOFF: start + timedelta(seconds=dropoff_offset),
    }
    return make_trip(vendor_id=vendor, **timestamps)


def find_chains_brute_force(rows: list[dict]) -> set[tuple]:
    keys = {
        (row["vendor_id"], row[PICKUP], row[DROPOFF]) for row in rows if row[PICKUP]
    }
    chain_by_key = {key: {key} for key in keys}
    for a, b in combinations(keys, 2):
        if a[0] == b[0] and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= timedelta(
            seconds=60
        ):
            merged = chain_by_key[a] | chain_by_key[b]
            chain_by_key.update(dict.fromkeys(merged, merged))
    return {
        (*key, *min(member[1:] for member in chain), len(chain))
        for key, chain in chain_by_key.items()
        if len(chain) > 1
    }


def test_near_duplicate_groups_match_all_pairs_comparison():
    rng = random.Random(11)
    random_trips = [
        make_resent_trip(
            vendor, rng.randrange(pickup_range), rng.randrange(dropoff_range)
        )
        for vendor, pickup_range, dropoff_range in (
            (None, 1200, 1200),
            (1, 8000, 150),
            (6, 900, 900),
        )
        for _ in range(300)
    ]
    interleaved_trips = [
        make_resent_trip(2, 60 * step, 60 * step + gap)
        for step in range(150)
        for gap in (0, 121)
    ]
    rows = [
        *random_trips,
        *random_trips[:50],
        *interleaved_trips,
        make_trip(None),
        make_trip(None),
    ]

    actual_df = group_near_duplicate_trips(bronze_trips(*rows).repartition(3))

    columns = (
        "vendor_id",
        PICKUP,
        DROPOFF,
        "chain_pickup",
        "chain_dropoff",
        "chain_size",
    )
    assert Counter(values(actual_df, *columns)) == Counter(
        find_chains_brute_force(rows)
    )


def trim_outliers_iteratively(
    distances_hundredths: list[int],
) -> tuple[int, int, float]:
    iterations = 0
    while True:
        mean = Fraction(sum(distances_hundredths), len(distances_hundredths))
        variance = sum((value - mean) ** 2 for value in distances_hundredths) / len(
            distances_hundredths
        )
        inliers = [
            v
            for v in distances_hundredths
            if v <= mean or (v - mean) ** 2 <= 16 * variance
        ]
        if len(inliers) == len(distances_hundredths):
            return len(inliers), iterations, max(inliers) / 100
        distances_hundredths, iterations = inliers, iterations + 1


def test_outlier_thresholds_match_iterative_trimming():
    rng = random.Random(4)
    distances_by_zone = {
        1: [7] * 500,
        2: [123],
        # With 16 equal distances, the 17th falls exactly on the outlier threshold.
        3: [110] * 16 + [990],
        4: [110] * 17 + [990],
        5: [100] * 40 + [100 * 3**power for power in range(1, 16)],
        **{
            zone: [int(50 * rng.paretovariate(zone / 8)) for _ in range(400)]
            for zone in range(6, 16)
        },
    }
    rows = [
        make_trip(pu_location_id=zone, trip_distance=value / 100)
        for zone, distances_hundredths in distances_by_zone.items()
        for value in distances_hundredths
    ]
    invalid_rows = [
        make_trip(pu_location_id=1, trip_distance=miles) for miles in (0.0, -1.0, None)
    ]

    actual_df = compute_distance_outlier_thresholds(
        bronze_trips(*rows, *invalid_rows, make_trip(pu_location_id=266))
    )

    assert values(actual_df, "location_id", "kept_rows", "rounds", "max_kept") == [
        (zone, *trim_outliers_iteratively(distances_hundredths))
        for zone, distances_hundredths in distances_by_zone.items()
    ]


def test_zone_page_rank_matches_power_iteration():
    # Zone 7 has only a self-loop, zone 265 has no pickups and zone 3 has no dropoffs.
    route_counts = {(1, 2): 5, (1, 1): 1, (2, 1): 2, (2, 265): 3, (3, 1): 1, (7, 7): 2}
    rows = [
        make_trip(pu_location_id=a, do_location_id=b)
        for a, b in Counter(route_counts).elements()
    ]
    pickups = Counter(row["pu_location_id"] for row in rows)
    dropoffs = Counter()
    dropoffs.update(row["do_location_id"] for row in rows)
    scores = dict.fromkeys(sorted(pickups | dropoffs), 1 / 5)
    for _ in range(300):
        contributions = dict.fromkeys(scores, scores[265] / 5)
        for (origin, destination), trip_count in route_counts.items():
            contributions[destination] += scores[origin] * trip_count / pickups[origin]
        scores = {
            zone: 0.15 / 5 + 0.85 * score for zone, score in contributions.items()
        }

    assert values(
        compute_zone_page_rank(build_base_facts(bronze_trips(*rows))), "*"
    ) == [
        (zone, pickups[zone], dropoffs[zone], pytest.approx(score, abs=1e-12))
        for zone, score in scores.items()
    ]


def test_empty_input_returns_no_rows():
    assert compute_zone_page_rank(build_base_facts(bronze_trips())).isEmpty()
    assert group_near_duplicate_trips(bronze_trips()).isEmpty()
    assert compute_distance_outlier_thresholds(bronze_trips()).isEmpty()
