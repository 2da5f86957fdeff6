"""Test sessionization against a brute-force scan of the events."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from affinery.operators.sessions import sessionize
from tests.support import to_sorted_tuples, rows

SCHEMA = "entity_id string, item string, played_at timestamp_ntz"
GAP = timedelta(minutes=30)

# Just before the spring-forward DST transition in the test Spark session's time zone.
START = datetime(2025, 3, 9, 1, 15)


def brute_force_sessions(events):
    plays_by_entity = defaultdict(list)
    sessions = set()
    for entity, item, ts in events:
        if ts:
            plays_by_entity[entity].append((ts, item))
    for entity, plays in plays_by_entity.items():
        session_index, previous_ts = 0, min(plays)[0]
        for ts, item in sorted(plays):
            session_index += ts - previous_ts > GAP
            previous_ts = ts
            sessions.add((entity, session_index, item))
    return to_sorted_tuples(sessions)


def test_new_session_starts_only_when_inactivity_exceeds_gap(spark):
    events = [
        ("u", "a", START),
        ("u", "b", START),
        ("u", "c", START + GAP),
        ("u", "a", START + 2 * GAP),
        ("u", "d", START + 3 * GAP + timedelta(microseconds=1)),
        ("u", "e", None),
    ]
    expected = [("u", 0, "a"), ("u", 0, "b"), ("u", 0, "c"), ("u", 1, "d")]
    assert rows(sessionize(spark.createDataFrame(events, SCHEMA))) == expected


def test_sessions_match_brute_force_for_regular_and_shared_ids(spark, either_join):
    rng = random.Random(5)

    def make_event(entity, window_minutes):
        return (
            entity,
            rng.choice("abcdef"),
            START + timedelta(minutes=rng.randrange(window_minutes)),
        )

    events = [make_event("shared", 20_000) for _ in range(1000)]
    events += [make_event(f"u{i}", 240) for i in range(300) for _ in range(7)]
    events += [
        ("early", "a", datetime(1969, 12, 31, 23, 50)),
        ("early", "b", datetime(1970, 1, 1)),
    ]
    events += events[:100]
    assert rows(
        sessionize(spark.createDataFrame(events, SCHEMA))
    ) == brute_force_sessions(events)
