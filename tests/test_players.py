"""Player analyses against plain Python. All runs here are made up for the tests."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

from runlens.operators import players as P


def test_first_wins_of_busy_and_rare_players(spark):
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    # One host sends most runs, and many runs share their time.
    rows = [(k, rng.choice(["", "", "", *"abcdefgh", None]), rng.choice([None, *[start + timedelta(hours=rng.randint(0, 300)) for _ in range(9)]]),
             rng.randint(0, 4), rng.random() < 0.15) for k in rng.sample(range(5000), 900)]
    careers, last = defaultdict(list), {}
    for _, host, _, level, won in sorted((r for r in rows if r[1] is not None and r[2]), key=lambda r: (r[2], r[0])):
        careers[level, host].append(won)
        last[host] = level
    want = {}
    for level in {level for level, _ in careers}:
        own = {host: wins for (at, host), wins in careers.items() if at == level}
        tries = [wins.index(True) + 1 for wins in own.values() if any(wins)]
        want[level] = (len(own), len(tries), tries.count(1), statistics.median(tries) if tries else None,
                       sum(not any(wins) and last[host] == level for host, wins in own.items()))
    runs = spark.createDataFrame(rows, "line_id long, host string, ts timestamp, ascension_level int, victory boolean")
    assert {r[0]: tuple(r)[1:] for r in P.level_attempts(runs).collect()} == want
    assert P.level_attempts(runs.limit(0)).count() == 0


def test_players_who_pause_are_active_again(spark):
    runs = [("a", datetime(2023, 12, 31, 23, 59)), ("a", datetime(2024, 2, 1)), ("a", datetime(2024, 2, 2)), ("b", datetime(2023, 12, 1)),
            ("c", datetime(2024, 2, 9)), (None, datetime(2020, 1, 1)), ("d", None)]
    found = P.player_retention(spark.createDataFrame(runs, "host string, ts timestamp")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == [("2023-12-01", 0, 2, 2, 1.0), ("2023-12-01", 2, 2, 1, 0.5), ("2024-02-01", 0, 1, 1, 1.0)]
