"""Repeated check requests against a brute-force chain walk.

The watches are made up for the test: chains that cross minute boundaries,
equal request times, a long chain of 59-second repeats, and gaps just over
a minute.
"""

from __future__ import annotations

import random
from datetime import timedelta

from swellgrade.plans import ingest_reports
from tests.helpers import utc, write_tables


def brute_force(watches, within=60.0):
    out = {}
    groups = {}
    for wid, prof, url, at in watches:
        spot = url.rstrip("/").rsplit("/", 1)[-1]
        groups.setdefault((prof, spot), []).append((at, wid))
    for rows in groups.values():
        rows.sort()
        first = None
        for i, (at, wid) in enumerate(rows):
            gap = None if i == 0 else (at - rows[i - 1][0]).total_seconds()
            if gap is None or gap > within:
                first = wid
            else:
                out[wid] = (first, gap)
    return out


def test_chains_match_brute_force(spark, tmp_path):
    rnd = random.Random(7)
    t0 = utc(2026, 3, 2, 10, 0, 0)
    watches = []
    wid = 1
    for prof, url in [("aaaa", "https://h/1"), ("aaaa", "https://h/1/"), ("bbbb", "https://h/1"), ("aaaa", "https://h/2")]:
        at = t0
        for _ in range(60):
            step = rnd.choice([0, 1, 30, 59, 60, 61, 120, 59.5, 3600])
            at = at + timedelta(seconds=step)
            watches.append((wid, prof, url, at))
            wid += 1
    rows = [(w, p, u, a, None) for w, p, u, a in watches]
    base = write_tables(spark, str(tmp_path), watches=rows)
    got = {r.watch_id: (r.first_watch_id, r.gap_seconds) for r in ingest_reports.repeated_watches(spark, base).collect()}
    assert got == brute_force(watches)
