import datetime as dt
import random

from hourlake.operators.sessions import gaps, sessionize


def brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() > gap:
                out.append((k, start, last + dt.timedelta(seconds=gap), n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((k, start, last + dt.timedelta(seconds=gap), n))
    return sorted(out)


def test_sessions_match_brute_force_with_hot_key(spark):
    # Made-up event times: one key with many events across hour boundaries,
    # gaps of exactly the limit, equal times, and a few quiet keys.
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = []
    t = base
    for _ in range(600):
        t += dt.timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 3600, 5400, 20]))
        rows.append((1, t))
    for k in range(2, 8):
        for _ in range(rnd.randint(1, 6)):
            rows.append((k, base + dt.timedelta(seconds=rnd.randint(0, 86400))))
    df = spark.createDataFrame(rows, "actor_id long, t timestamp")
    got = sorted(tuple(r) for r in sessionize(df, "actor_id", "t", 1800).collect())
    assert got == brute_sessions(rows, 1800)


def test_gaps_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    rows = [(k, base + dt.timedelta(seconds=rnd.randint(0, 3 * 86400), microseconds=rnd.randint(0, 999999)))
            for k in range(5) for _ in range(rnd.randint(1, 40))]
    df = spark.createDataFrame(rows, "actor_id long, t timestamp")
    got = {r.actor_id: r for r in gaps(df, "actor_id", "t").collect()}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        if len(ts) < 2:
            assert k not in got
            continue
        diffs = [(b - a) for a, b in zip(ts, ts[1:])]
        assert got[k].events == len(ts)
        assert got[k].max_gap_seconds == int(max(diffs).total_seconds() // 1)
        assert abs(got[k].mean_gap_seconds - (ts[-1] - ts[0]).total_seconds() / (len(ts) - 1)) < 1e-6
