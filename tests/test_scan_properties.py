"""Property-based checks of the bucketed sequence scans against plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tempora.operators import islands

BASE = dt.datetime(2024, 9, 1)
GAP = dt.timedelta(minutes=30)

logins = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 400).map(lambda m: BASE + dt.timedelta(minutes=m)),
        st.sampled_from(["web", "ios", None]),
    ),
    min_size=1,
    max_size=60,
)
widths = st.sampled_from([dt.timedelta(microseconds=1), dt.timedelta(minutes=13), dt.timedelta(hours=1), dt.timedelta(days=30)])


def _sessions_by_hand(rows):
    out = {}
    for u in {r[0] for r in rows}:
        times = sorted(r[1] for r in rows if r[0] == u)
        num, prev = 0, None
        for ts in times:
            if prev is None or ts - prev > GAP:
                num += 1
                out[(u, num)] = [ts, ts, 0]
            out[(u, num)][1] = ts
            out[(u, num)][2] += 1
            prev = ts
    return sorted((u, n, a, b, c) for (u, n), (a, b, c) in out.items())


def _runs_by_hand(rows):
    out = []
    for u in {r[0] for r in rows}:
        ordered = sorted(((r[1], r[2]) for r in rows if r[0] == u), key=lambda x: (x[0], x[1] is not None, x[1] or ""))
        runs = []
        for ts, ch in ordered:
            if not runs or runs[-1][0] != ch:
                runs.append([ch, ts, ts, 0])
            runs[-1][2] = ts
            runs[-1][3] += 1
        out += [(u, i + 1, ch, a, b, n) for i, (ch, a, b, n) in enumerate(runs)]
    return sorted(out, key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logins, width=widths)
def test_sessions_match_plain_python(spark, rows, width):
    df = spark.createDataFrame(rows, "u int, ts timestamp_ntz, ch string")
    got = islands.summarize_sessions(df, ["u"], "ts", GAP, bucket_width=width)
    assert sorted(
        (r.u, r.session_num, r.session_start, r.session_end, r.event_count) for r in got.collect()
    ) == _sessions_by_hand(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logins, width=widths)
def test_runs_match_plain_python(spark, rows, width):
    df = spark.createDataFrame(rows, "u int, ts timestamp_ntz, ch string")
    got = islands.state_runs(df, ["u"], "ts", "ch", bucket_width=width)
    assert sorted(
        (tuple(r) for r in got.select("u", "run_num", "ch", "run_start", "run_end", "row_count").collect()), key=repr
    ) == _runs_by_hand(rows)
