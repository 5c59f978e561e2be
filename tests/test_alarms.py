"""CPU alarm windows, alarm transitions, approximate percentiles and the
approximate monthly order count."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal as D

from conftest import rows_of, sql_rows

from lakemart.plans import alarms as A

SAMPLE_SCHEMA = "host_id string, metric_name string, ts timestamp, value decimal(14,2), received_at timestamp"
T0 = dt.datetime(2025, 6, 2, 0, 0)


def sample(host, minute, value, metric="CPUUtilization"):
    ts = T0 + dt.timedelta(minutes=minute)
    return (host, metric, ts, D(value) if value is not None else None, ts)


def test_mean_of_exactly_70_breaches_and_boundaries(spark):
    rows = [
        sample("h", 0, "70.00"),
        sample("h", 4.999, "70.00"),
        sample("h", 5, "69.99"),           # on a boundary: belongs to the later window
        sample("h", 6, "70.00"),
        sample("h", 7, None),              # no value: not a sample
        sample("h", 11, "90.00", "cpu_utilization"),
        sample("h", 12, "90.00", "MemoryUtilization"),
    ]
    got = rows_of(A.breaches(spark.createDataFrame(rows, SAMPLE_SCHEMA)))
    assert got == [("h", T0, T0 + dt.timedelta(minutes=5), 2, 70.0)]


def test_alarm_matches_sql(spark, sf001, duck):
    assert rows_of(A.cpu_alarm(spark, sf001)) == sql_rows(duck, A.CPU_ALARM_SQL)


def transitions_model(rows):
    windows = defaultdict(lambda: [0, D(0)])
    for host, metric, ts, value, _ in rows:
        if metric != "CPUUtilization" or value is None:
            continue
        start = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
        w = windows[(host, start)]
        w[0] += 1
        w[1] += value
    out = []
    by_host = defaultdict(dict)
    for (host, start), (n, total) in windows.items():
        by_host[host][start] = "ALARM" if total >= 70 * n else "OK"
    for host, states in by_host.items():
        first, last = min(states), max(states)
        prev = None
        t = first
        while t <= last:
            state = states.get(t, "INSUFFICIENT_DATA")
            if state == "ALARM" and prev != "ALARM":
                n, total = windows[(host, t)]
                out.append((host, t, prev, float(total) / n))
            prev = state
            t += dt.timedelta(minutes=5)
    return sorted(out, key=repr)


def test_transitions_with_gaps(spark):
    rows = [
        sample("h", 0, "80"), sample("h", 5, "80"),   # first window breaches: previous null
        sample("h", 10, "10"),                         # OK
        sample("h", 15, "75"),                         # ALARM after OK
        sample("h", 30, "75"),                         # ALARM after a gap
        sample("g", 0, "10"), sample("g", 5, "71"),
    ]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = rows_of(A.alarm_transitions(df))
    assert got == transitions_model(rows)
    assert [r[2] for r in got if r[0] == "h"] == [None, "OK", "INSUFFICIENT_DATA"]


def test_transitions_match_model_on_samples(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/cpu_samples.parquet").collect()]
    assert rows_of(A.cpu_alarm_transitions(spark, tables)) == transitions_model(rows)


def test_percentiles_have_small_rank_error(spark, sf001, duck):
    values = defaultdict(list)
    for host, hour, v in duck.execute(
        "SELECT host_id, date_trunc('hour', ts AT TIME ZONE 'UTC'), CAST(value AS DOUBLE) FROM cpu_samples "
        "WHERE metric_name = 'CPUUtilization' AND value IS NOT NULL"
    ).fetchall():
        values[(host, hour)].append(v)
    got = A.cpu_percentiles_approx(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.host_id, r.hour_start)])
        n = len(vs)
        assert r.samples == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n + 1


def test_approx_orders_within_five_percent(spark, sf001, duck):
    exact = dict(duck.execute(
        "SELECT CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE), COUNT(DISTINCT order_id) "
        "FROM order_lines GROUP BY 1").fetchall())
    lines = dict(duck.execute(
        "SELECT CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE), COUNT(*) FROM order_lines GROUP BY 1"
    ).fetchall())
    for r in A.monthly_orders_approx(spark, sf001).collect():
        assert r.line_count == lines[r.report_month]
        assert abs(r.approx_orders - exact[r.report_month]) <= 0.05 * exact[r.report_month]


def test_one_notification_per_transition(spark):
    from lakemart.session import Workspace

    rows = [sample("h", 0, "80"), sample("h", 5, "10"), sample("h", 10, "90")]
    transitions = A.alarm_transitions(spark.createDataFrame(rows, SAMPLE_SCHEMA))
    ws = Workspace.create(spark, "test-notify")
    outbox = ws.table("outbox")
    assert A.notify_once(spark, transitions, outbox, ws.path("n")).count() == 2
    assert A.notify_once(spark, transitions, outbox, ws.path("n")).count() == 0
    assert spark.table(outbox).count() == 2
