"""Jobs without a SQL statement: graph, learning, change history, ranking, profiles, estimates."""

import collections

from pyspark.sql import functions as F

from helpers import rows_of, topic_df
from trackside.operators import history, learn, network, quality
from trackside.operators.flatten import stop_events
from trackside.operators.ranking import rank_in_groups
from trackside.operators.standardize import with_travel_id
from trackside.queries import analytics, common, network as network_jobs
from trackside.sources.topic import decode_envelope


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_and_hops_small_graph(spark):
    # Made-up timetables: a line A-B-C-D, a pair X-Y, a lone station Q and a self loop.
    docs = ['{"timeTableRows":[{"stationShortCode":"D"},{"stationShortCode":"C"},{"stationShortCode":"C"}]}',
            '{"timeTableRows":[{"stationShortCode":"A"},{"stationShortCode":"B"},{"stationShortCode":null},'
            '{"stationShortCode":"C"}]}',
            '{"timeTableRows":[{"stationShortCode":"B"},{"stationShortCode":"C"}]}',
            '{"timeTableRows":[{"stationShortCode":"Y"},{"stationShortCode":"X"}]}',
            '{"timeTableRows":[{"stationShortCode":"Q"}]}']
    nodes, edges = network.station_graph(decode_envelope(topic_df(spark, docs)))
    labels = {r["node"]: r["label"] for r in network.connected_components(nodes, edges).collect()}
    assert labels == {"A": "A", "B": "A", "C": "A", "D": "A", "X": "X", "Y": "X", "Q": "Q"}
    hops = {r["node"]: r["hops"] for r in network.hop_distances(edges, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 2, "D": 3}


def test_components_and_hops_match_brute_force(spark, sf001):
    msgs = common.messages(spark, sf001, positions=False)
    nodes, edges = network.station_graph(msgs)
    edge_list = [(r["a"], r["b"]) for r in edges.collect()]
    expected = _components(edge_list)
    for r in nodes.collect():
        expected.setdefault(r["node"], r["node"])
    got = {r["stationShortCode"]: r["component"] for r in network_jobs.components(spark, sf001).collect()}
    assert got == expected
    origin = network.busiest_station(common.events(spark, sf001, columns=["stationShortCode"]))
    adj = collections.defaultdict(set)
    for a, b in edge_list:
        adj[a].add(b)
        adj[b].add(a)
    dist, frontier = {origin: 0}, [origin]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    got_hops = {r["stationShortCode"]: r["hops"] for r in network_jobs.hop_distance(spark, sf001).collect()}
    assert got_hops == dist


def test_forecast_beats_previous_delay(spark, sf001, data_root):
    for d in (sf001, f"{data_root}/sf0.1"):
        rows = common.standard(spark, d)
        err = learn.forecast_errors(rows, learn.delay_forecast(rows)).first()
        assert err["rows"] > 0
        assert err["model_mae"] <= err["baseline_mae"]


def test_cancellation_risk_scores_every_run(spark, sf001):
    ev = with_travel_id(common.events(spark, sf001, positions=True))
    risk = learn.cancellation_risk(ev)
    runs = ev.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull()).select(
        "trainNumber", "departureDate").distinct()
    assert risk.count() == runs.count()
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_cancellation_risk_ranks_held_out_runs(spark, data_root):
    ev = with_travel_id(common.events(spark, f"{data_root}/sf0.1", positions=True))
    test = learn.cancellation_risk(ev).where(F.col("split") == "test")
    by = {r["cancelled"]: r["r"] for r in test.groupBy("cancelled").agg(F.avg("risk").alias("r")).collect()}
    assert by[True] > by[False]


def test_change_history_brute_force(spark, sf001):
    ev = with_travel_id(common.events(spark, sf001, positions=True))
    got = rows_of(history.change_history(ev).select("trainTravelId", "valid_from", "valid_to", "is_current",
                                                     *history.TRACKED))
    seq = collections.defaultdict(list)
    for r in ev.select("trainTravelId", "kafkaMessageTimestamp", "_partition", "_offset", "_position",
                       *history.TRACKED).collect():
        seq[r[0]].append(r)
    expected = []
    for key, rs in seq.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3], -1 if r[4] is None else r[4]))
        versions, prev = [], object()
        for r in rs:
            state = tuple(r[5:])
            if state != prev:
                versions.append((r[1], state))
            prev = state
        for i, (start, state) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((key, start, end, end is None, *state))
    assert got == sorted(expected, key=repr)


def test_rank_in_groups_spans_partitions(spark):
    df = spark.createDataFrame([(g, i) for g in ("a", "b") for i in range(50)] + [("c", 1)], "g string, v int")
    ranked = rank_in_groups(df, ["g"], [F.col("v").desc()], partitions=7)
    got = {(r["g"], r["v"]): r["rank"] for r in ranked.collect()}
    assert all(got[("a", v)] == 50 - v for v in range(50)) and got[("c", 1)] == 1


def test_approximate_jobs_within_bounds(spark, sf001):
    rows = common.standard(spark, sf001)
    approx = {r["departureDate"]: r for r in analytics.distinct_trains(spark, sf001).collect()}
    exact = rows.where(F.col("departureDate").isNotNull()).groupBy("departureDate").agg(
        F.countDistinct("trainNumber").alias("t"), F.countDistinct("trainTravelId").alias("s")).collect()
    for r in exact:
        a = approx[r["departureDate"]]
        assert abs(a["distinct_trains"] - r["t"]) <= 0.05 * r["t"]
        assert abs(a["distinct_stops"] - r["s"]) <= 0.05 * r["s"]
    q = analytics.delay_quantiles(spark, sf001).collect()
    passed = rows.where(F.col("actualTime").isNotNull() & F.col("differenceInMinutes").isNotNull()
                        & F.col("stationShortCode").isNotNull())
    by = collections.defaultdict(list)
    for r in passed.select("stationShortCode", "differenceInMinutes").collect():
        by[r[0]].append(r[1])
    for r in q:
        vals = sorted(by[r["stationShortCode"]])
        n = len(vals)
        assert r["rows"] == n
        for quant, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n - 1 <= quant * n <= hi + 0.01 * n + 1


def test_null_safe_key_separates_tuples(spark):
    # Made-up stops: (1, null, x) and (1, x, null) share the plain key but not the safe one.
    docs = ['{"trainNumber":1,"timeTableRows":[{"scheduledTime":"x"},{"stationShortCode":"x"},'
            '{"stationShortCode":"x "},{"stationShortCode":"X"}]}']
    from trackside.functions.keys import null_safe_key, surrogate_key
    ev = stop_events(decode_envelope(topic_df(spark, docs)))
    keys = ev.select(surrogate_key(*["trainNumber", "stationShortCode", "scheduledTime", "type"]).alias("k"),
                     null_safe_key("trainNumber", "stationShortCode", "scheduledTime", "type").alias("s")).collect()
    assert keys[0]["k"] == keys[1]["k"]
    assert len({r["s"] for r in keys}) == 4


def test_estimate_accuracy_and_latency_run(spark, sf001):
    est = analytics.estimate_accuracy(spark, sf001).collect()
    assert est and all(r["lead_bucket"] in {"0-15", "15-30", "30-60", "60+"} for r in est)
    lat = analytics.reporting_latency(spark, sf001).collect()
    raw = analytics.latest_per_key(with_travel_id(common.events(spark, sf001, positions=True)))
    assert sum(r["reports"] for r in lat) == raw.where(F.col("actualTime").isNotNull()).count()
