"""Live-feed queries checked against plain-Python versions over the stored messages."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from conftest import data
from oracle import normalise
from pydecode import expected_aircraft, expected_weather
from tarmac.plans import live
from tarmac.streaming import flight_weather
from tarmac.streaming import live as stream_live

SF = "sf0.01"
HOUR = dt.timedelta(hours=1)


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def feeds_py(spark):
    root = data(SF)
    a = spark.read.parquet(f"{root}/aircraft_messages.parquet").collect()
    w = spark.read.parquet(f"{root}/weather_messages.parquet").collect()
    airports = [(r["airport_code"], r["latitude"], r["longitude"])
                for r in spark.read.parquet(f"{root}/airports.parquet").collect()]
    rows = []
    for m in a:
        for pos, r in enumerate(expected_aircraft(m["value"])):
            if r[0] is not None and r[1] is not None:
                rows.append(((m["msg_time"], m["partition"], m["offset"], pos), r))
    stored = {}
    for order, r in rows:
        k = (r[0], r[1])
        if k not in stored or order > stored[k][0]:
            stored[k] = (order, r)
    wx = {}
    for m in w:
        r = expected_weather(m["value"])
        if r is None or r[0] is None or r[1] is None or r[2] is None:
            continue
        k = (r[0], r[1], r[2])
        order = (m["msg_time"], m["partition"], m["offset"])
        if k not in wx or order > wx[k][0]:
            wx[k] = (order, r)
    return {"messages": (a, w), "valid": rows, "aircraft": [v[1] for v in stored.values()],
            "weather": [v[1] for v in wx.values()], "airports": airports}


def nearest(airports, lat, lon, radius):
    best = None
    for code, a, b in airports:
        d = haversine(lat, lon, a, b)
        if d <= radius and (best is None or (d, code) < best):
            best = (d, code)
    return best


def test_latest_aircraft_position(spark, feeds_py):
    best, reports = {}, collections.Counter()
    for order, r in feeds_py["valid"]:
        reports[r[0]] += 1
        if r[0] not in best or (r[1], order) > best[r[0]][0]:
            best[r[0]] = ((r[1], order), r)
    want = [(*r, reports[k]) for k, (_, r) in best.items()]
    got = live.latest_aircraft_position(spark, data(SF)).collect()
    assert normalise(got) == normalise(want)


def test_aircraft_tracks(spark, feeds_py):
    by_id = collections.defaultdict(list)
    for r in feeds_py["aircraft"]:
        by_id[r[0]].append(r)
    want = []
    for icao, rs in by_id.items():
        rs.sort(key=lambda r: r[1])
        tracks = []
        for r in rs:
            if not tracks or (r[1] - tracks[-1][-1][1]).total_seconds() > 1800:
                tracks.append([])
            tracks[-1].append(r)
        for no, t in enumerate(tracks, 1):
            names = collections.Counter(r[2].strip() for r in t if r[2] is not None and r[2].strip() != "")
            top = max(names.values()) if names else None
            callsign = min(n for n, c in names.items() if c == top) if names else None
            located = [r for r in t if r[4] is not None and r[5] is not None]
            dist = sum(haversine(p[5], p[4], q[5], q[4]) for p, q in zip(located, located[1:]))
            want.append((icao, no, t[0][1], t[-1][1], len(t), callsign, dist))
    got = live.aircraft_tracks(spark, data(SF)).collect()
    assert normalise(got) == normalise(want)


def test_ground_movements(spark, feeds_py):
    by_id = collections.defaultdict(list)
    for r in feeds_py["aircraft"]:
        if r[7] is not None:
            by_id[r[0]].append(r)
    want = []
    for icao, rs in by_id.items():
        rs.sort(key=lambda r: r[1])
        for p, q in zip(rs, rs[1:]):
            if p[7] and not q[7] and (q[1] - p[1]).total_seconds() <= 1800:
                near = nearest(feeds_py["airports"], p[5], p[4], 30.0) if p[5] is not None and p[4] is not None else None
                want.append((icao, p[1], q[1], near[1] if near else None))
    got = stream_live.ground_movements(spark, data(SF)).collect()
    assert normalise(got) == normalise(want)


def test_aircraft_near_airports(spark, feeds_py):
    seen, ground = collections.defaultdict(set), collections.defaultdict(set)
    for r in feeds_py["aircraft"]:
        if r[4] is None or r[5] is None:
            continue
        if not (r[7] is True or (r[6] is not None and r[6] < 3000)):
            continue
        for code, a, b in feeds_py["airports"]:
            if haversine(r[5], r[4], a, b) <= 30.0:
                k = (code, r[1].replace(minute=0, second=0))
                seen[k].add(r[0])
                if r[7]:
                    ground[k].add(r[0])
    want = [(k[0], k[1], len(v), len(ground[k])) for k, v in seen.items()]
    got = live.aircraft_near_airports(spark, data(SF)).collect()
    assert normalise(got) == normalise(want)


def joined_rows(feeds_py):
    airports = feeds_py["airports"]
    wx_by_airport = collections.defaultdict(list)
    for r in feeds_py["weather"]:
        n = nearest(airports, r[0], r[1], 5.0)
        if n:
            wx_by_airport[n[1]].append(r)
    out = []
    for r in feeds_py["aircraft"]:
        if r[4] is None or r[5] is None:
            continue
        n = nearest(airports, r[5], r[4], 30.0)
        if not n:
            continue
        cands = [w for w in wx_by_airport[n[1]] if r[1] - HOUR <= w[2] <= r[1]]
        if not cands:
            continue
        w = max(cands, key=lambda w: (w[2], w[3] if w[3] is not None else -1e300))
        out.append((r[0], r[1], n[1], n[0], r[7], r[6], w[2], w[3], w[7], w[6], w[12]))
    return out


def test_live_flight_weather_join(spark, feeds_py):
    got = flight_weather.live_flight_weather_join(spark, data(SF)).collect()
    assert normalise(got) == normalise(joined_rows(feeds_py))


def test_live_airport_risk(spark, feeds_py):
    def risk(main, vis, wind):
        if main == "Thunderstorm" or (vis is not None and vis < 1000) or (wind is not None and wind > 15):
            return 2
        if main in ("Rain", "Snow", "Fog") or (vis is not None and vis < 5000) or (wind is not None and wind > 10):
            return 1
        return 0

    groups = collections.defaultdict(dict)
    for r in joined_rows(feeds_py):
        start = r[1].replace(minute=r[1].minute - r[1].minute % 15, second=0)
        level = risk(r[10], r[9], r[8])
        g = groups[(r[2], start)]
        g[r[0]] = max(g.get(r[0], 0), level)
    want = [(k[0], k[1], len(v), sum(1 for x in v.values() if x >= 1), ["low", "medium", "high"][max(v.values())])
            for k, v in groups.items()]
    got = flight_weather.live_airport_risk(spark, data(SF)).collect()
    assert normalise(got) == normalise(want)


def test_late_event_and_duplicate_reports(spark, feeds_py):
    import json
    a, w = feeds_py["messages"]
    bands = [("early", 0), ("under_1m", 60), ("under_10m", 600), ("under_1h", 3600), ("under_6h", 21600)]
    late = collections.defaultdict(list)
    for msgs, field in ((a, "time"), (w, "dt")):
        for m in msgs:
            try:
                o = json.loads(m["value"])
            except ValueError:
                continue
            ev = o.get(field) if isinstance(o, dict) else None
            if not isinstance(ev, int) or isinstance(ev, bool):
                continue
            lateness = int((m["msg_time"] - dt.datetime(1970, 1, 1)).total_seconds()) - ev
            band = next((b for b, bound in bands if lateness < bound), "over_6h")
            late[(m["topic"], band)].append(lateness)
    want = [(t, b, len(v), max(v)) for (t, b), v in late.items()]
    assert normalise(live.late_event_report(spark, data(SF)).collect()) == normalise(want)

    report = {r["topic"]: r for r in live.duplicate_message_report(spark, data(SF)).collect()}
    undecodable = 0
    for m in a:
        try:
            json.loads(m["value"])
        except ValueError:
            undecodable += 1
    r = report[a[0]["topic"]]
    assert r["messages"] == len(a) and r["distinct_values"] == len({m["value"] for m in a})
    assert r["undecodable"] == undecodable
    assert r["valid_rows"] == len(feeds_py["valid"]) and r["stored_rows"] == len(feeds_py["aircraft"])


def test_stream_metrics(spark, feeds_py):
    import json
    a, w = feeds_py["messages"]
    acc = collections.defaultdict(lambda: [0, 0, 0, 0.0, 0])
    for m in a:
        minute = m["msg_time"].replace(second=0, microsecond=0)
        g = acc[(m["topic"], minute)]
        g[0] += 1
        states = None
        try:
            o = json.loads(m["value"])
            states = o.get("states") if isinstance(o, dict) else None
        except ValueError:
            pass
        if not isinstance(states, list) or not states:
            g[2] += 1
            continue
        rows = expected_aircraft(m["value"])
        for r in rows:
            if r[0] is not None and r[1] is not None:
                g[1] += 1
                if r[8] is not None:
                    g[3] += r[8]
                    g[4] += 1
            else:
                g[2] += 1
    for m in w:
        minute = m["msg_time"].replace(second=0, microsecond=0)
        g = acc[(m["topic"], minute)]
        g[0] += 1
        r = expected_weather(m["value"])
        if r and r[0] is not None and r[1] is not None and r[2] is not None:
            g[1] += 1
            if r[3] is not None:
                g[3] += r[3]
                g[4] += 1
        else:
            g[2] += 1
    want = [(t, mi, g[0], g[1], g[2], g[3] / g[4] if g[4] else None) for (t, mi), g in acc.items()]
    assert normalise(stream_live.stream_metrics(spark, data(SF)).collect()) == normalise(want)


def test_hourly_distinct_aircraft_within_five_percent(spark, feeds_py):
    hours = collections.defaultdict(list)
    for _, r in feeds_py["valid"]:
        hours[r[1].replace(minute=0, second=0)].append(r[0])
    got = {r["hour"]: r for r in live.aircraft_hourly_distinct_approx(spark, data(SF)).collect()}
    assert set(got) == set(hours)
    for h, ids in hours.items():
        assert got[h]["positions"] == len(ids)
        assert abs(got[h]["aircraft_approx"] - len(set(ids))) <= 0.05 * len(set(ids))


def test_weather_window_means_and_latest(spark, feeds_py):
    acc = collections.defaultdict(list)
    for r in feeds_py["weather"]:
        acc[(r[0], r[1], r[2].replace(minute=0, second=0))].append(r)
    want = []
    for (lat, lon, h), rs in acc.items():
        temps = [r[3] for r in rs if r[3] is not None]
        winds = [r[7] for r in rs if r[7] is not None]
        want.append((lat, lon, h, len(rs), sum(temps) / len(temps) if temps else None, max(winds) if winds else None))
    assert normalise(stream_live.weather_window_means(spark, data(SF)).collect()) == normalise(want)

    by_loc = collections.defaultdict(list)
    for r in feeds_py["weather"]:
        by_loc[(r[0], r[1])].append(r)
    want = []
    for (lat, lon), rs in by_loc.items():
        r = max(rs, key=lambda r: r[2])
        want.append((lat, lon, r[2], r[3], r[4], r[7], r[12], len(rs)))
    assert normalise(live.latest_weather_by_location(spark, data(SF)).collect()) == normalise(want)


def test_serving_view_prefers_batch_days(spark, feeds_py):
    from tarmac.plans.weather import daily_airport_weather
    batch = {(r["airport_code"], r["date"]) for r in daily_airport_weather(spark, data(SF)).collect()}
    acc = collections.defaultdict(list)
    for r in feeds_py["weather"]:
        n = nearest(feeds_py["airports"], r[0], r[1], 5.0)
        if n:
            acc[(n[1], r[2].date())].append(r)
    view = {(r["airport_code"], r["date"]): r for r in stream_live.lambda_serving_view(spark, data(SF)).collect()}
    assert set(view) == batch | set(acc)
    for k, rs in acc.items():
        if k in batch:
            assert view[k]["source"] == "batch"
            continue
        v = view[k]
        temps = [r[3] for r in rs if r[3] is not None]
        assert v["source"] == "live"
        if temps:
            assert v["temperature_c"] == pytest.approx(sum(temps) / len(temps) - 273.15, rel=1e-6)
        assert v["storm_flag"] == int(any(r[12] == "Thunderstorm" for r in rs))


def test_stream_latency_by_airport(spark, feeds_py):
    import statistics
    groups = collections.defaultdict(list)
    for order, r in feeds_py["valid"]:
        if r[4] is None or r[5] is None:
            continue
        n = nearest(feeds_py["airports"], r[5], r[4], 30.0)
        if not n:
            continue
        lag = int((order[0] - r[1]).total_seconds())
        groups[(n[1], r[1].replace(minute=0, second=0))].append((r[0], lag))
    want = [(k[0], k[1], len(v), len({i for i, _ in v}), float(statistics.median([x for _, x in v])),
             max(x for _, x in v)) for k, v in groups.items()]
    got = live.stream_latency_by_airport(spark, data(SF)).collect()
    assert normalise(got) == normalise(want)


def test_load_audit(spark, feeds_py):
    from oracle import duckdb_rows
    from tarmac.plans import loads, weather

    got = {r["feed"]: r for r in loads.load_audit(spark, data(SF)).collect()}
    _, history = duckdb_rows(data(SF), loads.FLIGHT_HISTORY_LOAD_SQL)
    for target, read, valid, aside, stored in history:
        r = got[target]
        assert (r["rows_read"], r["rows_valid"], r["rows_set_aside"], r["rows_stored"]) == (read, valid, aside, stored)
    _, stations = duckdb_rows(data(SF), f"SELECT count(*) FROM ({weather.STATION_WEATHER_LOAD_SQL})")
    assert got["stations"]["rows_stored"] == stations[0][0]

    a, w = feeds_py["messages"]
    states = [r for m in a for r in expected_aircraft(m["value"])]
    assert got["aircraft"]["rows_read"] == len(states)
    assert got["aircraft"]["rows_valid"] == len(feeds_py["valid"])
    assert got["aircraft"]["rows_stored"] == len(feeds_py["aircraft"])
    decoded = [expected_weather(m["value"]) for m in w]
    valid = [r for r in decoded if r and r[0] is not None]
    assert got["weather"]["rows_read"] == len(w) and got["weather"]["rows_valid"] == len(valid)
    assert got["weather"]["rows_set_aside"] == sum(1 for r in valid if r[1] is None or r[2] is None)
    assert got["weather"]["rows_stored"] == len(feeds_py["weather"])
    assert got["weather"]["valid_share"] == pytest.approx(len(valid) / len(w))


def test_station_airport_distance_check(spark):
    from tarmac.plans import weather

    root = data(SF)
    stored = weather.stations_table(spark, root).where("lat is not null and lon is not null").collect()
    latest, count = {}, collections.Counter()
    for r in stored:
        count[r["estacion_m"]] += 1
        if r["estacion_m"] not in latest or r["fecha_medicion"] > latest[r["estacion_m"]]["fecha_medicion"]:
            latest[r["estacion_m"]] = r
    stations = {r["station"]: r for r in spark.read.parquet(f"{root}/weather_stations.parquet").collect()
                if r["airport_code"] is not None}
    airports = {r["airport_code"]: r for r in spark.read.parquet(f"{root}/airports.parquet").collect()}
    want = []
    for sid, r in latest.items():
        if sid not in stations or stations[sid]["airport_code"] not in airports:
            continue
        st, ap = stations[sid], airports[stations[sid]["airport_code"]]
        d = haversine(r["lat"], r["lon"], ap["latitude"], ap["longitude"])
        listed = st["distance_km"]
        want.append((sid, st["airport_code"], listed, d, count[sid], listed is not None and d > listed + 1.0))
    got = weather.station_airport_distance_check(spark, root).collect()
    assert normalise(got) == normalise(want)
