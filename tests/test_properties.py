"""Property tests: random small inputs against brute-force Python versions."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gamepulse.plans import gold, silver

T0 = datetime(2024, 4, 1)
READINGS_DDL = ("appid bigint, player_count bigint, result bigint, _ingested_at string, "
                "_source_file string, _loaded_at timestamp")

reading = st.tuples(
    st.sampled_from([1, 2, None]),                         # app, sometimes missing
    st.one_of(st.none(), st.integers(0, 50)),              # count, sometimes missing or zero
    st.sampled_from([1, 1, 1, 42, None]),                  # poll result
    st.integers(0, 6 * 60),                                # minutes after T0
    st.sampled_from(["a", "b"]),                           # source file
    st.integers(0, 3),                                     # load delay in hours
)


def _rows(raw):
    out = []
    for app, count, result, minute, src, delay in raw:
        at = T0 + timedelta(minutes=minute)
        text = at.strftime("%Y-%m-%dT%H:%M:%S+00:00") if minute % 2 else at.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
        out.append((app, count, result, text, src, T0 + timedelta(hours=6 + delay)))
    return out


def _brute_hourly(rows):
    best = {}
    for app, count, result, text, src, loaded in rows:
        if app is None or count is None or result != 1:
            continue
        at = datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
        if "." in text:
            at = at.replace(microsecond=int(text[20:26]))
        hour = at.replace(minute=0, second=0, microsecond=0)
        rank = (at, count, loaded, src)
        if (app, hour) not in best or rank > best[(app, hour)]:
            best[(app, hour)] = rank
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=25))
def test_hourly_pick_and_trends_match_brute_force(spark, raw):
    rows = _rows(raw)
    df = spark.createDataFrame(rows + rows[:3], READINGS_DDL)           # exact repeats too
    readings = silver.hourly_readings(df)
    got = {(r.appid, r.measured_at_hour): r.player_count for r in readings.collect()}
    expected = _brute_hourly(rows)
    assert got == expected

    dim = spark.createDataFrame([(str(a), a) for a in (1, 2)], "game_key string, appid bigint")
    fact = {(r.appid, r.measured_at_hour): r for r in gold.hourly_activity(readings, dim).collect()}
    for app in (1, 2):
        series = sorted((h, c) for (a, h), c in expected.items() if a == app)
        for i, (h, c) in enumerate(series):
            r = fact[(app, h)]
            prev = series[i - 1][1] if i else None
            window = [x for _, x in series[max(0, i - 23): i + 1]]
            assert r.player_count_prev_hour == prev
            mean = (Decimal(sum(window)) / Decimal(len(window))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert abs(r.player_count_ma_24h - float(mean)) < 1e-9
