"""Timelines and rentals of vehicles whose rows are cut into many chunks."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from frames import history_frame, rows, sales_frame
from motorpool.operators import resolved, sequence
from motorpool.operators.rentals import peak_rentals_daily, rental_revenue
from motorpool.operators.resolved import vehicle_timeline
from motorpool.session import use_utc

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _moment(minutes):
    return None if minutes is None else START + timedelta(minutes=minutes)


def _records(seed, count):
    """Made-up (id, vehicle, status, start, end) in minutes: long, nested, touching and open records."""
    draw = random.Random(seed)
    out = []
    for i in range(count):
        start = draw.randrange(0, 3000, 20)
        end = None if draw.random() < 0.1 else start + draw.choice([-20, 0, 20, 60, 400, 2500])
        out.append((i, draw.choice([1, 1, 1, 2]), draw.choice(["YARD", "ONRENT", None]), start, end))
    return out


def _history(spark, records):
    return history_frame(spark, [(i, v, i % 3, status, _moment(start), _moment(end), None, _moment(0), None)
                                 for i, v, status, start, end in records])


def _minute_by_minute(records):
    """(vehicle, start, end, id) found by asking at every bound which record decides."""
    out = []
    for vehicle in {r[1] for r in records}:
        live = [r for r in records if r[1] == vehicle and (r[4] is None or r[4] > r[3])]
        ends = {r[0]: r[4] if r[4] is not None else min((o[3] for o in live if o[3] > r[3]), default=10 ** 6) for r in live}
        bounds = sorted({r[3] for r in live} | set(ends.values()))
        stretches = []
        for a, b in zip(bounds, bounds[1:]):
            covering = [(r[3], r[0]) for r in live if r[3] <= a < ends[r[0]]]
            if not covering:
                continue
            decides = max(covering)[1]
            if stretches and stretches[-1][1:] == [a, decides]:
                stretches[-1][1] = b
            else:
                stretches.append([a, b, decides])
        out += [(vehicle, _moment(a), None if b == 10 ** 6 else _moment(b), i) for a, b, i in stretches]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed, rows_per_chunk", [(1, 1000), (1, 7), (2, 25), (3, 2)])
def test_timeline_equals_asking_at_every_bound(spark, seed, rows_per_chunk):
    use_utc(spark)
    records = _records(seed, 120)
    found = vehicle_timeline(_history(spark, records), rows_per_chunk).select("vehicle_id", "start_time", "end_time", "interval_id").collect()
    utc = lambda moment: moment and moment.astimezone(timezone.utc)
    assert sorted(((v, utc(a), utc(b), i) for v, a, b, i in found), key=str) == _minute_by_minute(records)


def test_timeline_of_no_history_is_empty(spark):
    assert vehicle_timeline(_history(spark, [])).count() == 0


def test_timeline_counts_rows_once_and_stores_only_what_it_cuts(spark, monkeypatch):
    labels, stored = [], sequence.stored
    for module in (resolved, sequence):
        monkeypatch.setattr(module, "stored", lambda df, label: labels.append(label) or stored(df, label))
    history = _history(spark, _records(5, 60))
    vehicle_timeline(history)
    assert labels == ["hot-keys"]
    vehicle_timeline(history, 7)
    assert labels[1:] == ["hot-keys", "chunk-starts", "timeline-records", "cut-stretches"]


@pytest.mark.parametrize("rows_per_chunk", [1000, 7])
def test_peaks_equal_counting_at_every_moment(spark, rows_per_chunk):
    use_utc(spark)
    records = _records(6, 90) + [(100, 3, "ONRENT", 1500, 9 * 1440), (101, 4, "ONRENT", 1440, 2880)]
    rented = [(i % 3, v, start, end) for i, v, status, start, end in records if status == "ONRENT" and end is not None and end > start]
    want = {}
    for t in sorted({t for *_, start, end in rented for t in (start, end)} | set(range(0, 9 * 1440, 1440))):
        for place in range(3):
            n, key = len({v for p, v, start, end in rented if p == place and start <= t < end}), (place, _moment(t).date())
            if n > want.get(key, (0,))[0]:
                want[key] = (n, _moment(t))
    found = peak_rentals_daily(_history(spark, records), rows_per_chunk)
    if rows_per_chunk == 1000:  # no location is cut, so its moves are read once
        assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {(r.location_id, r.day): (r.peak_vehicles, r.peak_start.astimezone(timezone.utc)) for r in found.collect()} == want


def test_rental_revenue_is_the_same_in_chunks(spark):
    use_utc(spark)
    history = _history(spark, _records(4, 200))
    sales = sales_frame(spark, [(i, f"2024-01-0{1 + i % 4}" if i % 9 else None, i, 1 + i % 3 if i % 7 else None, 1, _moment(i)) for i in range(60)])
    whole = rows(rental_revenue(history, sales))
    assert whole == rows(rental_revenue(history, sales, 10))
    assert sum(r[4] for r in whole) == 60 and sum(r[5] for r in whole) == sum(range(60))
