"""Timeline jobs give the same answer whether or not hot vehicles are split into chunks."""

import pytest

from frames import rows
from motorpool.operators import timeline
from motorpool.session import use_utc
from motorpool.sources.tables import history, sale_records

SPLIT = 50  # forces every busy vehicle through the chunked path


@pytest.fixture(scope="module")
def hist(spark, odd_dir):
    use_utc(spark)
    return history(spark, odd_dir).cache()


@pytest.mark.parametrize("fn", [timeline.rental_sessions, timeline.longest_idle_streak,
                                timeline.timeline_gaps, timeline.overlapping_intervals,
                                timeline.transfer_edges])
def test_chunked_equals_unchunked(spark, hist, fn):
    assert rows(fn(hist, rows_per_chunk=SPLIT)) == rows(fn(hist))


def test_status_at_sale_chunked(spark, hist, odd_dir):
    sales = sale_records(spark, odd_dir)
    a = timeline.status_at_sale(sales, hist, rows_per_chunk=SPLIT)
    b = timeline.status_at_sale(sales, hist)
    assert rows(a) == rows(b)


def test_overlaps_on_small_cases(spark):
    data = [  # (id, vehicle, status, start, end)
        (1, 7, "ONRENT", "2024-01-01 00:00:00", "2024-01-01 10:00:00"),
        (2, 7, "YARD", "2024-01-01 05:00:00", "2024-01-01 15:00:00"),
        (3, 7, "YARD", "2024-01-01 10:00:00", "2024-01-01 12:00:00"),  # touches 1, inside 2
        (4, 7, "YARD", "2024-01-01 11:00:00", "2024-01-01 11:00:00"),  # zero length inside 2, 3
        (5, 8, "YARD", "2024-01-02 00:00:00", "2024-01-02 01:00:00"),
    ]
    df = spark.createDataFrame(
        [(i, v, 1, s, a, b, a, a, None) for i, v, s, a, b in data],
        "id bigint, vehicle_id bigint, location_id bigint, status string, start_time string, "
        "end_time string, created_at string, updated_at string, deleted_at string")
    df = df.select(*[df[c].cast("timestamp").alias(c) if c.endswith(("time", "_at")) else df[c]
                     for c in df.columns])
    out = {r.vehicle_id: (r.overlapping_pairs, r.overlap_hours)
           for r in timeline.overlapping_intervals(df).collect()}
    # pairs: (1,2) 5h, (2,3) 2h, (2,4) 0h, (3,4) 0h
    assert out == {7: (4, 7.0)}
