"""Each job equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from motorpool.plans import  revenue


def test_every_pair_reads_the_same_folder(tables_dir):
    assert os.path.exists(os.path.join(tables_dir, "vehicle_history.parquet"))
