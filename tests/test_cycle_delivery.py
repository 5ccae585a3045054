from compare import assert_same
from feedlens.plans.duckdb_sql import load_sql
from feedlens.streaming.jobs import stream_cycle_delivery


def test_matches_duckdb(spark, sf01):
    assert_same(stream_cycle_delivery(spark, sf01), sf01, load_sql("cycle_delivery"))


def test_matches_duckdb_on_odd_rows(spark, odd_dir):
    assert_same(stream_cycle_delivery(spark, odd_dir, 1), odd_dir, load_sql("cycle_delivery"))
