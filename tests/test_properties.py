"""Laws of sampling and of the message codec."""

from pyspark.sql import functions as F

from feedlens.functions.schemas import RECORD_FIELDS
from feedlens.operators import ingest, records


def cycle_records(spark, sizes):
    """Made-up records: ``sizes`` maps a cycle id to its number of records."""
    rows = []
    for cycle, n in sizes.items():
        for k in range(n):
            rows.append((cycle * 1000 + k // 7, cycle, k % 7, "news_api", f"t{k}", None, 1.5 * k, None))
    return spark.createDataFrame(
        rows,
        "response_id long, cycle_id long, pos int, source string, title string, content string, "
        "timestamp double, dataset_url string",
    )


def test_sample_sizes_and_subset(spark):
    recs = cycle_records(spark, {0: 49, 1: 50, 2: 51, 3: 400})
    sample = ingest.sample_cycle(recs, seed=7)
    got = {r.cycle_id: r["count"] for r in sample.groupBy("cycle_id").count().collect()}
    assert got == {0: 49, 1: 50, 2: 50, 3: 50}
    assert sample.distinct().count() == sample.count()
    assert sample.join(recs, ["source", "response_id", "pos", "title"], "left_anti").count() == 0


def test_sample_ignores_partitioning(spark):
    recs = cycle_records(spark, {0: 300, 1: 120})
    a = ingest.sample_cycle(recs.repartition(1), seed=11)
    b = ingest.sample_cycle(recs.repartition(13), seed=11)
    assert sorted(a.collect()) == sorted(b.collect())
    c = ingest.sample_cycle(recs, seed=12)
    assert sorted(a.collect()) != sorted(c.collect())


def test_sample_plan_limits_before_shuffle(spark):
    plan = ingest.sample_cycle(cycle_records(spark, {0: 10}))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_decode_inverts_encode(spark):
    # made-up records for the test, with quotes, newlines, non-ASCII text and nulls
    recs = spark.createDataFrame(
        [
            ("news_api", "Tïtle \"q\"", "c\n2", 1704067200.123456, None),
            ("public_dataset", None, '{"a":"1","b\\r":"2"}', 1.0e9 + 0.1, "u"),
            (None, None, None, None, None),
        ],
        "source string, title string, content string, timestamp double, dataset_url string",
    )
    send = 1773014400.123456
    encoded = records.encode_records(recs, send)
    decoded = records.decode_messages(encoded.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)))
    got = sorted((tuple(r[f] for f in RECORD_FIELDS) for r in decoded.collect()), key=str)
    want = sorted((tuple(list(r)[:3] + [r.timestamp, send, r.dataset_url]) for r in recs.collect()), key=str)
    assert got == want


def test_plans_have_no_python_udf_or_cartesian(spark, sf01):
    from feedlens.plans import messages, producer

    plans = [
        messages.content_terms(spark, sf01),
        messages.late_arrivals(spark, sf01),
        producer.produce(producer.usable_responses(spark, sf01), 1.0, 1),
        producer.hackernews_item_misses(spark, sf01),
    ]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
