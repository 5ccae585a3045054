import glob

from feedlens.plans.messages import quarantine_bad_messages
from feedlens.session import checkpoint_root


def test_good_and_bad_frames_make_up_the_topic(spark, sf001):
    before = set(glob.glob(f"{checkpoint_root(spark)}/quarantine-*"))
    bad = quarantine_bad_messages(spark, sf001)
    (made,) = set(glob.glob(f"{checkpoint_root(spark)}/quarantine-*")) - before
    topic, good = spark.read.parquet(f"{sf001}/messages.parquet"), spark.read.parquet(f"{made}/good")
    assert good.columns == topic.columns
    assert good.exceptAll(topic).isEmpty() and good.count() + bad.count() == topic.count()
