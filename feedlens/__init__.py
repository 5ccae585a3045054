"""feedlens: Spark jobs for web-content feed analytics.

Landed feed responses (news, forum, wiki, story lists and CSV datasets) are
normalised into one record shape, sampled per polling cycle and published as
JSON messages.  The message topic is decoded, enriched with processing time and
latency, and analysed with event-time tumbling windows that run unchanged on
batch tables and on Structured Streaming.  Every job is a DataFrame plan made
of built-in expressions, so Catalyst and Tungsten pick the physical strategy.

Packages:

* ``functions``  column-level building blocks (tokenisers, JSON, time).
* ``sources``    topic, archive and table readers and writers.
* ``operators``  ``DataFrame -> DataFrame`` transformations.
* ``plans``      whole batch jobs taking ``(spark, data_dir)``.
* ``streaming``  Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
