"""Feed ingestion: landed HTTP responses to normalised feed records.

Each response is one row; its body is parsed with ``from_json`` into arrays
and maps, and ``posexplode`` turns list entries into records.  A failure in
one response (HTTP error, bad JSON, missing key) yields no records for that
response only; the other feeds of the cycle are spared.

Record columns: response_id, cycle_id, pos, source, title, content,
timestamp, dataset_url.  ``pos`` is the entry's place in its list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.json import STRICT, documents, is_document, member
from feedlens.functions.schemas import FEED_RECORD_COLUMNS
from feedlens.functions.text import strip_outer_whitespace
from feedlens.session import bounded_broadcast

API_FEEDS = ["news_api", "reddit", "wikipedia", "hackernews"]
ITEM_FEED = "hackernews_item"
CSV_FEED = "public_dataset"
STORY_LIMIT = 20
FALLBACK_BELOW = 10
SAMPLE_LIMIT = 50
CATALOGUE_MAX_ROWS = 10_000

NEWS_BODY = "struct<articles: array<map<string,string>>>"
REDDIT_BODY = "struct<data: struct<children: array<struct<data: map<string,string>>>>>"
WIKIPEDIA_BODY = "struct<query: struct<recentchanges: array<map<string,string>>>>"
STORY_LIST_BODY = "array<bigint>"
ITEM_BODY = "map<string,string>"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses landed twice (same ``response_id``) count once.

    Repeats are whole copies, so cycle and feed join the key without changing
    the result.  A feed branch's filter then runs below the de-duplicating
    shuffle, and each branch shuffles only its own feed's responses instead
    of every body.
    """
    return responses.dropDuplicates(["response_id", "cycle_id", "feed"])


def known_feeds(feeds: DataFrame) -> DataFrame:
    """Names of the enabled feeds of the catalogue."""
    return feeds.filter(F.col("enabled")).select("feed").distinct()


RESPONSE_COLUMNS = ["response_id", "cycle_id", "feed", "url", "item_id", "status", "fetched_at", "body"]


def answered_responses(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Distinct responses of enabled feeds that answered (status below 400, body present).

    Story item lookups are all kept, since the story-list ingestion decides
    on them.  JSON validity is not checked here: the ingest operators check it
    while parsing, so a body is parsed once.
    """
    catalogue = bounded_broadcast(known_feeds(feeds), CATALOGUE_MAX_ROWS)
    known = distinct_responses(responses).join(catalogue, "feed", "left_semi")
    ok = F.col("status").isNotNull() & (F.col("status") < 400) & F.col("body").isNotNull()
    return known.filter((F.col("feed") == ITEM_FEED) | ok).select(*RESPONSE_COLUMNS)


def usable_responses(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Responses that can yield records.

    The feed must be enabled in the catalogue; status must be below 400 and
    the body present; JSON feeds need a complete, valid JSON body.  Story item
    lookups are all kept, since the story-list ingestion decides on them.
    """
    answered = answered_responses(responses, feeds)
    valid = ~F.col("feed").isin(API_FEEDS) | (F.col("feed") == ITEM_FEED) | is_document(F.col("body"))
    return answered.filter(valid)


def has_keys(entries: Column, *keys: str) -> Column:
    """Every entry is present and holds every key (values may be null)."""
    return F.coalesce(F.forall(entries, lambda e: _all_keys(e, keys)), F.lit(False))


def _all_keys(entry: Column, keys: tuple[str, ...]) -> Column:
    cond = F.map_contains_key(entry, keys[0])
    for k in keys[1:]:
        cond = cond & F.map_contains_key(entry, k)
    return cond


LIST_FEEDS = ["news_api", "reddit", "wikipedia"]


def parse_body(body: Column, schema: str) -> Column:
    """A body read by its feed's schema; whether it is valid JSON is checked apart."""
    return F.from_json(body, schema, STRICT)


LIST_BODIES = {"news_api": NEWS_BODY, "reddit": REDDIT_BODY, "wikipedia": WIKIPEDIA_BODY}


def only_document(docs: str) -> Column:
    """The one document in a column that :func:`documents` filled; null when there is none or more."""
    return F.when(F.size(docs) == 1, F.get(docs, F.lit(0)))


def _entries(feed: str, doc: Column) -> Column:
    """Array of (title, content) entries of one parsed list-feed body, or null.

    Null when the body is not complete JSON, the list is missing or an entry
    lacks a required key.
    """
    if feed == "news_api":
        items = doc["articles"]
        ok = has_keys(items, "title", "description")
        pairs = F.transform(items, lambda e: F.struct(member(e, "title").alias("title"), member(e, "description").alias("content")))
    elif feed == "reddit":
        items = F.transform(doc["data"]["children"], lambda c: c["data"])
        ok = has_keys(items, "title", "selftext")
        pairs = F.transform(items, lambda e: F.struct(member(e, "title").alias("title"), member(e, "selftext").alias("content")))
    else:
        items = doc["query"]["recentchanges"]
        ok = has_keys(items, "title")
        pairs = F.transform(
            items,
            lambda e: F.struct(
                member(e, "title").alias("title"),
                F.when(F.map_contains_key(e, "comment"), member(e, "comment")).otherwise(F.lit("")).alias("content"),
            ),
        )
    return F.when(ok, pairs)


def list_feed_entries(usable: DataFrame, feeds: list[str] = LIST_FEEDS) -> DataFrame:
    """One row per usable news, reddit or wikipedia response with its entries array.

    Each body is parsed once, with the schema of its own feed only, inside a
    generator: filters that Catalyst infers or pushes on the entries (such as
    the not-null filter of an explode) then stop above the parse instead of
    repeating it.  ``_entries`` is null for a response that yields nothing.
    """
    docs = F.struct(
        *[F.when(F.col("feed") == f, documents(F.col("body"), LIST_BODIES[f])).alias(f"_doc{i}") for i, f in enumerate(feeds)]
    )
    parsed = usable.filter(F.col("feed").isin(feeds)).select(
        "response_id", "cycle_id", "fetched_at", "feed", F.inline(F.array(docs))
    )
    entries = None
    for i, feed in enumerate(feeds):
        case = _entries(feed, only_document(f"_doc{i}"))
        entries = (F.when if entries is None else entries.when)(F.col("feed") == feed, case)
    return parsed.select(
        "response_id",
        "cycle_id",
        "fetched_at",
        F.col("feed").alias("source"),
        entries.alias("_entries"),
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Records of :func:`list_feed_entries`, one per entry, ``pos`` its 0-based place."""
    return parsed.select(
        "response_id",
        "cycle_id",
        "fetched_at",
        "source",
        F.posexplode("_entries").alias("pos", "_e"),
    ).select(
        "response_id",
        "cycle_id",
        F.col("pos").cast("int").alias("pos"),
        "source",
        F.col("_e.title").cast("string").alias("title"),
        F.col("_e.content").cast("string").alias("content"),
        F.col("fetched_at").alias("timestamp"),
        F.lit(None).cast("string").alias("dataset_url"),
    )


def ingest_news(usable: DataFrame) -> DataFrame:
    """One record per article; ``description`` becomes content.

    An article without a ``title`` or ``description`` key discards the whole
    response; explicit nulls pass through.
    """
    return explode_entries(list_feed_entries(usable, ["news_api"]))


def ingest_reddit(usable: DataFrame) -> DataFrame:
    """One record per post (``data.children[].data``); ``selftext`` becomes content."""
    return explode_entries(list_feed_entries(usable, ["reddit"]))


def ingest_wikipedia(usable: DataFrame) -> DataFrame:
    """One record per recent change; ``comment`` becomes content, ``""`` when absent."""
    return explode_entries(list_feed_entries(usable, ["wikipedia"]))


def story_lists(usable: DataFrame) -> DataFrame:
    """Story-list responses whose body is one complete JSON array, with its ids.

    The body is parsed once, strictly, into a variant and cast to an array of
    ids, inside a generator so that filters on ``_ids`` cannot repeat it.
    """
    ids = F.when(is_document(F.col("body")), F.try_variant_get(F.try_parse_json(F.col("body")), "$", STORY_LIST_BODY))
    return (
        usable.filter(F.col("feed") == "hackernews")
        .select("response_id", "cycle_id", F.inline(F.array(F.struct(ids.alias("_ids")))))
        .filter(F.col("_ids").isNotNull())
    )


def story_positions(usable: DataFrame, limit: int = STORY_LIMIT) -> DataFrame:
    """The first ``limit`` ids of each story-list response, with their positions."""
    return story_lists(usable).select(
        "response_id",
        "cycle_id",
        F.posexplode(F.slice("_ids", 1, limit)).alias("pos", "item_id"),
    )


def _text_member(item: Column, name: str) -> Column:
    """A member's text: the empty string when the key is absent, null when its value is null."""
    return F.when(F.map_contains_key(item, name), member(item, name)).otherwise(F.lit(""))


def story_items(usable: DataFrame) -> DataFrame:
    """One landed item per (cycle, item id): the one with the smallest response id.

    ``item`` holds the members of a status-200 body, null when that is not a
    JSON object.  Bodies are parsed before the shuffle, which then moves only
    what stories need.
    """
    docs = F.when(F.col("status") == 200, documents(F.col("body"), ITEM_BODY))
    items = usable.filter(F.col("feed") == ITEM_FEED).select(
        "cycle_id", "item_id", "response_id", "status", "fetched_at", F.inline(F.array(F.struct(docs.alias("_docs"))))
    )
    m = only_document("_docs")
    items = items.withColumn("item", F.when(m.isNotNull(), F.struct(_text_member(m, "title").alias("title"), _text_member(m, "text").alias("text"))))
    return items.groupBy("cycle_id", "item_id").agg(
        F.min_by(
            F.struct(
                F.col("response_id").alias("item_response_id"),
                "status",
                "item",
                "fetched_at",
            ),
            F.col("response_id"),
        ).alias("_item")
    ).select("cycle_id", "item_id", "_item.*")


def matched_stories(usable: DataFrame, limit: int = STORY_LIMIT) -> DataFrame:
    """Listed positions joined to their landed items (left join: misses keep nulls)."""
    return story_positions(usable, limit).join(story_items(usable), ["cycle_id", "item_id"], "left")


def ingest_hackernews(usable: DataFrame, limit: int = STORY_LIMIT) -> DataFrame:
    """One record per listed story (first ``limit``) whose item landed with status 200.

    A missing or failed item is skipped and not replaced.  If any status-200
    item body that a list matches is not a JSON object, that list gives no
    records at all; other lists of its cycle are not affected.  Such lists are
    removed with an anti join, so no list or cycle is gathered into one task.
    Title and text default to ``""`` when the key is absent and stay null when
    null.
    """
    hits = matched_stories(usable, limit).filter(F.col("status") == 200)
    bad_lists = hits.filter(F.col("item").isNull()).select("response_id").distinct()
    return hits.join(bad_lists, "response_id", "left_anti").select(
        "response_id",
        "cycle_id",
        F.col("pos").cast("int").alias("pos"),
        F.lit("hackernews").alias("source"),
        F.col("item.title").alias("title"),
        F.col("item.text").alias("content"),
        F.col("fetched_at").alias("timestamp"),
        F.lit(None).cast("string").alias("dataset_url"),
    )


def csv_rows(usable: DataFrame) -> DataFrame:
    """Header and later lines of each CSV response, with the line's 1-based position.

    The body loses its outer white space and is split at LF; there are no
    quoting rules, so quotes and CR stay in the data.
    """
    text = strip_outer_whitespace(F.col("body"))
    lines = F.split(text, "\n", -1)
    parsed = usable.filter(F.col("feed") == CSV_FEED).select(
        "response_id", "cycle_id", "url", "fetched_at", lines.alias("_lines")
    )
    return parsed.select(
        "response_id",
        "cycle_id",
        "url",
        "fetched_at",
        F.split(F.col("_lines")[0], ",", -1).alias("_header"),
        F.posexplode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias(
            "pos", "_line"
        ),
    ).withColumn("pos", F.col("pos") + 1)


def row_object(header: Column, values: Column) -> Column:
    """JSON text of the header -> value object.

    A repeated name keeps its first position and takes its last value.
    """
    n = F.size(header)

    def last_index(h: Column) -> Column:
        return n - F.array_position(F.reverse(header), h) + 1

    entries = F.transform(
        F.array_distinct(header),
        lambda h: F.struct(h.alias("key"), F.element_at(values, last_index(h).cast("int")).alias("value")),
    )
    return F.to_json(F.map_from_entries(entries))


def ingest_csv(usable: DataFrame) -> DataFrame:
    """One record per CSV line whose comma count matches the header's."""
    rows = csv_rows(usable).withColumn("_values", F.split("_line", ",", -1))
    kept = rows.filter(F.size("_values") == F.size("_header"))
    return kept.select(
        "response_id",
        "cycle_id",
        F.col("pos").cast("int").alias("pos"),
        F.lit(CSV_FEED).alias("source"),
        F.lit(None).cast("string").alias("title"),
        row_object(F.col("_header"), F.col("_values")).alias("content"),
        F.col("fetched_at").alias("timestamp"),
        F.col("url").alias("dataset_url"),
    )


ApiParts = tuple[DataFrame, DataFrame]


def api_parts(usable: DataFrame) -> ApiParts:
    """Parsed list-feed responses and story records: everything the API records come from.

    Jobs that need both the records and their per-cycle counts may
    materialise these once (they are far narrower than the bodies) and pass
    them as ``parts``, so no body is parsed twice.
    """
    return list_feed_entries(usable), ingest_hackernews(usable)


def union_feeds(usable: DataFrame, parts: ApiParts | None = None) -> DataFrame:
    """Records of the four API feeds together; duplicates kept."""
    lists, stories = parts or api_parts(usable)
    return explode_entries(lists).unionByName(stories)


def api_counts(usable: DataFrame, parts: ApiParts | None = None) -> DataFrame:
    """API records per cycle, counted from list sizes without exploding."""
    lists, stories = parts or api_parts(usable)
    sizes = F.when(F.col("_entries").isNotNull(), F.size("_entries")).otherwise(F.lit(0))
    per_list = lists.groupBy("cycle_id").agg(F.sum(sizes).alias("n"))
    per_story = stories.groupBy("cycle_id").agg(F.count("*").alias("n"))
    return per_list.unionByName(per_story).groupBy("cycle_id").agg(F.sum("n").alias("api_records"))


def rich_cycles(
    usable: DataFrame, threshold: int = FALLBACK_BELOW, parts: ApiParts | None = None
) -> DataFrame:
    """Cycles with at least ``threshold`` API records (one row per cycle)."""
    return api_counts(usable, parts).filter(F.col("api_records") >= threshold).select("cycle_id")


def fallback_fill(
    usable: DataFrame, threshold: int = FALLBACK_BELOW, parts: ApiParts | None = None
) -> DataFrame:
    """API records plus every CSV record of cycles with fewer than ``threshold`` API records.

    The CSV responses of rich cycles are removed with an anti join before
    their bodies are split, so unused datasets are never parsed.  A cycle with
    no API records at all also gets its CSV records.  The per-cycle counts
    come from list sizes (partial aggregation, so a hot cycle costs one row
    per map task), never from a window over a whole cycle.
    """
    parts = parts or api_parts(usable)
    csv_usable = usable.filter(F.col("feed") == CSV_FEED).join(
        rich_cycles(usable, threshold, parts), "cycle_id", "left_anti"
    )
    return union_feeds(usable, parts).unionByName(ingest_csv(csv_usable)).select(*FEED_RECORD_COLUMNS)


def sample_key(seed: int) -> Column:
    """Pseudo-random order of records, fixed by ``seed`` and the record's identity."""
    return F.xxhash64(F.lit(seed), F.col("source"), F.col("response_id"), F.col("pos"))


def sample_cycle(records: DataFrame, limit: int = SAMPLE_LIMIT, seed: int = 42) -> DataFrame:
    """At most ``limit`` records per cycle, uniformly without replacement.

    The order is a seeded hash of each record's identity, so a rerun or a task
    retry picks the same records however the data are partitioned.  Spark cuts
    ``row_number() <= limit`` per partition before the shuffle, so a cycle
    with millions of records ships at most ``limit`` rows per map task.
    """
    w = Window.partitionBy("cycle_id").orderBy(sample_key(seed), "source", "response_id", "pos")
    return (
        records.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= limit)
        .drop("_rank")
    )
