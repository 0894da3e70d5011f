"""Fixed schemas of the five stored tables and the shared constants.

The store never infers or migrates a schema: a table either has exactly these
columns and types or it is rejected.
"""

from __future__ import annotations

from pyspark.sql import types as T

# created_at is stored as a zone-less UTC wall-clock timestamp; both Spark
# timestamp flavours are accepted when an existing table is checked.
TS = T.TimestampNTZType()

VIEWERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("consent", T.IntegerType(), False),
    T.StructField("created_at", TS, False),
])

TITLES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("release_date", T.StringType()),
    T.StructField("imdb_url", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("created_at", TS, False),
])

INTERACTIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("item_id", T.LongType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("rating", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("platform", T.StringType(), False),
    T.StructField("ts", T.LongType()),
    T.StructField("created_at", TS, False),
])

REC_IMPRESSIONS = T.StructType([
    T.StructField("recset_id", T.StringType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("platform", T.StringType(), False),
    T.StructField("ts", T.LongType(), False),
    T.StructField("k", T.IntegerType(), False),
    T.StructField("engine", T.StringType(), False),
    T.StructField("item_ids_json", T.StringType(), False),
    T.StructField("created_at", TS, False),
])

ENGAGEMENTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("recset_id", T.StringType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("item_id", T.LongType(), False),
    T.StructField("action_type", T.StringType(), False),
    T.StructField("platform", T.StringType(), False),
    T.StructField("ts", T.LongType(), False),
    T.StructField("created_at", TS, False),
])

STORED_TABLES: dict[str, T.StructType] = {
    "viewers": VIEWERS,
    "titles": TITLES,
    "interactions": INTERACTIONS,
    "rec_impressions": REC_IMPRESSIONS,
    "engagements": ENGAGEMENTS,
}

# Tables that a store keeps about its own rows: which engagements were folded into the interactions,
# and per title what each part of the interactions adds to its statistics.
FOLDED_ENGAGEMENTS = T.StructType([T.StructField("id", T.LongType(), False)])
TITLE_COUNTS = T.StructType([
    T.StructField("item_id", T.LongType(), False),
    T.StructField("interactions", T.LongType(), False),
    T.StructField("rating_sum", T.LongType(), False),
    T.StructField("ratings", T.LongType(), False),
])
ALL_TABLES = STORED_TABLES | {"folded_engagements": FOLDED_ENGAGEMENTS, "title_counts": TITLE_COUNTS}

# Tables that are made from the rows of another one, and are dropped when that one is rewritten.
DERIVED_TABLES = {"interactions": ("title_counts",)}

# Tables whose ids are numbers given out when rows are appended.
NUMBERED_TABLES = ("interactions", "engagements")

# Primary keys of the stored tables.
PRIMARY_KEYS = {
    "viewers": "id",
    "titles": "id",
    "interactions": "id",
    "rec_impressions": "recset_id",
    "engagements": "id",
}

# Foreign keys as (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("interactions", "user_id", "viewers", "id"),
    ("interactions", "item_id", "titles", "id"),
    ("rec_impressions", "user_id", "viewers", "id"),
    ("engagements", "recset_id", "rec_impressions", "recset_id"),
    ("engagements", "user_id", "viewers", "id"),
    ("engagements", "item_id", "titles", "id"),
]

# Incoming request and event tables (not part of the store).
REC_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("platform", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ENGAGEMENT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("recset_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("received_at", TS),
])

GENRE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DUMP_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("raw", T.BinaryType()),
])

# Baseline score weights: popularity, mean rating, genre match.
W_POPULARITY = 0.55
W_RATING = 0.25
W_GENRE = 0.20
RATING_SCALE = 5.0

# Serving defaults and bounds.
DEFAULT_K = 10
MAX_K = 100
DEFAULT_CANDIDATES = 2000
DEFAULT_PLATFORM = "web"
DEFAULT_ENGINE = "auto"
MIN_NN_HISTORY = 5

# PaC defaults and bounds.
DEFAULT_WINDOW_HOURS = 24
MAX_WINDOW_HOURS = 168
DEFAULT_ACTIONS = "click"
SEVEN_DAYS = 7 * 24 * 3600
