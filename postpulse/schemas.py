"""Emotion classes and explicit schemas for all tables. Schema inference is never used."""

# Emotion model classes, in tie-breaking order.
EMOTIONS = ("joy", "sadness", "anger", "fear", "love")
UNKNOWN_LABEL = "unknown"
CLASSES = (*EMOTIONS, UNKNOWN_LABEL)
NEGATIVE_EMOTIONS = ("sadness", "anger", "fear")

RAW_SCORES = "STRUCT<" + ", ".join(f"{name}: DOUBLE" for name in CLASSES) + ">"
PREDICTION = (
    f"STRUCT<label: STRING, score: DOUBLE, raw_scores: {RAW_SCORES}, error: STRING>"
)

SUBMISSIONS = """
    seq BIGINT, fetch_id BIGINT, ingest_ts TIMESTAMP, id STRING, title STRING, selftext STRING,
    created_utc DOUBLE, score BIGINT, num_comments BIGINT, subreddit STRING
"""
EVENTS = f"""
    seq BIGINT, ingest_ts TIMESTAMP, id STRING, text STRING, raw_text STRING, event_ts TIMESTAMP,
    platform STRING, engagement STRUCT<score: BIGINT, num_comments: BIGINT>, lang STRING,
    meta STRUCT<subreddit: STRING, query: STRING, submission_id: STRING>,
    emotion_prediction {PREDICTION}
"""
# Schema of an event serialized as JSON, where the post time is an ISO 8601 string.
EVENT_DOCUMENT = EVENTS.replace("event_ts TIMESTAMP", "timestamp STRING")
POSTS = """
    post_id STRING, text STRING, subreddit STRING, emotion_label STRING, emotion_score DOUBLE,
    engagement_score BIGINT, num_comments BIGINT, raw_data STRING, created_at TIMESTAMP
"""
OUTCOMES = """
    seq BIGINT, run_id BIGINT, poll_no BIGINT, ingest_ts TIMESTAMP,
    deduplicated BOOLEAN, errored BOOLEAN
"""
LINES = "file_path STRING, line_no BIGINT, line_text STRING"
FILES = "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP"
KEY_CACHES = "cache_id BIGINT, ids ARRAY<STRING>, hashes ARRAY<STRING>"
SEEN_KEYS = "kind STRING, seen_key STRING"
RECORDS = "key BINARY, value BINARY"
WATCHLIST = "subreddit STRING, config_name STRING, is_enabled BOOLEAN"
LEXICON = "word STRING, emotion STRING"

TABLES = {
    "submissions": SUBMISSIONS,
    "post_events": EVENTS,
    "archive_lines": LINES,
    "archive_files": FILES,
    "stored_posts": POSTS,
    "dedup_caches": KEY_CACHES,
    "run_outcomes": OUTCOMES,
    "log_lines": LINES,
    "watchlist": WATCHLIST,
    "emotion_lexicon": LEXICON,
}
