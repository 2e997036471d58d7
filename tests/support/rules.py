"""Pure-Python reference implementations of the pipeline's rules, for single rows and small lists."""

import datetime
import hashlib
import json
import math
from collections import Counter, defaultdict
from fractions import Fraction

import regex

from tests.support.compare import EPOCH

EMOTION_LABELS = ("joy", "sadness", "anger", "fear", "love", "unknown")
MISSING = object()
LINK, MENTION, HASHTAG = map(
    regex.compile, [r"(?s)(https?://|www\.).+", r"(?a)@\w+", r"#[\p{L}\p{N}_]+"]
)


def group_rows(rows, key) -> dict:
    """Group rows by a column name or a key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def sort_rows(rows, *columns) -> list:
    return sorted(rows, key=lambda row: [row[column] for column in columns])


def select_columns(row: dict, columns: str) -> dict:
    return {column: row[column] for column in columns.split()}


def divide_round_half_even(numerator: int, denominator: int, places: int) -> float:
    return float(round(Fraction(numerator, denominator), places))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def cleaned(
    submission: dict, keep_case: bool = False, keep_hashtags: bool = True
) -> str | None:
    """Return the cleaned title and body. Cleaning never merges words, so it can be applied per word."""
    if submission["title"] is None:
        return None
    text = f"{submission['title']} {submission['selftext'] or ''}"
    words = (text if keep_case else text.lower()).split()
    for pattern in [LINK, MENTION] if keep_hashtags else [LINK, MENTION, HASHTAG]:
        words = [pattern.sub("", word) for word in words]
    return " ".join(filter(None, words))


def format_iso_timestamp(epoch_seconds: float | None) -> str | None:
    if epoch_seconds is None or not math.isfinite(epoch_seconds):
        return None
    try:
        return (EPOCH + datetime.timedelta(seconds=epoch_seconds)).isoformat()
    except OverflowError:
        return None


def submission_to_event(submission: dict) -> dict:
    return {
        "id": submission["id"],
        "text": cleaned(submission),
        "raw_text": submission["title"],
        "timestamp": format_iso_timestamp(submission["created_utc"]),
        "platform": "reddit",
        "engagement": select_columns(submission, "score num_comments"),
        "lang": "en",
        "meta": {
            "subreddit": submission["subreddit"],
            "query": "",
            "submission_id": submission["id"],
        },
    }


def get_dedup_keys(event: dict) -> dict:
    """Return the event's non-empty deduplication keys by kind, with the id first."""
    keys = {
        "id": event["id"],
        "hash": event["text"] and sha256(event["text"].lower().strip()),
    }
    return {kind: key for kind, key in keys.items() if key}


def get_cached_keys(caches) -> set:
    kind_columns = {"id": "ids", "hash": "hashes"}
    return {
        (kind, key)
        for cache in caches
        for kind, column in kind_columns.items()
        for key in cache[column] or ()
        if key
    }


def judged(events, seen_keys=()) -> list[dict]:
    """Return the events in arrival order, with duplicate flags and content hashes added."""
    first_seq_by_key, flagged_events = dict.fromkeys(seen_keys), []
    for event in sort_rows(events, "seq"):
        keys = get_dedup_keys(event)
        matched_key = next(
            (key for key in keys.items() if key in first_seq_by_key), None
        )
        reason = matched_key and {"id": "id", "hash": "content"}[matched_key[0]]
        flags = {
            "is_duplicate": bool(matched_key),
            "reason": reason,
            "first_seq": first_seq_by_key.get(matched_key),
        }
        flagged_events.append(event | flags | {"content_hash": keys.get("hash")})
        if not matched_key:
            first_seq_by_key |= dict.fromkeys(keys.items(), event["seq"])
    return flagged_events


def predict_emotion(text: str, lexicon) -> dict:
    lexicon_pairs = {(entry["word"], entry["emotion"]) for entry in lexicon}
    hits = Counter(
        name
        for word in text.split(" ")
        if word
        for name in EMOTION_LABELS[:5]
        if (word, name) in lexicon_pairs
    )
    scores = {
        name: hits[name] / hits.total() if hits else float(name == "unknown")
        for name in EMOTION_LABELS
    }
    label = min(EMOTION_LABELS, key=lambda name: -scores[name])
    return {"label": label, "score": scores[label], "raw_scores": scores}


def json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def at(value, path: str):
    for key in path.split("."):
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def string(value):
    return value if isinstance(value, str) else None


def as_bigint_or_none(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def instant(value):
    if not regex.fullmatch(
        r"(?a)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)",
        string(value) or "",
    ):
        return None
    try:
        return datetime.datetime.fromisoformat(value).astimezone(datetime.UTC)
    except ValueError:
        return None


def extract_typed_columns(document: dict | None) -> dict:
    """Extract all typed columns from a stored event."""
    return {
        **{
            name: string(at(document, name))
            for name in ("id", "text", "raw_text", "platform", "lang")
        },
        "event_ts": instant(at(document, "timestamp")),
        "subreddit": string(at(document, "meta.subreddit")),
        **{
            name: as_bigint_or_none(at(document, f"engagement.{name}"))
            for name in ("score", "num_comments")
        },
        "emotion_label": string(at(document, "emotion_prediction.label")),
        "emotion_score": number(at(document, "emotion_prediction.score")),
        "emotion_error": string(at(document, "emotion_prediction.error")),
        **{
            f"p_{name}": number(at(document, f"emotion_prediction.raw_scores.{name}"))
            for name in EMOTION_LABELS
        },
    }


def get_violations(document: dict | None, declared: bool) -> str:
    if document is None:
        return "json"

    def is_valid_engagement(value) -> bool:
        count_fields = ("likes", "replies", "shares", "score", "num_comments")
        if not isinstance(value, dict):
            return False
        counts = [number(value[name]) for name in count_fields if name in value]
        return all(
            count is not None and count >= 0 and count.is_integer() for count in counts
        )

    id_pattern = (
        "-".join(f"[0-9a-f]{{{size}}}" for size in (8, 4, 4, 4, 12))
        if declared
        else "(?s).+"
    )
    required = {
        "id": lambda value: regex.fullmatch(id_pattern, string(value) or ""),
        "text": string,
        "platform": lambda value: value in ("reddit", "twitter", "youtube"),
        "timestamp": instant,
    }
    optional = {
        "raw_text": lambda value: isinstance(value, str),
        "author": lambda value: isinstance(value, str),
        "lang": lambda value: regex.fullmatch("[a-z][a-z]", string(value) or ""),
        "meta": lambda value: isinstance(value, dict),
        "engagement": is_valid_engagement,
    }
    violations = [
        key for key, is_valid in required.items() if not is_valid(document.get(key))
    ]
    violations += [
        key
        for key, is_valid in optional.items()
        if key in document and not is_valid(document[key])
    ]
    if set(document) - {
        *required,
        *optional,
        *(() if declared else ("emotion_prediction", "seq", "ingest_ts")),
    }:
        violations.append("extra")
    return ",".join(sorted(violations))


def is_backfill_eligible(document: dict | None) -> bool:
    """Return whether a parsed line passes backfill validation."""
    label = at(document, "emotion_prediction.label")
    score = at(document, "emotion_prediction.score")
    return (
        all(isinstance(at(document, key), str) for key in ("id", "text"))
        and all(
            isinstance(document.get(key, {}), dict) for key in ("meta", "engagement")
        )
        and (label is MISSING or score is not MISSING)
    )


def try_parse_datetime(text: str | None, fmt: str) -> datetime.datetime | None:
    try:
        return datetime.datetime.strptime(text or "", fmt)
    except ValueError:
        return None
