"""Row-by-row reference implementations of jobs that are hard to express in SQL. Each takes tables as lists of dicts."""

import datetime
import math
from collections import Counter

import regex

from tests.support import rules
from tests.support.compare import to_epoch_micros
from tests.support.rules import MISSING, at, group_rows, sort_rows, select_columns

JOBS = {}
CHART_EMOTIONS = ("joy", "anger", "sadness", "fear", "love")
ONE_DAY = datetime.timedelta(days=1)


def job(*aliases):
    def register(function):
        JOBS.update(dict.fromkeys([function.__name__, *aliases], function))
        return function

    return register


def classify_submissions(tables, from_scratch=False):
    """Return the submissions the collector processes, flagging duplicates among those with a title."""

    def normalize_subreddit(row):
        return row["subreddit"] and row["subreddit"].lower()

    watched = {
        normalize_subreddit(row) for row in tables["watchlist"] if row["is_enabled"]
    } - {None}
    rows = [
        row
        for row in with_cleaned_text(tables)
        if from_scratch or normalize_subreddit(row) in watched
    ]
    cached_keys = () if from_scratch else rules.get_cached_keys(tables["dedup_caches"])
    untitled = [row | {"is_duplicate": False} for row in rows if row["title"] is None]
    return (
        rules.judged([row for row in rows if row["title"] is not None], cached_keys)
        + untitled
    )


def collect_accepted_submissions(tables, from_scratch=False):
    """Yield the submissions the collector accepts, each with its scored ``event``."""
    for row in classify_submissions(tables, from_scratch):
        if row["title"] is not None and not row["is_duplicate"]:
            yield with_event(row, tables)


def with_event(row, tables):
    prediction = rules.predict_emotion(row["text"], tables["emotion_lexicon"])
    event = rules.submission_to_event(row) | {"emotion_prediction": prediction}
    return row | {
        "event": event,
        "emotion_label": prediction["label"],
        "emotion_score": prediction["score"],
    }


def apply_upserts(stored_posts, upserts):
    """Return the posts table after upserting each ``(values, raw_data, created_at)`` tuple in order."""
    posts_by_id = {post["post_id"]: post for post in stored_posts}
    for values, raw_data, created_at in upserts:
        posts_by_id[values["id"]] = {
            "post_id": values["id"],
            **select_columns(values, "text subreddit emotion_label emotion_score"),
            "engagement_score": values["score"],
            "num_comments": values["num_comments"],
            "raw_data": raw_data,
            "created_at": posts_by_id.get(values["id"], {"created_at": created_at})[
                "created_at"
            ],
        }
    return list(posts_by_id.values())


def build_collected_posts(tables, from_scratch=False):
    upserts = (
        (row, row["event"], row["ingest_ts"])
        for row in collect_accepted_submissions(tables, from_scratch)
        if row["id"] is not None
    )
    return apply_upserts([] if from_scratch else tables["stored_posts"], upserts)


def get_latest_posts(posts, limit):
    return sorted(
        posts, key=lambda post: (-to_epoch_micros(post["created_at"]), post["post_id"])
    )[:limit]


def rank_by_post_count(posts, column):
    """Yield ``(rank, value, post count, emotion counts)`` by descending post count; ties keep input order."""
    groups = sorted(group_rows(posts, column).items(), key=lambda group: -len(group[1]))
    for rank, (value, rows) in enumerate(groups, 1):
        yield rank, value, len(rows), {
            emotion: sum(row["emotion_label"] == emotion for row in rows)
            for emotion in CHART_EMOTIONS
        }


def parse_archive_lines(tables):
    for line in sort_rows(tables["archive_lines"], "file_path", "line_no"):
        document = rules.json_object(line["line_text"])
        yield line | {"document": document} | rules.extract_typed_columns(document)


def with_cleaned_text(tables):
    return [row | {"text": rules.cleaned(row)} for row in tables["submissions"]]


def group_labels_by_day_and_term(tables, pattern):
    """Return the emotion labels of the posts containing each term, keyed by ``(day, term)``."""
    occurrences = [
        {"key": (post["created_at"].date(), term), "label": post["emotion_label"]}
        for post in tables["stored_posts"]
        for term in set(regex.findall(pattern, (post["text"] or "").lower()))
    ]
    return {
        key: [row["label"] for row in group]
        for key, group in group_rows(occurrences, "key").items()
    }


def get_top_n_per_day(rows, sort_key, limit):
    return [
        {"post_day": day, "place": rank} | row
        for day, group in group_rows(rows, "post_day").items()
        for rank, row in enumerate(sorted(group, key=sort_key)[:limit], 1)
    ]


def summary(outcomes):
    timestamps = [to_epoch_micros(row["ingest_ts"]) for row in outcomes]
    latest = max(timestamps)
    recent = [ts for ts in timestamps if ts >= latest - 60_000_000]
    span_micros = latest - min(recent)
    duplicate_count = sum(bool(row["deduplicated"]) for row in outcomes)
    return {
        "elapsed_sec": rules.divide_round_half_even(
            latest - min(timestamps), 1_000_000, 2
        ),
        "events_processed": len(outcomes),
        "events_deduplicated": duplicate_count,
        "errors": sum(bool(row["errored"]) for row in outcomes),
        "rate_per_min": (
            rules.divide_round_half_even(60_000_000 * len(recent), span_micros, 2)
            if span_micros
            else 0.0
        ),
        "dedup_ratio_pct": rules.divide_round_half_even(
            100 * duplicate_count, len(outcomes), 2
        ),
    }


def group_outcomes_by_run(tables):
    return group_rows(
        {row["seq"]: row for row in tables["run_outcomes"]}.values(), "run_id"
    )


@job()
def keyword_search(tables):
    latest = {
        (row["subreddit"], row["id"]): row
        for row in sort_rows(tables["submissions"], "seq")
    }
    matches = [
        row
        for row in latest.values()
        if row["id"] and None not in (row["subreddit"], row["title"])
        if all(
            term in f"{row['title']} {row['selftext'] or ''}".lower()
            for term in ("price", "week")
        )
    ]

    def recency_key(row):
        undated = row["created_utc"] is None or math.isnan(row["created_utc"])
        return undated, 0 if undated else -row["created_utc"], row["id"]

    return [
        {"subreddit": subreddit, "place": rank}
        | select_columns(row, "id title created_utc")
        for subreddit, rows in group_rows(matches, "subreddit").items()
        for rank, row in enumerate(sorted(rows, key=recency_key)[:10], 1)
    ]


@job()
def clean_text(tables):
    return [
        select_columns(row, "seq text")
        | {"text_no_hashtags": rules.cleaned(row, keep_hashtags=False)}
        | {"text_cased": rules.cleaned(row, keep_case=True)}
        for row in with_cleaned_text(tables)
    ]


@job()
def to_events(tables):
    return [
        select_columns(row, "seq id")
        | select_columns(event := rules.submission_to_event(row), "text raw_text")
        | {"event_time": event["timestamp"], **select_columns(event, "platform lang")}
        | {**select_columns(row, "subreddit score num_comments"), "event_json": event}
        for row in tables["submissions"]
    ]


@job("ingest_stream")
def ingest_to_posts(tables):
    return build_collected_posts(tables)


@job()
def ingest_to_archive(tables):
    return [
        {
            "seq": row["seq"],
            "folder": f"{row['ingest_ts']:%Y/%m/%d}",
            **select_columns(row, "id text"),
        }
        | {"raw_text": row["title"], "event_time": row["event"]["timestamp"]}
        | select_columns(
            row, "subreddit score num_comments emotion_label emotion_score"
        )
        for row in collect_accepted_submissions(tables)
    ]


@job()
def ingest_to_topic(tables):
    return [
        {
            "seq": row["seq"],
            "record_key": row["id"] or "",
            "record_value": row["event"] | select_columns(row, "seq"),
        }
        | select_columns(row, "text subreddit emotion_label emotion_score")
        for row in collect_accepted_submissions(tables)
    ]


@job()
def ingest_to_dashboard(tables):
    top_subreddits = list(
        rank_by_post_count(
            get_latest_posts(build_collected_posts(tables, from_scratch=True), 500),
            "subreddit",
        )
    )[:8]
    return [
        {"place": rank, "subreddit": name, "posts": post_count} | emotion_counts
        for rank, name, post_count, emotion_counts in top_subreddits
    ]


@job()
def jsonl_scan(tables):
    return [
        select_columns(line, "file_path line_no")
        | {
            "status": (
                "ok"
                if line["document"] is not None
                else "bad" if line["line_text"].strip(" \t") else "blank"
            )
        }
        | select_columns(
            line, "id text raw_text event_ts platform lang subreddit score num_comments"
        )
        | select_columns(line, "emotion_label emotion_score emotion_error")
        for line in parse_archive_lines(tables)
    ]


@job()
def archive_day_scan(tables):
    return [
        {"folder": line["file_path"].rpartition("/")[0]}
        | select_columns(
            line,
            "id text event_ts subreddit score num_comments emotion_label emotion_score",
        )
        for line in parse_archive_lines(tables)
        if line["document"] is not None and line["file_path"].startswith("2025/01/01/")
    ]


@job()
def validate_events(tables):
    return [
        select_columns(line, "file_path line_no")
        | {
            "is_valid": not (
                violations := rules.get_violations(line["document"], declared=False)
            ),
            "violations": violations,
        }
        | {"declared_violations": rules.get_violations(line["document"], declared=True)}
        for line in parse_archive_lines(tables)
    ]


@job()
def validation_summary(tables):
    return [
        {
            "day_folder": day,
            "profile": profile,
            "rule_name": rule,
            "broken_lines": violation_count,
        }
        | {"day_lines": len(lines), "share": violation_count / len(lines)}
        for day, lines in group_rows(
            validate_events(tables), lambda line: line["file_path"][:10]
        ).items()
        for profile, column in (
            ("observed", "violations"),
            ("declared", "declared_violations"),
        )
        for rule, violation_count in Counter(
            rule for line in lines for rule in line[column].split(",") if rule
        ).items()
    ]


@job()
def archive_field_profile(tables):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def iter_fields(document, prefix=""):
        for key, value in document.items():
            yield prefix + key, json_types.get(type(value), "number")
            if isinstance(value, dict):
                yield from iter_fields(value, f"{prefix}{key}.")

    lines = [
        line for line in parse_archive_lines(tables) if line["document"] is not None
    ]
    occurrences = [
        line | {"field": field}
        for line in lines
        for field in set(iter_fields(line["document"]))
    ]
    return [
        {
            "field_path": path,
            "json_type": json_type,
            "line_count": len(group),
            "share": len(group) / len(lines),
        }
        | {"first_file": group[0]["file_path"], "last_file": group[-1]["file_path"]}
        for (path, json_type), group in group_rows(occurrences, "field").items()
    ]


@job()
def archive_compaction(tables):
    return [
        {
            "id": post_id,
            "folder": (
                str(line["event_ts"].date()).replace("-", "/")
                if line["event_ts"]
                else "undated"
            ),
        }
        | select_columns(line, "line_text")
        for post_id, line in {
            line["id"]: line for line in parse_archive_lines(tables) if line["id"]
        }.items()
    ]


@job()
def archive_relay(tables):
    stripped = [line["line_text"].strip() for line in tables["archive_lines"]]
    return [
        {"record_key": document.get("id", ""), "record_value": text}
        for text, document in zip(stripped, map(rules.json_object, stripped))
        if document is not None and isinstance(document.get("id", ""), str)
    ]


@job()
def kafka_records(tables):
    def encode_record(line):
        records = archive_relay({"archive_lines": [line]})
        return {
            field: records[0][f"record_{field}"].encode() if records else None
            for field in ("key", "value")
        }

    return [
        select_columns(line, "file_path line_no") | encode_record(line)
        for line in tables["archive_lines"]
    ]


@job()
def to_post_rows(tables):
    return [
        select_columns(event, "seq") | row
        for event in tables["post_events"]
        for row in posts_upsert({"post_events": [event], "stored_posts": []})
    ]


@job("posts_upsert_database")
def posts_upsert(tables):
    def to_json_value(value):
        if isinstance(value, dict):
            return {
                "timestamp" if key == "event_ts" else key: to_json_value(member)
                for key, member in value.items()
            }
        if isinstance(value, float) and not math.isfinite(value):
            return str(value).replace("nan", "NaN").replace("inf", "Infinity")
        return value.isoformat() if isinstance(value, datetime.datetime) else value

    def iter_upserts():
        for event in sort_rows(tables["post_events"], "seq"):
            prediction = event["emotion_prediction"] or {}
            values = select_columns(event, "id text") | {
                f"emotion_{field}": prediction.get(field)
                for field in ("label", "score")
            }
            if None not in values.values():
                values |= event["engagement"] or {"score": 0, "num_comments": 0}
                yield values | (
                    event["meta"] or {"subreddit": "unknown"}
                ), to_json_value(event), event["ingest_ts"]

    return apply_upserts(tables["stored_posts"], iter_upserts())


@job("stream_backfill")
def backfill_posts(tables):
    defaults = {
        "meta.subreddit": "unknown",
        "engagement.score": 0,
        "engagement.num_comments": 0,
    }

    def iter_upserts():
        for line in parse_archive_lines(tables):
            if rules.is_backfill_eligible(document := line["document"]):
                if at(document, "emotion_prediction.label") is MISSING:
                    document["emotion_prediction"] = rules.predict_emotion(
                        line["text"], tables["emotion_lexicon"]
                    )
                fill_values = {
                    path.split(".")[1]: value
                    for path, value in defaults.items()
                    if at(document, path) is MISSING
                }
                yield rules.extract_typed_columns(
                    document
                ) | fill_values, document, datetime.datetime(2025, 1, 13)

    return apply_upserts(tables["stored_posts"], iter_upserts())


@job()
def backfill_report(tables):
    report = []
    for path, lines in group_rows(parse_archive_lines(tables), "file_path").items():
        loaded = [
            line["document"]
            for line in lines
            if rules.is_backfill_eligible(line["document"])
        ]
        report.append(
            {
                "file_path": path,
                "lines_read": len(lines),
                "succeeded": len(loaded),
                "failed": len(lines) - len(loaded),
            }
            | {
                "scored": sum(
                    at(document, "emotion_prediction.label") is MISSING
                    for document in loaded
                )
            }
            | {"distinct_posts": len({document["id"] for document in loaded})}
        )
    return report


@job()
def rehydrate_posts(tables):
    return [
        select_columns(post, "post_id")
        | select_columns(
            event := rules.extract_typed_columns(rules.json_object(post["raw_data"])),
            "id text raw_text event_ts platform",
        )
        | select_columns(event, "subreddit score num_comments")
        | select_columns(post, "emotion_label emotion_score")
        | {f"p_{label}": event[f"p_{label}"] for label in rules.EMOTION_LABELS}
        for post in tables["stored_posts"]
    ]


@job()
def recent_feed(tables):
    return [
        {"place": rank, **select_columns(post, "post_id subreddit emotion_label text")}
        | {"score": post["score"] or 0, "num_comments": post["num_comments"] or 0}
        | {"post_time": post["event_ts"] and f"{post['event_ts']:%H:%M}"}
        for rank, post in enumerate(
            rehydrate_posts(
                {"stored_posts": get_latest_posts(tables["stored_posts"], 10)}
            ),
            1,
        )
    ]


def panels(posts):
    def build_row(panel, rank=1, name=None, amount=None, counts=None):
        return {"panel": panel, "place": rank, "name": name, "amount": amount} | (
            counts or dict.fromkeys(CHART_EMOTIONS)
        )

    emotions = list(rank_by_post_count(posts, "emotion_label"))
    subreddits = list(rank_by_post_count(posts, "subreddit"))
    return [
        build_row("total", amount=len(posts)),
        build_row("active", amount=len(subreddits)),
        build_row("dominant", name=emotions[0][1] if emotions else "N/A"),
        *(build_row("emotion", *emotion[:3]) for emotion in emotions),
        *(build_row("subreddit", *subreddit) for subreddit in subreddits[:8]),
        *(
            build_row("feed", rank, post["post_id"])
            for rank, post in enumerate(posts[:10], 1)
        ),
    ]


@job()
def live_dashboard(tables):
    return panels(get_latest_posts(posts_upsert(tables), 500))


@job()
def dashboard_beside_collector(tables):
    posts = build_collected_posts(tables)
    windows = {
        "desc": get_latest_posts(posts, 500),
        "asc": sort_rows(posts, "created_at", "post_id")[:500],
    }
    return [
        {"sort_order": order} | row
        for order, window in windows.items()
        for row in panels(window)
    ]


@job()
def recover_lost_posts(tables):
    lost_ids = {
        row["post_id"] for row in reconcile_stores(tables) if row["status"] == "lost"
    }
    candidates = (
        row
        for row in sort_rows(with_cleaned_text(tables), "seq")
        if row["id"] in lost_ids and row["title"] is not None
    )
    recovered = [
        with_event(group[0], tables) for group in group_rows(candidates, "id").values()
    ]
    upserts = [
        (row, row["event"], rules.instant("2025-01-13T00:00:00Z")) for row in recovered
    ]
    return [
        post | {"recovered": post["post_id"] in lost_ids}
        for post in apply_upserts(tables["stored_posts"], upserts)
    ]


@job()
def reconcile_stores(tables):
    cached = {
        key
        for kind, key in rules.get_cached_keys(tables["dedup_caches"])
        if kind == "id"
    }
    archived = {line["id"]: line for line in parse_archive_lines(tables)}
    stored = {post["post_id"]: post for post in tables["stored_posts"]}

    def get_status(line, post):
        if not (line and post):
            return "not_loaded" if line else "not_archived" if post else "lost"
        if line["text"] != post["text"]:
            return "text_differs"
        return (
            "same"
            if line["emotion_label"] in (None, post["emotion_label"])
            else "label_differs"
        )

    return [
        {
            "post_id": key,
            "in_cache": key in cached,
            "in_archive": key in archived,
            "in_table": key in stored,
        }
        | {"status": get_status(archived.get(key), stored.get(key))}
        for key in filter(None, {*cached, *archived, *stored})
    ]


@job()
def dedup_by_content(tables):
    groups = group_rows(
        rules.judged(tables["post_events"]),
        lambda event: event["content_hash"] or event["seq"],
    )
    return [
        select_columns(events[0], "seq id content_hash") | {"copies": len(events)}
        for events in groups.values()
    ]


@job()
def dedup_events(tables):
    return [
        select_columns(event, "seq is_duplicate reason first_seq")
        for event in rules.judged(tables["post_events"])
    ]


@job()
def dedup_incremental(tables):
    events = rules.judged(
        tables["post_events"], rules.get_cached_keys(tables["dedup_caches"])
    )
    return [
        select_columns(event, "seq id content_hash is_duplicate reason")
        for event in events
    ]


@job()
def dedup_stats(tables):
    keys_before = rules.get_cached_keys(tables["dedup_caches"])
    accepted = [
        event
        for event in rules.judged(tables["post_events"], keys_before)
        if not event["is_duplicate"]
    ]
    keys_after = keys_before.union(
        *(rules.get_dedup_keys(event).items() for event in accepted)
    )
    counts_by_stage = {
        stage: Counter(kind for kind, _ in keys)
        for stage, keys in (("before", keys_before), ("after", keys_after))
    }
    return [
        {"stage": stage, "unique_ids": counts["id"], "unique_hashes": counts["hash"]}
        for stage, counts in counts_by_stage.items()
    ]


@job()
def mark_seen(tables):
    cached_keys = rules.get_cached_keys(tables["dedup_caches"])
    keys = cached_keys.union(
        *(rules.get_dedup_keys(event).items() for event in tables["post_events"])
    )
    return [
        {"kind": kind, "seen_key": key, "is_new": (kind, key) not in cached_keys}
        for kind, key in keys
    ]


@job()
def stream_dedup(tables):
    events = rules.judged(tables["post_events"])
    return [
        select_columns(event, "seq id content_hash")
        for event in events
        if not event["is_duplicate"]
    ]


@job()
def dedup_ratio_by_subreddit(tables):
    submissions = rules.judged(
        row for row in with_cleaned_text(tables) if row["title"] is not None
    )
    report = []
    for (subreddit, day), rows in group_rows(
        submissions, lambda row: (row["subreddit"], row["ingest_ts"].date())
    ).items():
        reasons = Counter(row["reason"] for row in rows)
        report.append(
            {
                "subreddit": subreddit,
                "ingest_day": day,
                "processed": len(rows),
                "accepted": reasons[None],
            }
            | {"id_duplicates": reasons["id"], "content_duplicates": reasons["content"]}
            | {
                "dedup_ratio_pct": rules.divide_round_half_even(
                    100 * (len(rows) - reasons[None]), len(rows), 2
                )
            }
        )
    return report


@job()
def crosspost_groups(tables):
    submissions = [
        row
        for row in sort_rows(with_cleaned_text(tables), "seq")
        if row["text"] and row["id"]
    ]
    return [
        {"content_hash": rules.sha256(text), "posts": len(ids)}
        | {
            "subreddits": len({row["subreddit"] for row in rows} - {None}),
            "sightings": len(rows),
        }
        | {"first_id": rows[0]["id"], "first_subreddit": rows[0]["subreddit"]}
        | {
            "first_seen": min(row["ingest_ts"] for row in rows),
            "last_seen": max(row["ingest_ts"] for row in rows),
        }
        for text, rows in group_rows(submissions, "text").items()
        if len(ids := {row["id"] for row in rows}) > 1
    ]


@job()
def crosspost_flows(tables):
    sorted_rows = sort_rows(with_cleaned_text(tables), "ingest_ts", "seq")
    submissions = [
        row for row in sorted_rows if row["text"] and row["subreddit"] is not None
    ]
    edges = []
    for rows in group_rows(submissions, "text").values():
        first_seen = [
            (name, to_epoch_micros(group[0]["ingest_ts"]) // 10**6)
            for name, group in group_rows(rows, "subreddit").items()
        ]
        (source, source_ts), *targets = first_seen
        edges += [
            {"route": (source, target), "delay": target_ts - source_ts}
            for target, target_ts in targets
        ]
    return [
        {
            "source_subreddit": source,
            "target_subreddit": target,
            "contents": len(route_edges),
        }
        | {
            "mean_delay_sec": sum(edge["delay"] for edge in route_edges)
            / len(route_edges)
        }
        for (source, target), route_edges in group_rows(edges, "route").items()
    ]


@job()
def repost_families(tables):
    submissions = [row for row in with_cleaned_text(tables) if row["id"]]
    component_by_id = {row["id"]: {row["id"]} for row in submissions}
    for text, rows in group_rows(submissions, "text").items():
        if text:
            merged = set().union(*(component_by_id[row["id"]] for row in rows))
            component_by_id |= dict.fromkeys(merged, merged)
    return [
        {"id": post_id, "family_id": min(ids), "family_size": len(ids)}
        for post_id, ids in component_by_id.items()
    ]


@job()
def score_with_supplied_model(tables):
    def predict(text):
        if text is None:
            return {"error": "there is no text to score"}
        if len(text) > 1_000:
            return {
                "error": "TimeoutError: no answer for a text of more than 1000 characters"
            }
        return rules.predict_emotion(text, tables["emotion_lexicon"])

    return [
        {
            "seq": event["seq"],
            "emotion_label": (prediction := predict(event["text"])).get("label"),
        }
        | {
            "emotion_score": prediction.get("score"),
            "failed": "error" in prediction,
            "error_message": prediction.get("error"),
        }
        for event in tables["post_events"]
    ]


@job()
def trending_hashtags(tables):
    labels_by_day_tag = group_labels_by_day_and_term(tables, r"#([\p{L}\p{N}_]+)")
    rows = [
        {
            "post_day": day,
            "hashtag": tag,
            "posts": len(labels),
            "previous_posts": len(labels_by_day_tag.get((day - ONE_DAY, tag), ())),
        }
        | {
            "top_emotion": max(
                sorted(set(labels) - {None}), key=labels.count, default=None
            )
        }
        for (day, tag), labels in labels_by_day_tag.items()
    ]
    return get_top_n_per_day(rows, lambda row: (-row["posts"], row["hashtag"]), 10)


@job()
def trending_terms(tables):
    labels_by_day_term = group_labels_by_day_and_term(tables, r"\p{L}{3,}")
    rows = []
    for (day, term), labels in labels_by_day_term.items():
        prior_week_count = sum(
            len(labels_by_day_term.get((day - lag * ONE_DAY, term), ()))
            for lag in range(1, 8)
        )
        counts = {
            "posts": len(labels),
            "earlier_posts": prior_week_count,
            "rise": len(labels) / (prior_week_count + 1),
        }
        rows.append({"post_day": day, "term": term} | counts)
    return get_top_n_per_day(
        rows, lambda row: (-row["rise"], -row["posts"], row["term"]), 20
    )


@job()
def metrics_summary(tables):
    return [
        {"run_id": run_id} | summary(outcomes)
        for run_id, outcomes in group_outcomes_by_run(tables).items()
    ]


@job()
def stream_metrics(tables):
    return [
        {"run_id": run_id, "poll_no": poll_no}
        | summary([row for row in outcomes if row["poll_no"] <= poll_no])
        for run_id, outcomes in group_outcomes_by_run(tables).items()
        for poll_no in group_rows(outcomes, "poll_no")
    ]


@job()
def collector_log_stats(tables):
    def parse_counter(tail, metric):
        line = next(
            (text for text in reversed(tail) if regex.search(f"(?ia){metric}:", text)),
            "",
        )
        match = regex.search(rf"(?ia){metric}:[ \t]*(\d+)", line)
        return int(match[1]) if match and int(match[1]) < 2**31 else 0

    report = []
    for path, lines in group_rows(tables["log_lines"], "file_path").items():
        name_match = regex.fullmatch(
            r"(?a)collector-(\d{4}-\d\d-\d\d)\.log", path.rpartition("/")[2]
        )
        if day := rules.try_parse_datetime(name_match and name_match[1], "%Y-%m-%d"):
            tail = [
                text
                for _, text in sorted(
                    {(line["line_no"], line["line_text"]) for line in lines}
                )[-20:]
            ]
            counters = {
                metric: parse_counter(tail, metric)
                for metric in ("processed", "deduped", "errors")
            }
            rate = rules.divide_round_half_even(counters["processed"], 60, 1)
            report.append(
                {
                    "file_path": path,
                    "log_day": day.date(),
                    **counters,
                    "collection_rate": rate,
                }
            )
    return report


@job()
def archive_file_stats(tables):
    def parse_partition_date(file):
        match = regex.fullmatch(r"(?isa)(\d{4}/\d\d/\d\d)/.*\.jsonl", file["file_path"])
        return rules.try_parse_datetime(match and match[1], "%Y/%m/%d")

    return [
        {"archive_day": day.date(), "file_count": len(files)}
        | {"size_bytes": (size := sum(file["size_bytes"] for file in files))}
        | {
            "size_mib": rules.divide_round_half_even(size, 2**20, 2),
            "last_update": max(file["modified_at"] for file in files),
        }
        for day, files in group_rows(
            tables["archive_files"], parse_partition_date
        ).items()
        if day
    ]


@job()
def monitor_status(tables):
    logs_by_day = group_rows(collector_log_stats(tables), "log_day")
    archive_by_day = {
        row["archive_day"]: select_columns(row, "file_count size_mib last_update")
        for row in archive_file_stats(tables)
    }
    report = []
    for day in {*logs_by_day, *archive_by_day}:
        counters = {
            metric: sum(log[metric] for log in logs_by_day[day])
            for metric in ("processed", "deduped", "errors")
        }
        report.append(
            {"status_day": day, "log_files": len(logs_by_day[day]), **counters}
            | {
                "collection_rate": rules.divide_round_half_even(
                    counters["processed"], 60, 1
                )
            }
            | archive_by_day.get(
                day, {"file_count": 0, "size_mib": 0.0, "last_update": None}
            )
        )
    return report
