"""Builders for small test datasets. All posts, logs and malformed lines are synthetic."""

import datetime
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from postpulse import schemas
from tests.support import rules
from tests.support.rows import create_arrow_table

NAN, INF = float("nan"), float("inf")
START_TIME = datetime.datetime(2024, 12, 30, tzinfo=datetime.UTC)

WORDS = [
    *"happy happy sad angry afraid love bittersweet ❤ Happy happy! it's ${env:HOME} back\\slash".split(),
    *"Price week weekly PRICES the ΟΔΟΣ İstanbul Straße café 日本語 😀 ＡＢＣ ab".split(),
    *"#Tag #tag #café a#b_1 ## #٣ @bob @josé a@b.example www.a.example awww.so HTTP://A.EXAMPLE http://".split(),
    *[
        "[doc](https://a.example/x)",
        '"quoted"',
        "cafe\u0301",
        "nul\x00byte",
        "zero\u200bwidth",
    ],
]
WHITESPACE = [" "] * 12 + [
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\x1f",
    "\x85",
    "\xa0",
    "\u2028",
    "\u3000",
]
IDS = [
    None,
    "",
    " ",
    "a",
    "a ",
    "A",
    "😀",
    "\uff5e",
    *(f"p{number}" for number in range(45)),
]
SUBREDDITS = [
    None,
    "",
    "News",
    "News",
    "News",
    "news",
    "Fit",
    "fit ",
    "Ünï",
    "😀",
    "\uff5e",
]
LABELS = [
    None,
    "",
    "Joy",
    "surprise",
    *rules.EMOTION_LABELS,
    *rules.EMOTION_LABELS,
    "anger",
    "fear",
]
COUNTS = [None, 0, 0, 1, 2, 3, -3, 7, 2**53 + 1]
WATCHLIST = [
    *((name, True) for name in ("NEWS", "news", "üNÏ", None, "", "😀", "nobody")),
    ("news", False),
    ("FIT", None),
]
LEXICON = {
    "joy": ["happy", "happy", "bittersweet", "", None],
    "sadness": ["sad", "bittersweet", "back\\slash"],
    "anger": ["angry", "it's"],
    "Fear": ["afraid"],
    "love": ["love", "❤", "${env:HOME}"],
    "unknown": ["the"],
    None: ["week"],
}
TIMES = [
    *[
        "2025-01-01T23:30:00-05:30",
        "2025-01-01T00:00:00Z",
        "2024-12-31T12:00:00.1234567891+00:00",
    ]
    * 3,
    *[
        "2025-01-01T00:00:00-00:45",
        "2025-01-01T00:00:00+23:59",
        "1969-12-31T23:59:59.5Z",
        "2024-03-10T02:30:00Z",
    ],
    *[
        "2025-02-30T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        "0000-01-01T00:00:00Z",
    ],
    *[
        "2025-01-01 00:00:00Z",
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00Z\n",
        "2025-01-01T00:00:00+24:00",
    ],
    *[
        "2025-01-01T00:00:00+0100",
        "2025-01-01t00:00:00z",
        "1500-01-01T00:00:00Z",
        1735689600,
        None,
    ],
]
BROKEN_LINES = [
    *[
        "",
        " \t",
        "\xa0",
        "42",
        "null",
        '"text"',
        "[]",
        '[{"id": "a"}]',
        "{}",
        "{'id': 'a'}",
        '{"id": "a",}',
    ],
    *[
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"}, 1',
        '{"id": "a"}] x',
        '{"id": "a", "text": NaN}',
        '{"id": "a',
    ],
    *[
        '{"id": "a", "text": "raw\ttab"}',
        '{"id": 01}',
        '{"id": "a"} // note',
        '{"ID": "a", "Text": "b"}',
    ],
    '{"id": "deep", "text": "", "a.b": 1, "a": {"b": 2, "c": {"d": {"e": [{"f": 1}], "": null}}}, "": {"x": true}}',
    '{"id": "big", "text": "t", "engagement": {"score": 9223372036854775808, "num_comments": 1e2}}',
    '{"id": "edge", "text": "t", "engagement": {"score": -9223372036854775808, "num_comments": -0}}',
]


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in schemas.TABLES
    }


class EdgeCaseGenerator(random.Random):
    """Generate random tables with a high rate of nulls, ties, duplicates and edge-case values."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.texts = [
            None,
            "",
            " ",
            "\t",
            "Same",
            " same\x85",
            "price WEEK",
            "happy " * 7_000,
            "😀" * 1_000,
        ]
        for _ in range(40):
            self.texts.append(
                "".join(
                    self.choice(WORDS) + self.choice(WHITESPACE)
                    for _ in range(self.randint(1, 9))
                )
            )

    def tables(self) -> dict[str, list[dict]]:
        return {
            "submissions": [
                self.submission(seq) for seq in self.sample(range(-50, 5_000), 260)
            ],
            "post_events": [
                self.event(seq) for seq in self.sample(range(2**60, 2**60 + 900), 220)
            ],
            "archive_lines": self.archive_lines(),
            "archive_files": self.archive_files(),
            "stored_posts": [
                self.post(post_id)
                for post_id in [*IDS[1:30], *(f"s{number}" for number in range(520))]
            ],
            "dedup_caches": self.caches(),
            "run_outcomes": self.outcomes(),
            "log_lines": self.log_lines(),
            "watchlist": [
                {"subreddit": name, "config_name": "made-up", "is_enabled": enabled}
                for name, enabled in WATCHLIST
            ],
            "emotion_lexicon": [
                {"word": word, "emotion": emotion}
                for emotion, words in LEXICON.items()
                for word in words
            ],
        }

    def time(self) -> datetime.datetime:
        hours = self.choice([0, 1, 2, 23, 24, 25, 48, 96, 167, 168, 192, 400])
        return START_TIME + datetime.timedelta(
            hours=hours, microseconds=self.choice([0, 0, 1, 999_999, 3_599_999_999])
        )

    def sometimes(self, value, fallback=None):
        return value if self.random() < 0.88 else fallback

    def submission(self, seq: int) -> dict:
        edge_case_epochs = [
            None,
            NAN,
            INF,
            -INF,
            1e18,
            -0.5,
            0.0,
            253402300799.9,
            253402300800.0,
            -62135596800.0,
            1710037800.0,
        ]
        typical_epoch = START_TIME.timestamp() + self.choice(
            [0, 0.25, 1e-6, -900, 9.9999996]
        )
        return {
            "seq": seq,
            "fetch_id": self.randrange(12),
            "ingest_ts": self.time(),
            "id": self.choice(IDS + IDS[:2] * 3),
            "title": self.choice(self.texts),
            "selftext": self.choice(
                [None, "", "", "week price", self.choice(self.texts)]
            ),
            "created_utc": self.choice([self.choice(edge_case_epochs), typical_epoch]),
            "score": self.choice(COUNTS),
            "num_comments": self.choice(COUNTS),
            "subreddit": self.choice(SUBREDDITS),
        }

    def answer(self) -> dict:
        weights = self.choice(
            [
                [6, 1, 1, 1, 1, 0],
                [4, 4, 1, 1, 0, 0],
                [10, 0, 0, 0, 0, 0],
                [5, 1, 1, 1, 1, 0],
            ]
        )
        scores = dict(
            zip(
                rules.EMOTION_LABELS,
                (weight / 10 for weight in self.sample(weights, 6)),
            )
        )
        label = max(scores, key=scores.get)
        return {
            "label": self.sometimes(label, self.choice(LABELS)),
            "score": self.sometimes(scores[label], 0.5),
            "raw_scores": scores,
        }

    def event(self, seq: int) -> dict:
        prediction = self.answer()
        prediction["score"] = self.sometimes(
            prediction["score"], self.choice([None, NAN, INF, -0.1, 1.5])
        )
        prediction["raw_scores"]["love"] = self.sometimes(
            prediction["raw_scores"]["love"], self.choice([None, NAN, 2.0])
        )
        prediction["error"] = self.choice([None, None, None, "", "timeout", "Timeout"])
        return {
            "seq": seq,
            "ingest_ts": self.time(),
            "id": self.choice(IDS),
            "text": self.choice(self.texts),
            "raw_text": self.choice(self.texts),
            "event_ts": self.sometimes(
                self.time(),
                self.choice([None, rules.instant("1969-12-31T23:59:59.5Z")]),
            ),
            "platform": self.sometimes("reddit"),
            "engagement": self.sometimes(
                {"score": self.choice(COUNTS), "num_comments": self.choice(COUNTS)}
            ),
            "lang": self.sometimes("en"),
            "meta": self.sometimes(
                {
                    "subreddit": self.choice(SUBREDDITS),
                    "query": "",
                    "submission_id": None,
                }
            ),
            "emotion_prediction": self.sometimes(
                prediction | {"raw_scores": self.sometimes(prediction["raw_scores"])}
            ),
        }

    def line(self) -> str:
        if self.random() < 0.1:
            return self.choice(BROKEN_LINES)

        def corrupt_fields(document: dict) -> dict:
            invalid_values = [
                None,
                7,
                1.0,
                2.5,
                -1,
                True,
                "7",
                "",
                [],
                {},
                "EN",
                "en\n",
                "youtube",
            ]
            retained_fields = {
                key: value for key, value in document.items() if self.random() > 0.06
            }
            return {
                key: value if self.random() > 0.08 else self.choice(invalid_values)
                for key, value in retained_fields.items()
            }

        document = {
            "id": self.choice(
                [
                    *IDS,
                    "0f8fad5b-d9cb-469f-a165-70867728950e",
                    "0F8FAD5B-d9cb-469f-a165-70867728950e",
                ]
            ),
            "text": self.choice(self.texts),
            "raw_text": "Title",
            "timestamp": self.choice(TIMES),
            "platform": "reddit",
            "engagement": corrupt_fields(
                {
                    name: self.choice(COUNTS[1:])
                    for name in ("score", "num_comments", "likes")
                }
            ),
            "lang": "en",
            "author": "someone",
            "meta": corrupt_fields(
                {"subreddit": self.choice(SUBREDDITS), "flair": {"colour": "red"}}
            ),
            "emotion_prediction": self.sometimes(
                corrupt_fields(self.answer()), {"error": "timeout"}
            ),
            **self.sometimes({}, self.choice([{"seq": 1}, {"pinned": 0.1}])),
        }
        text = json.dumps(corrupt_fields(document), ensure_ascii=self.random() < 0.3)
        return self.sometimes(
            text,
            self.choice([" \t", "\xa0", ""])
            + text
            + self.choice(["\r", " ", "\u2028"]),
        )

    def archive_lines(self) -> list[dict]:
        paths = [
            "2024/12/31/a.jsonl",
            "2025/01/01/a.jsonl",
            "2025/01/01/07/a.jsonl",
            "2025/01/01/😀.jsonl",
        ]
        paths += [
            "2025/01/01/\uff5e.jsonl",
            "2025/01/01/07/late a+b%/c.jsonl",
            "2025/01/010/a.jsonl",
            "stray.jsonl",
        ]
        files = {path: [self.line() for _ in range(45)] for path in paths} | {
            "2025/01/02/a.jsonl": BROKEN_LINES
        }
        return self.numbered(files)

    def archive_files(self) -> list[dict]:
        folders = "2025/01/01/ 2025/01/01/07/ 2025/01/03/ 2025/02/30/ 0000/01/01/ x/2025/01/01/ 2025/1/1/".split()
        sizes = [0, 2**17, 3 * 2**17, 2**50]
        names = ["a.jsonl", "b.JSONL", ".jsonl", "a.jsonl.tmp", "a.jsonl\n", "ajsonl"]
        return [
            {
                "file_path": folder + name,
                "size_bytes": self.choice(sizes),
                "modified_at": self.time(),
            }
            for folder in folders
            for name in names
        ]

    def post(self, post_id: str) -> dict:
        return {
            "post_id": post_id,
            "text": self.choice(self.texts),
            "subreddit": self.choice(SUBREDDITS),
            "emotion_label": self.choice(LABELS),
            "emotion_score": self.sometimes(
                self.random(), self.choice([None, NAN, INF, -INF])
            ),
            "engagement_score": self.choice(COUNTS),
            "num_comments": self.choice(COUNTS),
            "raw_data": self.line(),
            "created_at": self.time(),
        }

    def caches(self) -> list[dict]:
        hashes = [
            rules.sha256(text.lower().strip())
            for text in self.sample(self.texts[2:], 4)
        ]
        return [
            {"cache_id": 0},
            {"cache_id": 1, "ids": [], "hashes": []},
            {
                "cache_id": 2,
                "ids": [None, "", "p1", "p1", "p2", hashes[0]],
                "hashes": [None, "", "p3", *hashes[1:]],
            },
            {"cache_id": 3, "ids": ["p2"], "hashes": ["p2"]},
        ]

    def outcomes(self) -> list[dict]:
        def generate_outcome(seq: int) -> dict:
            run_id = self.choice([1, 1, 2, 3, seq])
            poll_no = self.choice([*range(1, 20), 10**12])
            poll_start = min(poll_no, 20) * {1: 7, 2: 100}.get(run_id, 0)
            seconds = poll_start + self.choice(
                [0, 0.005, 0.015, 30, 59.999999, 60, 60.000001, 200]
            )
            return {
                "seq": seq,
                "run_id": run_id,
                "poll_no": poll_no,
                "ingest_ts": START_TIME + datetime.timedelta(seconds=seconds),
                "deduplicated": self.choice([None, True, False]),
                "errored": self.choice([None, True, False]),
            }

        rows = [generate_outcome(seq) for seq in self.sample(range(10, 9_000), 300)]
        return rows + self.sample(rows, 40)

    def log_lines(self) -> list[dict]:
        def generate_log_line() -> str:
            invalid_timestamp = self.choice(["", "[2025-02-30 00:00:00]", "[2025-01"])
            timestamp = self.sometimes(
                f"[{self.time():%Y-%m-%d %H:%M:%S}]", invalid_timestamp
            )
            metrics_message = (
                f"[INFO] [METRICS] Processed: {self.choice([3, 9, 15, 21, 999999999, 2**31])}"
                f" | Deduped: {self.randrange(3)} (1.5%) | Errors: {self.randrange(2)} | Rate: 1.0"
            )
            messages = [
                *[
                    "[INFO] Starting collector (Attempt 1/9)",
                    "[WARN] Collector exited normally",
                    "[INFO] ERRORS: none",
                ],
                *[
                    "[ERROR] Error running collector: received 503",
                    "processed: x PROCESSED:\t007",
                    "deduped:-4",
                ],
                *[
                    "[INFO] ERROR:root:Emotion prediction failed: timed out after 10 s",
                    metrics_message[:40],
                    "",
                ],
                *[
                    f"{metrics_message} Starting collector (Attempt",
                    '10.0.0.1 - - [1/1/2025] "GET /2025/ HTTP/1.1" 404 -',
                ],
            ]
            return (
                f"{timestamp} {self.choice([metrics_message, self.choice(messages)])}"
            )

        paths = [
            f"{folder}collector-2025-01-0{day}.log"
            for folder in ("", "a/", "b/c/", "x")
            for day in (1, 2)
        ]
        paths += [
            "a/collector-2025-02-30.log",
            "a/http-server-2025-01-01.log",
            "a/Collector-2025-01-01.log",
        ]
        rows = self.numbered(
            {
                path: [generate_log_line() for _ in range(self.choice([1, 3, 25, 60]))]
                for path in paths
            }
        )
        return rows + self.sample(rows, len(rows) // 4)

    def numbered(self, files: dict[str, list[str]]) -> list[dict]:
        rows = [
            {"file_path": path, "line_no": line_no, "line_text": text}
            for path, lines in files.items()
            for line_no, text in enumerate(lines, 1)
        ]
        return self.sample(rows, len(rows))
