"""Small edge-case corpora. All texts, insults and vectors are synthetic test data."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}
# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "n_bytes n_tokens n_lines n_dropped n_words n_hit contaminated fingerprint component_id n_links kept score"
    " predicted selected draw start length piece part row_key words key word hash node target toxic weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c\n\n",
    "one",
    "One  two\tTHREE",
    "\x00\x01 nul\x00l \x7f",
    "ÉCOLE école İstanbul ΟΔΟΣ. Straße K ǅ",
    "e\u0301 \u0301a \u00a0nbsp \u2003em\u3000wide \u0085next \u2028line",
    "😀 👩\u200d👩\u200d👧 \U0001f9ea字字字，句子。" * 3,
    "<|endoftext|> a<|startoftext|>b </s><s> <unk>▁x <|endoftext|>.",
    "it's they'll I'M 'd  '  s,.,. 1,000.50 a.b,c",
    "x" * 49,
    "x" * 50,
    "ab" * 400,
    "ab" * 26,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words grouped into sentences and lines."""
    syllables = [
        "an",
        "be",
        "con",
        "dé",
        "Er",
        "fo",
        "gu",
        "hin",
        "is",
        "jo",
        "kü",
        "la",
        "me",
        "no",
        "ß",
        "th",
    ]
    separators = [" "] * 14 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls in every column, duplicate rows, ids and texts, shared passages and very long texts."""
    rng = random.Random(7)
    benchmark_texts = [generate_text(rng, n) for n in (13, 14, 30, 40, 12, 9, 5, 3)] + [
        "Zyx",
        "go go go",
        "la " * 20,
        "",
        None,
        "?!",
    ]
    passage = generate_text(rng, 60)
    article = generate_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:2],
        generate_text(rng, 30_000) + benchmark_texts[2],
        "a" * 70_000,
        "go " * 40 + "la " * 40,
    ]
    texts += [
        article,
        article,
        article + " tail",
        "head " + article,
        article.replace(". ", "! ", 1),
        article.upper(),
    ]
    texts += [
        generate_text(rng, rng.randint(0, 80))
        + passage
        + generate_text(rng, rng.randint(0, 9))
        for _ in range(8)
    ]
    texts += [
        f"{generate_text(rng, 20)}\n{' ' * n}{'Home | About' if n % 2 else 'HOME | about'}\r\n\nÉté"
        for n in range(12)
    ]
    texts += [
        f"nine times\n{generate_text(rng, 9)}\nnine times\nété" for _ in range(9)
    ] + ["home | about"]
    texts += [
        generate_text(rng, rng.choice([3, 900])) + item + " " + generate_text(rng, 5)
        for item in benchmark_texts[:9]
    ]
    texts += [" ".join(benchmark_texts[3].split()[4:end]) for end in (16, 17, 25)]
    texts += [
        generate_text(rng, 30) + " snarfle " + generate_text(rng, 5) for _ in range(12)
    ]
    ids = rng.sample(range(-20, 400), len(texts))
    rows = list(zip(ids, texts))
    rows += [
        rows[25],
        rows[25],
        rows[40],
        (ids[30], passage),
        (None, article),
        (None, None),
        (2**62, passage),
    ]

    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": rng.choice(["en", None]),
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in rows
    ]
    labels = [
        {
            "doc_id": doc_id,
            "quality": int(bool(text)),
            "toxic": int("snarfle" in str(text)),
        }
        for doc_id, text in rows
    ]
    labels += [
        {"doc_id": ids[0]},
        {"doc_id": 10**9, "quality": 1, "toxic": 1},
        {"doc_id": ids[1], "toxic": 7},
    ]
    benchmark = [
        {"item_id": 3 * i, "text": text} for i, text in enumerate(benchmark_texts)
    ]
    benchmark += [
        benchmark[0],
        {"item_id": 100, "text": benchmark_texts[2]},
        {"item_id": None, "text": passage},
    ]
    return {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
        "embeddings": make_edge_case_embeddings(),
    }


def make_edge_case_embeddings() -> list[dict]:
    """Build embeddings with clusters, a transitive similarity chain, duplicates and every kind of invalid vector."""
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(12, 16))
    vectors = [
        (centroid + rng.normal(size=16) * 0.27).tolist()
        for centroid in centroids
        for _ in range(12)
    ]
    vectors += [
        [np.cos(0.3 * step), np.sin(0.3 * step)] + [0.0] * 14 for step in range(9)
    ]
    rows = [(vector, int(i % 5 == 0 and i < 140)) for i, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [np.nan] + [1.0] * 15,
        [np.inf] + [1.0] * 15,
    ]
    rows += (
        [(vector, 0) for vector in invalid_vectors * 2]
        + [(vectors[1], None)] * 2
        + [rows[1]] * 3
    )
    rows += [
        ([1.0, 2.0], 0),
        ([2e30, 4e30], 0),
        ([1e-30, 2e-30], 0),
        ([-1.0, -2.0], 0),
        ([5.0], 0),
        ([7.0], 0),
    ]
    ids = rng.permutation(len(rows)).tolist()
    records = [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, (vector, label) in zip(ids, rows)
    ]
    return [
        *records,
        records[3],
        records[4] | {"vec_id": None},
        records[20] | {"vec_id": ids[0]},
        {"vec_id": None},
    ]


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all four tables as Parquet, adding an extra column for each name in ``COLLIDING_COLUMN_NAMES`` they lack."""
    for name, column_types in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(column_types))
        for column_name in COLLIDING_COLUMN_NAMES:
            if column_name not in column_types:
                table = table.append_column(
                    column_name, pa.array(["extra"] * len(table), pa.string())
                )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
