"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory containing its auxiliary tables. All stages
except the last preserve the input schema, including extra columns. Null texts, null ids and duplicate rows
are handled as described in ``postpulse.llm``, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.jobs import EOS_TOKEN_ID, PACKING_TOKENIZER
from postpulse.llm.line_dedup import drop_repeated_lines
from postpulse.llm.packing import assemble_sequences, pack_documents
from postpulse.llm.simhash import drop_near_duplicates
from postpulse.llm.tables import (
    load,
    read_repartitioned_documents,
    read_training_labels,
    limit_arrow_batch_size,
)
from postpulse.llm.toxicity import fit_toxicity
from postpulse.runtime import build_session, new_scratch_path, save, scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Only the text is used, with null treated as empty. If there are no usable labels, all rows are kept.
    """
    limit_arrow_batch_size(spark)
    return fit_toxicity(docs, read_training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in at least ten documents and recompute ``n_chars``.

    Every row is kept, even if its text becomes empty. Duplicate rows count as one document.
    """
    cleaned_df = drop_repeated_lines(docs, with_counts=False)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Null texts and texts without words form one cluster. Duplicate rows are kept once, and null ids sort last.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Only the text is used, and rows without words are kept.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens, returning one row per document chunk.

    Every row is packed regardless of its id. A null or empty text yields only the EOS token.
    """
    limit_arrow_batch_size(spark)
    return pack_documents(docs, PACKING_TOKENIZER, EOS_TOKEN_ID, with_ids=False)


def pack_with_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents as in ``pack``, but return training-ready output: one row per sequence, with its token ids."""
    limit_arrow_batch_size(spark)
    return assemble_sequences(pack_documents(docs, PACKING_TOKENIZER, EOS_TOKEN_ID))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]
STAGES_WITH_IDS = [*STAGES[:-1], ("sequences", pack_with_ids)]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[tuple[str, Callable]] = STAGES,
) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next.

    Outputs are stored by stage name under ``output_dir``, which defaults to a new path in the shared scratch directory.
    """
    docs = read_repartitioned_documents(spark, sf_dir)
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in stages:
        with scratch(spark):
            docs = save(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets one table per stage"
    )
    parser.add_argument(
        "--with-ids",
        action="store_true",
        help="end with the sequences' token ids, not their layout",
    )
    arguments = parser.parse_args()
    run(
        build_session(),
        arguments.data_dir,
        arguments.output_dir,
        STAGES_WITH_IDS if arguments.with_ids else STAGES,
    )
