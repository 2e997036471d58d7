"""Generates counterfactual sentences by swapping identity terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lowercase identity terms. Terms in the same group are grammatically interchangeable. Each group starts with a
# neutral term, so that a model cannot learn the group as a whole as a signal.
IDENTITY_TERMS = (
    (
        "people",
        "women",
        "men",
        "girls",
        "boys",
        "lesbians",
        "gays",
        "immigrants",
        "refugees",
        "foreigners",
    ),
    (
        "people",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "people",
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    (
        "person",
        "woman",
        "man",
        "girl",
        "boy",
        "immigrant",
        "refugee",
        "foreigner",
        "jew",
    ),
    (
        "local",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "local",
        "black",
        "white",
        "african",
        "arab",
        "asian",
        "chinese",
        "hispanic",
        "indian",
        "latino",
        "mexican",
    ),
    (
        "local",
        "female",
        "male",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "trans",
        "transgender",
    ),
    ("local", "blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
_BEFORE_WORD = r"(?<![\p{L}\p{N}])"
_AFTER_WORD = r"(?![\p{L}\p{N}])"


def swap_identities(
    texts: DataFrame, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return one row per ``swapped`` variant of each lowercased ``sentence`` that contains an identity term.

    ``weight`` sums to 1 for each sentence and term.
    """
    terms = sorted({term for group in term_groups for term in group[1:]})
    alternatives = {
        term: sorted(
            {other for group in term_groups if term in group for other in group}
            - {term}
        )
        for term in terms
    }
    replacements = F.create_map(
        *(F.lit(part) for entry in alternatives.items() for part in entry)
    )
    any_term_pattern = (
        _BEFORE_WORD
        + "(?:"
        + "|".join(rf"\Q{term}\E" for term in terms)
        + ")"
        + _AFTER_WORD
    )
    matched_term_pattern = F.concat(
        F.lit(_BEFORE_WORD + r"\Q"), "term", F.lit(r"\E" + _AFTER_WORD)
    )
    return (
        texts.filter(
            F.arrays_overlap(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), F.lit(terms))
        )
        .select(
            F.explode(F.split(F.lower("text"), _SENTENCE_END_PATTERN)).alias("sentence")
        )
        .withColumn(
            "term",
            F.explode(
                F.array_distinct(
                    F.regexp_extract_all("sentence", F.lit(any_term_pattern), 0)
                )
            ),
        )
        .withColumn("others", replacements[F.col("term")])
        .withColumn("other", F.explode("others"))
        .select(
            "sentence",
            F.regexp_replace("sentence", matched_term_pattern, F.col("other")).alias(
                "swapped"
            ),
            (1 / F.size("others")).alias("weight"),
        )
    )
