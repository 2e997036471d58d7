"""Cleaning, hashing and tokenisation of post text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import evaluate_once

# Unicode whitespace characters, plus the four ASCII separators.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters, for use inside a regex character class.
_SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

# Patterns removed by the cleaning steps.
_URL_PATTERN = rf"(?:https?://|www\.)[^{_SPACE_CHARS}]+"
_MENTION_PATTERN = r"@[A-Za-z0-9_]+"
_HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
# Matches whitespace runs, except a single space before visible ASCII: the common case, which needs no replacement.
_SPACE_RUN_PATTERN = (
    rf"\P{{Graph}}(?!(?<= )\p{{Graph}})(?<=[{_SPACE_CHARS}])[{_SPACE_CHARS}]*"
)
_PRINTABLE_ASCII_PATTERN = r"\A[ -~]*+\z"

_TERM_PATTERN = r"\p{L}{3,}"


@dataclass(frozen=True)
class CleaningOptions:
    """Flags for the five cleaning steps, listed in the order they are applied."""

    lowercase: bool = True
    remove_urls: bool = True
    remove_mentions: bool = True
    remove_hashtags: bool = False
    normalize_whitespace: bool = True


DEFAULT_CLEANING = CleaningOptions()


def title_and_body() -> Column:
    """Concatenate a submission's title and body. A null body is treated as empty; a null title yields null."""
    return F.expr("concat(title, ' ', coalesce(selftext, ''))")


def clean_text_column(
    df: DataFrame, col_name: str, options: CleaningOptions = DEFAULT_CLEANING
) -> DataFrame:
    """Clean the text in ``col_name``. Disabled steps are left out of the query plan.

    Regex replacement is much more expensive than a substring check, so it only runs on rows it could change.
    """
    text = F.col(col_name)

    def replace_when(pattern: str, replacement: str, condition: Column) -> Column:
        return F.when(
            condition, F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)

    may_need_normalizing = text.contains("  ") | ~text.rlike(_PRINTABLE_ASCII_PATTERN)
    steps = [
        (options.lowercase, F.lower(text)),
        (
            options.remove_urls,
            replace_when(
                _URL_PATTERN, "", text.contains("://") | text.contains("www.")
            ),
        ),
        (
            options.remove_mentions,
            replace_when(_MENTION_PATTERN, "", text.contains("@")),
        ),
        (
            options.remove_hashtags,
            replace_when(_HASHTAG_PATTERN, "", text.contains("#")),
        ),
        (
            options.normalize_whitespace,
            F.trim(replace_when(_SPACE_RUN_PATTERN, " ", may_need_normalizing)),
        ),
    ]
    for enabled, step in steps:
        if enabled:
            df = df.withColumn(col_name, step)
    return df.withColumn(col_name, evaluate_once(text))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def content_hash(text: Column) -> Column:
    """Return the hex SHA-256 of the lowercased, trimmed text, or null for null or empty input."""
    return F.when(text != "", F.sha2(strip(F.lower(text)), 256))


def extract_terms(text: Column | str) -> Column:
    """Extract lowercased runs of three or more letters, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def extract_hashtags(text: Column | str) -> Column:
    """Extract lowercased hashtags without the leading ``#``, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_HASHTAG_PATTERN), 1)
