"""Schema validation and field profiling for archived lines."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.expressions import to_sql_literals
from postpulse.functions.strict_json import (
    has,
    is_object,
    is_whole_number,
    json_type,
    object_to_map,
    number_at,
    string_at,
)
from postpulse.operators.archived import field, with_parsed_json
from postpulse.runtime import materialize

# The event schema: allowed keys, platforms and engagement counts, and the id and language code formats.
DECLARED_KEYS = (
    "id",
    "platform",
    "text",
    "timestamp",
    "raw_text",
    "author",
    "lang",
    "engagement",
    "meta",
)
PLATFORMS = ("reddit", "twitter", "youtube")
ENGAGEMENT_COUNTS = ("likes", "replies", "shares", "score", "num_comments")
UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
LANGUAGE_CODE_PATTERN = r"\A[a-z]{2}\z"
# Keys that the pipeline writes although the schema does not declare them.
PIPELINE_KEYS = ("emotion_prediction", "seq", "ingest_ts")

# Output column per profile: "observed" is the schema as the pipeline uses it, "declared" as it is specified.
VALIDATION_PROFILES = {"observed": "violations", "declared": "declared_violations"}


def with_violations(lines: DataFrame) -> DataFrame:
    """Add one column per validation profile with the sorted, comma-separated rules that each line violates."""
    document = F.col("document")

    def optional(key: str, condition: Column) -> Column:
        return ~has(document, key) | condition

    def is_valid_count(name: str) -> Column:
        path = f"engagement.{name}"
        return optional(
            path, (number_at(document, path) >= 0) & is_whole_number(document, path)
        )

    def has_only_keys(*allowed_keys: str) -> Column:
        return (
            F.size(
                F.array_except(
                    F.map_keys(object_to_map(document)),
                    F.expr(f"array({to_sql_literals(allowed_keys)})"),
                )
            )
            == 0
        )

    observed_rules = {
        "author": optional("author", string_at(document, "author").isNotNull()),
        "engagement": optional(
            "engagement",
            reduce(
                and_,
                map(is_valid_count, ENGAGEMENT_COUNTS),
                is_object(document, "engagement"),
            ),
        ),
        "extra": has_only_keys(*DECLARED_KEYS, *PIPELINE_KEYS),
        "id": field("id") != "",
        "lang": optional("lang", field("lang").rlike(LANGUAGE_CODE_PATTERN)),
        "meta": optional("meta", is_object(document, "meta")),
        "platform": field("platform").isin(*PLATFORMS),
        "raw_text": optional("raw_text", field("raw_text").isNotNull()),
        "text": field("text") != "",
        "timestamp": field("event_ts").isNotNull(),
    }
    declared_overrides = {
        "extra": has_only_keys(*DECLARED_KEYS),
        "id": field("id").rlike(UUID_PATTERN),
    }

    checks = {
        f"observed_{rule}": condition for rule, condition in observed_rules.items()
    }
    checks |= {
        f"declared_{rule}": condition for rule, condition in declared_overrides.items()
    }

    def build_violations_sql(profile: str) -> str:
        check_cols = {
            rule: f"{profile if rule in declared_overrides else 'observed'}_{rule}"
            for rule in sorted(observed_rules)
        }
        failed_rules_sql = ", ".join(
            f"if({check_col}, NULL, '{rule}')" for rule, check_col in check_cols.items()
        )
        return f"if(document IS NULL, 'json', concat_ws(',', {failed_rules_sql})) AS {VALIDATION_PROFILES[profile]}"

    return (
        with_parsed_json(lines)
        .withColumns(checks)
        .selectExpr(*lines.columns, *map(build_violations_sql, VALIDATION_PROFILES))
    )


def count_daily_violations(validated_lines: DataFrame) -> DataFrame:
    """Count the lines that violate each rule, per day folder and validation profile."""
    violation_counts = validated_lines.groupBy(
        F.substring("file_path", 1, 10).alias("day_folder"),
        *VALIDATION_PROFILES.values(),
    ).count()
    stack_args = ", ".join(
        f"'{profile}', {column}" for profile, column in VALIDATION_PROFILES.items()
    )
    return (
        violation_counts.selectExpr(
            "*", "sum(count) OVER (PARTITION BY day_folder) AS day_lines"
        )
        .selectExpr(
            "*", f"stack({len(VALIDATION_PROFILES)}, {stack_args}) AS (profile, rules)"
        )
        .selectExpr("*", "explode(split(nullif(rules, ''), ',')) AS rule_name")
        .groupBy("day_folder", "profile", "rule_name")
        .agg(
            F.sum("count").alias("broken_lines"), F.max("day_lines").alias("day_lines")
        )
        .selectExpr("*", "broken_lines / day_lines AS share")
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return every field path and JSON type in the parsed lines, with its frequency and first and last file.

    Lines are counted per inferred schema (``shape``), so only one sample line per schema has to be
    flattened recursively.
    """
    schema_stats = materialize(
        with_parsed_json(lines)
        .filter("document IS NOT NULL")
        .groupBy(F.sha2(F.schema_of_variant("document"), 256).alias("shape"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
            F.first("line_text").alias("line_text"),
        )
    )
    field_paths = lines.sparkSession.sql(
        """
        WITH RECURSIVE nested (shape, field_path, value) MAX RECURSION LEVEL 1002 AS (
            SELECT shape, string(NULL), document FROM {examples}
            UNION ALL
            SELECT shape, concat_ws('.', field_path, member.name), member.content
            FROM nested LATERAL VIEW explode(try_cast(value AS MAP<STRING, VARIANT>)) member AS name, content
        )
        SELECT * FROM nested LIMIT ALL
        """,
        examples=with_parsed_json(schema_stats),
    )
    return (
        field_paths.filter("field_path IS NOT NULL")
        .select("shape", "field_path", json_type(F.col("value")).alias("json_type"))
        .distinct()
        .join(schema_stats, "shape")
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )
        .withColumn(
            "share",
            F.col("line_count") / schema_stats.agg(F.sum("line_count")).scalar(),
        )
        .select(
            "field_path", "json_type", "line_count", "share", "first_file", "last_file"
        )
    )
