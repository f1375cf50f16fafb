"""Detect schema drift by profiling the fields and types of JSON booking requests over time.

Messages are counted using only their ``seq`` and a schema hash. Each task shuffles just one sample
message per schema, and only one of those samples is flattened, regardless of message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.operators.joins import union_all
from stayledger.schema import SEQ
from stayledger.sources.inputs import deduplicate_messages
from stayledger.sources.json_requests import (
    IN_STAY,
    OBJECT,
    FIELD_ALIASES,
    STAY,
    parse_json_object,
)
from stayledger.sources.scratch import scratch_table

ROOT = "$"

# Maps Spark variant types to JSON type names. All other types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_CANONICAL_NAMES_BY_PATH = {
    f"{parent_path}.{alias}": name
    for name, aliases in FIELD_ALIASES.items()
    for parent_path in ((ROOT, f"{ROOT}.{STAY}") if name in IN_STAY else (ROOT,))
    for alias in aliases
}


def profile_field_usage(messages_df: DataFrame) -> DataFrame:
    """Return ``message_count``, ``first_seq`` and ``last_seq`` per ``path`` and ``json_type``.

    Paths have the form ``$.stay.check_in`` or ``$["odd name"]``. Objects are flattened to any
    depth, and an array counts as one value. ``read_as`` is the typed feed column that the path maps
    to, if any. The root path ``$`` counts every message as ``object`` or ``malformed``; null
    messages are malformed. Messages are deduplicated by ``seq``, and empty input returns no rows.
    """
    parsed_df = messages_df.select(
        SEQ, F.to_variant_object(parse_json_object(F.col("message"))).alias("value")
    )
    hashed_df = scratch_table(
        parsed_df.withColumn("shape", F.md5(F.schema_of_variant("value")))
    )
    counts_df = deduplicate_messages(hashed_df.select(SEQ, "shape")).select(
        "shape",
        F.lit(1).alias("message_count"),
        F.col(SEQ).alias("first_seq"),
        F.col(SEQ).alias("last_seq"),
    )
    by_schema = union_all([counts_df, hashed_df.select("shape", "value")]).groupBy(
        "shape"
    )
    samples_df = by_schema.agg(
        F.first("value", ignorenulls=True).alias("value"), *_usage_aggregates()
    )

    level_dfs = [
        scratch_table(samples_df.withColumn("path", F.lit(ROOT)).drop("shape"))
    ]
    while not (objects_df := level_dfs[-1].where(_json_type() == "object")).isEmpty():
        level_dfs.append(scratch_table(_explode_fields(objects_df)))

    by_field = union_all(level_dfs).groupBy("path", _json_type().alias("json_type"))
    return by_field.agg(*_usage_aggregates()).withColumn(
        "read_as", _map_lookup(F.col("path"), _CANONICAL_NAMES_BY_PATH)
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.sum("message_count").alias("message_count"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    ]


def _explode_fields(objects_df: DataFrame) -> DataFrame:
    """Flatten one nesting level, returning a row for each field of each object."""
    name = F.col("name")
    is_identifier = name.rlike(r"\A[A-Za-z_]\w*\z")
    path_segment = F.when(is_identifier, F.concat(F.lit("."), name)).otherwise(
        F.to_json(F.array(name))
    )
    exploded_df = objects_df.select(
        "*", F.explode(F.col("value").cast(OBJECT)).alias("name", "member")
    )
    child_columns = {"path": F.concat("path", path_segment), "value": F.col("member")}
    return exploded_df.withColumns(child_columns).drop("name", "member")


def _json_type() -> Column:
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_type = F.coalesce(_map_lookup(variant_type, _JSON_TYPES), F.lit("number"))
    return F.when(F.col("value").isNull(), reasons.MALFORMED).otherwise(json_type)


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]
