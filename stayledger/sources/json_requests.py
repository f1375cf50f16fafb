"""Parse JSON booking requests from different client versions into the typed feed.

Each message is parsed once into a ``VARIANT``, so no data is lost to schema inference. Known fields
are then resolved through their aliases, and unknown fields are preserved alongside them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.functions.conversions import parse_exactly
from stayledger.functions.logic import any_of, first_matching_label
from stayledger.operators.joins import union_all
from stayledger.operators.results import REASON
from stayledger.schema import BOOKINGS, SEQ
from stayledger.sources.files import Files
from stayledger.sources.inputs import (
    BOOKING_REQUESTS,
    Feed,
    filter_unprocessed_messages,
)
from stayledger.sources.scratch import scratch_table

# Names that clients use for each field. If several are set, the first takes precedence.
FIELD_ALIASES = {
    "guest_id": ("guest_id", "u_id"),
    "property_id": ("property_id", "p_id"),
    "check_in": ("check_in", "start_d"),
    "check_out": ("check_out", "end_d"),
}
# Some clients send these fields in a nested object.
STAY, IN_STAY = "stay", ("check_in", "check_out")

MESSAGES = Feed("request_messages", "message string")
ACCEPTED = Feed(
    BOOKING_REQUESTS.name,
    f"{BOOKING_REQUESTS.payload}, extra_fields string, extras variant",
)
QUARANTINE = Feed("quarantine", f"{MESSAGES.payload}, {REASON} string")

OBJECT = "map<string, variant>"


def parse_requests(messages_df: DataFrame) -> DataFrame:
    """Parse each ``message``, adding its four typed fields, any unknown fields and a ``reason``.

    Ids may be numbers or digit strings, and dates use YYYY-MM-DD. Missing fields are null.
    ``extra_fields`` lists the unknown top-level fields. ``extras`` is an object that holds their
    values, with any unknown fields of the ``stay`` object nested under ``stay``.

    The reason is ``malformed`` unless the text is exactly one JSON object without duplicate keys,
    and ``invalid_value`` if a known field cannot be parsed as its type. Nothing else is validated.
    """
    root, stay = F.col("_top"), F.col("_stay")
    parsed_df = messages_df.withColumn("_top", parse_json_object(F.col("message")))
    parsed_df = parsed_df.withColumn("_stay", root[STAY].try_cast(OBJECT))

    typed_columns = {}
    type_errors = [root[STAY].cast("string").isNotNull() & stay.isNull()]
    for name, aliases in FIELD_ALIASES.items():
        parents = (root, stay) if name in IN_STAY else (root,)
        raw_values = [
            parent[alias].cast("string") for parent in parents for alias in aliases
        ]
        values = [parse_exactly(raw, BOOKINGS.field(name).dtype) for raw in raw_values]
        typed_columns[name] = F.coalesce(*values)
        type_errors += [
            raw.isNotNull() & value.isNull() for raw, value in zip(raw_values, values)
        ]

    root_extras = _drop_keys(
        root,
        [STAY, *(alias for aliases in FIELD_ALIASES.values() for alias in aliases)],
    )
    stay_extras = _drop_keys(
        stay, [alias for name in IN_STAY for alias in FIELD_ALIASES[name]]
    )
    nested_extras = F.create_map(F.lit(STAY), F.to_variant_object(stay_extras))
    extras = F.when(
        F.size(stay_extras) > 0, F.map_concat(root_extras, nested_extras)
    ).otherwise(root_extras)
    extra_names = F.array_join(F.sort_array(F.map_keys(root_extras)), ",")
    rejection_rules = {
        reasons.MALFORMED: root.isNull(),
        reasons.INVALID_VALUE: any_of(type_errors),
    }
    diagnostic_columns = {
        "extra_fields": F.when(F.size(root_extras) > 0, extra_names),
        "extras": F.when(F.size(extras) > 0, F.to_variant_object(extras)),
        REASON: first_matching_label(rejection_rules),
    }
    return parsed_df.withColumns({**typed_columns, **diagnostic_columns}).drop(
        "_top", "_stay"
    )


class RequestInbox:
    """A folder with one numbered delivery subfolder per batch of newly ingested messages.

    Each delivery holds the ``booking_requests`` feed and a quarantine table, and is published
    atomically. ``booking_intake`` reads one delivery; ``apply_feed_deliveries`` reads the inbox.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = Files(spark, folder)

    def deliveries(self) -> list[str]:
        names = [
            name for name in self._files.names_in(".") if name.startswith("requests-")
        ]
        return [self._files.location(name) for name in names]

    def take_in(self, messages_df: DataFrame) -> None:
        """Ingest messages as a new delivery, deduplicating by ``seq`` across all deliveries."""
        existing_deliveries = self.deliveries()
        processed_dfs = (
            [self.read(feed) for feed in (ACCEPTED, QUARANTINE)]
            if existing_deliveries
            else []
        )
        parsed_df = parse_requests(
            filter_unprocessed_messages(messages_df, processed_dfs)
        )
        is_rejected = F.col(REASON).isNotNull()
        parsed_df = scratch_table(
            parsed_df.withColumn("message", F.when(is_rejected, F.col("message")))
        )
        if existing_deliveries and parsed_df.isEmpty():
            return
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        outputs = {
            ACCEPTED: parsed_df.where(~is_rejected).drop("message", REASON),
            QUARANTINE: parsed_df.where(is_rejected).select(
                *messages_df.columns, REASON
            ),
        }
        for feed, df in outputs.items():
            df.write.parquet(
                self._files.location(f"{staging_path}/{feed.name}.parquet")
            )
        self._files.move(staging_path, f"requests-{len(existing_deliveries) + 1:06d}")

    def read(self, feed: Feed) -> DataFrame:
        """Read the ``ACCEPTED`` or ``QUARANTINE`` feed from all deliveries."""
        paths = [f"{delivery}/{feed.name}.parquet" for delivery in self.deliveries()]
        return self._spark.read.schema(feed.schema).parquet(*paths)

    def outcomes(self) -> DataFrame:
        """Return each message's ``outcome``, with its parsed fields if it was accepted."""
        accepted_df = self.read(ACCEPTED).withColumn("outcome", F.lit(reasons.ACCEPTED))
        rejected_df = self.read(QUARANTINE).select(SEQ, F.col(REASON).alias("outcome"))
        return union_all(
            [
                accepted_df.select(SEQ, "outcome", *FIELD_ALIASES, "extra_fields"),
                rejected_df,
            ]
        )


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of its fields, returning null for any other input.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash as a sentinel, which must be the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_object_if_valid(values: Column) -> Column:
        has_sentinel = F.try_variant_get(values, "$[1]", "string") == sentinel
        return F.when(has_sentinel, F.try_variant_get(values, "$[0]", OBJECT))

    return F.transform(F.array(wrapped), extract_object_if_valid)[0]


def _drop_keys(fields: Column, keys: Sequence[str]) -> Column:
    return F.map_filter(fields, lambda key, _: ~key.isin(list(keys)))
