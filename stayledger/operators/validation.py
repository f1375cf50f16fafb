"""Pre-write validation. Parquet does not enforce constraints, so they are all checked here."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stayledger import reasons
from stayledger.database import Database
from stayledger.functions.conversions import convert, is_too_long, is_unconvertible
from stayledger.functions.logic import any_of, first_matching_label
from stayledger.functions.stays import rating_in_range
from stayledger.functions.times import timestamp
from stayledger.operators.joins import flag_existing, lookup, union_all
from stayledger.operators.results import REASON
from stayledger.schema import (
    RATING,
    SEQ,
    ColumnDefault,
    Field,
    TableSpec,
    get_table_spec,
)

# Maps each target column to the value to write, as an expression over the incoming rows.
Values = Mapping[str, Column]


def current_time(spark: SparkSession) -> datetime:
    """Return the session's local time, evaluated once so a whole batch shares one timestamp."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def stamp_created_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    return df.withColumn("created_at", timestamp(now or current_time(df.sparkSession)))


def inserted_values(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> Values:
    """Return the insert value of each column except a generated id: its input, default or null.

    Defaults apply only to omitted columns, never to explicit nulls. A column is omitted if it is
    missing from ``df``, or in rows where the boolean ``<column>_given`` is false.
    """

    def get_default(field: Field) -> Column:
        if field.default is ColumnDefault.RUN_TIME:
            return timestamp(now or current_time(df.sparkSession))
        return F.lit(field.default).cast(field.dtype)

    values = {}
    for field in spec.fields:
        if f"{field.name}_given" in df.columns:
            provided_value = F.when(F.col(f"{field.name}_given"), F.col(field.name))
            source_type = df.schema[field.name].dataType
            values[field.name] = provided_value.otherwise(
                get_default(field).cast(source_type)
            )
        elif field.name in df.columns:
            values[field.name] = F.col(field.name)
        elif field.name != spec.key:
            values[field.name] = get_default(field)
    return values


def apply_defaults(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Fill omitted columns with their defaults; see :func:`inserted_values`."""
    return df.withColumns(dict(inserted_values(df, spec, now)))


def stored_values(df: DataFrame, spec: TableSpec, values: Values) -> dict[str, Column]:
    """Cast ``values`` to their target column types."""
    dtypes = _types_of(df, values)
    return {
        name: convert(value, dtypes[name], spec.field(name))
        for name, value in values.items()
    }


def coerce_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns in the table schema to their declared types; invalid values become null."""
    return df.withColumns(stored_values(df, spec, _existing_columns(df, spec)))


def check_rating(df: DataFrame) -> DataFrame:
    """Add a ``reason`` for ratings outside the allowed range. A null rating passes."""
    out_of_range = ~rating_in_range(F.col(RATING.name))
    return df.withColumn(REASON, F.when(out_of_range, reasons.RATING_OUT_OF_RANGE))


def value_reason(df: DataFrame, spec: TableSpec, values: Values) -> Column:
    """Return the reason for the first failed row-level check, or null if all checks pass."""
    dtypes = _types_of(df, values)
    converted = stored_values(df, spec, values)
    fields = [(spec.field(name), value) for name, value in values.items()]
    return first_matching_label(
        {
            reasons.INVALID_VALUE: any_of(
                is_unconvertible(value, dtypes[field.name], field)
                for field, value in fields
            ),
            reasons.TOO_LONG: any_of(
                is_too_long(value, field) for field, value in fields
            ),
            reasons.RATING_OUT_OF_RANGE: any_of(
                ~rating_in_range(converted[field.name])
                for field, _ in fields
                if field == RATING
            ),
            reasons.NOT_NULL: any_of(
                value.isNull() for field, value in fields if field.required
            ),
        }
    )


def flag_parents(
    db: Database, spec: TableSpec, df: DataFrame, new_values: Values
) -> DataFrame:
    """Add ``_found_<column>`` for each foreign key in ``new_values``: whether its parent exists."""
    flagged_df = df
    for field in spec.foreign_keys:
        if field.name in new_values:
            parent = get_table_spec(field.refers_to)
            value = new_values[field.name]
            keys = db.values_for(parent, parent.key, df.select(value))
            flagged_df = flag_existing(
                flagged_df, value, keys, parent.key, f"_found_{field.name}"
            )
    return flagged_df


def check_keys(
    db: Database,
    spec: TableSpec,
    checked_df: DataFrame,
    new_values: Values,
    order: str | None,
    violates_restrict: Column | None = None,
) -> DataFrame:
    """Set ``reason`` for unique and foreign key violations on rows not already rejected.

    ``new_values`` must already be cast; nulls are not checked. For a unique value, an existing row
    takes precedence, then the first row by ``order`` that passes every other check, so a rejected
    row never makes another a duplicate. Without ``order``, rows are compared with stored ones only.
    ``violates_restrict`` flags rows whose write would remove an id that is still referenced.
    """
    df = flag_parents(db, spec, checked_df, new_values).withColumn(
        "_taken", F.lit(False)
    )
    missing_parent = any_of(
        value.isNotNull() & ~F.col(f"_found_{name}")
        for name, value in new_values.items()
        if spec.field(name).refers_to
    )
    fk_reason = F.when(missing_parent, reasons.FOREIGN_KEY)
    if violates_restrict is not None:
        fk_reason = fk_reason.when(violates_restrict, reasons.STILL_REFERENCED)

    row_order = F.col(order) if order else F.lit(None).cast("long")
    eligible_order = F.when(
        F.col(REASON).isNull() & fk_reason.isNull(), row_order
    ).alias("_turn")
    for name, value in new_values.items():
        if spec.field(name).unique:
            df = df.withColumn("_claim", value)
            existing_keys = db.values_for(spec, name, checked_df.select(value))
            conflicts = _duplicate_key_summary(
                df.select("_claim", eligible_order), existing_keys
            )
            is_duplicate = (
                F.col("_taken") | F.col("_stored") | (F.col("_first_turn") < row_order)
            )
            df = (
                lookup(df, conflicts, "_claim")
                .withColumn("_taken", is_duplicate)
                .select(df.columns)
            )

    reason = F.coalesce(
        REASON, F.when(F.col("_taken"), reasons.DUPLICATE_KEY), fk_reason
    )
    return df.withColumn(REASON, reason).select(checked_df.columns)


def classify_rejects(
    db: Database,
    spec: TableSpec,
    df: DataFrame,
    values: Values | None = None,
    order: str | None = SEQ,
) -> DataFrame:
    """Add the ``reason`` each row would be rejected if inserted in order; null for valid rows.

    The input values are left unchanged.
    """
    spec = db[spec].spec
    values = values or inserted_values(df, spec)
    checked_df = df.withColumn(REASON, value_reason(df, spec, values))
    return check_keys(db, spec, checked_df, stored_values(df, spec, values), order)


def _duplicate_key_summary(
    incoming_keys: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """For each duplicated key, return whether it is stored and its earliest eligible row order."""
    return (
        union_all(
            [
                incoming_keys,
                existing_keys.toDF("_claim").withColumn("_stored", F.lit(True)),
            ]
        )
        .where(F.col("_claim").isNotNull())
        .groupBy("_claim")
        .agg(
            F.max("_stored").alias("_stored"),
            F.min("_turn").alias("_first_turn"),
            F.count("*").alias("_rows"),
        )
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )


def _existing_columns(df: DataFrame, spec: TableSpec) -> Values:
    return {name: F.col(name) for name in spec.columns if name in df.columns}


def _types_of(df: DataFrame, values: Values) -> dict[str, DataType]:
    schema = df.select(*[value.alias(name) for name, value in values.items()]).schema
    return {field.name: field.dataType for field in schema}
