"""Entity resolution for duplicate listings of the same home."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.text import spelling_key, words
from stayledger.operators.graphs import connected_components, link_by_shared_value
from stayledger.operators.joins import lookup
from stayledger.sources.scratch import truncate_lineage

# Marketing and function words that do not describe the property.
TITLE_STOP_WORDS = ("a", "an", "and", "the", "new", "relisted", "updated")

# Common address abbreviations and their expansions.
ADDRESS_ABBREVIATIONS = {
    "apt": "apartment",
    "ave": "avenue",
    "blvd": "boulevard",
    "cl": "close",
    "ct": "court",
    "dr": "drive",
    "fl": "floor",
    "ln": "lane",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "ter": "terrace",
}
# Words that may be omitted or interchanged between variants of the same address.
ADDRESS_STOP_WORDS = (*ADDRESS_ABBREVIATIONS.values(), "flat", "no", "number", "unit")


def match_listings(properties: DataFrame) -> DataFrame:
    """Assign each property a ``home_id``, the lowest id among listings of the same home.

    Text is first normalized for case, accents, punctuation, title word order and address
    abbreviations. Two listings in the same city then match if they have

    * the same host and address, and the same description or a similar title and the same size;
    * the same host, title, description, size, street name and numbers;
    * the same host, title, description, size and price, and no conflicting addresses; or
    * the same address, title and description, regardless of host.

    Titles are similar if they are equal after removing at most one word from each. Every rule is
    expressed as a match key, so listings are grouped by key without pairwise comparisons.
    """
    listings = properties.select(
        "property_id",
        "host_id",
        "max_guests",
        "price_per_night",
        spelling_key(F.col("city")).alias("city"),
        _null_if_empty(_normalize_address(F.col("address"))).alias("address"),
        F.md5(_null_if_empty(spelling_key(F.col("description")))).alias("description"),
        _title_words(F.col("title")).alias("title"),
    )
    listings = truncate_lineage(listings)
    keys = truncate_lineage(_address_keys(listings).unionByName(_detail_keys(listings)))
    components = connected_components(link_by_shared_value(keys, "property_id", "key"))
    return properties.join(
        components, F.col("property_id") == F.col("node"), "left"
    ).select(
        *properties.columns,
        F.coalesce("component", "property_id").alias("home_id"),
        F.coalesce("size", F.lit(1)).alias("listing_count"),
    )


def _address_keys(listings: DataFrame) -> DataFrame:
    title_keys = F.transform(
        _deletion_variants(F.col("title")),
        lambda title: _match_key("address", "host_id", "max_guests", title),
    )
    numbers = F.regexp_extract_all("address", F.lit(r"\p{N}+"), 0)
    excluded_tokens = F.concat(numbers, F.lit(list(ADDRESS_STOP_WORDS)))
    street = F.sort_array(F.array_except(F.split("address", " "), excluded_tokens))
    description_keys = F.array(
        _match_key("address", "host_id", "description"),
        _match_key("host_id", "title", "description", "max_guests", street, numbers),
        _match_key("address", "title", "description"),
    )
    has_description = F.col("description").isNotNull()
    keys = F.when(has_description, F.concat(title_keys, description_keys)).otherwise(
        title_keys
    )
    with_address = listings.where(F.col("address").isNotNull())
    return with_address.select("property_id", F.explode(keys).alias("key"))


def _detail_keys(listings: DataFrame) -> DataFrame:
    key = _match_key("host_id", "title", "description", "max_guests", "price_per_night")
    keyed = listings.select("property_id", "address", key.alias("key"))
    has_multiple_addresses = F.min("address") != F.max("address")
    conflicts = (
        keyed.groupBy("key")
        .agg(has_multiple_addresses.alias("several"))
        .where("several")
    )
    return lookup(keyed, conflicts, "key", "left_anti").drop("address")


def _deletion_variants(tokens: Column) -> Column:
    """Return each non-empty single-token deletion of the distinct ``tokens``, plus the original."""
    variants = F.transform(tokens, lambda token: F.array_remove(tokens, token))
    return F.array_append(
        F.filter(variants, lambda variant: F.size(variant) > 0), tokens
    )


def _match_key(*parts: Column | str) -> Column:
    return F.md5(F.to_json(F.struct("city", *parts), {"ignoreNullFields": "false"}))


def _title_words(title: Column) -> Column:
    return F.sort_array(F.array_except(words(title), F.lit(list(TITLE_STOP_WORDS))))


def _normalize_address(address: Column) -> Column:
    expansions = F.create_map(*map(F.lit, chain(*ADDRESS_ABBREVIATIONS.items())))
    expanded_words = F.transform(
        words(address), lambda word: F.coalesce(expansions[word], word)
    )
    return F.array_join(expanded_words, " ")


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
