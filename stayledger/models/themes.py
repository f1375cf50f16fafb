"""Recurring review themes, aggregated overall, by city and by property."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.summaries import (
    mean_rating,
    review_rollup_aggs,
    review_stat_aggs,
)
from stayledger.database import Database
from stayledger.functions.numbers import ratio
from stayledger.functions.stays import rating_in_range
from stayledger.functions.text import words
from stayledger.operators.joins import lookup, union_all
from stayledger.sources.scratch import scratch_table

STOP_WORD_LANGUAGES = ("english", "russian")
# Negations reverse a phrase's meaning, so they are not removed as stop words.
NEGATIONS = ("no", "not", "nor", "не", "нет")
SENTENCE_END = r"[.!?;\n\p{So}]+"
# Minimum difference from the overall mean rating for a theme to count as praise or a complaint.
TONE_MARGIN = 0.5
# Minimum share of a theme's sentences that must contain a word for it to be in the theme's name.
THEME_NAME_MIN_SHARE = 0.9


def review_themes(db: Database, min_reviews: int) -> DataFrame:
    """Extract recurring comment themes, overall and for each city and property where they occur.

    After stop word removal, each sentence is assigned to its most frequent bigram across all
    comments, or to its only word, which groups different wordings into one theme. The theme is
    named after the words those sentences share. Themes found in fewer than ``min_reviews`` reviews
    are dropped.

    ``level`` is ``overall``, ``city`` or ``property``. ``share`` is the fraction of the group's
    commented reviews that mention the theme, and ``lift`` is its ratio to the overall share.
    ``tone`` is derived from the theme's ratings, and ``example`` is its most frequent sentence.
    """
    rating = F.when(rating_in_range(F.col("rating")), F.col("rating")).alias("rating")
    reviews = db.reviews.where(F.col("comment").rlike(r"\p{L}")).select(
        "review_id", "booking_id", rating, "comment"
    )
    sentences = (
        reviews.withColumn("sentence", F.explode(F.split("comment", SENTENCE_END)))
        .withColumn("sentence", F.trim("sentence"))
        .where(F.col("sentence") != "")
    )
    tagged = scratch_table(_assign_phrases(sentences.groupBy("sentence").count()))
    tagged = scratch_table(
        lookup(tagged, _name_themes(tagged), "phrase").drop("phrase", "content")
    )
    mentions = lookup(sentences, tagged, "sentence", "inner").drop(
        "comment", "sentence", "count"
    )

    # Rows with a null theme aggregate all commented reviews and serve as the baseline.
    level_stats = scratch_table(
        _aggregate_by_level(db, union_all([mentions.distinct(), reviews]))
    )
    level_keys = ["level", "city", "property_id"]
    baselines = level_stats.where(F.col("theme").isNull()).select(
        *level_keys,
        F.col("review_count").alias("audience"),
        F.col("avg_rating").alias("usual_rating"),
    )
    metrics = lookup(level_stats, baselines, level_keys).withColumn(
        "share", ratio(F.col("review_count"), F.col("audience"))
    )
    return lookup(
        metrics, _summarize_themes(metrics, tagged, min_reviews), "theme", "inner"
    ).select(
        "theme",
        "tone",
        "example",
        *level_keys,
        "review_count",
        "share",
        (F.col("share") / F.col("overall_share")).alias("lift"),
        "avg_rating",
    )


def _assign_phrases(sentences: DataFrame) -> DataFrame:
    """Add the ``content`` words and most frequent ``phrase`` to each distinct sentence.

    Ties are broken by the earliest position in the sentence.
    """
    stop_lists = map(StopWordsRemover.loadDefaultStopWords, STOP_WORD_LANGUAGES)
    stop_words = sorted(
        {word for stop_list in stop_lists for word in stop_list} - set(NEGATIONS)
    )
    content = F.filter(words(F.col("sentence")), lambda word: ~word.isin(stop_words))
    next_words = F.slice("content", 2, F.size("content"))
    bigrams = F.zip_with(
        "content", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    candidates = F.when(F.size("content") == 1, F.col("content")).otherwise(
        F.array_compact(bigrams)
    )
    phrases = sentences.withColumn("content", content).select(
        "sentence",
        "count",
        F.posexplode(F.array_distinct(candidates)).alias("place", "phrase"),
    )
    phrase_counts = phrases.groupBy("phrase").agg(F.sum("count").alias("reach"))
    return (
        lookup(phrases, phrase_counts, "phrase")
        .groupBy("sentence", "count")
        .agg(F.max_by("phrase", F.struct("reach", -F.col("place"))).alias("phrase"))
        .withColumn("content", F.array_distinct(content))
    )


def _name_themes(tagged: DataFrame) -> DataFrame:
    """Build each phrase's ``theme`` from shared words, ordered as in its most frequent sentence."""
    phrase_stats = tagged.groupBy("phrase").agg(
        F.sum("count").alias("sentences"),
        F.max_by("content", F.struct("count", "sentence")).alias("commonest"),
    )
    counts = (
        tagged.withColumn("word", F.explode("content"))
        .groupBy("phrase", "word")
        .sum("count")
    )
    shared_words = lookup(
        counts.toDF("phrase", "word", "uses"), phrase_stats, "phrase"
    ).where(
        (F.col("uses") >= THEME_NAME_MIN_SHARE * F.col("sentences"))
        & F.array_contains("commonest", F.col("word"))
    )
    indexed_word = F.struct(F.array_position("commonest", F.col("word")), "word")
    theme_name = F.concat_ws(" ", F.sort_array(F.collect_list(indexed_word))["word"])
    return shared_words.groupBy("phrase").agg(theme_name.alias("theme"))


def _aggregate_by_level(db: Database, mentions: DataFrame) -> DataFrame:
    """Aggregate each theme's reviews overall, and by city and property where these are known."""
    per_property = (
        mentions.join(db.bookings, "booking_id", "left")
        .groupBy("theme", "property_id")
        .agg(*review_stat_aggs())
        .join(db.properties.select("property_id", "city"), "property_id", "left")
    )
    columns = ["theme", "city", "property_id"]
    level = F.when(F.grouping("city") == 1, "overall").when(
        F.grouping("property_id") == 1, "city"
    )
    return (
        per_property.groupingSets([columns, columns[:2], columns[:1]], *columns)
        .agg(level.otherwise("property").alias("level"), *review_rollup_aggs())
        .where("level = 'overall' OR city IS NOT NULL OR property_id IS NOT NULL")
        .select("level", *columns, "review_count", mean_rating())
    )


def _summarize_themes(
    metrics: DataFrame, tagged: DataFrame, min_reviews: int
) -> DataFrame:
    examples = tagged.groupBy("theme").agg(
        F.max_by("sentence", F.struct("count", "sentence")).alias("example")
    )
    tone = _classify_tone(F.col("avg_rating") - F.col("usual_rating")).alias("tone")
    return (
        metrics.where(
            (F.col("level") == "overall") & (F.col("review_count") >= min_reviews)
        )
        .join(examples, "theme")
        .select("theme", "example", tone, F.col("share").alias("overall_share"))
    )


def _classify_tone(rating_delta: Column) -> Column:
    return (
        F.when(rating_delta >= TONE_MARGIN, "praise")
        .when(rating_delta <= -TONE_MARGIN, "complaint")
        .otherwise("mixed")
    )
