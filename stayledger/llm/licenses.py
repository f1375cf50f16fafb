"""Detect each file's licence from its text or from the nearest ancestor licence file."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from enum import IntEnum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.functions.text import ascii_lower
from stayledger.llm.frames import let, text_or_empty
from stayledger.llm.license_templates import PROPRIETARY, RIGHTS_RESERVED, TEMPLATES
from stayledger.operators.joins import lookup
from stayledger.sources.scratch import scratch_table

# SPDX value used for a licence file that matches no template.
UNKNOWN = "NOASSERTION"
# Templates with at most MAX_NOTICE_TERMS terms are notices. Any mention of a licence resembles its
# notices, so a passage must reach NOTICE_SIMILARITY to count as a declaration.
MAX_NOTICE_TERMS = 20
NOTICE_SIMILARITY = 0.85

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
_TERM = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"
_NEGATION = r"\b(?:not|no longer|never|neither|nor|cannot|without|except)\b|n['’]t\b"
_PARAGRAPH_END = r"\n[ \t\r]*\n"
_SENTENCE_END = r"[.!?;]\s"
# Cosine similarities are rounded, so bounds on them need this tolerance.
_ROUNDING_TOLERANCE = 1e-6

_TEMPLATE_COLUMNS = ("license", "n_terms", "own_negations")

_ColumnPredicate = Callable[[Column], Column]


class FindingPriority(IntEnum):
    """Priority of a finding within its file or directory. Lower values take precedence."""

    CLOSED = 0
    GRANT = 1
    OTHER_VERSION = 2
    RESERVED = 3
    UNRECOGNISED = 4
    MENTION = 5


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the licence of each file.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin``, ``license_path`` and
    ``mentions``.

    Every paragraph, line and sentence of ``text``, regardless of its length, is compared with
    ``templates`` by TF-IDF cosine similarity. Files named like LICENSE or COPYING are also compared
    as a whole. A passage is a finding if it reaches ``min_similarity`` and is not negated. The
    finding is ``NOASSERTION`` if the passage lacks the version of the best-matching licence. A
    file's top finding by ``FindingPriority`` is its own licence, with origin ``header`` or
    ``license_file``.

    Other files inherit from the top-priority licence file in the nearest directory that has one,
    with origin ``inherited``. An unrecognised licence file is ``NOASSERTION`` and overrides those
    in ancestor directories. A weak match to a short notice is used only as a fallback, with origin
    ``mention``. If there is none, ``license``, ``similarity``, ``origin`` and ``license_path`` are
    null. ``mentions`` is a comma-separated list of all licences named in the text and is
    informational only.

    Ties are broken by licence, then path, in ascending order. Null text is treated as empty, and a
    file with a null path neither inherits nor propagates a licence. Duplicate rows and rows with
    null ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    vectors = _build_template_vectors(files.sparkSession, templates)
    candidates = scratch_table(
        _extract_candidates(files, templates, vectors, min_similarity)
    )
    licensed = scratch_table(
        _with_own_license(candidates, vectors, len(templates), min_similarity)
    )
    with_directory = licensed.withColumn(
        "directory", _parent_directories(F.col("path"))
    )
    resolved = lookup(
        with_directory, _resolve_inherited_licenses(with_directory), "directory"
    )

    is_declared = F.col("own.rank") < FindingPriority.MENTION.value
    finding = F.coalesce(F.when(is_declared, F.col("own")), "inherited", "own")
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(is_declared, "header")
        .when(F.col("inherited").isNotNull(), "inherited")
        .when(F.col("own").isNotNull(), "mention")
    )
    return resolved.select(
        "doc_id",
        "path",
        finding.license.alias("license"),
        finding.similarity.alias("similarity"),
        origin.alias("origin"),
        finding.license_path.alias("license_path"),
        "mentions",
    )


def match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the best ``similarity`` for each ``key`` and ``license`` whose texts share a term.

    Term frequencies are log-scaled. Document frequencies are counted over licences, so distinctive
    terms get the most weight and a file's result is independent of the other files.
    Out-of-vocabulary terms get the highest weight and therefore lower every similarity.
    """
    vectors = _build_template_vectors(passages.sparkSession, templates)
    similarities = _compute_cosine_similarities(passages, vectors, len(templates))
    return similarities.groupBy("key", "license").agg(
        F.max("similarity").alias("similarity")
    )


def _extract_candidates(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]],
    vectors: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return each file with its ``mentions`` and the ``passages`` that may match a template."""
    prefilter_terms = _select_prefilter_terms(vectors, min_similarity)
    license_by_name = _build_license_name_lookup(files.sparkSession, templates)
    is_candidate = _build_candidate_filter(vectors, len(templates), min_similarity)

    def scan_paragraph(paragraph: Column) -> Column:
        def extract_if_relevant(terms: Column) -> Column:
            passages = _extract_passages(is_candidate, paragraph)
            mentions = _find_license_mentions(license_by_name, terms)
            result = F.struct(passages.alias("passages"), mentions.alias("mentions"))
            return F.when(
                F.exists(terms, lambda term: term.isin(prefilter_terms)), result
            )

        return let(_extract_terms(paragraph), extract_if_relevant)

    path = F.col("path").cast("string")
    texts = files.select(
        F.monotonically_increasing_id().alias("file_no"),
        "doc_id",
        path.alias("path"),
        F.coalesce(path.rlike(_LICENSE_FILE), F.lit(False)).alias("is_license_file"),
        _normalize_spelling(text_or_empty()).alias("text"),
    )
    paragraphs = F.array_compact(
        F.transform(F.split("text", _PARAGRAPH_END), scan_paragraph)
    )
    full_text = _tag_passages(
        F.array_compact(F.array(F.when(texts.is_license_file, texts.text))), False
    )
    mentions = F.array_join(
        F.sort_array(F.array_distinct(F.flatten("found.mentions"))), ","
    )
    return texts.withColumn("found", paragraphs).select(
        *texts.drop("text").columns,
        F.array_union(F.flatten("found.passages"), full_text).alias("passages"),
        F.nullif(mentions, F.lit("")).alias("mentions"),
    )


def _idf(n_licenses: int) -> Column:
    return 1 + F.log((1 + n_licenses) / (1 + F.coalesce("licenses", F.lit(0))))


def _normalized_tfidf(n_licenses: int) -> Column:
    weight = (1 + F.log("count")) * _idf(n_licenses)
    return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy("key")))


def _create_templates_df(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    table = pa.table(
        {
            "key": pa.array(range(len(rows)), pa.int64()),
            "license": pa.array([name for name, _ in rows], pa.string()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    return spark.createDataFrame(table).coalesce(1)


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the L2-normalised TF-IDF weight (``unit``) per ``term`` and template (``wording``)."""
    stats = {
        "n_terms": F.size(_extract_terms(F.col("text"))),
        "own_negations": _count_negations(),
    }
    counts = _count_terms(
        _create_templates_df(spark, templates).withColumns(stats), *_TEMPLATE_COLUMNS
    )
    licenses_with_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    template_id = F.col("key").alias("wording")
    weight = _normalized_tfidf(len(templates)).alias("unit")
    with_doc_freq = counts.withColumn("licenses", licenses_with_term)
    return scratch_table(
        with_doc_freq.select(
            "term", "licenses", template_id, *_TEMPLATE_COLUMNS, weight
        )
    )


def _select_prefilter_terms(vectors: DataFrame, min_similarity: float) -> list[str]:
    """Select terms such that any passage reaching ``min_similarity`` contains at least one.

    Cosine similarity is bounded by the norm of the template vector restricted to the shared terms.
    Terms are excluded as long as their combined norm stays below the threshold in every template.
    Short terms are excluded first because they are the most common in prose.
    """
    squared_weights = defaultdict(Counter)
    for term, template_id, weight in vectors.select(
        "term", "wording", "unit"
    ).collect():
        squared_weights[term][template_id] = weight**2
    prefilter_terms, excluded_sq_norms = [], Counter()
    for term in sorted(squared_weights, key=lambda term: (len(term), term)):
        new_sq_norms = excluded_sq_norms + squared_weights[term]
        if max(new_sq_norms.values()) ** 0.5 < min_similarity - _ROUNDING_TOLERANCE:
            excluded_sq_norms = new_sq_norms
        else:
            prefilter_terms.append(term)
    return prefilter_terms


def _compute_cosine_similarities(
    passages: DataFrame, vectors: DataFrame, n_licenses: int
) -> DataFrame:
    weight = _normalized_tfidf(n_licenses)
    vocabulary = F.broadcast(vectors.select("term", "licenses").distinct())
    with_doc_freq = _count_terms(passages).join(vocabulary, "term", "left")
    shared_terms = with_doc_freq.select("key", "term", weight.alias("weight")).join(
        F.broadcast(vectors), "term"
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    similarity = F.round(F.sum(F.col("weight") * F.col("unit")), 6).alias("similarity")
    by_template = shared_terms.groupBy("key", "wording", *_TEMPLATE_COLUMNS)
    return by_template.agg(similarity, F.count("*").alias("shared"))


def _normalize_spelling(text: Column) -> Column:
    return F.replace(ascii_lower(text), F.lit("licenc"), F.lit("licens"))


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM), 0)


def _count_terms(texts: DataFrame, *extra_cols: str) -> DataFrame:
    terms = F.explode(_extract_terms(_normalize_spelling(F.col("text")))).alias("term")
    return (
        texts.select("key", *extra_cols, terms)
        .groupBy("key", *extra_cols, "term")
        .count()
    )


def _build_candidate_filter(
    vectors: DataFrame, n_licenses: int, min_similarity: float
) -> _ColumnPredicate:
    """Build a predicate that rejects a passage only if it cannot reach ``min_similarity``.

    Cosine similarity is bounded by the norm of the in-vocabulary part of the passage's unit vector.
    Each out-of-vocabulary term has the maximum IDF and a count of at least one.
    """
    idf_by_term = dict(vectors.select("term", _idf(n_licenses)).distinct().collect())
    idf_map = F.map_from_arrays(
        F.lit(list(idf_by_term)), F.lit(list(idf_by_term.values()))
    )
    sq_threshold = (min_similarity - _ROUNDING_TOLERANCE) ** 2

    def is_candidate(terms: Column) -> Column:
        def can_reach_threshold(vocab_terms: Column) -> Column:
            def add_squared_weight(acc: Column, term: Column) -> Column:
                count = F.size(vocab_terms) - F.size(F.array_remove(vocab_terms, term))
                return acc + F.pow((1 + F.log(count)) * idf_map[term], 2)

            vocab_sq_norm = F.aggregate(
                F.array_distinct(vocab_terms), F.lit(0.0), add_squared_weight
            )
            oov_sq_norm = (
                F.size(F.array_except(terms, vocab_terms))
                * (1 + math.log(1 + n_licenses)) ** 2
            )
            return (F.size(vocab_terms) > 0) & (
                vocab_sq_norm * (1 - sq_threshold) >= oov_sq_norm * sq_threshold
            )

        return let(
            F.filter(terms, lambda term: term.isin(list(idf_by_term))),
            can_reach_threshold,
        )

    return lambda text: let(_extract_terms(text), is_candidate)


def _build_license_name_lookup(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map each notice's space-joined terms to its licence, skipping any that contain another."""
    terms = _extract_terms(_normalize_spelling(F.col("text")))
    notices = _create_templates_df(spark, templates).where(
        F.size(terms).between(2, MAX_NOTICE_TERMS)
    )
    licenses = dict(notices.select(F.array_join(terms, " "), "license").collect())
    return {
        name: licenses[name]
        for name in licenses
        if sum(other in name for other in licenses) == 1
    }


def _find_license_mentions(license_by_name: Mapping[str, str], terms: Column) -> Column:
    padded_text = F.concat(F.lit(" "), F.array_join(terms, " "), F.lit(" "))
    name_pattern = "|".join(name.replace(".", r"\.") for name in license_by_name)
    license_map = F.map_from_arrays(
        F.lit(["", *license_by_name]), F.lit([None, *license_by_name.values()])
    )
    matched_names = F.regexp_extract_all(
        padded_text, F.lit(f" (?=({name_pattern}) )"), 1
    )
    return F.transform(matched_names, lambda name: license_map[name].cast("string"))


def _extract_passages(is_candidate: _ColumnPredicate, paragraph: Column) -> Column:
    """Return a paragraph's candidate passages as structs of ``text`` and an ``in_prose`` flag."""

    def extract_from_blocks(blocks: Column) -> Column:
        sentences = F.flatten(
            F.transform(blocks, lambda block: F.split(block, _SENTENCE_END))
        )
        notices = F.filter(F.array_except(sentences, blocks), is_candidate)
        return F.concat(
            _tag_passages(F.filter(blocks, is_candidate), False),
            _tag_passages(notices, True),
        )

    return let(
        F.array_union(F.split(paragraph, "\n"), F.array(paragraph)), extract_from_blocks
    )


def _tag_passages(texts: Column, in_prose: bool) -> Column:
    flag = F.lit(in_prose).alias("in_prose")
    return F.transform(texts, lambda text: F.struct(text.alias("text"), flag))


def _build_finding(
    priority: Column, in_prose: Column, license: Column, similarity: Column
) -> Column:
    """Build a finding struct with fields ordered so that the best finding sorts first."""
    return F.struct(
        priority.alias("rank"),
        in_prose.alias("in_prose"),
        (-similarity).alias("distance"),
        license.alias("license"),
        similarity.alias("similarity"),
    )


def _classify_passages(
    passages: DataFrame, vectors: DataFrame, n_licenses: int, min_similarity: float
) -> DataFrame:
    """Classify each passage by its most similar template and return the finding as ``own``."""
    terms = _extract_terms(F.col("text"))
    similarity = F.col("similarity")
    license = F.col("license")
    numbers = F.transform(
        F.filter(terms, lambda term: term.rlike("^[0-9]")), _normalize_version
    )
    features = passages.select(
        "key", numbers.alias("numbers"), _count_negations().alias("negations")
    )
    matches = _compute_cosine_similarities(passages, vectors, n_licenses).where(
        similarity >= min_similarity
    )

    in_prose = F.col("key.in_prose")
    is_short = F.col("n_terms") <= MAX_NOTICE_TERMS
    # A single shared term, such as the German word "mit", is not enough for an inexact match.
    is_notice = (F.col("shared") > 1) | (similarity == 1)
    is_negated = is_short & (F.col("negations") > F.col("own_negations"))
    version = _normalize_version(F.regexp_extract(license, r"-([0-9.]+)$", 1))
    version_mismatch = (version != "") & ~F.array_contains("numbers", version)
    only_version_differs = version_mismatch & (F.col("shared") == F.col("n_terms") - 1)
    priority = (
        F.when(license == PROPRIETARY, FindingPriority.CLOSED.value)
        .when(license == RIGHTS_RESERVED, FindingPriority.RESERVED.value)
        .when(
            is_short & (similarity < NOTICE_SIMILARITY) & ~only_version_differs,
            FindingPriority.MENTION.value,
        )
        .when(version_mismatch, FindingPriority.OTHER_VERSION.value)
        .otherwise(FindingPriority.GRANT.value)
    )
    finding = _build_finding(
        priority,
        in_prose,
        F.when(version_mismatch, UNKNOWN).otherwise(license),
        similarity,
    )
    valid_matches = matches.join(features, "key").where(is_notice & ~is_negated)
    return valid_matches.groupBy("key").agg(
        F.min_by(finding, F.struct(-similarity, finding)).alias("own")
    )


def _normalize_version(number: Column) -> Column:
    return F.regexp_replace(number, r"\.0$", "")


def _count_negations() -> Column:
    return F.regexp_count(_normalize_spelling(F.col("text")), F.lit(_NEGATION))


def _with_own_license(
    candidates: DataFrame, vectors: DataFrame, n_licenses: int, min_similarity: float
) -> DataFrame:
    """Add each file's best finding as ``own``, deduplicating passages before matching."""
    passages = candidates.select("file_no", F.inline("passages"))
    passages = passages.withColumn(
        "key", F.struct(F.xxhash64("text").alias("digest"), "in_prose")
    )
    distinct_passages = passages.select("key", "text").dropDuplicates(["key"])
    passage_findings = _classify_passages(
        distinct_passages, vectors, n_licenses, min_similarity
    )
    matched = lookup(passages.drop("text"), passage_findings, "key", "inner")
    file_findings = matched.groupBy("file_no").agg(F.min("own").alias("own"))

    null_similarity = F.lit(None).cast("double")
    unknown = _build_finding(
        F.lit(FindingPriority.UNRECOGNISED.value),
        F.lit(False),
        F.lit(UNKNOWN),
        null_similarity,
    )
    finding = F.least("own", F.when(F.col("is_license_file"), unknown))
    files = candidates.drop("passages").join(file_findings, "file_no", "left")
    return files.withColumn("own", finding.withField("license_path", F.col("path")))


def _parent_directories(path: Column) -> Column:
    """Return a path's parent directory names, outermost first, or null for a null path."""
    return F.array_remove(F.split(F.regexp_extract(path, "(?s)^(.*)/", 1), "/"), "")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the ``inherited`` finding for each ``directory``, looking up its ancestors once."""
    license_files = files.where("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    declared = license_files.agg(F.min("own").alias("declared"))
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    directories = files.where("directory IS NOT NULL").select("directory").distinct()
    with_ancestors = directories.withColumn("ancestor", F.explode(ancestors))
    nearest = F.max_by("declared", F.size("ancestor")).alias("inherited")
    return (
        lookup(with_ancestors, declared, "ancestor", "inner")
        .groupBy("directory")
        .agg(nearest)
    )
