"""Detect the license of each file in a directory tree using only built-in Spark functions.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors, computed as a join
on terms. A file without a notice inherits from the license file of its nearest ancestor folder.
Terms are unigrams and bigrams. IDF is computed over *licenses* rather than input files, so a
file's result does not depend on which other files are scanned with it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.columns import bind
from wattlake.llm.corpus import build_row_key
from wattlake.llm.license_notices import ALL_RIGHTS_RESERVED, generate_standard_notices
from wattlake.llm.literals import create_literal_table
from wattlake.operators.joins import join_dimension, skew_join
from wattlake.scratch import materialize

MIN_SIMILARITY = 0.6

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying|copyright)"
    r"(?:[_-][^/.]*(?:\.[0-9]+)?)?(?:\.(?:html|lesser|lib|md|rst|txt))?$"
)
# Larger than the maximum rounding error in a similarity score.
_ROUNDING_TOLERANCE = 1e-8


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license`` and the license's provenance for each input row.

    License files, such as ``LICENSE`` or ``COPYING``, are matched on their full text. In every
    file, each paragraph, line and sentence that could reach ``min_similarity`` is also matched,
    regardless of position. ``templates`` has ``license`` and ``text`` columns and defaults to the
    notices of common licenses. The highest ``similarity`` at or above ``min_similarity`` is
    selected, with ties broken by license name, but any license grant takes precedence over
    "all rights reserved". ``origin`` is ``license_file``, ``header`` or ``inherited``, and
    ``declared_in`` is the path of the file containing the notice.

    Matching is case-insensitive, except that a single-word passage must be uppercase to match a
    template acronym: "MIT" names a license, but the German sentence "Mit." does not.

    An unmatched license file still blocks inheritance from parent folders, so files in its folder
    inherit a null license. If a file has no notice and nothing to inherit, all four result columns
    are null. Null or empty text has no notice, and a file with a null path has no folder. Each row
    is evaluated on its own path and text, regardless of its ID. Other columns are ignored, and
    empty input returns no rows.
    """
    if templates is None:
        templates = create_literal_table(
            files.sparkSession, generate_standard_notices(), ("license", "text")
        )
    index, max_idf = _build_template_index(templates)
    prefilter = _build_similarity_prefilter(index, max_idf, min_similarity)
    passages = _extract_candidate_passages(
        _select_prefilter_keywords(index, min_similarity),
        _extract_acronyms(templates),
        prefilter,
    )
    path = F.col(path_col)
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    full_text = F.array_compact(
        F.array(F.when(F.col("is_license_file"), F.lower("text")))
    )
    file_passages = materialize(
        files.select(
            build_row_key(id_col, path_col, text_col).alias("row"),
            path.alias("path"),
            is_license_file.alias("is_license_file"),
            F.col(text_col).alias("text"),
        ).select(
            "row",
            "path",
            "is_license_file",
            F.array_union(passages, full_text).alias("passages"),
        )
    )
    file_matches = materialize(
        file_passages.drop("passages")
        .join(
            _find_direct_matches(file_passages, index, max_idf, min_similarity),
            "row",
            "left",
        )
        .withColumn("folder", F.regexp_extract("path", "(?s)^.*/", 0))
    )
    has_declaration = F.col("match").isNotNull() | F.col("is_license_file")
    declaration = F.when(has_declaration, _build_declaration_struct()).otherwise(
        F.col("inherited")
    )
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_declaration, "header")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    return skew_join(
        file_matches,
        _resolve_inherited_licenses(file_matches),
        ["folder"],
        "row",
        "left",
    ).select(
        F.col("row.id").alias("doc_id"),
        "path",
        declaration.match.license.alias("license"),
        declaration.match.similarity.alias("similarity"),
        origin.alias("origin"),
        declaration.path.alias("declared_in"),
    )


def _select_prefilter_keywords(index: DataFrame, min_similarity: float) -> list[str]:
    """Return keywords such that any passage reaching ``min_similarity`` contains at least one.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the shared
    terms. Each template can therefore exclude its shortest words, which are the most common in
    prose, as long as the terms built only from them have a norm below ``min_similarity``. Its
    remaining words become keywords.
    """
    longest_word = "array_max(transform(split(term, ' '), word -> struct(length(word) AS size, word)))"
    cumulative_norm = (
        "sqrt(sum(weight * weight) OVER (PARTITION BY template ORDER BY longest))"
    )
    keywords = (
        index.selectExpr(f"{longest_word} AS longest", "inline(uses)")
        .selectExpr("longest.word", f"{cumulative_norm} AS reach")
        .filter(F.col("reach") >= min_similarity - _ROUNDING_TOLERANCE)
    )
    return sorted(word for (word,) in keywords.select("word").distinct().collect())


def _extract_acronyms(templates: DataFrame) -> list[str]:
    """Return the lowercased form of words that appear only in uppercase in the templates."""
    tokens = templates.select(F.explode(_tokenize("text")).alias("spelling"))
    tokens_by_word = tokens.groupBy(F.lower("spelling").alias("word"))
    acronyms = tokens_by_word.agg(
        F.expr("every(spelling = upper(spelling)) AS is_acronym")
    )
    return sorted(row.word for row in acronyms.filter("is_acronym").collect())


def _tokenize(text: Column | str) -> Column:
    normalized = F.replace(text, F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _extract_terms(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


def _extract_candidate_passages(
    keywords: list[str], acronyms: list[str], prefilter: Callable[[Column], Column]
) -> Column:
    """Return the lowercased paragraphs, lines and sentences of ``text`` that could be a notice."""

    def is_candidate(passage: Column) -> Column:
        def check_words(words: Column) -> Column:
            has_keyword = F.exists(words, lambda word: word.isin(keywords))
            is_false_acronym = F.array_join(words, " ").isin(acronyms) & (
                passage != F.upper(passage)
            )
            return has_keyword & prefilter(words) & ~is_false_acronym

        return bind(_tokenize(F.lower(passage)), check_words)

    passages = F.concat(
        *(F.split("text", sep) for sep in (r"\n\s*\n", r"\n", r"\n|\.\s"))
    )
    candidates = F.coalesce(
        F.filter(F.array_distinct(passages), is_candidate), F.array()
    )
    return F.transform(candidates, lambda passage: F.lower(passage))


def _build_similarity_prefilter(
    index: DataFrame, max_idf: float, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a predicate that checks whether a passage's words could reach ``min_similarity``.

    Squared cosine similarity is bounded by the fraction of the passage's squared weights that comes
    from in-vocabulary terms. Each such term has an IDF of at most ``max_idf - ln 2`` and a squared
    TF of at most 4 / e per occurrence.

    Most prose is rejected on unigrams alone, before any bigrams are built: an in-vocabulary bigram
    starts with an in-vocabulary word, and each distinct out-of-vocabulary (OOV) word starts a
    distinct OOV bigram unless it is the last word.
    """
    vocabulary = [term for (term,) in index.select("term").collect()]
    known_words = [term for term in vocabulary if " " not in term]
    max_occurrence_weight = 4 / math.e * (1 - math.log(2) / max_idf) ** 2
    min_fraction = max(min_similarity - _ROUNDING_TOLERANCE, 0) ** 2

    def can_meet_threshold(known_count: Column, distinct_oov_count: Column) -> Column:
        weight = known_count * max_occurrence_weight
        return weight >= min_fraction * (weight + distinct_oov_count)

    def check_word_bound(words: Column) -> Column:
        return bind(
            F.filter(words, lambda word: ~word.isin(known_words)),
            lambda oov_words: can_meet_threshold(
                2 * (F.size(words) - F.size(oov_words)),
                2 * F.size(F.array_distinct(oov_words)) - 1,
            ),
        )

    def check_term_bound(terms: Column) -> Column:
        return bind(
            F.filter(terms, lambda term: ~term.isin(vocabulary)),
            lambda oov_terms: can_meet_threshold(
                F.size(terms) - F.size(oov_terms), F.size(F.array_distinct(oov_terms))
            ),
        )

    return lambda words: check_word_bound(words) & bind(
        _extract_terms(words), check_term_bound
    )


def _find_direct_matches(
    file_passages: DataFrame, index: DataFrame, max_idf: float, min_similarity: float
) -> DataFrame:
    """Return the best ``match`` per row, deduplicating passages so each is scored only once."""
    passages = file_passages.select("row", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", F.unhex(F.sha2("text", 256)))
    distinct_passages = passages.select("passage", "text").dropDuplicates(["passage"])
    match = F.struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        (-F.col("similarity")).alias("distance"),
        "license",
        "similarity",
    )
    best_matches = (
        _compute_cosine_similarities(distinct_passages, index, max_idf)
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(F.min(match).alias("match"))
    )
    matched = skew_join(passages.drop("text"), best_matches, ["passage"], "row")
    return matched.groupBy("row").agg(F.min("match").alias("match"))


def _compute_term_frequencies(texts: DataFrame, *key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of unigrams and bigrams per lowercased text."""
    return (
        texts.select(*key, _tokenize("text").alias("words"))
        .select(*key, F.explode(_extract_terms(F.col("words"))).alias("term"))
        .groupBy(*key, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _build_template_index(templates: DataFrame) -> tuple[DataFrame, float]:
    """Return an inverted index of the templates and the IDF for out-of-vocabulary terms.

    Each term has an ``idf`` and a postings list, ``uses``, of L2-normalized template weights.
    """
    valid_templates = (
        templates.select("license", F.lower("text").alias("text")).dropna().distinct()
    )
    max_idf = 1 + math.log(1 + valid_templates.select("license").distinct().count())
    keyed_templates = valid_templates.withColumn(
        "template", F.xxhash64("license", "text")
    )
    terms = _compute_term_frequencies(keyed_templates, "template", "license")
    idf = (max_idf - F.log(1 + F.count_distinct("license"))).alias("idf")
    weighted = terms.join(terms.groupBy("term").agg(idf), "term")
    norms = weighted.groupBy("template").agg(
        F.expr("sqrt(sum(pow(tf * idf, 2))) AS norm")
    )
    posting = F.expr("struct(template, license, tf * idf / norm AS weight)")
    index = weighted.join(norms, "template").groupBy("term", "idf")
    return materialize(index.agg(F.collect_list(posting).alias("uses"))), max_idf


def _compute_cosine_similarities(
    passages: DataFrame, index: DataFrame, max_idf: float
) -> DataFrame:
    """Compute the cosine similarity of each passage-template pair that shares a term."""
    terms = join_dimension(
        _compute_term_frequencies(passages, "passage"), index, "term", "left", "passage"
    )
    terms = terms.withColumn("own", F.col("tf") * F.coalesce("idf", F.lit(max_idf)))
    known_term = F.when(F.col("uses").isNotNull(), F.struct("own", "uses"))
    return (
        terms.groupBy("passage")
        .agg(
            F.sqrt(F.sum(F.pow("own", 2))).alias("norm"),
            F.collect_list(known_term).alias("known"),
        )
        .select("passage", "norm", F.inline("known"))
        .select("passage", "norm", "own", F.inline("uses"))
        .groupBy("passage", "template", "license")
        .agg(F.expr("round(sum(own / norm * weight), 9) AS similarity"))
    )


def _build_declaration_struct() -> Column:
    return F.struct(F.isnull("match").alias("is_unknown"), "match", "path")


def _resolve_inherited_licenses(file_matches: DataFrame) -> DataFrame:
    """Return the best declaration per ``folder`` from its nearest ancestor with a license file."""
    declarations = (
        file_matches.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min(_build_declaration_struct()).alias("declaration"))
    )
    ancestors_expr = """explode(transform(
        sequence(0, regexp_count(folder, '/')),
        depth -> IF(depth = 0, '', substring_index(folder, '/', depth) || '/'))) AS ancestor"""
    folder_ancestors = (
        file_matches.select("folder").distinct().selectExpr("folder", ancestors_expr)
    )
    return (
        skew_join(folder_ancestors, declarations, ["ancestor"], "folder")
        .groupBy("folder")
        .agg(F.max_by("declaration", F.length("ancestor")).alias("inherited"))
    )
