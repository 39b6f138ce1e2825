"""Lookup, search and key generation for the NAICS industry taxonomy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import ColumnOrName, column, lookup, named
from cartulary.operators.primitives.frames import extend, last_row_per_group, union
from cartulary.session import materialize

# The current edition, and the hierarchy level whose codes can be assigned to a business.
EDITION_YEAR = 2022
EDITION_VERSION = 1
INDUSTRY_LEVEL = 5

# Maps element labels in the published files to their stored types.
ELEMENT_TYPES = {
    "All examples": "ALL_EXAMPLES",
    "Illustrative example(s)": "ILLUSTRATIVE_EXAMPLES",
    "Inclusion(s)": "INCLUSIONS",
    "Exclusion(s)": "EXCLUSIONS",
}
EXAMPLE_LABELS = ("All examples", "Illustrative example(s)")

MIN_TERM_LENGTH = 3
NGRAM_LENGTH = 3


def is_full_code(code: ColumnOrName) -> Column:
    """Return whether a code is exactly six digits; false for null."""
    return F.coalesce(column(code).rlike(r"^[0-9]{6}\z"), F.lit(False))


def strip_code_tags(text: ColumnOrName) -> Column:
    """Remove the ``[NAICS-...]`` tags that clerks appended to legacy trade descriptions."""
    return F.regexp_replace(column(text), r"(?i) *\[NAICS-[^\]]*\]", "")


def get_taxonomy_edition(
    industry_codes: DataFrame, year: int = EDITION_YEAR, version: int = EDITION_VERSION
) -> DataFrame:
    """Return one edition of the taxonomy, deduplicated by code, keeping the lowest id."""
    return last_row_per_group(
        industry_codes.where(f"edition_year = {year} AND edition_version = {version}"),
        ["code"],
        ["-id"],
    )


def get_assignable_industries(industry_codes: DataFrame) -> DataFrame:
    """Return the codes that can be assigned to a business, with their titles and example descriptions."""
    examples = F.filter(
        "elements", lambda element: element.label.isin(*EXAMPLE_LABELS)
    ).description
    return get_taxonomy_edition(
        industry_codes.where(f"code_level = {INDUSTRY_LEVEL}")
    ).select("code", "class_title", F.coalesce(examples, F.array()).alias("examples"))


def lookup_industries(df: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Add ``class_title`` and ``examples`` for each row's ``naics_code``; both are null if it has no examples."""
    industries = (
        get_assignable_industries(industry_codes)
        .where("size(examples) > 0")
        .withColumnRenamed("code", "naics_code")
    )
    return df.join(industries, "naics_code", "left")


def build_edition_tables(
    structure: DataFrame, elements: DataFrame, year: int, version: int
) -> tuple[DataFrame, DataFrame]:
    """Build an edition's structure and element tables, linked by a deterministic surrogate key."""
    surrogate_key = F.md5(F.concat(F.lit(f"{year}/{version}/"), "code"))
    keyed_structure = extend(
        structure,
        edition_year=F.lit(year),
        edition_version=F.lit(version),
        naics_key=surrogate_key,
    )
    keyed_elements = elements.join(
        keyed_structure.select("code", "naics_key", "edition_year", "edition_version"),
        "code",
    )
    return keyed_structure, extend(
        keyed_elements, element_type=lookup(ELEMENT_TYPES, "label")
    )


def get_uncoded_descriptions(legacy_records: DataFrame) -> DataFrame:
    """Return the trade descriptions that lack a six-digit code, as search terms."""
    uncoded = legacy_records.where(
        F.expr("kind = 'description'") & ~is_full_code("naics_code")
    )
    return uncoded.selectExpr("text_value AS term")


def search_industries(terms: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Return all industries that match each ``term``, case-insensitively; ``%`` and ``_`` are wildcards.

    A term that appears in any title is matched as a phrase against titles and examples. Any other term
    matches the examples that contain one of its words. ``examples`` is the number of matching examples,
    or of all the industry's examples for a title match.
    """
    taxonomy = get_assignable_industries(industry_codes)
    terms = (
        terms.selectExpr("lower(trim(term)) AS term")
        .where(f"length(term) >= {MIN_TERM_LENGTH}")
        .distinct()
    )
    words = terms.selectExpr(
        "term", "explode(array_distinct(split(term, ' '))) AS pattern"
    )
    patterns = union(
        terms.selectExpr("term AS pattern"), words.select("pattern")
    ).distinct()
    matches = materialize(_find_pattern_matches(patterns, taxonomy))

    title_terms = matches.where("in_title").selectExpr("pattern AS term")
    phrase_matches = terms.join(title_terms, "term", "left_semi").join(
        matches.withColumnRenamed("pattern", "term"), "term"
    )
    word_matches = (
        words.join(title_terms, "term", "left_anti")
        .join(matches.where("size(positions) > 0"), "pattern")
        .groupBy("term", "code")
        .agg(*named(positions="array_distinct(flatten(collect_set(positions)))"))
    )
    return (
        union(phrase_matches, word_matches)
        .join(
            taxonomy.selectExpr(
                "code", "class_title", "size(examples) AS all_examples"
            ),
            "code",
        )
        .selectExpr(
            "term",
            "code",
            "class_title",
            "CASE WHEN in_title THEN 'title' WHEN NOT in_title THEN 'example' ELSE 'word' END AS match_kind",
            "bigint(IF(in_title, all_examples, size(positions))) AS examples",
        )
    )


def _find_pattern_matches(patterns: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return, per pattern and code, whether the title matches and the positions of the matching examples.

    Texts are indexed by their n-grams of up to ``NGRAM_LENGTH`` characters. Each pattern is compared only
    with texts that contain its first literal n-gram, which makes the search an equi-join.
    """
    texts = taxonomy.selectExpr(
        "code", "posexplode(array_prepend(examples, class_title)) AS (position, text)"
    )
    ngrams = f"""flatten(transform(sequence(0, length(text)), start ->
                         transform(sequence(0, {NGRAM_LENGTH}), size -> substr(text, start + 1, size))))"""
    ngram_index = extend(
        extend(texts.dropna(), text="lower(text)"),
        anchor=f"explode(array_distinct({ngrams}))",
    )
    pattern_ngram = f"""coalesce(regexp_substr(pattern, '[^%_]{{{NGRAM_LENGTH}}}'), regexp_substr(pattern, '[^%_]+'), '')"""
    match_condition = r"""IF(contains(pattern, '%') OR contains(pattern, '_'),
                      text LIKE concat('%', replace(pattern, '\\', '\\\\'), '%'), contains(text, pattern))"""
    return (
        extend(patterns, anchor=pattern_ngram)
        .join(ngram_index, "anchor")
        .where(match_condition)
        .groupBy("pattern", "code")
        .agg(
            *named(
                in_title="bool_or(position = 0)",
                positions="collect_set(position) FILTER (WHERE position > 0)",
            )
        )
    )
