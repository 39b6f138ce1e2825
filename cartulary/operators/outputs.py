"""Derive each filing's display name, output documents and signing registrar."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.codes import CORPORATION_TYPES, FIRM_TYPES
from cartulary.functions.columns import (
    all_matching_labels,
    filled,
    lookup,
    named,
    is_in,
    array_or_empty,
)
from cartulary.functions.dates import to_local_date
from cartulary.functions.documents import (
    CORRECTION_SCHEMA,
    NAME_REQUEST_SCHEMA,
    with_document,
    with_metadata,
)
from cartulary.functions.strict_json import NON_EMPTY_STRING, INTEGER, STRING
from cartulary.operators.ledger import with_parent_filing
from cartulary.operators.primitives.frames import extend, union
from cartulary.operators.primitives.versions import with_business_as_of
from cartulary.session import materialize
from cartulary.sources.registry import Registry

# Overrides for the default display name (the filing type in title case), keyed by "type" or "type/legal type".
DISPLAY_NAMES = {
    "changeOfAddress": "Address Change",
    "changeOfDirectors": "Director Change",
    "changeOfName": "Legal Name Change",
    "changeOfRegistration/GP": "Change of Partnership Registration",
    "changeOfRegistration/SP": "Change of Proprietor Registration",
    "conversion/GP": "Record Conversion",
    "conversion/SP": "Record Conversion",
    "dissolution": "Voluntary Dissolution",
    "incorporationApplication/BEN": "BC Benefit Company Incorporation Application",
    "registrarsNotation": "Registrar's Notation",
    "registrarsOrder": "Registrar's Order",
    "registration/GP": "BC General Partnership Registration",
    "registration/SP": "BC Sole Proprietorship Registration",
    "transition": "Transition Application",
}

# Additional documents issued on completion, mapped to the legal filings and legal types they apply to.
EXTRA_OUTPUTS = {
    "affidavit": {"dissolution": ("CP",)},
    "amendedRegistrationStatement": {"changeOfRegistration": FIRM_TYPES},
    "certificate": {"incorporationApplication": ("CP", "BC", "BEN")},
    "certificateOfDissolution": {"dissolution": (*CORPORATION_TYPES, *FIRM_TYPES)},
    "certifiedMemorandum": {"incorporationApplication": ("CP",)},
    "certifiedRules": {"incorporationApplication": ("CP",)},
    "noticeOfArticles": {
        **dict.fromkeys(
            ("alteration", "incorporationApplication", "transition"), ("BC", "BEN")
        ),
        **dict.fromkeys(
            ("changeOfAddress", "changeOfDirectors", "changeOfName"), ("BEN",)
        ),
        "correction": ("CP", "BEN"),
    },
}

# Report type for each document title. Unlisted titles refer to the filing's own report.
REPORT_TYPES = {
    "Alteration Notice": "alterationNotice",
    "Certificate": "certificate",
    "Certified Memorandum": "certifiedMemorandum",
    "Certified Rules": "certifiedRules",
    "Change of Name Certificate": "certificateOfNameChange",
    "Notice of Articles": "noa",
}

# Title suffix for each variant. File names always put the variant in parentheses.
TITLE_SUFFIXES = {
    "Corrected": " (Corrected)",
    "Future Effective": " - Future Effective Incorporation",
    "Original": " (Original)",
    "Pending": " - Pending",
}

# The first day of each registrar's term of office. A term lasts until the next one begins.
REGISTRAR_TERM_START_DATES = (
    date(1970, 1, 1),
    date(2012, 6, 1),
    date(2012, 7, 13),
    date(2022, 6, 1),
)


def filing_display_names(registry: Registry) -> DataFrame:
    """Return each filing's display name, with suffixes for the annual report year and correction status."""
    filings = registry.filings.dropna(subset=["business_id", "filing_type"])
    filings = extend(
        filings,
        has_metadata="meta_data != ''",
        meta_data="IF(filing_type = 'annualReport', meta_data, NULL)",
    )
    parsed_filings = with_metadata(
        filings, {"annualReport": {"annualReportFilingYear": INTEGER}}
    )
    base_name = F.coalesce(
        lookup(DISPLAY_NAMES, "concat(filing_type, '/', legal_type)"),
        lookup(DISPLAY_NAMES, "filing_type"),
        F.initcap(F.regexp_replace("filing_type", "(?<=.)(?=[A-Z])", " ")),
    )
    year_suffix = F.expr("concat('(', meta.annualReport.annualReportFilingYear, ')')")
    names = extend(
        _with_legal_type_at_filing(parsed_filings, registry),
        name=F.concat_ws(" ", base_name, year_suffix),
    )
    names = materialize(
        names.select(
            "id",
            "parent_filing_id",
            "filing_type",
            "status",
            "has_metadata",
            "legal_type",
            "name",
        )
    )
    originals = (
        names.dropna(subset="parent_filing_id")
        .groupBy(F.col("parent_filing_id").alias("id"))
        .agg(F.min_by("name", "id").alias("original_name"))
    )
    display_name = """concat_ws(' - ', name,
        IF(filing_type = 'correction' AND has_metadata, original_name, NULL),
        IF(status = 'COMPLETED' AND parent.status = 'COMPLETED', 'Corrected', NULL))"""
    enriched_names = with_parent_filing(names, registry.filings).join(
        originals, "id", "left"
    )
    return enriched_names.selectExpr(
        "id AS filing_id", "legal_type", f"{display_name} AS display_name"
    )


def filing_outputs(registry: Registry) -> DataFrame:
    """Return one row per filing and output document that the registry must issue for it."""
    eligible_filings = registry.filings.where(
        "(status IN ('DRAFT', 'PENDING') OR paper_only OR filing_type = 'conversion') IS NOT TRUE"
    )
    name_change_schema = {"toLegalName": NON_EMPTY_STRING}
    parsed_filings = with_metadata(
        eligible_filings,
        {
            "legalFilings": [NON_EMPTY_STRING],
            "alteration": name_change_schema,
            "correction": name_change_schema,
        },
    )
    filings = extend(
        _with_legal_type_at_filing(parsed_filings, registry),
        entries=array_or_empty(
            "IF(status = 'COMPLETED', array_compact(meta.legalFilings), NULL)"
        ),
    )
    filings = extend(
        filings,
        typed_entries="transform(entries, entry -> concat(entry, '/', legal_type))",
    )

    extra_conditions = {
        document: F.arrays_overlap(
            "typed_entries",
            F.lit(
                [
                    f"{legal_filing}/{legal_type}"
                    for legal_filing in rule
                    for legal_type in rule[legal_filing]
                ]
            ),
        )
        for document, rule in EXTRA_OUTPUTS.items()
    }
    extra_conditions["certificate"] &= F.expr(
        "NOT filing_type <=> 'correction' OR meta.correction.toLegalName IS NOT NULL"
    )
    extra_conditions[
        "certificateOfNameChange"
    ] = """
        (filing_type = 'alteration' AND size(entries) > 0 AND meta.alteration.toLegalName IS NOT NULL)
        OR (filing_type = 'specialResolution' AND array_contains(entries, 'changeOfName'))"""
    extra_conditions["receipt"] = "payment_completion_date IS NOT NULL"
    primary_documents = F.expr("""
        CASE WHEN status = 'PAID' AND filing_type != 'registration' THEN array(filing_type)
             WHEN filing_type = 'specialResolution' AND legal_type = 'CP' THEN array_remove(entries, 'changeOfName')
             ELSE entries END""")
    return filings.select(
        *named(
            filing_id="id",
            document=F.explode(
                F.array_union(primary_documents, all_matching_labels(extra_conditions))
            ),
        )
    )


def get_filing_document_titles(registry: Registry, now: datetime) -> DataFrame:
    """Return the document titles, PDF file names and display positions for each paid or completed filing."""
    filings = extend(
        _get_filings_with_documents(registry),
        completed="status = 'COMPLETED'",
        future=F.expr("filing_type = 'incorporationApplication'")
        & (F.col("effective_date") > F.lit(now)),
    )
    is_incorporated = (
        "filing_type = 'incorporationApplication' AND completed AND future IS NOT TRUE"
    )
    corrects_incorporation = "filing_type = 'correction' AND incorporates"
    title_conditions = {
        "Annual Report": "filing_type = 'annualReport'",
        "Address Change": "filing_type = 'changeOfAddress'",
        "Director Change": "filing_type = 'changeOfDirectors'",
        "Legal Name Change": "filing_type = 'changeOfName'",
        "Special Resolution": "filing_type = 'specialResolution' AND completed",
        "Voluntary Dissolution": "filing_type = 'voluntaryDissolution' AND completed",
        "Transition Application": "filing_type = 'transition'",
        "Incorporation Application": f"filing_type = 'incorporationApplication' OR ({corrects_incorporation})",
        "Notice of Articles": f"""({is_incorporated} AND NOT legal_type <=> 'CP') OR completed AND (
            filing_type IN ('alteration', 'transition') OR ({corrects_incorporation})
            OR (filing_type IN ('changeOfAddress', 'changeOfDirectors', 'changeOfName') AND legal_type = 'BEN'))""",
        "Certificate": f"({is_incorporated}) OR ({corrects_incorporation} AND completed AND renames)",
        "Certified Rules": f"{is_incorporated} AND legal_type = 'CP'",
        "Certified Memorandum": f"{is_incorporated} AND legal_type = 'CP'",
        "Alteration Notice": "filing_type = 'alteration' AND completed",
        "Change of Name Certificate": "filing_type = 'alteration' AND completed AND renames",
    }
    documents = extend(
        filings.select(
            "*",
            F.posexplode(all_matching_labels(title_conditions)).alias(
                "position", "base"
            ),
        ),
        variant="""
            CASE WHEN base NOT IN ('Incorporation Application', 'Transition Application', 'Certificate') THEN NULL
                 WHEN filing_type = 'correction' THEN 'Corrected'
                 WHEN future THEN 'Future Effective'
                 WHEN NOT completed THEN 'Pending'
                 WHEN base = 'Incorporation Application' AND parent_filing_id IS NOT NULL THEN 'Original'
                 WHEN base = 'Certificate' AND renamed_by_parent THEN 'Original' END""",
    )
    file_label = F.expr("concat_ws(' ', base, concat('(', variant, ')'))")
    file_stem = F.concat_ws(
        " - ", "identifier", file_label, to_local_date("filing_date")
    )
    return documents.select(
        *named(
            filing_id="id",
            position="position",
            report_type=lookup(REPORT_TYPES, "base"),
            variant="variant",
            title=F.concat_ws("", "base", lookup(TITLE_SUFFIXES, "variant")),
            file_name=F.concat(file_stem, F.lit(".pdf")),
        )
    )


def registrar_at_filing(
    filings: DataFrame, term_start_dates: Sequence[date] = REGISTRAR_TERM_START_DATES
) -> DataFrame:
    """Return the 1-based registrar term in which each completed filing took effect.

    A correction is signed by the original filing's registrar, and also by its own if the two differ.
    """
    term_number = F.size(
        F.filter(
            F.lit(list(term_start_dates)),
            lambda start: start <= F.col("effective_date"),
        )
    )
    filings_with_term = filings.withColumn("term", F.when(term_number > 0, term_number))
    completed = filings_with_term.where("status = 'COMPLETED'")
    originals = filings_with_term.selectExpr(
        "id AS original_id", "struct(term) AS original"
    )
    corrections = with_document(
        completed.where("filing_type = 'correction'"), {"correction": CORRECTION_SCHEMA}
    )
    return union(
        completed.where("NOT filing_type <=> 'correction'").selectExpr(
            "id AS filing_id", "term"
        ),
        corrections.join(
            originals, F.expr("doc.correction.correctedFilingId = original_id"), "left"
        ).selectExpr(
            "id AS filing_id",
            "IF(original IS NULL, term, original.term) AS term",
            "IF(original IS NULL OR original.term <=> term, NULL, term) AS correcting_term",
        ),
    )


def _with_legal_type_at_filing(filings: DataFrame, registry: Registry) -> DataFrame:
    """Add the business's ``legal_type`` as of the filing's transaction, falling back to its current value."""
    with_version = with_business_as_of(
        filings, registry.filings, registry.businesses_version, ["legal_type"], "id"
    )
    joined = with_version.join(
        registry.businesses.selectExpr("id AS business_id", "legal_type"),
        "business_id",
        "left",
    )
    return extend(joined, legal_type="coalesce(version.legal_type, legal_type)")


def _get_filings_with_documents(registry: Registry) -> DataFrame:
    """Return filings that have documents, with business details and name change flags for each and its correction."""
    body_schema = {"nameRequest": NAME_REQUEST_SCHEMA}
    schema = {
        "business": {"legalName": STRING},
        "alteration": body_schema,
        "incorporationApplication": body_schema,
        "correction": CORRECTION_SCHEMA,
    }
    name_filings = registry.filings.where(
        is_in("filing_type", ("alteration", "correction", "incorporationApplication"))
    )
    parsed_filings = materialize(
        with_document(name_filings, schema).select(
            "id", "filing_type", "parent_filing_id", "doc"
        )
    )
    originals = parsed_filings.selectExpr(
        "id AS original_id", "doc.incorporationApplication.nameRequest AS original"
    )
    filing_attributes = parsed_filings.join(
        originals,
        F.expr("coalesce(doc.correction.correctedFilingId, id) = original_id"),
        "left",
    ).select(
        "id",
        *named(
            incorporates="doc.incorporationApplication IS NOT NULL",
            requested_type="doc.incorporationApplication.nameRequest.legalType",
            renames=_is_name_change(),
        ),
    )
    name_change_ids = filing_attributes.where("renames").selectExpr(
        "id AS parent_filing_id"
    )
    renamed_by_parent = parsed_filings.join(
        name_change_ids, "parent_filing_id"
    ).selectExpr("id", "true AS renamed_by_parent")
    eligible_filings = (
        registry.filings.where(
            "status IN ('PAID', 'COMPLETED') AND paper_only IS NOT TRUE"
        )
        .join(
            registry.businesses.selectExpr(
                "id AS business_id", "identifier", "legal_type"
            ),
            "business_id",
            "left",
        )
        .join(filing_attributes, "id", "left")
        .join(renamed_by_parent, "id", "left")
    )
    identifier = F.coalesce(filled("identifier"), filled("temp_reg"))
    return extend(
        eligible_filings,
        identifier=identifier,
        legal_type="coalesce(legal_type, requested_type)",
    ).dropna(subset="identifier")


def _is_name_change() -> Column:
    """Check whether an alteration changes the legal name, or a correction changes the original's name request."""
    name_request = "doc.incorporationApplication.nameRequest"
    return F.expr(
        f"""
        IF(filing_type = 'alteration',
           doc.alteration.nameRequest.legalName != coalesce(doc.business.legalName, ''),
           NOT ({name_request}.nrNumber <=> original.nrNumber AND {name_request}.legalName <=> original.legalName))"""
    )
