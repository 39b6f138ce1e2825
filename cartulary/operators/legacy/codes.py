"""Mappings between legacy system codes and their registry equivalents."""

from cartulary.codes import COMPANY_TYPES

# Maps each filing code to its filing type and the legal types that use it.
FILING_CODES = {
    "OTANN": ("annualReport", ("CP",)),
    "OTADD": ("changeOfAddress", ("CP",)),
    "OTCDR": ("changeOfDirectors", ("CP",)),
    "OTNCN": ("changeOfName", ("CP",)),
    "OTINC": ("incorporationApplication", ("CP",)),
    "OTSPE": ("specialResolution", ("CP",)),
    "OTDIS": ("dissolved", ("CP",)),
    "OTRES": ("restorationApplication", ("CP",)),
    "OTVDS": ("voluntaryDissolution", ("CP",)),
    "ANNBC": ("annualReport", COMPANY_TYPES),
    "NOCAD": ("changeOfAddress", COMPANY_TYPES),
    "NOCDR": ("changeOfDirectors", COMPANY_TYPES),
    "ADVD2": ("dissolution", COMPANY_TYPES),
    "BEINC": ("incorporationApplication", ("BEN",)),
    "ICORP": ("incorporationApplication", ("BC",)),
    "ICORU": ("incorporationApplication", ("ULC",)),
    "ICORC": ("incorporationApplication", ("CC",)),
    "NOALR": ("alteration", ("BEN",)),
    "NOALA": ("alteration", ("BC", "ULC", "CC")),
    "CRBIN": ("correction", ("BEN",)),
    "TRANS": ("transition", ("BC",)),
    "COURT": ("courtOrder", ("BC",)),
    "REGSN": ("registrarsNotation", ("BC",)),
    "REGSO": ("registrarsOrder", ("BC",)),
}
FILING_TYPES = {code: filing_type for code, (filing_type, _) in FILING_CODES.items()}

# Maps "filing type/legal type" to the legacy code to write. A cooperative's dissolution is written as voluntary.
OUTBOUND_CODES = {
    **{
        f"{filing_type}/{legal_type}": code
        for code, (filing_type, legal_types) in FILING_CODES.items()
        for legal_type in legal_types
    },
    "dissolution/CP": "OTVDS",
}

ANNUAL_REPORT_CODES = tuple(
    code for code in FILING_TYPES if FILING_TYPES[code] == "annualReport"
)
INCORPORATION_CODES = tuple(
    code for code in FILING_TYPES if FILING_TYPES[code] == "incorporationApplication"
)

# Incorporation and alteration codes specific to one legal type, which therefore determine the corporation's type.
LEGAL_TYPE_BY_FILING_CODE = {
    code: legal_types[0]
    for code, (filing_type, legal_types) in FILING_CODES.items()
    if filing_type in ("incorporationApplication", "alteration")
    and len(legal_types) == 1
}

# Firms are migrated once instead of being synchronised, so their codes are mapped separately.
FIRM_FILING_TYPES = {"FRREG": "registration", "FRCHG": "changeOfRegistration"}

# Service accounts the registry uses to write cooperative and company data to the legacy system.
COOPERATIVE_USER = "SVC_COOP"
COMPANY_USER = "SVC_CORP"

OFFICE_TYPES = {"RG": "registeredOffice", "RC": "recordsOffice", "FO": "businessOffice"}
# Custodial offices are stored as legacy details rather than legacy records.
ALL_OFFICE_TYPES = {**OFFICE_TYPES, "DS": "custodialOffice"}
PARTY_ROLES = {
    "DIR": "Director",
    "OFF": "Officer",
    "RCC": "Custodian",
    "LIQ": "Liquidator",
    "FCP": "Completing Party",
}
OWNER_LABELS = {"SP": "Proprietor", "GP": "Partner"}
