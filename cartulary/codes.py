"""Registry reference codes: legal types, filing types, roles and statuses."""

from datetime import date

LOCAL_TIMEZONE = "America/Vancouver"
HOME_REGION = "BC"
HOME_COUNTRY = "CA"
NUMBERED_NAME_SUFFIX = " B.C. LTD."

# The date on which businesses began migrating from the legacy system to the registry.
CUTOVER_DATE = date(2019, 3, 8)

# Legal types.
COOPERATIVE_TYPES = ("CP", "XCP")
COMPANY_TYPES = ("BEN", "BC", "ULC", "CC")
FIRM_TYPES = ("SP", "GP")
CORPORATION_TYPES = ("CP", *COMPANY_TYPES, "LLC")

# Filing types that only a court or the registrar can issue.
ORDER_FILING_TYPES = ("courtOrder", "registrarsNotation", "registrarsOrder")

# Filing types that create or dissolve a business.
FOUNDING_FILING_TYPES = ("incorporationApplication", "registration")
DISSOLUTION_FILING_TYPES = ("dissolution", "dissolved", "voluntaryDissolution")

# Document keys with legal effect, in the order they are applied: by length, then alphabetically.
LEGAL_FILING_TYPES = (
    "affidavit",
    "alteration",
    "conversion",
    "correction",
    "courtOrder",
    "transition",
    "dissolution",
    "annualReport",
    "changeOfName",
    "registration",
    "changeOfAddress",
    "registrarsOrder",
    "changeOfDirectors",
    "specialResolution",
    "registrarsNotation",
    "changeOfRegistration",
    "incorporationApplication",
)

# Statuses of filings that still require action.
OPEN_STATUSES = ("DRAFT", "PENDING", "PENDING_CORRECTION", "ERROR")

# Party roles. Filing roles are scoped to the filing that lists them; all others are scoped to the business.
OWNER_ROLES = ("proprietor", "partner")
FILING_ROLES = ("completing_party", "incorporator")
ROLES = ("director", "custodian", "liquidator", *OWNER_ROLES, *FILING_ROLES)

# Values of operation_type in the version tables.
INSERT, UPDATE, DELETE = 0, 1, 2

# ISO 3166 alpha-2 country codes and their accepted aliases.
COUNTRY_ALIASES = {
    "CA": ("CAN", "Canada"),
    "US": ("USA", "United States"),
    "GB": ("GBR", "United Kingdom"),
    "FR": ("FRA", "France"),
}
