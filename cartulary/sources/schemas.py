"""Explicit schemas for the input tables. Schemas are never inferred from data."""

_COMMENTS_COLUMN = (
    "comments array<struct<staff_id: bigint, comment: string, created_at: timestamp>>"
)

# A version is valid from transaction_id (inclusive) to end_transaction_id (exclusive).
_VERSION_COLUMNS = (
    "id bigint, transaction_id bigint, end_transaction_id bigint, operation_type int"
)

_BUSINESS_COLUMNS = """
    identifier string, legal_name string, legal_type string, state string, tax_id string,
    founding_date timestamp, dissolution_date timestamp, last_ar_date timestamp, last_ar_year int,
    last_coa_date timestamp, last_cod_date timestamp, restriction_ind boolean, admin_freeze boolean,
    naics_code string, naics_description string"""

LEGACY_ADDRESS_TYPE = """struct<
    addr_line_1: string, addr_line_2: string, addr_line_3: string, city: string, province: string,
    country_typ_cd: string, postal_cd: string, address_format_type: string>"""

SCHEMAS = {
    "businesses": f"id bigint, {_BUSINESS_COLUMNS}, {_COMMENTS_COLUMN}",
    "businesses_version": f"{_VERSION_COLUMNS}, {_BUSINESS_COLUMNS}",
    "filings": f"""
        id bigint, business_id bigint, temp_reg string, transaction_id bigint, parent_filing_id bigint,
        submitter_id bigint, submitter_roles string, filing_type string, status string, source string,
        filing_date timestamp, effective_date timestamp, completion_date timestamp, payment_id string,
        payment_completion_date timestamp, filing_json string, meta_data string,
        tech_correction_json string, paper_only boolean, deletion_locked boolean, legacy_event_id bigint,
        gazette_queued boolean, sent_to_gazette_date timestamp, {_COMMENTS_COLUMN}""",
    "party_roles_version": f"""
        {_VERSION_COLUMNS}, business_id bigint, filing_id bigint, party_id bigint, role string,
        appointment_date timestamp, cessation_date timestamp, party_type string, first_name string,
        middle_initial string, last_name string, organization_name string, identifier string,
        email string, delivery_address_id bigint, mailing_address_id bigint""",
    "addresses_version": f"""
        {_VERSION_COLUMNS}, business_id bigint, office_type string, address_type string, street string,
        street_additional string, city string, region string, country string, postal_code string,
        delivery_instructions string""",
    "registry_users": """
        id bigint, username string, firstname string, lastname string, email string,
        creation_date timestamp""",
    "queue_messages": "seq bigint, subject string, received_at timestamp, payload string, reply string",
    "name_requests": """
        nr_number string, state string, consent_flag string, request_type_cd string,
        expiration_date timestamp, names array<struct<name: string, state: string>>""",
    "industry_codes": """
        id bigint, code string, code_level int, edition_year int, edition_version int, class_title string,
        class_definition string, elements array<struct<label: string, description: string>>""",
    "legacy_corporations": """
        corp_num string, corp_type_cd string, recognition_dts timestamp_ntz, last_agm_date date,
        jurisdiction string, bn_9 string, bn_15 string, business_program_id string,
        program_account_ref_no int, processed_status string""",
    "legacy_events": """
        event_id bigint, corp_num string, event_type_cd string, event_timestmp timestamp_ntz,
        filing_type_cd string, effective_dt timestamp_ntz, period_end_dt date, agm_date date,
        user_id string, notation string""",
    "legacy_records": f"""
        record_id bigint, corp_num string, start_event_id bigint, end_event_id bigint, kind string,
        type_cd string, text_value string, naics_code string, first_name string, middle_name string,
        last_name string, appointment_dt date, cessation_dt date,
        mailing_addr {LEGACY_ADDRESS_TYPE}, delivery_addr {LEGACY_ADDRESS_TYPE},
        shares struct<max_share_ind: string, share_quantity: bigint, par_value_ind: string,
                      par_value_amt: double>""",
    "legacy_details": f"""
        detail_id bigint, corp_num string, start_event_id bigint, end_event_id bigint, kind string,
        type_cd string, text_value string, class_record_id bigint, max_share_ind string, share_quantity bigint,
        spec_right_ind string, resolution_dt date, mailing_addr {LEGACY_ADDRESS_TYPE}, delivery_addr {LEGACY_ADDRESS_TYPE}""",
    "registry_contacts": "id bigint, identifier string, email string",
}

# Columns added to the ledger when filings are applied.
COURT_ORDER_COLUMNS = "file_number string, effect_of_order string, order_details string, order_date timestamp"

_FILING_REF_COLUMNS = "filing_id bigint, business_id bigint, transaction_id bigint"
_SHARE_COLUMNS = f"{_FILING_REF_COLUMNS}, end_transaction_id bigint, class_position int, name string, max_shares bigint"

# Tables derived by replaying the ledger. Each row belongs to one business.
DERIVED_SCHEMAS = {
    "share_classes_version": f"{_SHARE_COLUMNS}, par_value double, currency string, special_rights boolean",
    "share_series_version": f"{_SHARE_COLUMNS}, series_position int, special_rights boolean",
    "translations_version": f"{_FILING_REF_COLUMNS}, end_transaction_id bigint, alias string, ended_by string",
    "resolutions": f"""{_FILING_REF_COLUMNS}, position int, resolution_no bigint, resolution_date date, signing_date date,
        signatory string, text_length int""",
    "filing_documents": f"{_FILING_REF_COLUMNS}, type string, file_key string, file_name string, content_type string",
}
