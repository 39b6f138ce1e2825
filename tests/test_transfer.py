"""Tests for extract loading, CSV bundles, purges and the industry taxonomy. The edge-case strings are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from cartulary import Store
from cartulary.jobs import replay, transfer
from cartulary.plans import get_query_catalogue
from cartulary.sources.csv_files import flattened
from cartulary.sources.extracts import SchemaError, read_extract
from cartulary.sources.schemas import DERIVED_SCHEMAS
from tests.support import (
    at,
    to_multiset,
    completed,
    get_extract_dir,
    filing,
    stopped_at_commit,
    values,
    version,
    write_extract,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "end\n",
    "\r",
    "back\\slash\\",
    '\\"',
    "#note",
    "null",
    "星河 é 😀",
    "\ttab",
]
BUNDLED_TABLES = (
    "businesses",
    "businesses_version",
    "filings",
    "party_roles_version",
    "addresses_version",
    "registry_users",
)


def test_bundle_round_trip_preserves_all_values(store_of, new_folder):
    timestamp = at("2020-02-29T01:02:03.000004")
    businesses = [
        {
            "id": business_id,
            "legal_name": text,
            "founding_date": timestamp,
            "admin_freeze": business_id % 2 == 0,
            "comments": [{"comment": text, "created_at": timestamp}, None],
        }
        for business_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    source = store_of(
        businesses=businesses,
        businesses_version=[version(1, 1, 2, naics_code="007"), version(1, 2)],
        filings=[
            filing(
                1,
                1,
                {"alteration": {"legalName": "x" * 100_000}},
                submitter_id=5,
                comments=[],
            )
        ],
        party_roles_version=[version(1, 1, filing_id=1, mailing_address_id=3)],
        addresses_version=[
            version(3, i, delivery_instructions=text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        registry_users=[{"id": 5}],
    )
    bundle_dir, target = str(new_folder()), store_of()
    transfer.export_bundle(source, source.read("businesses"), bundle_dir)
    for _ in range(2):
        transfer.import_bundle(target, bundle_dir)
    for name in BUNDLED_TABLES:
        assert to_multiset(target.read(name)) == to_multiset(source.read(name)), name

    reexported_df = transfer.export_bundle(
        source, source.read("businesses").where("id = 2"), bundle_dir
    )
    assert values(reexported_df, "table_name", "id") == [("businesses", 2)]


def test_import_replaces_all_rows_per_id_and_quarantines_invalid_records(
    store_of, new_folder
):
    store = store_of(
        businesses_version=[
            version(1, 1, 2, tax_id="1"),
            version(1, 2, tax_id="1"),
            version(2, 1, legal_name="kept"),
        ]
    )
    bundle_dir = new_folder()
    bundle_dir.mkdir()
    (bundle_dir / "businesses_version.csv").write_text(
        "legal_name,unknown,transaction_id,id\nNEW,?,5,1\nBAD,?,five,2\nSHORT,?\nLONG,?,5,2,extra\nKEYLESS,?,5,\n"
    )
    transfer.import_bundle(store, str(bundle_dir))
    assert values(
        store.read("businesses_version"), "id", "transaction_id", "legal_name", "tax_id"
    ) == [
        (1, 5, "NEW", None),
        (2, 1, "kept", None),
    ]
    assert values(store.read("import_quarantine"), "problem") == [
        "invalid_transaction_id",
        "malformed_record",
        "malformed_record",
        "missing_id",
    ]


def test_purge_is_atomic_and_idempotent(sample_store):
    tables = BUNDLED_TABLES[:-1]
    before = {name: to_multiset(sample_store.read(name)) for name in tables}
    selected_df = sample_store.read("businesses").where("legal_type = 'CP'")
    with stopped_at_commit():
        transfer.purge_businesses(sample_store, selected_df)
    assert {name: to_multiset(sample_store.read(name)) for name in tables} == before

    deleted_counts = dict(
        values(
            transfer.purge_businesses(sample_store, selected_df)
            .groupBy("table_name")
            .sum("rows_deleted")
            .toDF("name", "rows"),
            "name",
            "rows",
        )
    )
    for name in tables:
        after = to_multiset(sample_store.read(name))
        assert after <= before[name]
        assert after.total() + deleted_counts[name] == before[name].total()
    assert transfer.purge_businesses(sample_store, selected_df).isEmpty()


def test_transfer_moves_all_related_rows_and_purges_only_after_verification(
    spark, store_of, new_folder
):
    shares = {
        "shareClasses": [{"name": ' "A",\n', "series": [{"name": ""}]}],
        "resolutionDates": ["2020-01-01"],
    }
    sections = {
        "alteration": {"shareStructure": shares, "nameTranslations": [{"name": "é"}]}
    }
    store = store_of(
        businesses=[{"id": 1}, {"id": 2}],
        filings=[completed(n, n, sections) for n in (1, 2)],
    )
    for rebuild in (
        replay.rebuild_share_structures,
        replay.rebuild_translations,
        replay.rebuild_resolutions,
    ):
        rebuild(store)

    def snapshot_tables(table_store: Store, condition: str = "true") -> dict:
        tables = {
            name: table_store.read(name)
            for name in ("filings", *DERIVED_SCHEMAS)
            if table_store.has(name)
        }
        return {
            name: to_multiset(df.where(condition).select(*sorted(df.columns)))
            for name, df in tables.items()
        }

    expected_target = snapshot_tables(store, "business_id = 1")
    expected_source = snapshot_tables(store, "business_id = 2")
    selected_df = store.read("businesses").where("id = 1")
    target_dir = str(new_folder())
    bundle_dir = str(new_folder())
    with patch.object(transfer, "flattened", lambda df: flattened(df.limit(0))):
        with pytest.raises(RuntimeError, match="nothing was purged"):
            transfer.transfer_businesses(store, selected_df, target_dir, bundle_dir)
    summary_df = transfer.transfer_businesses(
        store, selected_df, target_dir, bundle_dir
    )
    assert all(expected_target.values()) and (
        snapshot_tables(Store(spark, target_dir)),
        snapshot_tables(store),
    ) == (expected_target, expected_source)
    assert values(
        summary_df.where("table_name = 'share_classes'"),
        "store",
        "id",
        "row_count",
        "text_length",
    ) == [
        ("source", 2, 1, 6),
        ("target", 1, 1, 6),
    ]


def test_job_results_match_between_loaded_store_and_extract(spark, store_on):
    store = store_on()
    extract_dir = get_extract_dir("sf0.001")
    transfer.load_registry(store, extract_dir)
    query_names = (
        "full_ledger_replay",
        "legacy_businesses",
        "tax_id_backfill",
        "legacy_outbound_sync",
        "business_profile",
    )
    with ThreadPoolExecutor(2) as pool:
        store_results, extract_results = pool.map(
            lambda path: [
                to_multiset(get_query_catalogue()[name](spark, path))
                for name in query_names
            ],
            (store.root, extract_dir),
        )
    assert store_results == extract_results


def test_load_is_idempotent_and_partitions_by_month(store_on, new_folder):
    filings = [
        filing(1, filing_date=at("2021-01-31T23:59")),
        filing(2, filing_date=at("2021-02-01")),
        filing(3, filing_date=None),
    ]
    extract_dir = write_extract(
        new_folder(),
        filings=filings,
        legacy_events=[
            {
                "event_id": 1,
                "event_timestmp": at("2021-01-31T20:00").replace(tzinfo=None),
            }
        ],
    )
    store = store_on()
    for _ in range(2):
        assert values(
            transfer.load_registry(store, extract_dir),
            "table_name",
            "period",
            "row_count",
        ) == [
            ("filings", "2021-01", 1),
            ("filings", "2021-02", 1),
            ("filings", "none", 1),
            ("legacy_events", "2021-02", 1),
        ]
    assert all("/period=" in path for path in store.read("filings").inputFiles())


def test_load_reports_schema_mismatches_and_writes_nothing(store_on, new_folder):
    extract_dir = write_extract(new_folder())
    store = store_on()
    pq.write_table(
        pa.table({"id": ["1"], "username": ["someone"]}),
        f"{extract_dir}/registry_users.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="registry_users: id is string, not bigint; firstname is absent",
    ):
        transfer.load_registry(store, extract_dir)
    assert not store.has("businesses")


def test_orc_extract_matches_parquet_extract(spark, sample_store, new_folder):
    extract_dir = str(new_folder())
    sample_store.read("legacy_events").write.orc(f"{extract_dir}/legacy_events.orc")
    assert to_multiset(
        read_extract(spark, extract_dir, "legacy_events", "orc")
    ) == to_multiset(sample_store.read("legacy_events"))


def test_jdbc_read_partitions_by_key_range_and_parses_nested_json_columns(
    spark, sample_store
):
    businesses_df = sample_store.read("businesses")
    mock_results = [
        spark.createDataFrame([(1, 99)]),
        flattened(businesses_df).toDF(*map(str.upper, businesses_df.columns)),
    ]
    with patch.object(DataFrameReader, "load", side_effect=mock_results) as mock_load:
        result_df = read_extract(spark, "jdbc:example", "businesses", "jdbc")
    assert (
        mock_load.call_args.kwargs.items()
        >= {
            "dbtable": "businesses",
            "partitionColumn": "id",
            "lowerBound": 1,
            "upperBound": 99,
        }.items()
    )
    assert to_multiset(result_df) == to_multiset(businesses_df)


def test_reloading_industry_codes_overwrites_only_that_edition(store_on, tmp_path):
    store = store_on()
    structure_csv = tmp_path / "structure.csv"
    elements_csv = tmp_path / "elements.csv"
    elements_csv.write_text(
        'code,position,label,description\n01,0,All examples,"two\nlines"\n01,1,Footnote,café\n',
        "latin-1",
    )

    def load_edition(year, title):
        structure_csv.write_text(
            f"code_level,code,class_title,class_definition\n5,01,{title},d\n5,02,bare,d\nfive,03,bad,d\n",
            "latin-1",
        )
        return transfer.load_industry_codes(
            store, str(structure_csv), str(elements_csv), year, 1, "ISO-8859-1"
        )

    load_edition(2017, "old")
    original_keys = values(load_edition(2022, "draft"), "naics_key")
    reloaded_df = load_edition(2022, "final")
    assert values(reloaded_df, "code", "position", "element_type", "description") == [
        ("01", 0, "ALL_EXAMPLES", "two\nlines"),
        ("01", 1, None, "café"),
        ("02", -1, None, None),
    ]
    assert values(reloaded_df, "naics_key") == original_keys
    assert values(
        store.read("industry_structures").where("code = '01'"),
        "edition_year",
        "class_title",
    ) == [
        (2017, "old"),
        (2022, "final"),
    ]
    assert len(set(values(store.read("industry_structures"), "naics_key"))) == 4
    assert values(store.read("industry_quarantine"), "problem") == [
        "invalid_code_level"
    ]
