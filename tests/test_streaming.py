"""Test that streaming workers give the same result regardless of batching, duplicates, late data or restarts."""

import json
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest

from cartulary import Store
from cartulary.functions.messages import EMAIL_QUEUE, EVENT_QUEUE, FILER_QUEUE
from cartulary.jobs.backfills import backfill_tax_ids
from cartulary.jobs.intake import release_due_filings
from cartulary.plans import sql
from cartulary.plans.defaults import NOW
from cartulary.sources.schemas import SCHEMAS
from cartulary.streaming import (
    chain,
    decoding,
    emails,
    filer,
    payments,
    tax,
    tax_numbers,
)
from cartulary.streaming.runner import Feed
from tests.support import (
    at,
    to_multiset,
    completed,
    get_extract_dir,
    filing,
    read_messages,
    party,
    rows,
    query_extract,
    stopped_at_commit,
    read_table_rows,
    values,
    write_extract,
    write_table,
)

WORKERS = {
    "message_decode_stream": decoding.decode_messages,
    "payment_stream": payments.process_payments,
    "payment_handover_stream": payments.watch_handovers,
    "filer_stream": partial(filer.apply_announced_filings, now=NOW),
    "business_event_stream": partial(filer.publish_business_events, now=NOW),
    "email_tracker_stream": emails.track_emails,
    "notification_outbox_stream": emails.build_notices,
    "service_notice_stream": emails.build_service_notices,
    "tax_change_request_stream": tax.request_tax_changes,
    "tax_retry_stream": tax.track_tax_requests,
}


@pytest.fixture
def queue_on(store_on, new_folder):
    """Return a factory that copies an extract, leaving one table empty to act as the streaming input.

    The factory returns a store on the copy and a function that appends rows to that table as a new Parquet file.
    """

    def open_queue(extract_dir, table="queue_messages"):
        folder = new_folder()
        input_dir = folder / f"{table}.parquet"
        input_dir.mkdir(parents=True)
        for name in SCHEMAS.keys() - {table}:
            shutil.copyfile(f"{extract_dir}/{name}.parquet", folder / f"{name}.parquet")
        return (
            store_on(str(folder)),
            lambda *records: write_table(
                input_dir / f"{new_folder().name}.parquet", table, list(records)
            ),
        )

    return open_queue


def delivery(subject, minute, payload, reply=None):
    return {
        "seq": minute,
        "subject": subject,
        "received_at": at("2022-06-02") + timedelta(minutes=minute),
        "payload": json.dumps(payload),
        "reply": reply,
    }


def make_firm_event(minute, filing_type, filing_id, reply=None):
    return delivery(
        "event",
        minute,
        {
            "type": f"registry.business.{filing_type}",
            "data": {"filing": {"header": {"filingId": filing_id}}},
        },
        reply,
    )


@pytest.mark.parametrize("name", WORKERS)
def test_worker_matches_sql_despite_reordering_duplicates_and_restart(
    spark, queue_on, name
):
    extract_dir = get_extract_dir("sf0.01")
    table = "filings" if name == "business_event_stream" else "queue_messages"
    store, enqueue = queue_on(extract_dir, table)
    shuffled_rows = read_table_rows(extract_dir, table)
    random.Random(1).shuffle(shuffled_rows)

    enqueue(*shuffled_rows[0::3])
    enqueue(*shuffled_rows[1::3], *shuffled_rows[:300])
    with stopped_at_commit(2):
        WORKERS[name](store, feed=Feed(files_per_batch=1))
    enqueue(*shuffled_rows[2::3], *shuffled_rows[:300])
    store = Store(spark, store.root)
    result_df = WORKERS[name](store)

    expected = query_extract(extract_dir, sql.load_query_sql(name))
    if name == "filer_stream":
        transaction_ids = values(
            result_df.where("outcome = 'applied'"), "transaction_id"
        )
        assert (
            len(set(transaction_ids))
            == len(transaction_ids)
            == len(read_messages(store, EVENT_QUEUE))
        )
        generated_id_columns = ["transaction_id", "created_business_id"]
        result_df = result_df.drop(*generated_id_columns)
        expected = expected.drop_columns(generated_id_columns)
    assert to_multiset(result_df) == to_multiset(expected)
    for queue in (EMAIL_QUEUE, EVENT_QUEUE, FILER_QUEUE):
        assert set(to_multiset(read_messages(store, queue)).values()) <= {1}


def test_payment_marks_filing_paid_and_publishes_messages_exactly_once(
    queue_on, new_folder
):
    invoiced_filings = [
        filing(
            1,
            1,
            {"annualReport": {}},
            status="PENDING",
            payment_id="7",
            effective_date=at("2022-06-02T00:05"),
        )
    ]
    store, enqueue = queue_on(write_extract(new_folder(), filings=invoiced_filings))
    assert payments.process_payments(store).isEmpty()

    paid = {"paymentToken": {"id": 7, "statusCode": "COMPLETED"}}
    enqueue(
        delivery("payment", 1, paid),
        delivery("payment", 2, {"paymentToken": {"id": 8}}),
        delivery("payment", 3, []),
    )
    payments.process_payments(store)
    assert read_messages(store, FILER_QUEUE) == []
    enqueue(delivery("payment", 9, paid), delivery("payment", 10, paid))
    payments.process_payments(store)
    assert values(store.read("filings"), "status", "payment_completion_date") == [
        ("PAID", at("2022-06-02T00:01"))
    ]
    assert read_messages(store, FILER_QUEUE) == [{"filing": {"id": 1}}]
    assert read_messages(store, EMAIL_QUEUE) == [
        {"email": {"filingId": 1, "type": "annualReport", "option": "PAID"}}
    ]
    assert values(store.read("payment_quarantine"), "seq", "reason") == [
        (2, "unmatched"),
        (3, "not_json"),
    ]


def test_worker_consumes_custom_stream_until_stopped(spark, store_of, new_folder):
    store, input_dir = store_of(), new_folder()
    input_dir.mkdir()
    source = Feed(
        spark.readStream.schema(SCHEMAS["queue_messages"]).parquet(str(input_dir)),
        every="1 second",
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(decoding.decode_messages, store, source)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for filing_id in (1, 2):
                staging_path = new_folder()
                write_table(
                    staging_path,
                    "queue_messages",
                    [delivery("filer", filing_id, {"filing": {"id": filing_id}})],
                )
                staging_path.rename(input_dir / f"{filing_id}.parquet")
                query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "reference") == ["1", "2"]


def test_late_arriving_filer_message_closes_handover_alert(queue_on, new_folder):
    store, enqueue = queue_on(
        write_extract(new_folder(), filings=[filing(1, payment_id="7")])
    )
    enqueue(
        delivery(
            "payment", 0, {"paymentToken": {"id": "7", "statusCode": "COMPLETED"}}
        ),
        delivery("filer", 61, {"filing": {"id": 1}}),
    )
    assert values(payments.watch_handovers(store), "outcome") == ["stuck"]
    assert values(store.read("handover_alerts"), "is_open") == [True]
    enqueue(delivery("filer", 60, {"filing": {"id": 1}}))
    assert values(payments.watch_handovers(store), "outcome") == ["handed_over"]
    assert values(store.read("handover_alerts"), "is_open") == [False]


def test_filer_creates_business_from_incorporation_filing(queue_on, new_folder):
    incorporation = {
        "incorporationApplication": {
            "nameRequest": {"legalType": "BEN"},
            "parties": [party("Ash", "Director")],
        }
    }
    store, enqueue = queue_on(
        write_extract(new_folder(), filings=[filing(1, None, incorporation)])
    )
    enqueue(
        delivery("filer", 1, {"filing": {"id": 1}}),
        delivery("filer", 2, {"filing": {"id": 2}}),
    )
    assert values(
        filer.apply_announced_filings(store, NOW), "filing_id", "outcome", "state"
    ) == [
        (1, "applied", "ACTIVE"),
        (2, "unknown", None),
    ]
    assert values(store.read("party_roles_version"), "last_name") == ["ASH"]
    assert [event["identifier"] for event in read_messages(store, EVENT_QUEUE)] == [
        "BC0000001"
    ]
    assert values(store.read("filer_quarantine"), "seq", "reason") == [(2, "unknown")]


def test_tax_request_is_not_ready_until_firm_has_tax_id(queue_on, new_folder):
    extract_dir = write_extract(
        new_folder(),
        businesses=[{"id": 1, "identifier": "FM0000001", "legal_type": "SP"}],
        filings=[completed(1, 1, {"dissolution": {}})],
        legacy_corporations=[{"corp_num": "FM0000001", "bn_15": "000000000BC0001"}],
    )
    store, enqueue = queue_on(extract_dir)
    enqueue(make_firm_event(1, "dissolution", 1))
    assert values(tax.request_tax_changes(store), "ready") == [False]
    backfill_tax_ids(store)
    enqueue(make_firm_event(2, "dissolution", 99))
    assert values(tax.request_tax_changes(store), "ready", "program_id") == [
        (True, "BC")
    ]


def test_tax_request_requires_well_formed_acknowledgement_within_ten_attempts(
    queue_on, new_folder
):
    extract_dir = write_extract(
        new_folder(),
        businesses=[{"id": 1, "legal_type": "GP"}],
        filings=[completed(1), completed(2)],
    )
    store, enqueue = queue_on(extract_dir)
    # All replies, including the invalid ones, are synthetic test data.
    header = "<header><transactionID>a&amp;b</transactionID></header>"
    valid_reply = f"<?xml version='1.0' encoding='UTF-8'?><SBNAcknowledgement>{header}</SBNAcknowledgement>"
    invalid_replies = [
        "<SBNAcknowledgement><a></SBNAcknowledgement>",
        "<SBNAcknowledgement/>more",
        "<Error><SBNAcknowledgement/></Error>",
    ]
    enqueue(
        *(
            make_firm_event(minute, "registration", 1, reply)
            for minute, reply in enumerate([*invalid_replies, valid_reply, None])
        ),
        *(
            make_firm_event(minute, "registration", 2, reply)
            for minute, reply in enumerate([None] * 10 + [valid_reply], 20)
        ),
    )
    assert values(
        tax.track_tax_requests(store),
        "filing_id",
        "status",
        "retry_number",
        "hub_transaction",
    ) == [
        (1, "acknowledged", 3, "a&b"),
        (2, "exhausted", 9, None),
    ]


def payment(minute, token):
    return delivery(
        "payment", minute, {"paymentToken": {"id": token, "statusCode": "COMPLETED"}}
    )


def write_invoiced_extract(folder):
    report = {
        "business": {"identifier": "BC1"},
        "annualReport": {"annualReportDate": "2022-05-01"},
    }
    application = {
        "nameRequest": {"legalType": "BEN"},
        "contactPoint": {"email": "new@x.test"},
    }
    return write_extract(
        folder,
        businesses=[{"id": 1, "identifier": "BC1", "last_ar_year": 2021}],
        registry_contacts=[
            {"id": contact_id, "identifier": "BC1", "email": f"{contact_id}@x.test"}
            for contact_id in (1, 2)
        ],
        filings=[
            filing(1, 1, report, status="PENDING", payment_id="1"),
            filing(
                2,
                None,
                {"incorporationApplication": application},
                payment_id="2",
                effective_date=at("2022-06-09"),
            ),
            filing(
                3,
                1,
                {"dissolution": {}},
                status="PENDING",
                payment_id="3",
                effective_date=at("2023-01-01"),
            ),
            filing(4, 9, {"alteration": {}}, status="PENDING", payment_id="4"),
        ],
    )


def test_payment_pipeline_applies_filings_and_builds_notices_after_restart(
    spark, queue_on, new_folder
):
    store, enqueue = queue_on(write_invoiced_extract(new_folder()))
    enqueue(*(payment(10 + token, token) for token in (1, 2, 3, 4)))
    with stopped_at_commit(4):
        chain.follow_payments(store, NOW)
    enqueue(payment(5, 1))
    store = Store(spark, store.root)
    result_df = chain.follow_payments(store, NOW)
    assert values(
        result_df,
        "filing_id",
        "minute(paid_at)",
        "outcome",
        "paid_recipients",
        "completed_recipients",
    ) == [
        (1, 5, "applied", ["1@x.test"], None),
        (2, 12, "applied", ["new@x.test"], ["new@x.test"]),
        (3, 13, "held", [], None),
        (4, 14, "no_business", [], None),
    ]
    assert values(store.read("filings"), "status") == [
        "COMPLETED",
        "COMPLETED",
        "PAID",
        "PAID",
    ]
    assert values(store.read("businesses"), "identifier", "last_ar_year") == [
        ("BC0000001", None),
        ("BC1", 2022),
    ]
    assert sorted(
        event["identifier"] for event in read_messages(store, EVENT_QUEUE)
    ) == ["BC0000001", "BC1"]


def test_separate_workers_share_state_without_duplicating_messages(
    queue_on, new_folder
):
    store, enqueue = queue_on(write_invoiced_extract(new_folder()))
    enqueue(payment(1, 1))
    payments.process_payments(store)
    release_due_filings(store, at("2022-06-03"))
    assert values(filer.publish_business_events(store, NOW), "filing_id") == [1]
    assert values(
        filer.apply_announced_filings(store, NOW), "filing_id", "outcome"
    ) == [(1, "applied")]
    assert [
        len(read_messages(store, queue))
        for queue in (FILER_QUEUE, EVENT_QUEUE, EMAIL_QUEUE)
    ] == [1, 1, 2]


def test_service_notices(queue_on, new_folder):
    application = {
        "contactPoint": {"email": "b@x.test"},
        "parties": [party("Ash", "Completing Party", email="A@x.test")],
    }
    contacts = [
        ("BC1", "listed@x.test"),
        ("CP1", "coop@x.test"),
        ("NR 1", "asker@x.test"),
        ("NR 2", ""),
    ]
    extract_dir = write_extract(
        new_folder(),
        businesses=[{"id": 1, "identifier": "BC1", "legal_type": "BEN"}],
        legacy_corporations=[{"corp_num": "1", "bn_15": "000000000BC0001"}],
        name_requests=[{"nr_number": "NR 1"}, {"nr_number": "NR 2"}],
        registry_contacts=[
            {"id": n, "identifier": key, "email": email}
            for n, (key, email) in enumerate(contacts)
        ],
        filings=[
            completed(
                1,
                1,
                {
                    "business": {"identifier": "BC1"},
                    "incorporationApplication": application,
                },
            ),
            completed(2, 1, {"business": {"identifier": "BC1"}, "alteration": {}}),
            completed(3, 1, {"business": {"identifier": "CP1"}, "alteration": {}}),
        ],
    )

    def make_name_request_event(event_id, nr_number, option):
        details = {
            "id": event_id,
            "identifier": nr_number,
            "data": {"request": {"option": option}},
        }
        return {"type": "registry.names.request", "source": "names", **details}

    payloads = [
        *(
            {
                "email": {
                    "type": "annualReport",
                    "option": "reminder",
                    "arYear": 2022,
                    "businessId": n,
                }
            }
            for n in (1, 9)
        ),
        {
            "email": {
                "type": "incorporationApplication",
                "option": "mras",
                "filingId": 1,
            }
        },
        *(
            {
                "type": "registry.affiliation",
                "data": {"filing": {"header": {"filingId": n}}},
            }
            for n in (2, 3)
        ),
        *(
            make_name_request_event(*case)
            for case in (
                ("a", "NR 1", "expired"),
                ("b", "NR 2", "PAID"),
                ("c", "NR 1", "refund"),
            )
        ),
    ]
    store, enqueue = queue_on(extract_dir)
    enqueue(
        *(
            delivery("email", minute, payload)
            for minute, payload in enumerate(payloads, 10)
        )
    )
    emails.build_service_notices(store, NOW)
    backfill_tax_ids(store)
    enqueue(
        delivery("email", 1, make_name_request_event("c", "NR 9", "refund")),
        delivery("email", 30, make_name_request_event("a", "?", "")),
    )
    assert values(
        emails.build_service_notices(store, NOW),
        "kind",
        "identifier",
        "detail",
        "recipients",
    ) == [
        ("affiliation", "BC1", None, ["listed@x.test"]),
        ("affiliation", "CP1", None, []),
        ("business_number", "BC1", None, ["A@x.test", "b@x.test"]),
        ("mras", "BC1", None, ["b@x.test"]),
        ("name_request", "NR 1", "expired", ["asker@x.test"]),
        ("name_request", "NR 2", "receipt", []),
        ("reminder", "BC1", "2022", ["listed@x.test"]),
    ]
    assert values(store.read("service_quarantine"), "seq") == [1, 11]


def test_fetched_tax_id_is_stored_and_releases_pending_requests(queue_on, new_folder):
    account = {
        "corp_num": "FM1",
        "bn_9": "000000001",
        "business_program_id": "BC",
        "program_account_ref_no": 7,
    }
    extract_dir = write_extract(
        new_folder(),
        businesses=[
            {"id": business_id, "identifier": f"FM{business_id}", "legal_type": "SP"}
            for business_id in (1, 2, 3)
        ],
        filings=[
            *(completed(n, n, {"registration": {}}) for n in (1, 2, 3)),
            completed(4, 1, {"dissolution": {}}),
        ],
        legacy_corporations=[account],
    )
    # The reply is synthetic test data.
    store, enqueue, reply = *queue_on(extract_dir), "<SBNAcknowledgement/>"
    enqueue(
        make_firm_event(0, "dissolution", 4),
        *(make_firm_event(minute, "registration", 2) for minute in range(20, 32)),
    )
    assert tax_numbers.fetch_tax_numbers(store).isEmpty()
    assert values(store.read("waiting_tax_requests"), "request_type") == [
        "CHANGE_STATUS"
    ]
    enqueue(
        *(make_firm_event(n, "registration", n, reply) for n in (1, 2, 3)),
        make_firm_event(4, "registration", 3),
    )
    result_df = tax_numbers.fetch_tax_numbers(store)
    assert values(
        result_df,
        "business_id",
        "status",
        "retry_number",
        "minute(last_attempt_at)",
        "tax_id",
        "released",
    ) == [
        (1, "fetched", 0, 1, "000000001BC0007", 1),
        (2, "exhausted", 9, 28, None, 0),
        (3, "retrying", 1, 4, None, 0),
    ]
    assert rows(store.read("waiting_tax_requests")) == []
    request_types = values(
        store.read("tax_tracker").where("business_id = 1"), "request_type"
    )
    assert request_types == ["CHANGE_STATUS", "GET_BN", "INFORM_CRA"]
