"""Command-line interface: one subcommand per job or worker, with options generated from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from cartulary import plans
from cartulary.jobs import backfills, intake, legacy, publishing, replay, transfer
from cartulary.session import build_session
from cartulary.sources.store import Replace, Store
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


def save_query(store: Store, name: str) -> None:
    """Run a predefined query against the store and save the result as a table of the same name."""
    store.commit(
        {
            name: Replace(
                plans.get_query_catalogue()[name](
                    store.spark, store.root if store.has_commits else store.source
                )
            )
        }
    )


COMMANDS = (
    intake.take_in_filings,
    intake.validate_submissions,
    intake.settle_submissions,
    intake.release_due_filings,
    replay.replay_ledger,
    replay.apply_filings,
    replay.create_businesses,
    replay.extend_business_history,
    replay.apply_office_changes,
    replay.apply_director_changes,
    replay.apply_firm_party_changes,
    replay.apply_corrections,
    replay.apply_court_orders,
    replay.rebuild_share_structures,
    replay.rebuild_translations,
    replay.rebuild_resolutions,
    publishing.publish_gazette,
    publishing.write_daily_report,
    publishing.write_cooperative_report,
    publishing.write_statistics_report,
    publishing.queue_reminders,
    legacy.audit_firms,
    legacy.write_migration_documents,
    legacy.migrate_firms,
    legacy.pull_legacy_filings,
    legacy.push_filings,
    legacy.push_filings_with_records,
    legacy.roll_back_events,
    backfills.backfill_tax_ids,
    backfills.backfill_states,
    backfills.backfill_report_years,
    backfills.backfill_alteration_metadata,
    backfills.backfill_provenance,
    backfills.backfill_users,
    transfer.load_registry,
    transfer.export_bundle,
    transfer.import_bundle,
    transfer.purge_businesses,
    transfer.transfer_businesses,
    transfer.load_industry_codes,
    transfer.compact_tables,
    decoding.decode_messages,
    payments.process_payments,
    payments.watch_handovers,
    filer.apply_announced_filings,
    filer.publish_business_events,
    emails.track_emails,
    emails.build_notices,
    emails.build_service_notices,
    chain.follow_payments,
    tax.request_tax_changes,
    tax.track_tax_requests,
    tax_numbers.fetch_tax_numbers,
    save_query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    store = Store(build_session(), options.pop("output"), options.pop("input"))
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is DataFrame:
            options[name] = store.read(name).where(options[name])
    job(store, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="cartulary", description="Business-registry jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.add_argument(
            "--input",
            help="the folder of the extract; a store remembers it after its first job",
        )
        subparser.add_argument(
            "--output", required=True, help="the folder of the store"
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    kwargs_by_type = {
        bool: {"action": "store_true"},
        int: {"type": int},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        datetime: {"type": _instant, "metavar": "ISO_TIME"},
        datetime | None: {"type": _instant, "metavar": "ISO_TIME"},
        Sequence[str]: {"nargs": "*"},
        DataFrame: {"metavar": "SQL_CONDITION"},
        Feed: {
            "type": lambda interval: Feed(every=interval),
            "metavar": "INTERVAL",
            "help": "keep running",
        },
    }
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        flag = (
            "--every" if parameter.annotation is Feed else "--" + name.replace("_", "-")
        )
        required_or_default = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        subparser.add_argument(
            flag,
            dest=name,
            **required_or_default,
            **kwargs_by_type.get(parameter.annotation, {})
        )


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
