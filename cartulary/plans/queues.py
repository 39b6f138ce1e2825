"""Query plans that run each streaming worker until its queue is drained."""

from pyspark.sql import DataFrame, SparkSession

from cartulary.plans.defaults import NOW, create_empty_store
from cartulary.streaming import chain, decoding, emails, filer, payments, tax


def message_decode_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decode queue messages and return the outcome of each delivery."""
    return decoding.decode_messages(create_empty_store(spark, folder))


def payment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process payment messages and return the outcome of each."""
    return payments.process_payments(create_empty_store(spark, folder))


def payment_handover_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each paid filing reached the filer on time."""
    return payments.watch_handovers(create_empty_store(spark, folder))


def filer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the filings on the filer queue and return the outcome of each."""
    return filer.apply_announced_filings(create_empty_store(spark, folder), NOW)


def business_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a business event for each due filing."""
    return filer.publish_business_events(create_empty_store(spark, folder), NOW)


def email_tracker_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Track the delivery attempts for each notification."""
    return emails.track_emails(create_empty_store(spark, folder))


def notification_outbox_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build outgoing notices with their recipients."""
    return emails.build_notices(create_empty_store(spark, folder), NOW)


def service_notice_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build outgoing reminders and other service notices with their recipients."""
    return emails.build_service_notices(create_empty_store(spark, folder), NOW)


def payment_to_notice_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process each paid filing end to end, from payment through the filer to its notices."""
    return chain.follow_payments(create_empty_store(spark, folder), NOW)


def tax_change_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change requests to send to the tax service."""
    return tax.request_tax_changes(create_empty_store(spark, folder))


def tax_retry_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Track the delivery attempts for each tax request."""
    return tax.track_tax_requests(create_empty_store(spark, folder))
