"""Business-registry processing on Spark: ledger replay, history, rules, reports and queue workers."""

from cartulary.session import build_session
from cartulary.sources.registry import Registry
from cartulary.sources.store import Store

__all__ = ["Registry", "Store", "build_session"]
