"""Diagnose why strict ingestion fails on a given message log."""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException

from rowtide.streaming.replay import Replay
from rowtide.streaming.runner import MAX_RESTARTS
from rowtide.streaming.upserts import InvalidMessage, UpsertSink
from rowtide.tables.table import Table

log = logging.getLogger(__name__)


def strict_failure(replay: Replay, table: Table) -> str | None:
    """Run strict ingestion with retries. Return the `InvalidMessage` reason, or None on success."""
    try:
        replay.feed(UpsertSink(table, quarantine=None), MAX_RESTARTS)
    except StreamingQueryException as error:
        _, found, error_details = str(error).partition(f"{InvalidMessage.__name__}: ")
        if not found:
            raise
        reason = error_details.splitlines()[0]
        log.warning("the strict ingest gave up: %s", reason)
        return reason
    return None
