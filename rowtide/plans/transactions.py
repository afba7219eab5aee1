"""Source transactions and primary key changes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.target import get_or_create_quarantine
from rowtide.operators import transactions
from rowtide.plans.common import (
    create_scratch_table,
    replayed_messages,
    load_snapshot_and_changes,
)
from rowtide.plans.common_sql import (
    CHANGE_CTES,
    MESSAGE_CTES,
    NEWEST_FIRST,
    VALUE_LIST,
    integer_sql,
)
from rowtide.sources.datasets import load
from rowtide.streaming.replay import Replay
from rowtide.streaming.whole_transactions import AtomicTransactionSink

log = logging.getLogger(__name__)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each transaction's LSN range and size, to check completeness and spot bulk writes."""
    return transactions.summarize_transactions(load(spark, data_dir, "row_changes"))


TRANSACTION_SUMMARY_SQL = f"""
    WITH {CHANGE_CTES}
    SELECT tx_id, max(committed_at) AS committed_at, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
        count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
        count(*) FILTER (op = 'd') AS deletes, count(DISTINCT id) AS id_count
    FROM changes GROUP BY tx_id"""


def revert_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undo actions for the largest transaction, flagging conflicts with later changes."""
    snapshot_df, changes_df = load_snapshot_and_changes(spark, data_dir)
    return transactions.undo_actions(
        snapshot_df, changes_df, transactions.largest_transaction(changes_df)
    )


REVERT_TRANSACTION_SQL = f"""
    WITH {CHANGE_CTES},
    largest AS (SELECT tx_id FROM changes GROUP BY tx_id ORDER BY count(*) DESC, tx_id LIMIT 1),
    firsts AS (FROM steps SEMI JOIN largest USING (tx_id)
               QUALIFY step = min(step) OVER (PARTITION BY id)),
    outcomes AS (
        SELECT id, firsts.tx_id, firsts.previous AS earlier,
            last(since.state ORDER BY since.step) AS latest,
            bool_or(since.tx_id != firsts.tx_id) AS is_contested
        FROM firsts JOIN steps since USING (id) WHERE since.step >= firsts.step GROUP BY ALL)
    SELECT id, tx_id,
        CASE WHEN is_contested THEN 'conflict' WHEN latest IS NOT DISTINCT FROM earlier THEN 'none'
             WHEN earlier IS NULL THEN 'delete' ELSE 'restore' END AS action,
        earlier.*
    FROM outcomes"""


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day's transactions into groups with disjoint customers for parallel replay."""
    return transactions.replay_groups(load(spark, data_dir, "row_changes"))


TRANSACTION_REPLAY_GROUPS_SQL = f"""
    WITH RECURSIVE {CHANGE_CTES},
    touches AS (
        SELECT DISTINCT committed_at::DATE AS commit_day, tx_id,
            min(tx_id) OVER (PARTITION BY committed_at::DATE, id) AS other
        FROM changes),
    links AS (FROM touches UNION SELECT commit_day, other, tx_id FROM touches),
    reached AS (
        SELECT commit_day, tx_id, tx_id AS origin FROM links GROUP BY ALL HAVING tx_id = min(other)
        UNION
        SELECT commit_day, other, origin FROM reached JOIN links USING (commit_day, tx_id)
        WHERE other > origin)
    SELECT commit_day, tx_id, min(origin) AS group_id,
        count(*) OVER (PARTITION BY commit_day, min(origin)) AS group_size
    FROM reached GROUP BY commit_day, tx_id"""


def resolve_rekeyed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key change to the customer's final id."""
    return transactions.resolve_final_ids(load(spark, data_dir, "row_changes"))


RESOLVE_REKEYED_IDS_SQL = f"""
    WITH RECURSIVE {CHANGE_CTES},
    moves AS (FROM changes WHERE op = 'c' AND prior_id IS NOT NULL),
    linked AS (
        SELECT lsn, prior_id, id,
            (SELECT min(lsn) FROM moves WHERE prior_id = m.id AND lsn > m.lsn) AS successor
        FROM moves m),
    walks AS (
        SELECT *, 1::BIGINT AS hops FROM linked
        UNION ALL
        SELECT w.lsn, w.prior_id, l.id, l.successor, hops + 1
        FROM walks w JOIN linked l ON l.lsn = w.successor)
    SELECT lsn, prior_id, id AS final_id, hops FROM walks WHERE successor IS NULL"""


def stream_whole_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a target table, applying each source transaction atomically."""
    table = create_scratch_table(spark, AtomicTransactionSink.SPEC)
    marker_replay = Replay.in_order(
        load(spark, data_dir, "transaction_messages"), ["msg_time"], pieces=2
    )
    sink = AtomicTransactionSink(
        table, get_or_create_quarantine(table), marker_replay.stream
    )
    replayed_messages(spark, data_dir).feed_beside(marker_replay, sink)
    log.info("%d transactions are still held", sink.held().count())
    return table.read()


def _payload_integer_sql(path: str) -> str:
    return integer_sql(f"json_extract(doc, '$.payload.{path}')")


STREAM_WHOLE_TRANSACTIONS_SQL = f"""
    WITH {MESSAGE_CTES},
    usable AS (
        SELECT *, {_payload_integer_sql("source.txId")} AS tx_id, {_payload_integer_sql("source.lsn")} AS lsn
        FROM decoded WHERE tx_id IS NOT NULL AND lsn IS NOT NULL),
    marks AS (
        SELECT {_payload_integer_sql("txId")} AS tx_id, {_payload_integer_sql("event_count")} AS event_count
        FROM (SELECT try(decode(msg_value)) AS text, if(json_valid(text), text, NULL) AS doc
              FROM transaction_messages)
        WHERE (doc ->> '$.payload.status') = 'END'),
    counted AS (SELECT tx_id, count(DISTINCT lsn) AS arrived FROM usable WHERE op != 'r' GROUP BY 1)
    SELECT id, {VALUE_LIST}, tx_id FROM usable
    WHERE op = 'r'
        OR tx_id IN (SELECT tx_id FROM marks JOIN counted USING (tx_id)
                     WHERE event_count <= arrived)
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY lsn DESC, {NEWEST_FIRST}) = 1
        AND op != 'd'"""
