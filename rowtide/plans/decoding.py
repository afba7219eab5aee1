"""Plans that decode raw CDC envelopes into typed changes and report dropped or altered data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rowtide.jobs.ingest import quarantine_messages
from rowtide.model import CUSTOMER_COLUMNS, POSITION_KEY, QUARANTINE_SPEC, VERSION_KEY
from rowtide.operators import envelopes, log_health, merge_effects
from rowtide.operators.keyed import latest_per_key
from rowtide.plans.common import create_scratch_table
from rowtide.plans.common_sql import (
    MESSAGE_CTES,
    NEWEST_FIRST,
    POSITION_LIST,
    VALUE_LIST,
    image_sql,
)
from rowtide.sources.datasets import load, load_messages


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed changelog rows, applying the target's defaults."""
    return envelopes.changelog(load_messages(spark, data_dir))


DECODE_CHANGES_SQL = f"""
    WITH {MESSAGE_CTES} SELECT {POSITION_LIST}, row_kind, id, {VALUE_LIST} FROM decoded"""


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each target key, including deletes."""
    changes = envelopes.changelog(load_messages(spark, data_dir))
    latest = latest_per_key(
        changes, VERSION_KEY, POSITION_KEY, count("*").alias("message_count")
    )
    return latest.select(*CUSTOMER_COLUMNS, "row_kind", *POSITION_KEY, "message_count")


LATEST_CHANGE_PER_KEY_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT id, {VALUE_LIST}, row_kind, {POSITION_LIST},
        count(*) OVER (PARTITION BY id, updated_at) AS message_count
    FROM decoded
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY {NEWEST_FIRST}) = 1"""


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that would fail ingestion and return them with the failure reason."""
    quarantine = create_scratch_table(spark, QUARANTINE_SPEC)
    quarantine_messages(quarantine, load_messages(spark, data_dir))
    return quarantine.read().selectExpr(
        *POSITION_KEY, "msg_time", "reason", "bigint(length(msg_value)) AS byte_count"
    )


QUARANTINE_INVALID_MESSAGES_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT {POSITION_LIST}, msg_time,
        CASE WHEN octet_length(msg_value) = 0 THEN 'empty'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN NOT json_exists(doc, '$.payload') THEN 'no_payload'
             ELSE 'unknown_op' END AS reason,
        octet_length(msg_value) AS byte_count
    FROM messages WHERE op IS NULL AND msg_value IS NOT NULL"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in row images, with first and last seen times."""
    return log_health.profile_image_fields(load_messages(spark, data_dir))


SCHEMA_DRIFT_REPORT_SQL = f"""
    WITH {MESSAGE_CTES}
    SELECT topic, entry.key AS member,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN entry.type = 'VARCHAR' THEN 'string'
             ELSE lower(entry.type) END AS json_type,
        count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
        member IN ('id', 'name', 'date_of_joining', 'updated_at', 'address') AS is_declared
    FROM messages, json_each(image) AS entry
    WHERE op != 'd' AND json_type(image) = 'OBJECT'
    GROUP BY 1, 2, 3"""


def defaulted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that are silently defaulted or coerced during ingestion."""
    return log_health.find_defaulted_fields(load_messages(spark, data_dir))


DEFAULTED_FIELDS_SQL = f"""
    WITH {MESSAGE_CTES},
    plain AS (SELECT {POSITION_LIST}, {image_sql(defaulted=False)} FROM messages WHERE op != 'd'),
    unread AS (
        SELECT {POSITION_LIST},
            unnest(['id', 'name', 'date_of_joining', 'updated_at', 'address']) AS member,
            unnest([id IS NULL, name IS NULL, date_of_joining IS NULL, updated_at IS NULL,
                    address IS NULL]) AS is_unread
        FROM plain)
    SELECT {POSITION_LIST}, member,
        CASE WHEN found IS NULL OR regexp_full_match(found, '-?[0-9]+')
                  AND member NOT IN ('name', 'address') THEN 'missing'
             WHEN found = 'null' THEN 'null_value'
             ELSE 'wrong_type' END AS cause,
        id
    FROM (SELECT *, json_extract(image, '$.' || member)::VARCHAR AS found
          FROM unread JOIN decoded USING ({POSITION_LIST}) WHERE is_unread)"""


def fill_unavailable_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore long addresses that the CDC connector replaced with a placeholder."""
    target_df = load(spark, data_dir, "lake_customers")
    return merge_effects.resolve_address_placeholders(
        target_df, load_messages(spark, data_dir)
    )


FILL_UNAVAILABLE_ADDRESSES_SQL = f"""
    WITH {MESSAGE_CTES},
    writes AS (
        SELECT {POSITION_LIST}, {image_sql(defaulted=False)},
            address IS NOT DISTINCT FROM '__unavailable_value' AS is_placeholder
        FROM messages WHERE op != 'd'),
    carried AS (
        SELECT *, last_value(if(is_placeholder, NULL, [address]) IGNORE NULLS)
            OVER (PARTITION BY id ORDER BY {POSITION_LIST}) AS sent
        FROM writes WHERE id IS NOT NULL),
    newest AS (SELECT id, arg_max(address, updated_at) AS kept FROM lake_customers GROUP BY id)
    SELECT {POSITION_LIST}, id, if(sent IS NULL, kept, sent[1]) AS address,
        CASE WHEN sent IS NOT NULL THEN 'message' WHEN kept IS NOT NULL THEN 'table'
             ELSE 'none' END AS filled_from
    FROM carried LEFT JOIN newest USING (id) WHERE is_placeholder"""
