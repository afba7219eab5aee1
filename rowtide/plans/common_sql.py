"""DuckDB SQL fragments shared by multiple plans."""

from __future__ import annotations

VALUE_LIST = "name, date_of_joining, updated_at, address"
POSITION_LIST = "topic, msg_partition, msg_offset"
NEWEST_FIRST = "topic DESC, msg_partition DESC, msg_offset DESC"


def integer_sql(json: str) -> str:
    return f"if(json_type({json}) IN ('BIGINT', 'UBIGINT'), try_cast({json} AS BIGINT), NULL)"


def scalar_text_sql(json: str) -> str:
    return (
        f"if(json_type({json}) IN ('OBJECT', 'ARRAY', 'NULL'), NULL, ({json}) ->> '$')"
    )


def _lenient_integer_sql(json: str) -> str:
    text = f"(({json}) ->> '$')"
    return f"""CASE
        WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT)
        WHEN json_type({json}) = 'DOUBLE' THEN try_cast(trunc({text}::DOUBLE) AS BIGINT)
        WHEN json_type({json}) = 'BOOLEAN' THEN ({text} = 'true')::BIGINT END"""


def image_sql(*, defaulted: bool) -> str:
    """Build SQL that extracts the five customer columns from the JSON column ``image``."""

    def integer_field(
        name: str, min_value: int = -(2**63), max_value: int = 2**63 - 1
    ) -> str:
        value = (_lenient_integer_sql if defaulted else integer_sql)(
            f"json_extract(image, '$.{name}')"
        )
        return f"if({value} BETWEEN {min_value} AND {max_value}, {value}, {0 if defaulted else 'NULL'})"

    def string_field(name: str) -> str:
        json = f"json_extract(image, '$.{name}')"
        if defaulted:
            return f"if(json_type({json}) = 'NULL', 'null', coalesce({scalar_text_sql(json)}, ''))"
        return f"if(json_type({json}) = 'VARCHAR', {json} ->> '$', NULL)"

    micros = integer_field("updated_at", -62135596800000000, 253402300799999999)
    return f"""{integer_field("id")} AS id, {string_field("name")} AS name,
        DATE '1970-01-01' + {integer_field("date_of_joining", -719162, 2932896)}::INT AS date_of_joining,
        make_timestamp({micros}{" // 1000 * 1000" if defaulted else ""}) AS updated_at,
        {string_field("address")} AS address"""


# messages: one row per log position. decoded: valid messages, with row image defaults applied.
MESSAGE_CTES = f"""
    texts AS (SELECT DISTINCT *, try(decode(msg_value)) AS text FROM change_messages),
    documents AS (SELECT *, if(json_valid(text), text, NULL) AS doc FROM texts),
    messages AS MATERIALIZED (
        SELECT *,
            doc ->> '$.payload.op' AS stated_op,
            if(stated_op IN ('c', 'r', 'u', 'd'), stated_op, NULL) AS op,
            json_extract(doc, if(op = 'd', '$.payload.before', '$.payload.after')) AS image
        FROM documents),
    decoded AS (
        SELECT *, {image_sql(defaulted=True)},
            CASE op WHEN 'u' THEN 'UPDATE_AFTER' WHEN 'd' THEN 'DELETE'
                    ELSE 'INSERT' END AS row_kind
        FROM messages WHERE op IS NOT NULL)"""


def merged_sql(condition: str = "true") -> str:
    """Build a query that merges the decoded messages matching ``condition`` with lake_customers."""
    return f"""
        SELECT id, {VALUE_LIST}
        FROM (FROM decoded WHERE {condition} UNION ALL BY NAME FROM lake_customers)
        QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY {NEWEST_FIRST}) = 1
            AND op IS DISTINCT FROM 'd'"""


def state_sql(row: str) -> str:
    """Build SQL that packs the four value columns of a table or struct into a non-null struct."""
    return (
        f"struct_pack({', '.join(f'{c} := {row}.{c}' for c in VALUE_LIST.split(', '))})"
    )


# changes: deduplicated row changes. steps: changes and snapshot rows, with before/after states.
CHANGE_CTES = f"""
    changes AS (
        SELECT DISTINCT *, if(op = 'd', NULL, {state_sql("new_row")}) AS state
        FROM row_changes WHERE op IN ('c', 'u', 'd')),
    steps AS (
        SELECT *, row_number() OVER log AS step, lag(state) OVER log AS previous
        FROM (FROM changes UNION ALL BY NAME
              SELECT id, {state_sql("source_customers")} AS state FROM source_customers)
        WINDOW log AS (PARTITION BY id ORDER BY lsn NULLS FIRST))"""

# Source columns with the target's defaults and timestamp precision applied.
DEFAULTED_COLUMNS = """id, coalesce(name, 'null') AS name,
    coalesce(date_of_joining, DATE '1970-01-01') AS date_of_joining,
    make_timestamp(coalesce(epoch_us(updated_at), 0) // 1000 * 1000) AS updated_at,
    coalesce(address, 'null') AS address"""

SOURCE_LSN = integer_sql("json_extract(doc, '$.payload.source.lsn')")
WINDOW_START = "time_bucket(INTERVAL 120 SECONDS, msg_time, TIMESTAMP '1970-01-01')"
