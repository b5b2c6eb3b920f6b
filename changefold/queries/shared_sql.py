"""CTEs and SQL fragments shared by the jobs' DuckDB queries."""

_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _parse_integer_sql(column: str, integer_type: str) -> str:
    return f"if(regexp_full_match({column}, '[0-9]+'), try_cast({column} AS {integer_type}), NULL)"


_PRICE_SQL = f"""if(
    regexp_full_match(price, '{_DECIMAL_PATTERN}')
        AND round(try_cast(trim(price) AS DECIMAL(38,24)), 2) BETWEEN 0 AND 99999999.99,
    try_cast(round(try_cast(trim(price) AS DECIMAL(38,24)), 2) AS DECIMAL(10,2)), NULL)"""

STATE_COLUMNS = "product_id, name, price, is_deleted, last_lsn, last_seq, last_event_id"
NEWEST_FIRST = "last_lsn DESC, last_seq DESC, last_event_id DESC"


def versions_sql(events_table: str) -> str:
    """Build SQL that unions baseline rows with one row version per event, tagged by batch."""
    return f"""
        SELECT *, NULL AS batch_id, 0 AS batch_no FROM seed
        UNION ALL
        SELECT product_id, name, price, op = 'D', source_lsn, event_seq, event_id,
               batch_id, batch_no
        FROM {events_table}"""


def latest_state_sql(condition: str, versions_table: str = "versions") -> str:
    """Build SQL for each product's latest version matching ``condition``; baseline wins ties."""
    return f"""
        SELECT {STATE_COLUMNS} FROM {versions_table} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}, batch_no) = 1"""


WITH_EVENTS = f"""
WITH batches AS (
    SELECT batch_id, row_number() OVER (ORDER BY batch_ord) AS batch_no FROM batch_plan
), typed_log AS (
    SELECT arrival_ord, nullif(event_id, '') AS event_id, nullif(batch_id, '') AS batch_id,
           nullif(product_id, '') AS product_id, op,
           {_parse_integer_sql("source_lsn", "BIGINT")} AS source_lsn,
           {_parse_integer_sql("event_seq", "INTEGER")} AS event_seq,
           nullif(name, '') AS name, coalesce(price, '') <> '' AS has_price, {_PRICE_SQL} AS price,
           batch_no
    FROM cdc_events LEFT JOIN batches USING (batch_id)
), checked_log AS (
    SELECT *, coalesce(
        event_id IS NOT NULL AND product_id IS NOT NULL AND batch_no IS NOT NULL
        AND source_lsn IS NOT NULL AND event_seq IS NOT NULL
        AND (op = 'D' AND name IS NULL AND NOT has_price
             OR op IN ('I', 'U') AND name IS NOT NULL AND price IS NOT NULL), false) AS is_valid
    FROM typed_log
), deliveries AS (
    SELECT event_id, batch_id, product_id, op, source_lsn, event_seq, name, price, arrival_ord,
           batch_no
    FROM checked_log WHERE is_valid
), firsts AS (
    SELECT * FROM deliveries
    QUALIFY arrival_ord = min(arrival_ord) OVER (PARTITION BY event_id)
)"""

WITH_STATE = f"""{WITH_EVENTS}, typed_base AS (
    SELECT nullif(product_id, '') AS product_id, nullif(name, '') AS name, {_PRICE_SQL} AS price,
           {_parse_integer_sql("base_lsn", "BIGINT")} AS base_lsn,
           count(*) OVER (PARTITION BY base_catalog.product_id) AS copies
    FROM base_catalog
), seed AS (
    SELECT product_id, name, price, false AS is_deleted, base_lsn AS last_lsn, 0 AS last_seq,
           'BASE-' || product_id AS last_event_id
    FROM typed_base
    WHERE copies = 1 AND product_id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL
      AND base_lsn IS NOT NULL
), versions AS ({versions_sql("firsts")}
), final_state AS ({latest_state_sql("true")}
)"""

# Snapshots the full state after every batch and compares each event to the previous snapshot.
WITH_DECISIONS = f"""{WITH_STATE}, states AS (
    SELECT after_batch, {STATE_COLUMNS}
    FROM versions JOIN (SELECT 0 AS after_batch UNION SELECT batch_no FROM batches)
      ON batch_no <= after_batch
    QUALIFY row_number() OVER (
        PARTITION BY after_batch, product_id ORDER BY {NEWEST_FIRST}, batch_no) = 1
), ranked AS (
    SELECT *, first_value(event_id) OVER (
        PARTITION BY batch_id, product_id ORDER BY source_lsn DESC, event_seq DESC, event_id DESC
    ) AS winner_event_id
    FROM firsts
), decided AS (
    SELECT e.*, s.name AS old_name, s.price AS old_price, s.is_deleted AS was_deleted,
           s.last_lsn AS decided_against_lsn, s.last_seq AS decided_against_seq,
           s.last_event_id AS decided_against_event_id,
           CASE WHEN event_id <> winner_event_id THEN 'SUPERSEDED_IN_BATCH'
                WHEN last_lsn IS NOT NULL AND (source_lsn, event_seq, event_id)
                     <= (last_lsn, last_seq, last_event_id) THEN 'STALE'
                ELSE 'APPLY' END AS decision
    FROM ranked e
    LEFT JOIN states s ON s.product_id = e.product_id AND s.after_batch = e.batch_no - 1
), receipts AS (
    SELECT batch_id, batch_no, count(decision) AS raw_events,
           count(*) FILTER (decision = 'APPLY') AS applied,
           count(*) FILTER (decision = 'STALE') AS stale,
           count(*) FILTER (decision = 'SUPERSEDED_IN_BATCH') AS superseded,
           state_rows, state_rows - deleted_rows AS active_rows, deleted_rows
    FROM (
        SELECT batch_id, batch_no, count(product_id) AS state_rows,
               count(*) FILTER (is_deleted) AS deleted_rows
        FROM batches LEFT JOIN states ON after_batch = batch_no GROUP BY ALL
    ) LEFT JOIN decided USING (batch_id, batch_no)
    GROUP BY ALL
)"""

WITH_WATERMARKS = f"""{WITH_EVENTS}, with_mark AS (
    SELECT *, max({{'lsn': source_lsn, 'seq': event_seq, 'id': event_id}}) OVER (
        PARTITION BY product_id ORDER BY arrival_ord) AS mark
    FROM firsts
), marked AS (
    SELECT *, if(mark.id <> event_id, mark.lsn - source_lsn, NULL) AS lsn_lag FROM with_mark
)"""

LAST_BATCH = "(SELECT max(batch_no) FROM batches)"
