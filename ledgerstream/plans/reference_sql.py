"""Reference SQL for the batch jobs, for DuckDB over the same tables.

Each constant states, in plain SQL over views named after the tables
(``transfer_log``, ``balance_log``, ``transfer_rows``), what one job returns.
The test suite runs them with DuckDB and compares the Spark results. They
are written for clarity, not speed, and are not used by the jobs.

DuckDB casts ``'12.9'`` to 13 when it makes a BIGINT, so numeric text is read
through DOUBLE and truncated unless it is a plain integer.
"""

# Lenient integer coercion of a JSON value ``j`` (DuckDB JSON type).
_LENIENT_INT = """(CASE json_type({j})
      WHEN 'BIGINT' THEN CAST({j} AS BIGINT)
      WHEN 'UBIGINT' THEN coalesce(try_cast(CAST({j} AS VARCHAR) AS BIGINT), 0)
      WHEN 'DOUBLE' THEN coalesce(try_cast(trunc(CAST({j} AS DOUBLE)) AS BIGINT), 0)
      WHEN 'BOOLEAN' THEN CASE WHEN CAST({j} AS BOOLEAN) THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN coalesce(
          CASE WHEN regexp_matches(trim(CAST({j} ->> '$' AS VARCHAR)), '^[+-]?[0-9]+$')
               THEN try_cast(trim(CAST({j} ->> '$' AS VARCHAR)) AS BIGINT) END,
          try_cast(trunc(try_cast(trim(CAST({j} ->> '$' AS VARCHAR)) AS DOUBLE)) AS BIGINT), 0)
      ELSE 0 END)"""

_TEXT = """(CASE json_type({j})
      WHEN 'VARCHAR' THEN CAST({j} ->> '$' AS VARCHAR)
      WHEN 'NULL' THEN 'null'
      WHEN 'OBJECT' THEN ''
      WHEN 'ARRAY' THEN ''
      ELSE CAST({j} AS VARCHAR) END)"""

# Every distinct record of the raw transfer log with its JSON shape checked.
PARSED_TRANSFER_RECORDS_SQL = f"""
SELECT partition AS src_partition, "offset" AS src_offset, "timestamp" AS ts, value,
       CASE WHEN value IS NULL THEN 'null value'
            WHEN value = '' THEN 'empty value'
            WHEN NOT json_valid(value) THEN 'not valid JSON'
            WHEN json_type(CAST(value AS JSON)) <> 'OBJECT' THEN 'not a JSON object'
            WHEN json_extract(value, '$.Name') IS NULL THEN 'missing field Name'
            WHEN json_extract(value, '$.amount') IS NULL THEN 'missing field amount'
            WHEN json_extract(value, '$.time') IS NULL THEN 'missing field time'
       END AS reason
FROM (SELECT DISTINCT partition, "offset", "timestamp", key, value FROM transfer_log)
"""

# Valid transfers, decoded leniently, ranked per name in arrival order.
DECODED_TRANSFERS_SQL = f"""
WITH parsed AS ({PARSED_TRANSFER_RECORDS_SQL}),
valid AS (
  SELECT src_partition, src_offset, ts, value,
         {_TEXT.format(j="json_extract(value, '$.Name')")} AS name,
         {_LENIENT_INT.format(j="json_extract(value, '$.amount')")} AS amount,
         {_LENIENT_INT.format(j="json_extract(value, '$.time')")} AS time
  FROM parsed WHERE reason IS NULL)
SELECT src_partition, src_offset, ts, name, amount, time,
       row_number() OVER (PARTITION BY name ORDER BY ts, src_partition, src_offset) AS seq
FROM valid
"""

QUARANTINED_TRANSFERS_SQL = f"""
SELECT src_partition, src_offset, value, reason
FROM ({PARSED_TRANSFER_RECORDS_SQL}) WHERE reason IS NOT NULL
"""


def _iso(ms: str) -> str:
    return (f"(CASE WHEN {ms} % 1000 = 0 THEN strftime(epoch_ms({ms}), '%Y-%m-%dT%H:%M:%SZ') "
            f"ELSE strftime(epoch_ms({ms}), '%Y-%m-%dT%H:%M:%S.%gZ') END)")


def _balance_table(source: str, order: str) -> str:
    return f"""
SELECT name, count(*) AS txn_count, CAST(sum(abs(amount)) AS BIGINT) AS balance,
       greatest(arg_max(time, ({order})), 0) AS last_ms,
       greatest(max(time), 0) AS max_ms,
       {_iso("greatest(arg_max(time, (" + order + ")), 0)")} AS balance_time
FROM ({source}) GROUP BY name
"""


def _running(source: str, order: str) -> str:
    w = f"PARTITION BY name ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    return f"""
SELECT *, txn_count AS seq, {_iso("last_ms")} AS balance_time FROM (
  SELECT src_partition, src_offset, name, amount, time,
         row_number() OVER (PARTITION BY name ORDER BY {order}) AS txn_count,
         CAST(sum(abs(amount)) OVER ({w}) AS BIGINT) AS balance,
         greatest(time, 0) AS last_ms,
         greatest(max(time) OVER ({w}), 0) AS max_ms,
         lag(time) OVER (PARTITION BY name ORDER BY {order}) AS prev_time
  FROM ({source}))
"""


_ARRIVAL = "ts, src_partition, src_offset"

BALANCE_TABLE_SQL = _balance_table(DECODED_TRANSFERS_SQL, _ARRIVAL)

RUNNING_BALANCE_SQL = f"""
SELECT src_partition, src_offset, name, seq, txn_count, balance, last_ms, max_ms, balance_time
FROM ({_running(DECODED_TRANSFERS_SQL, _ARRIVAL)})
"""

LATE_TRANSFERS_SQL = f"""
SELECT src_partition, src_offset, name, seq, time, max_before, max_before - time AS lateness_ms
FROM (SELECT *, max(time) OVER (PARTITION BY name ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM ({DECODED_TRANSFERS_SQL}))
WHERE time < max_before
"""

ENRICH_INCLUSIVE_SQL = f"""
SELECT src_partition, src_offset, name, amount, time,
       txn_count AS last_count, balance AS last_balance, balance_time AS last_time
FROM ({_running(DECODED_TRANSFERS_SQL, _ARRIVAL)})
"""

ENRICH_PRIOR_SQL = f"""
SELECT src_partition, src_offset, name, amount, time,
       txn_count - 1 AS last_count, balance - abs(amount) AS last_balance,
       {_iso("greatest(prev_time, 0)")} AS last_time
FROM ({_running(DECODED_TRANSFERS_SQL, _ARRIVAL)})
WHERE txn_count > 1
"""

ENRICH_LATEST_SQL = f"""
SELECT d.src_partition, d.src_offset, d.name, d.amount, d.time,
       b.txn_count AS last_count, b.balance AS last_balance, b.balance_time AS last_time
FROM ({DECODED_TRANSFERS_SQL}) d JOIN ({BALANCE_TABLE_SQL}) b USING (name)
"""

BALANCE_CHANGELOG_SQL = f"""
SELECT src_partition, src_offset, name AS key,
       '{{"count":' || txn_count || ',"balance":' || balance || ',"time":"' || balance_time || '"}}' AS value
FROM ({_running(DECODED_TRANSFERS_SQL, _ARRIVAL)})
"""

_TYPED = """
SELECT DISTINCT partition AS src_partition, "offset" AS src_offset, "timestamp" AS ts,
       name, amount, time
FROM transfer_rows
"""

BALANCE_TABLE_TYPED_SQL = _balance_table(_TYPED, _ARRIVAL)

RUNNING_BALANCE_TYPED_SQL = f"""
SELECT src_partition, src_offset, name, seq, txn_count, balance, last_ms, max_ms, balance_time
FROM ({_running(_TYPED, _ARRIVAL)})
"""

COMBINED_BALANCE_TABLE_SQL = _balance_table(
    f"SELECT src_partition, src_offset, ts, name, amount, time, 0 AS feed "
    f"FROM ({DECODED_TRANSFERS_SQL}) "
    f"UNION ALL SELECT *, 1 AS feed FROM ({_TYPED})",
    "ts, feed, src_partition, src_offset")

_BALANCE_RECORDS = """
SELECT DISTINCT partition, "offset", "timestamp", key, value FROM balance_log
"""

COMPACT_CHANGELOG_SQL = f"""
SELECT key, value, partition, "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC,
                                                         "offset" DESC) AS rn
  FROM ({_BALANCE_RECORDS}) WHERE key IS NOT NULL)
WHERE rn = 1
"""

CHANGELOG_TO_TABLE_SQL = f"SELECT * FROM ({COMPACT_CHANGELOG_SQL}) WHERE value IS NOT NULL"

DEDUPE_BALANCE_UPDATES_SQL = f"""
SELECT partition, "offset", "timestamp", key, value FROM (
  SELECT *, lag(value) OVER w AS prev_value, row_number() OVER w AS rn
  FROM ({_BALANCE_RECORDS}) WHERE key IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY "timestamp", partition, "offset"))
WHERE rn = 1 OR prev_value IS DISTINCT FROM value
UNION ALL
SELECT partition, "offset", "timestamp", key, value FROM ({_BALANCE_RECORDS}) WHERE key IS NULL
"""

SCAN_BALANCE_KEY_VALUE_SQL = f"""
SELECT coalesce(key, 'null') || ',' || coalesce(value, 'null') AS line FROM ({_BALANCE_RECORDS})
"""

SCAN_TRANSFER_VALUES_SQL = """
SELECT coalesce(value, 'null') AS line
FROM (SELECT DISTINCT partition, "offset", "timestamp", key, value FROM transfer_log)
"""

ENRICH_FROM_PUBLISHED_SQL = f"""
SELECT d.src_partition, d.src_offset, d.name, d.amount, d.time,
       c.partition AS published_partition, c."offset" AS published_offset,
       c.value AS published_value
FROM ({DECODED_TRANSFERS_SQL}) d JOIN ({CHANGELOG_TO_TABLE_SQL}) c ON d.name = c.key
"""

ENRICH_ASOF_PUBLISHED_SQL = f"""
SELECT src_partition, src_offset, name, amount, time,
       published_partition, published_offset, published_value FROM (
  SELECT d.src_partition, d.src_offset, d.name, d.amount, d.time,
         p.partition AS published_partition, p."offset" AS published_offset,
         p.value AS published_value,
         row_number() OVER (PARTITION BY d.src_partition, d.src_offset
                            ORDER BY p."timestamp" DESC, p.partition DESC, p."offset" DESC) AS rn
  FROM ({DECODED_TRANSFERS_SQL}) d
  JOIN ({_BALANCE_RECORDS}) p ON p.key = d.name AND p."timestamp" <= d.ts)
WHERE rn = 1 AND published_value IS NOT NULL
"""

KEYED_TRANSFERS_SQL = f"""
SELECT src_partition, src_offset, ts,
       {_TEXT.format(j="json_extract(value, '$.Name')")} AS key, value
FROM ({PARSED_TRANSFER_RECORDS_SQL})
WHERE reason IS NULL OR reason IN ('missing field amount', 'missing field time')
"""

DISTINCT_TRANSFER_LOG_SQL = """
SELECT DISTINCT partition, "offset", "timestamp", key, value FROM transfer_log
"""

_BALANCE_OBJECTS = """
SELECT partition, "offset", "timestamp", key, value,
       value IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT' AS obj
FROM (SELECT DISTINCT partition, "offset", "timestamp", key, value FROM balance_log
      WHERE key IS NOT NULL)
"""

DECODED_BALANCES_SQL = f"""
SELECT partition, "offset", "timestamp", key, value IS NULL AS deleted,
       CASE WHEN obj THEN {_LENIENT_INT.format(j="json_extract(value, '$.count')")} END AS count,
       CASE WHEN obj THEN {_LENIENT_INT.format(j="json_extract(value, '$.balance')")} END AS balance,
       CASE WHEN obj THEN
         CASE json_type(json_extract(value, '$.time'))
           WHEN 'BIGINT' THEN CAST(json_extract(value, '$.time') AS BIGINT)
           WHEN 'UBIGINT' THEN try_cast(CAST(json_extract(value, '$.time') AS VARCHAR) AS BIGINT)
           WHEN 'VARCHAR' THEN
             CASE WHEN regexp_matches(json_extract_string(value, '$.time'),
                                      '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,9}})?Z$')
                  THEN epoch_us(CAST(replace(json_extract_string(value, '$.time'), 'Z', '') AS TIMESTAMP)) // 1000
             END
         END
       END AS time_ms
FROM ({_BALANCE_OBJECTS})
"""

# The 32-bit fold on the typed feed, as a list_reduce over each name's amounts.
_W32 = "((({x}) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648"
_P32 = f"(CASE WHEN {{x}} >= 0 THEN {{x}} ELSE {_W32.format(x='-({x})')} END)"


def _fold32_sql(last_only: bool) -> str:
    step = _W32.format(x=_P32.format(x="b") + " + " + _P32.format(x="x"))
    folded = f"""
SELECT name, src_partition, src_offset,
       row_number() OVER w AS n,
       list({_W32.format(x="amount")}) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs
FROM ({_TYPED})
WINDOW w AS (PARTITION BY name ORDER BY ts, src_partition, src_offset)
"""
    body = f"""
SELECT name, src_partition, src_offset, n,
       CAST({_W32.format(x="n")} AS INTEGER) AS txn_count,
       CAST(list_reduce(list_prepend(0::BIGINT, xs), lambda b, x: {step}) AS INTEGER) AS balance
FROM ({folded})
"""
    if last_only:
        return f"""
SELECT name, txn_count, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY n DESC) AS rk FROM ({body}))
WHERE rk = 1
"""
    return f"SELECT src_partition, src_offset, name, txn_count, balance FROM ({body})"


RUNNING_BALANCE_INT32_SQL = _fold32_sql(last_only=False)
BALANCE_TABLE_INT32_SQL = _fold32_sql(last_only=True)

# Decoded transfers keeping the raw document text.
DECODED_DOCUMENTS_SQL = f"""
WITH parsed AS ({PARSED_TRANSFER_RECORDS_SQL})
SELECT src_partition, src_offset, ts, value,
       {_TEXT.format(j="json_extract(value, '$.Name')")} AS name,
       {_LENIENT_INT.format(j="json_extract(value, '$.amount')")} AS amount,
       {_LENIENT_INT.format(j="json_extract(value, '$.time')")} AS time
FROM parsed WHERE reason IS NULL
"""


def _with_last_balance(count: str, balance: str, time_text: str) -> str:
    """The document with ``lastBalance`` appended before its closing brace
    (for documents that have no ``lastBalance`` field yet)."""
    return ("regexp_replace(value, '\\}\\s*$', '') || ',\"lastBalance\":{\"count\":' || "
            f"{count} || ',\"balance\":' || {balance} || ',\"time\":\"' || {time_text} || '\"}}}}'")


_RUNNING_DOCS = f"""
SELECT *, {_iso("greatest(time, 0)")} AS balance_time FROM (
  SELECT src_partition, src_offset, name, amount, time, value,
         row_number() OVER w AS txn_count,
         CAST(sum(abs(amount)) OVER w AS BIGINT) AS balance,
         lag(time) OVER w AS prev_time
  FROM ({DECODED_DOCUMENTS_SQL})
  WINDOW w AS (PARTITION BY name ORDER BY ts, src_partition, src_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ENRICH_PRIOR_JSON_SQL = f"""
SELECT src_partition, src_offset, name AS key,
       {_with_last_balance("(txn_count - 1)", "(balance - abs(amount))",
                           _iso("greatest(prev_time, 0)"))} AS value
FROM ({_RUNNING_DOCS}) WHERE txn_count > 1
"""

ENRICH_INCLUSIVE_JSON_SQL = f"""
SELECT src_partition, src_offset, name AS key,
       {_with_last_balance("txn_count", "balance", "balance_time")} AS value
FROM ({_RUNNING_DOCS})
"""

ENRICH_LATEST_JSON_SQL = f"""
SELECT d.src_partition, d.src_offset, d.name AS key,
       {_with_last_balance("b.txn_count", "b.balance", "b.balance_time")} AS value
FROM ({DECODED_DOCUMENTS_SQL}) d JOIN ({BALANCE_TABLE_SQL}) b USING (name)
"""

BALANCE_DRIFT_SQL = f"""
WITH published AS (
  SELECT d.key AS name, d.count AS published_count, d.balance AS published_balance, d.time_ms AS published_ms
  FROM ({DECODED_BALANCES_SQL}) d
  JOIN (SELECT DISTINCT partition, "offset" FROM ({CHANGELOG_TO_TABLE_SQL})) t USING (partition, "offset")),
recomputed AS (
  SELECT name, txn_count AS log_count, balance AS log_balance, last_ms AS log_ms FROM ({BALANCE_TABLE_SQL}))
SELECT name, published_count, published_balance, published_ms, log_count, log_balance, log_ms,
       coalesce(published_count, 0) - coalesce(log_count, 0) AS count_drift,
       coalesce(published_balance, 0) - coalesce(log_balance, 0) AS balance_drift,
       published_ms - log_ms AS time_drift_ms
FROM published FULL JOIN recomputed USING (name)
"""

DAILY_STATEMENTS_SQL = f"""
WITH days AS (
  SELECT name, CAST(ts AS DATE) AS day, count(*) AS txn_count,
         CAST(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS BIGINT) AS money_in,
         CAST(sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS BIGINT) AS money_out
  FROM ({DECODED_TRANSFERS_SQL}) GROUP BY ALL)
SELECT name, day, txn_count, closing_balance - money_in - money_out AS opening_balance,
       money_in, money_out, closing_balance
FROM (SELECT *, CAST(sum(money_in + money_out) OVER (PARTITION BY name ORDER BY day) AS BIGINT) AS closing_balance
      FROM days)
"""

DOUBLE_POSTINGS_SQL = f"""
SELECT src_partition, src_offset, name, amount, first_partition, first_offset
FROM (SELECT d.*, row_number() OVER w AS nth, first(src_partition) OVER w AS first_partition,
             first(src_offset) OVER w AS first_offset
      FROM ({DECODED_TRANSFERS_SQL}) d
      JOIN (SELECT DISTINCT partition AS src_partition, "offset" AS src_offset, value FROM transfer_log)
      USING (src_partition, src_offset)
      WINDOW w AS (PARTITION BY value ORDER BY ts, src_partition, src_offset))
WHERE nth > 1
"""

CONSOLIDATED_BALANCES_SQL = f"""
WITH names AS (
  SELECT name, trim(regexp_replace(nfc_normalize(lower(name)), ' +', ' ', 'g'), ' ') AS customer,
         count(*) AS n, sum(abs(amount)) AS gross, max((ts, src_partition, src_offset)) AS arrived,
         arg_max(time, (ts, src_partition, src_offset)) AS last
  FROM ({DECODED_TRANSFERS_SQL}) GROUP BY name)
SELECT customer, count(*) AS spellings, arg_min(name, (-n, name)) AS main_name,
       CAST(sum(n) AS BIGINT) AS txn_count, CAST(sum(gross) AS BIGINT) AS balance,
       greatest(arg_max(last, arrived), 0) AS last_ms
FROM names GROUP BY customer
"""

RECOVERED_BALANCES_SQL = f"""
WITH saved AS (
  SELECT * FROM ({DECODED_BALANCES_SQL}) WHERE key IS NOT NULL AND (deleted OR count IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1),
since AS (
  SELECT name, count(*) AS added, CAST(sum(abs(amount)) AS BIGINT) AS gross, arg_max(time, seq) AS last
  FROM ({DECODED_TRANSFERS_SQL}) t LEFT JOIN saved s ON t.name = s.key
  WHERE s.key IS NULL OR t.ts >= s."timestamp" GROUP BY name)
SELECT coalesce(n.name, s.key) AS name, coalesce(added, 0) AS added,
       coalesce(s.count, 0) + coalesce(added, 0) AS txn_count,
       CASE WHEN added IS NULL THEN s.balance ELSE abs(coalesce(s.balance, 0)) + gross END AS balance,
       CASE WHEN added IS NULL THEN s.time_ms ELSE greatest(last, 0) END AS last_ms
FROM since n FULL JOIN (SELECT * FROM saved WHERE NOT deleted) s ON n.name = s.key
"""

UNUSUAL_TRANSFERS_SQL = f"""
SELECT src_partition, src_offset, name, amount, seq - 1 AS last_count, CAST(before AS BIGINT) AS last_balance
FROM (SELECT *, sum(abs(amount)) OVER (PARTITION BY name ORDER BY seq) - abs(amount) AS before
      FROM ({DECODED_TRANSFERS_SQL}))
WHERE seq > 10 AND CAST(abs(amount) AS HUGEINT) * (seq - 1) > 10 * before
"""

OVERDRAFT_COVER_SQL = f"""
WITH sums AS (
  SELECT *, sum(CAST(amount AS HUGEINT)) OVER (PARTITION BY name ORDER BY seq) AS total FROM ({DECODED_TRANSFERS_SQL})),
covers AS (
  SELECT *, greatest(0, -min(total) OVER (PARTITION BY name ORDER BY seq)) AS total_cover FROM sums),
steps AS (
  SELECT *, coalesce(lag(total_cover) OVER (PARTITION BY name ORDER BY seq), 0) AS covered FROM covers)
SELECT src_partition, src_offset, name, amount, CAST(total - amount + covered AS DECIMAL(38,0)) AS funds,
       CAST(total_cover - covered AS DECIMAL(38,0)) AS cover, CAST(total_cover AS DECIMAL(38,0)) AS total_cover
FROM steps WHERE total_cover > covered
"""

TWO_FEED_ENRICHMENT_SQL = f"""
SELECT feed, src_partition, src_offset, name, amount, time, last_count, last_balance, greatest(last_time, 0) AS last_ms
FROM (SELECT *, count(*) OVER w - 1 AS last_count, CAST(sum(abs(amount)) OVER w - abs(amount) AS BIGINT) AS last_balance,
             lag(time) OVER (PARTITION BY name ORDER BY ts, feed, src_partition, src_offset) AS last_time
      FROM (SELECT 'transfer_log' AS feed, src_partition, src_offset, ts, name, amount, time FROM ({DECODED_TRANSFERS_SQL})
            UNION ALL
            SELECT DISTINCT 'transfer_rows', partition, "offset", timestamp, name, amount, time FROM transfer_rows)
      WINDOW w AS (PARTITION BY name ORDER BY ts, feed, src_partition, src_offset))
WHERE last_count > 0
"""

LANDED_OFFSETS_SQL = """
WITH landed AS (
  SELECT 'transfer_log' AS log, partition, "offset" AS o FROM transfer_log
  UNION ALL SELECT 'transfer_rows', partition, "offset" FROM transfer_rows
  UNION ALL SELECT 'balance_log', partition, "offset" FROM balance_log),
every AS (
  SELECT log, partition, unnest(range(size)) AS o
  FROM (SELECT log, partition, max(o) + 1 AS size FROM landed GROUP BY log, partition)),
counted AS (
  SELECT e.log, e.partition, e.o, count(l.o) AS copies FROM every e LEFT JOIN landed l USING (log, partition, o) GROUP BY ALL)
SELECT log, partition, min(o) AS first_offset, max(o) AS last_offset, copies
FROM (SELECT *, o - row_number() OVER (PARTITION BY log, partition, copies ORDER BY o) AS run FROM counted)
GROUP BY log, partition, copies, run
"""

BALANCE_HISTORY_SQL = """
WITH held AS (
  SELECT key, "timestamp", value FROM (
    SELECT *, row_number() OVER (PARTITION BY key, "timestamp" ORDER BY partition DESC, "offset" DESC) AS nth
    FROM balance_log WHERE key IS NOT NULL) WHERE nth = 1),
changes AS (
  SELECT * FROM (
    SELECT *, lag(value) OVER w AS earlier, row_number() OVER w AS nth
    FROM held WINDOW w AS (PARTITION BY key ORDER BY "timestamp"))
  WHERE nth = 1 OR value IS DISTINCT FROM earlier)
SELECT key, value, valid_from, valid_to
FROM (SELECT key, value, "timestamp" AS valid_from,
             lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") AS valid_to FROM changes)
WHERE value IS NOT NULL
"""

RESTATED_DAYS_SQL = f"""
WITH days AS (
  SELECT *, CAST((time - ((time % 86400000) + 86400000) % 86400000) // 86400000 AS BIGINT) AS epoch_day,
         epoch_us(ts) // 86400000000 AS arrived
  FROM ({DECODED_TRANSFERS_SQL}))
SELECT name, epoch_day, count(*) FILTER (arrived <= epoch_day) AS reported_count,
       CAST(coalesce(sum(abs(amount)) FILTER (arrived <= epoch_day), 0) AS DECIMAL(38,0)) AS reported_turnover,
       count(*) AS current_count, CAST(sum(abs(amount)) AS DECIMAL(38,0)) AS current_turnover,
       max(ts) FILTER (arrived > epoch_day) AS changed_at
FROM days GROUP BY name, epoch_day HAVING changed_at IS NOT NULL
"""

PEAK_TURNOVER_SQL = f"""
SELECT name, CAST(turnover AS DECIMAL(38,0)) AS peak_turnover, ts AS peak_at, n AS peak_count
FROM (SELECT name, ts, sum(abs(CAST(amount AS HUGEINT))) OVER w AS turnover, count(*) OVER w AS n
      FROM ({DECODED_TRANSFERS_SQL})
      WINDOW w AS (PARTITION BY name ORDER BY ts
                   RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW))
QUALIFY row_number() OVER (PARTITION BY name ORDER BY turnover DESC, ts) = 1
"""

FORGOTTEN_RECORDS_SQL = f"""
WITH forgotten AS (
  SELECT key AS name FROM balance_log WHERE key IS NOT NULL GROUP BY key
  HAVING arg_max(value IS NULL, ("timestamp", partition, "offset")))
SELECT 'transfer_log' AS log, partition, "offset" FROM transfer_log WHERE key IN (FROM forgotten)
UNION SELECT 'transfer_log', src_partition, src_offset FROM ({KEYED_TRANSFERS_SQL}) WHERE key IN (FROM forgotten)
UNION SELECT 'transfer_rows', partition, "offset" FROM transfer_rows WHERE name IN (FROM forgotten)
UNION SELECT 'balance_log', partition, "offset" FROM balance_log WHERE key IN (FROM forgotten)
"""
