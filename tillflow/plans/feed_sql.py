"""Reference SQL (DuckDB dialect) for the one-batch feed reports.

Each constant states, in plain SQL over the tables registered as views
under their own names, what the matching job in ``tillflow.plans.feed`` or
``tillflow.plans.reports`` returns. The tests run both and compare. The
SQL numbers lines with a window per file and deduplicates with a window
per id: fine for a reference on test data, not how the jobs run at scale.
"""

# Whitespace a line strip removes (RE2 syntax), and the literal forms the
# coercions accept; the same sets as the Spark helpers.
_WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]"
    r"(:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:[0-9]{2})?)?)?)?$"
)
_TS_ZONED = r":[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:[0-9]{2})?)$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '{_TS_RE}') THEN "
        f"CASE WHEN regexp_matches({t}, '{_TS_ZONED}') THEN TRY_CAST({t} AS TIMESTAMPTZ) "
        f"ELSE timezone('UTC', TRY_CAST({t} AS TIMESTAMP)) END END"
    )


def file_date_sql(base_date: str = "2026-01-01") -> str:
    """The date a sales file's name stands for: day N is base_date plus N-1 days."""
    return (
        "CASE WHEN regexp_full_match(file_name, '^sales_day_([0-9]+)\\.csv$') THEN "
        f"CAST(DATE '{base_date}' + TRY_CAST(regexp_extract(file_name, '^sales_day_([0-9]+)\\.csv$', 1) "
        "AS INTEGER) - 1 AS DATE) END"
    )


_FILE_DATE = file_date_sql()


def feed_stages(base_date: str = "2026-01-01") -> str:
    """Stages of one batch from empty, as common table expressions."""
    return _FEED_STAGES.replace("{file_date}", file_date_sql(base_date))


_FEED_STAGES = f"""
listed AS (
  SELECT file_path, file_name, file_size FROM feed_files
  WHERE suffix(file_name, '.csv') AND file_size > 0
    AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
),
rules AS (
  SELECT pattern, string_split(expected_cols, ',') AS expected_columns,
         CAST(len(string_split(expected_cols, ',')) AS INTEGER) AS width, description
  FROM feed_registry
),
routed AS (
  SELECT l.file_path, l.file_name, l.file_size, r.pattern, r.expected_columns, r.width
  FROM listed l
  LEFT JOIN (
    SELECT l2.file_path, min(r2.pattern) AS pattern
    FROM listed l2 JOIN rules r2 ON regexp_matches(l2.file_name, '^(?:' || r2.pattern || ')')
    GROUP BY l2.file_path
  ) m USING (file_path)
  LEFT JOIN rules r ON r.pattern = m.pattern
),
first_lines AS (
  SELECT file_path, max(raw_line) AS header_line FROM feed_lines WHERE line_no = 1 GROUP BY file_path
),
headers AS (
  SELECT r.*,
         CASE WHEN h.header_line IS NOT NULL THEN
           string_split({_strip("regexp_replace(h.header_line, '^\\x{FEFF}', '')")}, ',') END AS got
  FROM routed r LEFT JOIN first_lines h USING (file_path)
  WHERE r.pattern IS NOT NULL
),
checked_files AS (
  SELECT *, coalesce(got = expected_columns, false) AS header_ok FROM headers
),
accepted AS (
  SELECT file_path, file_name, file_size, pattern, width AS width_expected, {{file_date}} AS file_date
  FROM checked_files WHERE header_ok
),
stripped AS (
  SELECT l.file_path AS source_file, l.line_no AS phys, {_strip("l.raw_line")} AS raw_line,
         a.width_expected, a.file_date
  FROM (SELECT DISTINCT file_path, line_no, raw_line FROM feed_lines) l
  JOIN accepted a USING (file_path)
  WHERE l.line_no >= 2
),
data_lines AS (
  SELECT source_file,
         CAST(row_number() OVER (PARTITION BY source_file ORDER BY phys) AS INTEGER) AS line_no,
         raw_line, width_expected, file_date
  FROM stripped WHERE raw_line <> ''
),
split AS (
  SELECT *, string_split(raw_line, ',') AS f FROM data_lines
),
parsed AS (
  SELECT source_file, line_no, raw_line, width_expected, file_date,
         CAST(len(f) AS INTEGER) AS width,
         f[1] AS transaction_id, f[2] AS ts_text, f[3] AS store_id, f[4] AS sku,
         f[5] AS sku_name, f[6] AS quantity_text, f[7] AS price_text
  FROM split
),
typed AS (
  SELECT *,
    {_ts("trim(ts_text, ' ')")} AS ts,
    CASE WHEN regexp_full_match(trim(quantity_text, ' '), '{_INT_RE}')
         THEN TRY_CAST(trim(quantity_text, ' ') AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(trim(price_text, ' '), '{_DEC_RE}')
         THEN TRY_CAST(trim(price_text, ' ') AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(trim(price_text, ' '), '{_DEC_RE}')
              AND TRY_CAST(trim(price_text, ' ') AS DECIMAL(10,2)) IS NOT NULL
         THEN NOT starts_with(trim(price_text, ' '), '-')
              AND regexp_matches(regexp_extract(trim(price_text, ' '), '^[+-]?([0-9.]*)', 1), '[1-9]')
         END AS positive
  FROM parsed
),
checked AS (
  SELECT *,
    CASE
      WHEN width <> width_expected
        THEN 'COLUMN_COUNT_MISMATCH(' || width || ' cols, expected ' || width_expected || ')'
      WHEN trim(transaction_id, ' ') = '' THEN 'NULL_TRANSACTION_ID'
      WHEN ts IS NULL THEN 'INVALID_TIMESTAMP'
      WHEN length(trim(sku, ' ')) > 50 THEN 'SKU_TOO_LONG'
      WHEN trim(sku_name, ' ') = '' THEN 'NULL_SKU_NAME'
      WHEN quantity IS NULL OR quantity <= 0 THEN 'INVALID_QUANTITY'
      WHEN price IS NULL OR NOT positive THEN 'INVALID_PRICE'
    END AS error_reason
  FROM typed
),
valid AS (
  SELECT source_file, line_no, trim(transaction_id, ' ') AS transaction_id, ts AS timestamp,
         CAST(timezone('UTC', ts) AS DATE) AS business_date,
         trim(store_id, ' ') AS store_id, trim(sku, ' ') AS sku,
         upper(trim(sku_name, ' ')) AS sku_name, quantity, price, file_date
  FROM checked WHERE error_reason IS NULL
),
flagged AS (
  SELECT *, coalesce(file_date IS NOT NULL AND business_date <> file_date, false) AS is_late FROM valid
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY timestamp DESC, source_file, line_no) AS rn
  FROM valid
),
latest AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
),
counts AS (
  SELECT a.file_path AS source_file,
         CAST(count(c.line_no) AS BIGINT) AS raw_count,
         CAST(count(c.error_reason) AS BIGINT) AS error_count,
         CAST(count(c.line_no) - count(c.error_reason) AS BIGINT) AS valid_count,
         CAST(count(c.line_no) FILTER (WHERE c.error_reason IS NULL)
              - count(DISTINCT CASE WHEN c.error_reason IS NULL THEN trim(c.transaction_id, ' ') END)
              AS BIGINT) AS duplicate_count,
         CAST(count(*) FILTER (WHERE c.error_reason IS NULL AND c.file_date IS NOT NULL
                               AND CAST(timezone('UTC', c.ts) AS DATE) <> c.file_date) AS BIGINT)
           AS late_record_count
  FROM accepted a LEFT JOIN checked c ON c.source_file = a.file_path
  GROUP BY a.file_path
)
"""


FEED_STAGES = feed_stages()


def _with(select: str) -> str:
    return "WITH " + FEED_STAGES + select


LIST_FEED_FILES_SQL = _with("SELECT file_path, file_name, file_size FROM listed")

FEED_RULES_SQL = _with("SELECT pattern, expected_columns, width, description FROM rules")

ROUTE_FILES_SQL = _with("SELECT file_path, file_name, pattern, expected_columns FROM routed")

CHECK_HEADERS_SQL = _with("SELECT file_path, got, header_ok FROM checked_files")

SKIP_LOADED_FILES_SQL = _with("""
SELECT r.file_path, r.file_name, r.file_size, g.status AS ledger_status, g.file_size AS ledger_size
FROM routed r LEFT JOIN file_ledger g USING (file_path)
WHERE r.pattern IS NOT NULL
  AND NOT coalesce(g.status = 'SUCCESS' AND g.file_size = r.file_size, false)
""")

FILE_BUSINESS_DATE_SQL = f"SELECT file_path, file_name, {_FILE_DATE} AS file_date FROM feed_files"

NUMBER_DATA_LINES_SQL = _with("SELECT source_file, line_no, raw_line FROM data_lines")

SPLIT_FIELDS_SQL = _with("""
SELECT source_file, line_no, width, transaction_id, ts_text, store_id, sku, sku_name,
       quantity_text, price_text FROM parsed
""")

WIDTH_CHECK_SQL = _with("""
SELECT source_file, line_no, raw_line, error_reason FROM checked WHERE width <> width_expected
""")

PARSE_TIMESTAMPS_SQL = _with(
    "SELECT source_file, line_no, ts FROM typed WHERE width = width_expected"
)

PARSE_DECIMALS_SQL = _with(
    "SELECT source_file, line_no, price, positive FROM typed WHERE width = width_expected"
)

PARSE_INTEGERS_SQL = _with(
    "SELECT source_file, line_no, quantity FROM typed WHERE width = width_expected"
)

VALIDATE_LINES_SQL = _with("SELECT source_file, line_no, raw_line, error_reason FROM checked")

NORMALIZE_VALID_ROWS_SQL = _with("""
SELECT source_file, line_no, transaction_id, timestamp, business_date, store_id, sku, sku_name,
       quantity, price FROM valid
""")

FLAG_LATE_ROWS_SQL = _with(
    "SELECT source_file, line_no, business_date, file_date, is_late FROM flagged"
)

UNQUARANTINED_LINES_SQL = _with("""
SELECT d.source_file, d.line_no, d.raw_line FROM data_lines d
WHERE NOT EXISTS (SELECT 1 FROM quarantine_log q
                  WHERE q.source_file = d.source_file AND q.line_no = d.line_no)
""")

LATEST_PER_TRANSACTION_SQL = _with("""
SELECT transaction_id, timestamp, business_date, store_id, sku, sku_name, quantity, price,
       source_file FROM latest
""")

PER_FILE_COUNTS_SQL = _with(
    "SELECT source_file, raw_count, error_count, valid_count FROM counts"
)

WITHIN_FILE_DUPLICATES_SQL = _with("SELECT source_file, duplicate_count FROM counts")

LATE_COUNTS_SQL = _with("SELECT source_file, late_record_count FROM counts")

LATENESS_BY_FILE_SQL = _with("""
SELECT source_file, CAST(file_date - business_date AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS late_rows
FROM flagged WHERE is_late GROUP BY ALL
""")

SUPERSEDED_LINES_SQL = _with("""
SELECT v.source_file, v.line_no, v.transaction_id, w.source_file AS winner_file,
       w.line_no AS winner_line_no
FROM valid v JOIN latest w USING (transaction_id)
WHERE NOT (v.source_file = w.source_file AND v.line_no = w.line_no)
""")

LINE_FATES_SQL = _with("""
SELECT c.source_file, c.line_no,
       CASE WHEN c.error_reason IS NOT NULL THEN 'REJECTED'
            WHEN w.line_no IS NOT NULL THEN 'LOADED' ELSE 'SUPERSEDED' END AS fate,
       c.error_reason
FROM checked c LEFT JOIN latest w ON w.source_file = c.source_file AND w.line_no = c.line_no
""")

FEED_RECONCILIATION_SQL = _with("""
SELECT CAST(coalesce(sum(raw_count), 0) AS BIGINT) AS raw_total,
       CAST((SELECT count(*) FROM latest) AS BIGINT) AS clean_loaded,
       CAST(coalesce(sum(error_count), 0) AS BIGINT) AS error_total,
       CAST(coalesce(sum(valid_count), 0) - (SELECT count(*) FROM latest) AS BIGINT)
         AS duplicates_removed,
       CAST(coalesce(sum(late_record_count), 0) AS BIGINT) AS late_total
FROM counts
""")

FEED_STORE_DAILY_SUMMARY_SQL = _with("""
SELECT store_id, business_date,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_units
FROM latest GROUP BY store_id, business_date
""")

CROSS_FILE_DUPLICATES_SQL = _with("""
SELECT transaction_id, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
       CAST(count(*) AS BIGINT) AS n_lines
FROM valid GROUP BY transaction_id HAVING count(DISTINCT source_file) >= 2
""")

CONFLICTING_RESENDS_SQL = _with("""
SELECT transaction_id,
       CAST(count(DISTINCT (store_id, sku, quantity, price)) AS BIGINT) AS n_versions,
       CAST(count(*) AS BIGINT) AS n_lines, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM valid GROUP BY transaction_id
HAVING count(DISTINCT (store_id, sku, quantity, price)) >= 2
""")

TOP_REPEATED_IDS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY valid_lines DESC, transaction_id) AS INTEGER) AS rank,
       transaction_id, valid_lines, n_files
FROM (SELECT transaction_id, CAST(count(*) AS BIGINT) AS valid_lines,
             CAST(count(DISTINCT source_file) AS BIGINT) AS n_files
      FROM valid GROUP BY transaction_id)
ORDER BY valid_lines DESC, transaction_id LIMIT 10
""")

STORE_MOVES_SQL = _with("""
SELECT f.transaction_id, f.store_id AS old_store_id, f.business_date AS old_business_date,
       l.store_id AS new_store_id, l.business_date AS new_business_date
FROM sales_fact f JOIN latest l USING (transaction_id)
WHERE l.timestamp > f.timestamp
  AND (f.store_id <> l.store_id OR f.business_date <> l.business_date)
""")

UPSERT_CHANGE_SUMMARY_SQL = _with("""
, kinds(change) AS (VALUES ('INSERTED'), ('REPLACED'), ('KEPT_EQUAL'), ('KEPT_NEWER')),
pairs AS (
  SELECT CASE WHEN f.transaction_id IS NULL THEN 'INSERTED'
              WHEN l.timestamp > f.timestamp THEN 'REPLACED'
              WHEN l.timestamp = f.timestamp THEN 'KEPT_EQUAL' ELSE 'KEPT_NEWER' END AS change,
         (f.transaction_id IS NOT NULL AND l.timestamp > f.timestamp
          AND l.business_date <> f.business_date) AS moved
  FROM latest l LEFT JOIN sales_fact f USING (transaction_id)
)
SELECT k.change, CAST(count(p.change) AS BIGINT) AS n_ids,
       CAST(count(*) FILTER (WHERE p.moved) AS BIGINT) AS moved_day
FROM kinds k LEFT JOIN pairs p USING (change) GROUP BY k.change
""")

STORE_DAILY_SUMMARY_SQL = """
SELECT store_id, business_date,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_units
FROM sales_fact GROUP BY store_id, business_date
"""

DAILY_REVENUE_TOTALS_SQL = """
SELECT business_date, CAST(sum(price * quantity) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_units
FROM sales_fact GROUP BY business_date
"""

RECONCILIATION_TOTALS_SQL = """
SELECT CAST((SELECT coalesce(sum(raw_count), 0) FROM run_counts) AS BIGINT) AS raw_total,
       CAST((SELECT count(*) FROM sales_fact) AS BIGINT) AS clean_loaded,
       CAST((SELECT coalesce(sum(error_count), 0) FROM run_counts) AS BIGINT) AS error_total,
       CAST((SELECT coalesce(sum(valid_count), 0) FROM run_counts)
            - (SELECT count(*) FROM sales_fact) AS BIGINT) AS duplicates_removed,
       CAST((SELECT coalesce(sum(late_record_count), 0) FROM run_counts) AS BIGINT) AS late_total
"""

FILE_RECONCILIATION_SQL = """
SELECT source_file, raw_count, valid_count, error_count,
       duplicate_count AS within_file_duplicates, late_record_count
FROM run_counts ORDER BY source_file
"""

ERRORS_BY_REASON_SQL = """
SELECT error_reason, CAST(count(*) AS BIGINT) AS error_count FROM quarantine_log GROUP BY error_reason
"""

ERRORS_BY_FILE_REASON_SQL = """
SELECT source_file, error_reason, CAST(count(*) AS BIGINT) AS error_count,
       CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines
FROM quarantine_log GROUP BY source_file, error_reason
"""

FACT_INTEGRITY_CHECK_SQL = """
SELECT transaction_id, violation FROM (
  SELECT transaction_id,
    CASE WHEN business_date <> CAST(timezone('UTC', timestamp) AS DATE) THEN 'DATE_MISMATCH'
         WHEN length(sku) > 50 THEN 'SKU_TOO_LONG'
         WHEN trim(sku_name, ' ') = '' THEN 'NULL_SKU_NAME'
         WHEN sku_name <> upper(sku_name) THEN 'NAME_NOT_UPPER'
         WHEN quantity <= 0 THEN 'INVALID_QUANTITY'
         WHEN price < 0 THEN 'INVALID_PRICE' END AS violation
  FROM sales_fact)
WHERE violation IS NOT NULL
"""

# ---- loads against stored state ------------------------------------------

_PENDING = """
, pending AS (
  SELECT a.* FROM accepted a LEFT JOIN file_ledger g USING (file_path)
  WHERE NOT coalesce(g.status = 'SUCCESS' AND g.file_size = a.file_size, false)
)"""


def _merged_fact(arrival: str, stored: bool = True) -> str:
    """Stored rows merged with the valid rows of ``pending`` files, newer wins.

    Ties on time keep the stored row, then follow ``arrival`` (an expression
    over the pending file ``p``), then the file name and line number.
    """
    stored_rows = """
    SELECT transaction_id, timestamp, business_date, store_id, sku, sku_name, quantity, price,
           source_file, 0 AS origin, CAST(0 AS BIGINT) AS arrival, CAST(NULL AS INTEGER) AS line_no
    FROM sales_fact
    UNION ALL""" if stored else ""
    return f"""
, merged_rows AS ({stored_rows}
    SELECT v.transaction_id, v.timestamp, v.business_date, v.store_id, v.sku, v.sku_name,
           v.quantity, v.price, v.source_file, 1 AS origin, CAST({arrival} AS BIGINT) AS arrival,
           v.line_no
    FROM valid v JOIN pending p ON p.file_path = v.source_file
)
, merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
             ORDER BY timestamp DESC, origin, arrival, source_file, line_no) AS rn
    FROM merged_rows) WHERE rn = 1
)"""


_FACT_DATA = """
SELECT transaction_id, timestamp, business_date, store_id, sku, sku_name, quantity, price,
       source_file FROM merged
"""

_SUMMARY_OF_MERGED = """
SELECT store_id, business_date,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_units
FROM merged GROUP BY store_id, business_date
"""

# The fact table after one load (clock column left out); also what a load
# stopped part way and run again must leave.
LOAD_SALES_FOLDER_DATA_SQL = _with(_PENDING + _merged_fact("0") + _FACT_DATA)

# The fact table after a file stream: ties follow delivery time.
_STREAM_ARRIVAL = "epoch_us(p.modified_at)"
_STREAM_STAGES = _PENDING.replace(
    "SELECT a.* FROM accepted a", "SELECT a.*, f.modified_at FROM accepted a JOIN feed_files f USING (file_path)"
)
STREAM_SALES_FOLDER_SQL = _with(_STREAM_STAGES + _merged_fact(_STREAM_ARRIVAL) + _FACT_DATA)
STREAM_STORE_DAILY_SUMMARY_SQL = _with(
    _STREAM_STAGES + _merged_fact(_STREAM_ARRIVAL) + _SUMMARY_OF_MERGED
)

# Backfill from empty, one file date at a time (undated files last).
DAY_BY_DAY_BACKFILL_SQL = _with(
    "\n, pending AS (SELECT * FROM accepted)"
    + _merged_fact("coalesce(p.file_date - DATE '2026-01-01', 4611686018427387904)", stored=False)
    + _FACT_DATA
)

# Rejected lines per reason when every accepted file is loaded once.
STREAM_ERRORS_BY_REASON_SQL = _with("""
SELECT error_reason, CAST(count(*) AS BIGINT) AS error_count
FROM checked WHERE error_reason IS NOT NULL GROUP BY error_reason
""")

PROCESS_STAGED_LINES_SQL = _with("""
SELECT source_file, raw_count, valid_count, error_count, duplicate_count, late_record_count
FROM counts
""")

RESTATED_STORE_DAYS_SQL = _with(
    "\n, pending AS (SELECT * FROM accepted)" + _merged_fact("0") + """
, before AS (
  SELECT store_id, business_date, CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue,
         CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM sales_fact GROUP BY ALL
), after AS (
  SELECT store_id, business_date, CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue,
         CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM merged GROUP BY ALL
)
SELECT coalesce(b.store_id, a.store_id) AS store_id,
       coalesce(b.business_date, a.business_date) AS business_date,
       b.revenue AS revenue_before, a.revenue AS revenue_after,
       b.transactions AS transactions_before, a.transactions AS transactions_after,
       b.units AS units_before, a.units AS units_after
FROM before b FULL OUTER JOIN after a
  ON a.store_id = b.store_id AND a.business_date = b.business_date
WHERE b.revenue IS DISTINCT FROM a.revenue OR b.transactions IS DISTINCT FROM a.transactions
   OR b.units IS DISTINCT FROM a.units
""")

_OUTCOME_CTES = """
, outcome_base AS (
  SELECT f.file_path,
         l.file_path IS NOT NULL AS listed,
         r.pattern IS NOT NULL AS known,
         coalesce(g.status = 'SUCCESS' AND g.file_size = f.file_size, false) AS loaded_before,
         coalesce(c.header_ok, false) AS header_ok,
         (SELECT count(*) FROM data_lines d WHERE d.source_file = f.file_path) AS n_lines
  FROM feed_files f
  LEFT JOIN listed l USING (file_path)
  LEFT JOIN routed r USING (file_path)
  LEFT JOIN file_ledger g USING (file_path)
  LEFT JOIN checked_files c USING (file_path)
)"""

FILE_OUTCOMES_SQL = _with(_OUTCOME_CTES + """
SELECT file_path,
       CASE WHEN NOT listed THEN 'NOT_LISTED' WHEN NOT known THEN 'UNKNOWN_FEED'
            WHEN loaded_before THEN 'SKIPPED_LOADED' WHEN NOT header_ok THEN 'FAILED'
            ELSE 'LOADED' END AS outcome,
       CAST(CASE WHEN listed AND known AND NOT loaded_before AND header_ok THEN n_lines ELSE 0 END
            AS BIGINT) AS data_lines
FROM outcome_base
""")

# The second of two loads over an unchanged folder: loaded files are skipped,
# failed ones fail again.
RERUN_LOAD_SQL = _with(_OUTCOME_CTES + """
SELECT file_path,
       CASE WHEN NOT listed THEN 'NOT_LISTED' WHEN NOT known THEN 'UNKNOWN_FEED'
            WHEN loaded_before OR header_ok THEN 'SKIPPED_LOADED' ELSE 'FAILED' END AS outcome,
       CAST(0 AS BIGINT) AS data_lines
FROM outcome_base
""")

LATE_REVENUE_BY_STORE_DAY_SQL = _with("""
SELECT l.store_id, l.business_date,
       CAST(coalesce(sum(CASE WHEN a.file_date > l.business_date THEN l.price * l.quantity END), 0)
            AS DECIMAL(31,2)) AS late_revenue,
       CAST(count(*) FILTER (WHERE a.file_date > l.business_date) AS BIGINT) AS late_transactions,
       CAST(coalesce(sum(CASE WHEN NOT coalesce(a.file_date > l.business_date, false)
                              THEN l.price * l.quantity END), 0) AS DECIMAL(31,2)) AS on_time_revenue
FROM latest l LEFT JOIN accepted a ON a.file_path = l.source_file
GROUP BY l.store_id, l.business_date
""")
