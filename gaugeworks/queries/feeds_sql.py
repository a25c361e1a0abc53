"""DuckDB reference queries for :mod:`gaugeworks.queries.feeds`."""

from gaugeworks.queries.measurements_sql import WHITE_SPACE, strict_timestamp_sql


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


_ARRIVALS_CTE = f"""
arrivals AS (
    SELECT DISTINCT upload_id, {_trim_sql("lower(env)")} AS env, {_trim_sql("lower(feed)")} AS feed,
           replace(bucket, '+', ' ') AS bucket,
           regexp_extract(replace(object_key, '+', ' '), '(?s)^(.*)/', 1) AS folder,
           string_split(replace(object_key, '+', ' '), '/')[-1] AS file_name,
           replace(archive_path, '+', ' ') AS archive_path,
           {strict_timestamp_sql("rtrim(archive_time, '_')", "%Y%m%d_%H%M%S")} AS archived_at
    FROM uploads)"""

_ROUTED_CTES = f"""{_ARRIVALS_CTE},
switches AS (
    SELECT env, value AS document,
           CASE WHEN json_valid(value) AND starts_with(ltrim(value, ' ' || chr(10)), '{{')
                THEN value END AS object
    FROM feed_config WHERE item = 'feed_flags'),
routed AS (
    SELECT a.*, staging_table, live_table, mode, domain_id, c.value AS recipients,
           CASE WHEN document IS NULL THEN '-2' WHEN object IS NULL THEN '-1'
                ELSE coalesce(json_extract_string(object, '/' || a.feed), '-3') END AS flag,
           CASE WHEN mode IS NULL THEN 'unknown_feed' WHEN flag = '1' THEN 'go' ELSE 'blocked' END
               AS decision
    FROM arrivals a LEFT JOIN feed_registry USING (feed) LEFT JOIN switches USING (env)
    LEFT JOIN feed_config c
           ON c.env = a.env AND c.item = coalesce(recipients_key, 'notify_default'))"""

# Each token is a CSV field plus its delimiter; an unclosed quote consumes the rest of the input.
_UPLOAD_ROWS_CTES = r"""
contents AS (SELECT DISTINCT upload_id, content FROM uploads),
bodies AS (
    SELECT upload_id, regexp_replace(hex(content), '^EFBBBF', '') AS digits FROM contents),
texts AS (
    SELECT upload_id, coalesce(TRY(decode(unhex(digits))), array_to_string(list_transform(
               regexp_extract_all(digits, '..'), lambda b: chr(CAST('0x' || b AS INT))), ''))
           || chr(10) AS text
    FROM bodies),
tokens AS (
    SELECT upload_id, generate_subscripts(found, 1) AS place, unnest(found) AS token
    FROM (SELECT upload_id, regexp_extract_all(
              text, '"(?:[^"]|"")*(?:$|"(?:[^",\n][^,\n]*)?[,\n])|[^,\n]*[,\n]') AS found
          FROM texts)),
cells AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (ends_with(token, chr(10))) OVER (PARTITION BY upload_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens),
records AS (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line) - 2 AS row_no,
           bool_or(regexp_full_match(token, '"(?:[^"]|"")*')) AS unclosed,
           bool_or(starts_with(raw, '"') AND NOT regexp_full_match(raw, '"(?:[^"]|"")*"'))
               AS continued,
           list(CASE WHEN starts_with(raw, '"')
                     THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
                     ELSE raw END ORDER BY place) AS fields
    FROM cells GROUP BY upload_id, line HAVING count(*) > 1 OR max(raw) <> ''),
files AS (
    SELECT upload_id, count(row_no) - 1 AS records,
           CASE WHEN bool_or(content IS NULL) THEN 'the file has no content'
                WHEN bool_or(row_no = -1 AND fields = ['id', 'name', 'amount', 'booked_on'])
                     IS NOT TRUE THEN 'the first record is not id,name,amount,booked_on'
                WHEN bool_or(unclosed) THEN 'a quote stays open'
                WHEN bool_or(continued) THEN 'a quoted field continues after its closing quote'
                WHEN max(len(fields)) > 4 THEN 'a record has more than 4 fields' END AS problem
    FROM contents LEFT JOIN records USING (upload_id) GROUP BY upload_id),
readable AS (SELECT upload_id, records AS data_rows FROM files WHERE problem IS NULL),
upload_rows AS (
    SELECT upload_id, row_no, f[1] AS id, f[2] AS name, f[3] AS amount, f[4] AS booked_on
    FROM (SELECT *, list_transform(fields, lambda x: CASE WHEN NOT list_contains(
              ['', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'], x) THEN x END) AS f
          FROM records SEMI JOIN readable USING (upload_id) WHERE row_no >= 0))"""

_CLEANED_AMOUNT = _trim_sql("replace(amount, ',', '')")

_VALIDATED_CTES = rf"""{_UPLOAD_ROWS_CTES},
typed AS (
    SELECT *, CASE WHEN regexp_full_match({_CLEANED_AMOUNT}, '[+-]?\d{{1,16}}(\.\d\d?)?')
                   THEN TRY_CAST({_CLEANED_AMOUNT} AS DECIMAL(18, 2)) END AS exact_amount,
           CAST({strict_timestamp_sql("booked_on", "%Y-%m-%d")} AS DATE) AS real_date
    FROM upload_rows),
checked AS (
    SELECT upload_id, data_rows, data_rows - count(id) AS missing_ids,
           count(id) - count(DISTINCT id) AS repeated_ids,
           count(amount) - count(exact_amount) AS bad_amounts,
           data_rows - count(real_date) AS bad_dates,
           CASE WHEN missing_ids + repeated_ids + bad_amounts > 0 THEN 'failed'
                WHEN bad_dates > 0 THEN 'warning' ELSE 'success' END AS verdict
    FROM readable LEFT JOIN typed USING (upload_id) GROUP BY upload_id, data_rows)"""

OUTCOMES_CTES = f"""{_ROUTED_CTES}, {_VALIDATED_CTES},
outcomes AS (
    SELECT routed.*,
           CASE WHEN archived_at IS NULL THEN 'bad_time' WHEN decision <> 'go' THEN decision
                WHEN verdict IS NULL THEN 'unreadable' WHEN mode = 'swap' THEN 'success'
                ELSE verdict END AS outcome,
           CASE WHEN outcome IN ('success', 'warning', 'failed') THEN data_rows END AS staged_rows,
           outcome = 'success' AND mode IN ('swap', 'validate_swap') AS published
    FROM routed LEFT JOIN checked USING (upload_id))"""


def _latest_contents_sql(table_column: str, condition: str) -> str:
    return f"""
WITH {OUTCOMES_CTES}
SELECT env, {table_column}, upload_rows.*
FROM (SELECT * FROM outcomes WHERE {condition} QUALIFY row_number() OVER (
          PARTITION BY env, feed ORDER BY archived_at DESC, upload_id DESC) = 1)
JOIN upload_rows USING (upload_id)"""


LOAD_RESULTS = f"""
WITH {OUTCOMES_CTES} SELECT upload_id, env, feed, outcome, staged_rows, published FROM outcomes"""

STAGING_CONTENTS = _latest_contents_sql("staging_table", "staged_rows IS NOT NULL")

LIVE_CONTENTS = _latest_contents_sql("live_table", "published")

AUDIT_WITHOUT_MESSAGES = f"""
WITH {OUTCOMES_CTES}
SELECT upload_id, file_name, 's3://' || bucket || '/' || folder AS source_dir,
       archived_at AS processed_at,
       CASE WHEN outcome IN ('success', 'warning') THEN 'S' ELSE 'F' END AS status,
       nullif(domain_id, 'NA') AS domain_id, archive_path
FROM outcomes"""

OUTBOX_WITHOUT_BODIES = f"""
WITH {OUTCOMES_CTES}
SELECT upload_id, recipients, file_name || ' Validation ' || CASE outcome
           WHEN 'success' THEN 'Succeeded' WHEN 'warning' THEN 'Succeeded with Warnings'
           ELSE 'Failed' END AS subject
FROM outcomes WHERE outcome IN ('success', 'warning', 'failed', 'unknown_feed')"""

UPLOAD_PARAMETERS = f"""
WITH {_ARRIVALS_CTE}
SELECT *, strftime(archived_at, '%Y-%m-%d %H:%M:%S') AS archived_text FROM arrivals"""

ROUTES = f"""
WITH {_ROUTED_CTES}
SELECT upload_id, staging_table, live_table, mode, recipients, flag, decision FROM routed"""

UPLOAD_ROWS = f"WITH {_UPLOAD_ROWS_CTES} SELECT * FROM upload_rows"

UNREADABLE_FILES = f"WITH {_UPLOAD_ROWS_CTES} SELECT upload_id, problem FROM files WHERE problem IS NOT NULL"

FILE_PROFILES = f"""
WITH {_UPLOAD_ROWS_CTES}
SELECT upload_id, octet_length(content) AS size_bytes, md5(content) AS md5,
       CASE WHEN TRY(decode(content)) IS NOT NULL THEN 'utf-8'
            WHEN content IS NOT NULL THEN 'latin-1' END AS encoding,
       CASE WHEN content IS NOT NULL THEN min(upload_id) OVER (PARTITION BY content) END
           AS first_upload_id,
       data_rows
FROM contents LEFT JOIN readable USING (upload_id)"""

TYPED_ROWS = f"""
WITH {_VALIDATED_CTES}
SELECT upload_id, row_no, id, exact_amount AS amount, real_date AS booked_on,
       (typed.amount IS NOT NULL AND exact_amount IS NULL)
           OR (typed.booked_on IS NOT NULL AND real_date IS NULL) AS lossy
FROM typed"""

_VIOLATION_MESSAGES = ", ".join(
    f"'{name} = ' || nullif({name}, 0)"
    for name in ("missing_ids", "repeated_ids", "bad_amounts", "bad_dates")
)
FILE_VALIDATION_RESULTS = f"""
WITH {_VALIDATED_CTES}
SELECT *, CASE verdict WHEN 'success' THEN 'Success' WHEN 'warning' THEN 'Warning: '
               ELSE 'Failed: ' END || concat_ws(', ', {_VIOLATION_MESSAGES}) AS message
FROM checked"""

ORDER_LINE_VALIDATION_RESULTS = """
WITH marked AS (
    SELECT l_shipdate IS NULL AS required, l_quantity NOT BETWEEN 1 AND 50 AS out_of_range,
           l_returnflag NOT IN ('A', 'N', 'R') AS not_allowed,
           count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS repeated,
           l_orderkey NOT IN (SELECT o_orderkey FROM orders) AS orphan
    FROM lineitem),
counted AS (
    SELECT unnest(['required', 'range', 'allowed', 'unique', 'reference']) AS rule,
           count(*) AS checked_rows,
           unnest([count(*) FILTER (required), count(*) FILTER (out_of_range),
                   count(*) FILTER (not_allowed), count(*) FILTER (repeated),
                   count(*) FILTER (orphan)]) AS violations
    FROM marked)
SELECT *, CASE WHEN violations = 0 THEN 'success' WHEN rule = 'range' THEN 'warning'
               ELSE 'failed' END AS verdict
FROM counted"""
