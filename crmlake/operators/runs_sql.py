"""Scan ledgers, retry outcomes and watermark commits stated in DuckDB SQL.

Used to check :mod:`crmlake.operators.runs` and the watermark commit of
:mod:`crmlake.plans.ingest` on the same tables.
"""

from crmlake.operators.records_sql import HISTORY_CTE

PLAIN_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

SCAN_STATUS_SQL = """
SELECT DISTINCT ON (scan_id) scan_id, tenant_id, status, resources, page_limit, created_at, changed_at, error, removed
FROM scan_log ORDER BY scan_id, seq DESC
"""

PROGRESS_CTE = HISTORY_CTE + """,
status AS (
    SELECT DISTINCT ON (scan_id) scan_id, tenant_id, status, resources, created_at, removed
    FROM scan_log ORDER BY scan_id, seq DESC
),
live AS (SELECT * FROM status WHERE NOT removed),
requested AS (SELECT scan_id, tenant_id, unnest(resources) AS resource FROM live),
chain_pages AS (
    SELECT tenant_id, scan_id, resource, count(*) AS pages, max(page) AS last_page
    FROM pages GROUP BY tenant_id, scan_id, resource
),
chain_last AS (
    SELECT c.*, p.next_cursor FROM chain_pages c
    JOIN pages p ON p.tenant_id = c.tenant_id AND p.scan_id = c.scan_id AND p.resource = c.resource
                AND p.page = c.last_page
),
chain_rows AS (SELECT tenant_id, scan_id, resource, count(*) AS records FROM history GROUP BY ALL),
chain_newest AS (SELECT tenant_id, scan_id, resource, max(src_ts) AS newest_seen FROM decided GROUP BY ALL),
progress AS (
    SELECT r.scan_id, r.tenant_id, r.resource,
        coalesce(l.pages, 0) AS pages, coalesce(h.records, 0) AS records, l.next_cursor,
        coalesce(l.pages, 0) > 0 AND l.next_cursor IS NULL AS done,
        greatest(CASE WHEN coalesce(l.pages, 0) > 0 THEN n.newest_seen END, s.watermark) AS newest
    FROM requested r
    LEFT JOIN chain_last l ON l.tenant_id = r.tenant_id AND l.scan_id = r.scan_id AND l.resource = r.resource
    LEFT JOIN chain_rows h ON h.tenant_id = r.tenant_id AND h.scan_id = r.scan_id AND h.resource = r.resource
    LEFT JOIN chain_newest n ON n.tenant_id = r.tenant_id AND n.scan_id = r.scan_id AND n.resource = r.resource
    LEFT JOIN stored s ON s.tenant_id = r.tenant_id AND s.resource = r.resource
),
summary AS (
    SELECT l.scan_id, l.tenant_id, l.status, l.created_at,
        coalesce(sum(p.records), 0) AS records_extracted,
        count(p.resource) AS resources_total,
        count(p.resource) FILTER (WHERE p.done) AS resources_done,
        coalesce(bool_and(p.done), true) AS all_done
    FROM live l LEFT JOIN progress p ON p.scan_id = l.scan_id
    GROUP BY l.scan_id, l.tenant_id, l.status, l.created_at
)
"""

RESOURCE_PROGRESS_SQL = PROGRESS_CTE + """
SELECT * FROM progress
"""

SCAN_SUMMARY_SQL = PROGRESS_CTE + """
SELECT scan_id, tenant_id, status, records_extracted, resources_total, resources_done, all_done FROM summary
"""

TENANT_STATISTICS_SQL = PROGRESS_CTE + """
SELECT tenant_id, status, count(*) AS scans, sum(records_extracted) AS records_extracted
FROM summary GROUP BY tenant_id, status
"""

LIST_SCANS_SQL = PROGRESS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, scan_id ASC) AS INTEGER) AS rank,
    scan_id, status, created_at, records_extracted
FROM summary WHERE tenant_id = 'org-0000-meridian'
ORDER BY created_at DESC, scan_id ASC LIMIT 20 OFFSET 0
"""

RETRY_SCHEDULE_SQL = rf"""
WITH attempts AS (
    SELECT *,
        status_code IS NULL OR status_code = 429 OR status_code BETWEEN 500 AND 599 AS retryable,
        pow(2, attempt) AS backoff
    FROM fetch_log
),
outcomes AS (
    SELECT *,
        CASE WHEN retryable AND attempt < 4 THEN 'retry'
             WHEN retryable THEN 'exhausted'
             WHEN status_code = 200 AND error IS NULL THEN 'ok'
             ELSE 'fatal' END AS outcome,
        CASE WHEN status_code IS NULL THEN backoff
             WHEN retry_after IS NOT NULL THEN coalesce(
                 CASE WHEN regexp_full_match(trim(retry_after), '{PLAIN_NUMBER}') THEN TRY_CAST(trim(retry_after) AS DOUBLE) END,
                 epoch(try_strptime(regexp_replace(trim(retry_after), '^[A-Za-z]{{3}},\s*', ''), '%d %b %Y %H:%M:%S GMT'))
                     - epoch(requested_at),
                 backoff)
             ELSE coalesce(
                 CASE WHEN regexp_full_match(trim(interval_ms), '{PLAIN_NUMBER}') THEN TRY_CAST(trim(interval_ms) AS DOUBLE) / 1000 END,
                 backoff)
        END AS wait
    FROM attempts
)
SELECT request_id, outcome, CASE WHEN outcome = 'retry' THEN greatest(wait, 0.0) END AS wait_seconds
FROM outcomes
"""

COMMIT_WATERMARKS_SQL = HISTORY_CTE + """,
completed AS (
    SELECT DISTINCT ON (scan_id) scan_id, tenant_id, resources, created_at
    FROM scan_log WHERE status = 'completed' ORDER BY scan_id, seq DESC
),
completed_resources AS (
    SELECT scan_id, tenant_id, created_at, unnest(resources) AS resource FROM completed
),
newest AS (SELECT tenant_id, scan_id, resource, max(src_ts) AS newest_seen FROM decided GROUP BY ALL),
contributions AS (
    SELECT c.tenant_id, c.resource, least(n.newest_seen, c.created_at) AS watermark
    FROM completed_resources c
    JOIN newest n ON n.tenant_id = c.tenant_id AND n.scan_id = c.scan_id AND n.resource = c.resource
    WHERE n.newest_seen IS NOT NULL
)
SELECT tenant_id, resource, max(watermark) AS watermark
FROM (SELECT tenant_id, resource, watermark FROM watermark_log UNION ALL SELECT * FROM contributions)
GROUP BY tenant_id, resource
"""
