"""The record rules stated in DuckDB SQL, as an independent check of the Spark plans.

The statements read the landing tables registered as views under their own
names (``raw_pages``, ``association_pages``, ``watermark_log``,
``scan_log``, ``fetch_log``).  ``RECORDS_CTE`` states what a record is,
its id, time, links and classification; ``HISTORY_CTE`` adds the loaded
history rows and the current version of every record.  Each query's
statement appends its own final SELECT.  Times are returned as UTC
instants (TIMESTAMPTZ).
"""

RECORDS_CTE = r"""
WITH pages AS (
    SELECT DISTINCT ON (tenant_id, scan_id, resource, page)
        tenant_id, scan_id, resource, page, cursor, next_cursor, extracted_at, body
    FROM raw_pages
),
page_results AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
                 THEN json_extract(body, '$.results[*]') END
        END AS results
    FROM pages
),
bad_pages AS (
    SELECT tenant_id, scan_id, resource, page FROM page_results WHERE results IS NULL
),
raw_records AS (
    SELECT tenant_id, scan_id, resource, page, extracted_at, next_cursor,
        unnest(results) AS rec,
        CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS record_pos
    FROM page_results WHERE results IS NOT NULL
),
fields AS (
    SELECT *,
        CASE WHEN json_exists(rec, '$.id')
             THEN CASE WHEN json_type(rec, '$.id') = 'NULL' THEN NULL ELSE rec ->> '$.id' END
             ELSE rec ->> '$.engagement.id' END AS id,
        json_extract(rec, '$.updatedAt') AS c1,
        json_extract(rec, '$.properties.hs_lastmodifieddate') AS c2,
        json_extract(rec, '$.properties.lastmodifieddate') AS c3,
        json_extract(rec, '$.engagement.lastUpdated') AS c4,
        coalesce(lower(rec ->> '$.archived') = 'true', false) AS archived,
        CASE WHEN json_type(rec, '$.associations.companies.results') = 'ARRAY'
             THEN list_transform(json_extract(rec, '$.associations.companies.results[*]'), lambda x: x ->> '$.id')
             ELSE []::VARCHAR[] END AS inline_ids
    FROM raw_records
),
truthiness AS (
    SELECT *,
        c1 IS NOT NULL AND json_type(c1) <> 'NULL' AND NOT (json_type(c1) = 'VARCHAR' AND c1 ->> '$' = '')
            AND NOT (json_type(c1) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(c1 AS DOUBLE) = 0)
            AND NOT (json_type(c1) = 'BOOLEAN' AND CAST(c1 AS VARCHAR) = 'false')
            AND CAST(c1 AS VARCHAR) NOT IN ('[]', '{}') AS t1,
        c2 IS NOT NULL AND json_type(c2) <> 'NULL' AND NOT (json_type(c2) = 'VARCHAR' AND c2 ->> '$' = '')
            AND NOT (json_type(c2) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(c2 AS DOUBLE) = 0)
            AND NOT (json_type(c2) = 'BOOLEAN' AND CAST(c2 AS VARCHAR) = 'false')
            AND CAST(c2 AS VARCHAR) NOT IN ('[]', '{}') AS t2,
        c3 IS NOT NULL AND json_type(c3) <> 'NULL' AND NOT (json_type(c3) = 'VARCHAR' AND c3 ->> '$' = '')
            AND NOT (json_type(c3) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(c3 AS DOUBLE) = 0)
            AND NOT (json_type(c3) = 'BOOLEAN' AND CAST(c3 AS VARCHAR) = 'false')
            AND CAST(c3 AS VARCHAR) NOT IN ('[]', '{}') AS t3,
        c4 IS NOT NULL AND json_type(c4) <> 'NULL' AS t4
    FROM fields
),
chosen AS (
    SELECT *,
        CASE WHEN t1 THEN c1 WHEN t2 THEN c2 WHEN t3 THEN c3 WHEN t4 THEN c4 END AS time_value
    FROM truthiness
),
timed AS (
    SELECT *,
        time_value ->> '$' AS time_raw,
        CASE
            WHEN time_value IS NULL THEN NULL
            WHEN json_type(time_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
                CASE WHEN abs(TRY_CAST(time_value AS DOUBLE)) <= 253402300799999
                     THEN epoch_ms(CAST(floor(TRY_CAST(time_value AS DOUBLE)) AS BIGINT)) AT TIME ZONE 'UTC' END
            WHEN regexp_full_match(time_value ->> '$', '[0-9]+') THEN
                CASE WHEN try_cast(time_value ->> '$' AS BIGINT) <= 253402300799999
                     THEN epoch_ms(try_cast(time_value ->> '$' AS BIGINT)) AT TIME ZONE 'UTC' END
            WHEN regexp_matches(time_value ->> '$', '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN
                date_trunc('millisecond',
                    CASE WHEN regexp_matches(time_value ->> '$', '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                         THEN try_cast(time_value ->> '$' AS TIMESTAMPTZ)
                         ELSE try_cast(time_value ->> '$' AS TIMESTAMP) AT TIME ZONE 'UTC' END)
        END AS src_ts
    FROM chosen
),
link_pages AS (
    SELECT DISTINCT ON (tenant_id, scan_id, deal_id, page) tenant_id, scan_id, deal_id, page, body
    FROM association_pages
),
link_results AS (
    SELECT tenant_id, scan_id, deal_id, page,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]') END
        END AS results
    FROM link_pages
),
links AS (
    SELECT tenant_id, scan_id, deal_id, page,
        unnest(results) AS link, generate_subscripts(results, 1) AS pos
    FROM link_results WHERE results IS NOT NULL
),
continuation AS (
    SELECT tenant_id, scan_id, deal_id,
        list(link ->> '$.id' ORDER BY page, pos) AS cont_ids
    FROM links GROUP BY tenant_id, scan_id, deal_id
),
stored AS (
    SELECT tenant_id, resource, max(watermark) AS watermark FROM watermark_log GROUP BY tenant_id, resource
),
records AS (
    SELECT t.tenant_id, t.scan_id, t.resource, t.page, t.record_pos, t.extracted_at, t.next_cursor, t.rec,
        t.id, t.archived, t.time_raw, t.src_ts,
        t.time_value IS NOT NULL AND t.src_ts IS NULL AS bad_time,
        CASE WHEN t.resource = 'deals' THEN list_concat(t.inline_ids, coalesce(c.cont_ids, []::VARCHAR[]))
             ELSE t.inline_ids END AS company_ids,
        sha256(t.tenant_id || chr(0) || t.scan_id || chr(0) || t.resource || chr(0) || CAST(t.page AS VARCHAR)) AS batch_id,
        s.watermark
    FROM timed t
    LEFT JOIN continuation c
        ON t.resource = 'deals' AND c.tenant_id = t.tenant_id AND c.scan_id = t.scan_id AND c.deal_id = t.id
    LEFT JOIN stored s ON s.tenant_id = t.tenant_id AND s.resource = t.resource
),
classified AS (
    SELECT *,
        list_contains(list_transform(company_ids, lambda x: x IS NULL), true) AS link_missing,
        src_ts IS NULL OR watermark IS NULL OR src_ts >= watermark AS passes
    FROM records
),
decided AS (
    SELECT *,
        NOT bad_time AND passes AS kept,
        CASE WHEN bad_time THEN 'bad_time'
             WHEN passes AND id IS NULL THEN 'missing_id'
             WHEN passes AND link_missing THEN 'link_without_id' END AS reason
    FROM classified
)
"""

HISTORY_CTE = RECORDS_CTE + r""",
history AS (
    SELECT tenant_id, resource, id, scan_id, batch_id, record_pos, company_ids, archived,
        coalesce(src_ts, extracted_at) AS updated_at, extracted_at, rec,
        CASE WHEN json_exists(rec, '$.properties') THEN json_extract(rec, '$.properties') ELSE rec END AS props
    FROM decided WHERE kept AND reason IS NULL
),
current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tenant_id, resource, id
            ORDER BY updated_at DESC, extracted_at DESC, batch_id DESC, record_pos DESC) AS rn
        FROM history
    ) WHERE rn = 1
)
"""

RECORD_IDENTITY_SQL = RECORDS_CTE + """
SELECT tenant_id, scan_id, resource, page, record_pos, id FROM decided
"""

ASSOCIATION_IDS_SQL = RECORDS_CTE + """
SELECT f.tenant_id, f.scan_id, f.resource, f.page, f.record_pos,
    CASE WHEN list_contains(list_transform(f.inline_ids, lambda x: x IS NULL), true) THEN NULL ELSE f.inline_ids END AS company_ids
FROM fields f WHERE f.resource = 'deals'
"""

SOURCE_ASSOCIATION_PAGES_SQL = RECORDS_CTE + """
SELECT tenant_id, scan_id, resource, page, record_pos, id AS deal_id, company_ids
FROM classified WHERE resource = 'deals' AND NOT link_missing
"""

RESOLVE_UPDATED_AT_SQL = RECORDS_CTE + """
SELECT tenant_id, scan_id, resource, page, record_pos, src_ts, coalesce(src_ts, extracted_at) AS updated_at
FROM decided WHERE NOT bad_time
"""

NORMALIZE_TIMESTAMP_SQL = RECORDS_CTE + """
SELECT tenant_id, scan_id, resource, page, record_pos, time_raw AS raw, src_ts AS ts
FROM decided WHERE time_raw IS NOT NULL
"""

JOIN_WATERMARKS_SQL = RECORDS_CTE + """
SELECT tenant_id, scan_id, resource, page, record_pos, src_ts, watermark
FROM decided WHERE NOT bad_time
"""

FILTER_INCREMENTAL_SQL = RECORDS_CTE + """
SELECT tenant_id, scan_id, resource, page, record_pos FROM decided WHERE kept
"""

HIGH_WATERMARK_SQL = RECORDS_CTE + """
SELECT c.tenant_id, c.scan_id, c.resource,
    greatest(n.newest_seen, s.watermark) AS newest
FROM (SELECT DISTINCT tenant_id, scan_id, resource FROM pages) c
LEFT JOIN (SELECT tenant_id, scan_id, resource, max(src_ts) AS newest_seen FROM decided
           GROUP BY tenant_id, scan_id, resource) n
    ON n.tenant_id = c.tenant_id AND n.scan_id = c.scan_id AND n.resource = c.resource
LEFT JOIN stored s ON s.tenant_id = c.tenant_id AND s.resource = c.resource
"""

VALIDATE_RECORDS_SQL = RECORDS_CTE + """
SELECT tenant_id, scan_id, resource, page, CAST(NULL AS INTEGER) AS record_pos, 'bad_body' AS reason FROM bad_pages
UNION ALL
SELECT tenant_id, scan_id, resource, page, record_pos, reason FROM decided WHERE reason IS NOT NULL
"""

BATCH_IDENTITY_SQL = """
SELECT DISTINCT tenant_id, scan_id, resource, page,
    sha256(tenant_id || chr(0) || scan_id || chr(0) || resource || chr(0) || CAST(page AS VARCHAR)) AS batch_id
FROM raw_pages
"""

PARTITION_KEYS_SQL = """
SELECT DISTINCT ON (tenant_id, scan_id, resource, page) tenant_id, scan_id, resource, page,
    strftime(extracted_at AT TIME ZONE 'UTC', '%Y') AS year,
    strftime(extracted_at AT TIME ZONE 'UTC', '%m') AS month,
    sha256(tenant_id) AS tenant
FROM raw_pages
"""

DUPLICATE_PAGES_SQL = """
SELECT tenant_id, scan_id, resource, page, count(*) AS copies
FROM raw_pages GROUP BY tenant_id, scan_id, resource, page HAVING count(*) > 1
"""

SINK_RAW_PAGES_SQL = """
SELECT DISTINCT tenant_id, scan_id, resource, page, cursor, next_cursor, extracted_at, body FROM raw_pages
"""

CURRENT_WATERMARKS_SQL = """
SELECT tenant_id, resource, max(watermark) AS watermark FROM watermark_log GROUP BY tenant_id, resource
"""

VALIDATE_CURSORS_SQL = """
WITH chains AS (
    SELECT DISTINCT tenant_id, scan_id, resource, CAST(NULL AS VARCHAR) AS deal_id, page, cursor, next_cursor
    FROM raw_pages
    UNION ALL
    SELECT DISTINCT tenant_id, scan_id, 'deals' AS resource, deal_id, page, cursor, next_cursor
    FROM association_pages
)
SELECT p.tenant_id, p.scan_id, p.resource, p.deal_id, p.page, p.next_cursor
FROM chains p
WHERE p.next_cursor IS NOT NULL AND (
    p.next_cursor = p.cursor OR EXISTS (
        SELECT 1 FROM chains q
        WHERE q.tenant_id = p.tenant_id AND q.scan_id = p.scan_id AND q.resource = p.resource
          AND q.deal_id IS NOT DISTINCT FROM p.deal_id AND q.page < p.page
          AND (q.cursor = p.next_cursor OR q.next_cursor = p.next_cursor)))
"""

QUARANTINE_SUMMARY_SQL = RECORDS_CTE + """,
rejections AS (
    SELECT tenant_id, scan_id, resource, page, 'bad_body' AS reason FROM bad_pages
    UNION ALL
    SELECT tenant_id, scan_id, resource, page, reason FROM decided WHERE reason IS NOT NULL
)
SELECT tenant_id, resource, reason, count(*) AS rejected, count(DISTINCT (scan_id, page)) AS pages
FROM rejections GROUP BY tenant_id, resource, reason
"""

WATERMARK_LAG_SQL = RECORDS_CTE + """
SELECT n.tenant_id, n.resource, s.watermark, n.newest_landed,
    (epoch_us(n.newest_landed) - epoch_us(s.watermark)) / 1e6 AS lag_seconds
FROM (SELECT tenant_id, resource, max(src_ts) AS newest_landed FROM decided GROUP BY tenant_id, resource) n
LEFT JOIN stored s ON s.tenant_id = n.tenant_id AND s.resource = n.resource
"""
