"""The deal report and current-state reports stated in DuckDB SQL.

Each statement builds on :data:`crmlake.operators.records_sql.HISTORY_CTE`
and is used to check the Spark plans of :mod:`crmlake.operators.reports`
and :mod:`crmlake.operators.audit` on the same tables.
"""

from crmlake.operators.records_sql import HISTORY_CTE
from crmlake.operators.reports import REQUESTED_PROPERTIES

PLAIN_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

REPORT_CTE = HISTORY_CTE + rf""",
active_deals AS (
    SELECT tenant_id, id AS deal_id,
        coalesce(props ->> '$.dealname', '') AS deal_name,
        coalesce(props ->> '$.amount', '') AS amount_text,
        coalesce(props ->> '$.dealstage', '') AS deal_stage,
        coalesce(props ->> '$.pipeline', '') AS pipeline_id,
        company_ids
    FROM current WHERE resource = 'deals' AND NOT archived
),
deal_attrs AS (
    SELECT *, CASE WHEN regexp_full_match(amount_text, '{PLAIN_NUMBER}') THEN TRY_CAST(amount_text AS DOUBLE) END AS amount
    FROM active_deals
),
active_companies AS (
    SELECT tenant_id, id AS company_id,
        coalesce(props ->> '$.name', '') AS company_name,
        coalesce(props ->> '$.domain', '') AS company_domain
    FROM current WHERE resource = 'companies' AND NOT archived
),
active_pipelines AS (
    SELECT tenant_id, id AS pipeline_id, coalesce(props ->> '$.label', '') AS pipeline_name
    FROM current WHERE resource = 'pipelines' AND NOT archived
),
link_lists AS (
    SELECT tenant_id, deal_id, CASE WHEN len(company_ids) = 0 THEN [''] ELSE company_ids END AS ids FROM deal_attrs
),
exploded AS (
    SELECT tenant_id, deal_id, unnest(ids) AS company_id, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS pos
    FROM link_lists
),
report AS (
    SELECT d.tenant_id, d.deal_id, d.deal_name, d.amount, d.deal_stage, d.pipeline_id,
        coalesce(p.pipeline_name, '') AS pipeline_name, e.company_id,
        coalesce(c.company_name, '') AS company_name, coalesce(c.company_domain, '') AS company_domain
    FROM deal_attrs d
    JOIN exploded e ON e.tenant_id = d.tenant_id AND e.deal_id = d.deal_id
    LEFT JOIN active_pipelines p ON p.tenant_id = d.tenant_id AND p.pipeline_id = d.pipeline_id
    LEFT JOIN active_companies c ON c.tenant_id = d.tenant_id AND c.company_id = e.company_id
)
"""

DEAL_REPORT_SQL = REPORT_CTE + """
SELECT * FROM report
"""

FILTER_TENANT_SQL = REPORT_CTE + """
SELECT * FROM report WHERE tenant_id = 'org-0000-meridian'
"""

DEAL_ATTRIBUTES_SQL = REPORT_CTE + """
SELECT tenant_id, deal_id, deal_name, amount, deal_stage, pipeline_id FROM deal_attrs
"""

EXPLODE_COMPANIES_SQL = REPORT_CTE + """
SELECT tenant_id, deal_id, pos, company_id FROM exploded
"""

JOIN_DEAL_COMPANIES_SQL = REPORT_CTE + """
SELECT e.tenant_id, e.deal_id, e.pos, e.company_id,
    coalesce(c.company_name, '') AS company_name, coalesce(c.company_domain, '') AS company_domain
FROM exploded e LEFT JOIN active_companies c ON c.tenant_id = e.tenant_id AND c.company_id = e.company_id
"""

JOIN_DEAL_FUNNELS_SQL = REPORT_CTE + """
SELECT d.tenant_id, d.deal_id, d.pipeline_id, coalesce(p.pipeline_name, '') AS pipeline_name
FROM deal_attrs d LEFT JOIN active_pipelines p ON p.tenant_id = d.tenant_id AND p.pipeline_id = d.pipeline_id
"""

DEAL_GRAIN_TOTALS_SQL = REPORT_CTE + """
SELECT tenant_id, pipeline_id, pipeline_name, deal_stage,
    count(*) AS deals, count(amount) AS priced_deals, sum(amount) AS amount_total
FROM (SELECT DISTINCT tenant_id, deal_id, pipeline_id, pipeline_name, deal_stage, amount FROM report)
GROUP BY tenant_id, pipeline_id, pipeline_name, deal_stage
"""

COMPANY_DEAL_TOTALS_SQL = REPORT_CTE + """
SELECT tenant_id, company_id, any_value(company_name) AS company_name,
    count(*) AS deals, sum(amount) AS amount_total
FROM (SELECT DISTINCT tenant_id, company_id, company_name, deal_id, amount FROM report WHERE company_id <> '')
GROUP BY tenant_id, company_id
"""

ORPHAN_COMPANY_LINKS_SQL = REPORT_CTE + """
SELECT e.tenant_id, e.deal_id, e.company_id, count(*) AS links
FROM exploded e
WHERE e.company_id <> '' AND NOT EXISTS (
    SELECT 1 FROM active_companies c WHERE c.tenant_id = e.tenant_id AND c.company_id = e.company_id)
GROUP BY e.tenant_id, e.deal_id, e.company_id
"""

UNKNOWN_FUNNELS_SQL = REPORT_CTE + """
SELECT d.tenant_id, d.pipeline_id, count(*) AS deals
FROM deal_attrs d
WHERE NOT EXISTS (
    SELECT 1 FROM active_pipelines p WHERE p.tenant_id = d.tenant_id AND p.pipeline_id = d.pipeline_id)
GROUP BY d.tenant_id, d.pipeline_id
"""

JSON_STRING_SQL = HISTORY_CTE + """
SELECT c.tenant_id, c.id, k.key, coalesce(c.props ->> ('$.' || k.key), '') AS value
FROM current c, (VALUES ('dealname'), ('amount'), ('dealstage'), ('pipeline')) AS k(key)
WHERE c.resource = 'deals'
"""

PARSE_AMOUNT_SQL = HISTORY_CTE + rf"""
SELECT tenant_id, resource, id, amount_text,
    CASE WHEN regexp_full_match(amount_text, '{PLAIN_NUMBER}') THEN TRY_CAST(amount_text AS DOUBLE) END AS amount
FROM (SELECT tenant_id, resource, id, coalesce(props ->> '$.amount', '') AS amount_text
      FROM current WHERE resource IN ('deals', 'line_items'))
"""

FORMAT_TIMESTAMP_SQL = HISTORY_CTE + """
SELECT tenant_id, resource, id, strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g+00:00') AS updated_text
FROM current
"""

FILTER_ACTIVE_SQL = HISTORY_CTE + """
SELECT tenant_id, id, updated_at FROM current WHERE resource = 'companies' AND NOT archived
"""

_REQUESTED = ", ".join(
    f"('{resource}', '{name}')" for resource, names in REQUESTED_PROPERTIES.items() for name in names
)

PROJECT_PROPERTIES_SQL = HISTORY_CTE + f"""
SELECT c.tenant_id, c.resource, c.id, r.property, c.props ->> ('$.' || r.property) AS value
FROM current c JOIN (VALUES {_REQUESTED}) AS r(resource, property) ON r.resource = c.resource
"""

HISTORY_COUNTS_SQL = HISTORY_CTE + """
SELECT resource, count(*) AS history_rows, count(DISTINCT (tenant_id, id)) AS current_rows
FROM history GROUP BY resource
"""

RECORD_VERSIONS_SQL = HISTORY_CTE + """
SELECT tenant_id, resource, id, count(*) AS loads, count(DISTINCT updated_at) AS versions,
    count(DISTINCT scan_id) AS scans, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM history GROUP BY tenant_id, resource, id
"""

LATE_VERSIONS_SQL = HISTORY_CTE + """,
created AS (SELECT DISTINCT ON (scan_id) scan_id, created_at FROM scan_log ORDER BY scan_id, seq DESC),
dated AS (SELECT h.*, c.created_at FROM history h LEFT JOIN created c ON c.scan_id = h.scan_id),
dated_rows AS (
    SELECT d.*, (SELECT max(e.updated_at) FROM dated e
                 WHERE e.tenant_id = d.tenant_id AND e.resource = d.resource AND e.id = d.id
                   AND e.created_at < d.created_at) AS newer_seen
    FROM dated d
)
SELECT tenant_id, resource, id, scan_id, batch_id, record_pos, updated_at, newer_seen
FROM dated_rows WHERE updated_at < newer_seen
"""
