"""Every core job compared row for row with the plain-Python model.

The model (tests/rule_model.py) applies the documented rules with
``json`` and ``datetime``; the jobs run the Spark plans.  Both read the same
small tables, including the copy with nulls, repeated rows and keys.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest

from crmlake import jobs
from tests.rule_model import PLAIN_NUMBER, Model


@pytest.fixture(scope="module")
def models():
    return {}


def model_for(models, root: str) -> Model:
    if root not in models:
        models[root] = Model(root)
    return models[root]


def canon(v):
    """JSON text compared by value."""
    return json.dumps(json.loads(v), sort_keys=True) if isinstance(v, str) else json.dumps(v, sort_keys=True)


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


ENVELOPE = ["tenant_id", "resource", "id", "scan_id", "batch_id", "record_pos", "properties",
            "payload", "company_ids", "archived", "updated_at", "extracted_at"]


def envelope_rows(df):
    out = []
    for r in df.select(*ENVELOPE).collect():
        d = r.asDict()
        d["properties"], d["payload"] = canon(d["properties"]), canon(d["payload"])
        d["company_ids"] = tuple(d["company_ids"])
        out.append(tuple(d[c] for c in ENVELOPE))
    return out


def model_envelope(rows):
    out = []
    for h in rows:
        d = dict(h)
        d["properties"], d["payload"] = canon(d["properties"]), canon(d["payload"])
        d["company_ids"] = tuple(d["company_ids"])
        out.append(tuple(d[c] for c in ENVELOPE))
    return out


def test_history_rows_match_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    got = envelope_rows(jobs._history(spark, table_dir))
    assert bag(got) == bag(model_envelope(m.history()))


def test_normalize_records_match_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    expected = []
    for r in m.records:
        if r["bad_time"] or r["id"] is None or r["link_missing"]:
            continue
        expected.append(dict(tenant_id=r["tenant_id"], resource=r["resource"], id=r["id"], scan_id=r["scan_id"],
                             batch_id=r["batch_id"], record_pos=r["record_pos"], properties=r["properties"],
                             payload=r["rec"], company_ids=r["company_ids"], archived=r["archived"],
                             updated_at=r["src_ts"] or r["extracted_at"], extracted_at=r["extracted_at"]))
    assert bag(envelope_rows(jobs.normalize_records(spark, table_dir))) == bag(model_envelope(expected))


def test_current_records_match_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    cur = m.current(m.history())
    cols = ["tenant_id", "resource", "id", "scan_id", "updated_at", "archived"]
    got = {(r.tenant_id, r.resource, r.id): (r.scan_id, r.updated_at, r.archived, canon(r.payload))
           for r in jobs.current_records(spark, table_dir).collect()}
    want = {k: (v["scan_id"], v["updated_at"], v["archived"], canon(v["payload"])) for k, v in cur.items()}
    assert len(got) == len(cur)
    assert got == want, cols


def test_deal_report_matches_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    want = m.deal_report(m.current(m.history()))
    got = [tuple(r) for r in jobs.deal_report(spark, table_dir).collect()]
    assert bag(got) == bag(want)


def test_filter_tenant_is_report_subset(spark, table_dir, models):
    m = model_for(models, table_dir)
    want = [r for r in m.deal_report(m.current(m.history())) if r[0] == jobs.REPORT_TENANT]
    got = [tuple(r) for r in jobs.filter_tenant(spark, table_dir).collect()]
    assert bag(got) == bag(want)


def test_validate_records_match_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    want = [(p["tenant_id"], p["scan_id"], p["resource"], p["page"], None, "bad_body") for p in m.bad_bodies]
    want += [(r["tenant_id"], r["scan_id"], r["resource"], r["page"], r["record_pos"], r["reason"])
             for r in m.records if r["reason"] is not None]
    got = [tuple(r) for r in jobs.validate_records(spark, table_dir).collect()]
    assert bag(got) == bag(want)


def test_record_times_match_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    got = {(r.tenant_id, r.scan_id, r.resource, r.page, r.record_pos): (r.raw, r.ts)
           for r in jobs.normalize_timestamp(spark, table_dir).collect()}
    want = {(r["tenant_id"], r["scan_id"], r["resource"], r["page"], r["record_pos"]): (r["time_raw"], r["src_ts"])
            for r in m.records if r["time_raw"] is not None}
    assert got == want


def test_filter_incremental_matches_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    want = [(r["tenant_id"], r["scan_id"], r["resource"], r["page"], r["record_pos"]) for r in m.records if r["kept"]]
    got = [tuple(r) for r in jobs.filter_incremental(spark, table_dir).collect()]
    assert bag(got) == bag(want)


def test_resource_progress_matches_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    want = {(p["scan_id"], p["resource"]): (p["pages"], p["records"], p["next_cursor"], p["done"], p["newest"])
            for p in m.progress()}
    got = {(r.scan_id, r.resource): (r.pages, r.records, r.next_cursor, r.done, r.newest)
           for r in jobs.resource_progress(spark, table_dir).collect()}
    assert got == want


def test_scan_summary_matches_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    want = {s["scan_id"]: (s["tenant_id"], s["status"], s["records_extracted"], s["resources_total"],
                           s["resources_done"], s["all_done"]) for s in m.summary()}
    got = {r.scan_id: (r.tenant_id, r.status, r.records_extracted, r.resources_total, r.resources_done, r.all_done)
           for r in jobs.scan_summary(spark, table_dir).collect()}
    assert got == want


def test_list_scans_matches_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    rows = sorted((s for s in m.summary() if s["tenant_id"] == jobs.REPORT_TENANT),
                  key=lambda s: (-s["created_at"].timestamp(), s["scan_id"]))[: jobs.LIST_LIMIT]
    want = [(i + 1, s["scan_id"], s["status"], s["created_at"], s["records_extracted"]) for i, s in enumerate(rows)]
    got = [tuple(r) for r in jobs.list_scans(spark, table_dir).orderBy("rank").collect()]
    assert got == want


def test_retry_schedule_matches_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    got = {r.request_id: (r.outcome, r.wait_seconds) for r in jobs.retry_schedule(spark, table_dir).collect()}
    want = {k: (o, w) for k, o, w in m.retry_schedule()}
    assert got == want


def test_cursor_cycles_match_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    got = {tuple(r) for r in jobs.validate_cursors(spark, table_dir).collect()}
    assert got == m.cursor_cycles()


def test_commit_watermarks_match_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    got = {(r.tenant_id, r.resource): r.watermark for r in jobs.commit_watermarks(spark, table_dir).collect()}
    assert got == m.commit_watermarks()


def test_incremental_sync_matches_model(spark, table_dir, models):
    m = model_for(models, table_dir)
    want = model_envelope(m.history(bounds=m.sync_bounds()))
    assert bag(envelope_rows(jobs.incremental_sync(spark, table_dir))) == bag(want)


def test_ingest_scans_writes_model_history(spark, table_dir, models):
    m = model_for(models, table_dir)
    assert bag(envelope_rows(jobs.ingest_scans(spark, table_dir))) == bag(model_envelope(m.history()))


def test_parse_amount_rule_matches_model_regex(spark, table_dir):
    for r in jobs.parse_amount(spark, table_dir).collect():
        expected = float(r.amount_text) if PLAIN_NUMBER.match(r.amount_text) else None
        assert r.amount == expected
