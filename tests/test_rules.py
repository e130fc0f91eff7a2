"""Edge cases of the record rules on small hand-built pages.

All records, tenants, scans and cursors below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from crmlake import schemas
from crmlake.functions import batch_identity, format_timestamp, parse_amount, parse_iso_timestamp
from crmlake.operators import current as cur
from crmlake.operators import incremental as inc
from crmlake.operators import reports, runs, validate
from crmlake.operators.pages import distinct_pages, page_results, unnest_pages
from crmlake.operators.normalize import parse_records
from crmlake.operators.records import classify, history_rows, landed_records

T0 = datetime(2026, 1, 1)


def page(tenant, scan, resource, n, records, extracted=T0, cursor=None, next_cursor=None, body=None):
    text = body if body is not None else json.dumps({"results": records})
    return (tenant, scan, resource, n, cursor, next_cursor, extracted, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_PAGES)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def parsed(spark, rows):
    return parse_records(unnest_pages(distinct_pages(pages_df(spark, rows))))


def by_pos(df, col):
    return {r.record_pos: r[col] for r in df.collect()}


def test_identity_prefers_present_id_even_when_null(spark):
    recs = [{"id": None, "engagement": {"id": 1}}, {"engagement": {"id": 12345678901}}, {"id": 7}, {"id": "a1"}, {}]
    got = by_pos(parsed(spark, [page("t", "s", "engagements", 0, recs)]), "id")
    assert got == {0: None, 1: "12345678901", 2: "7", 3: "a1", 4: None}


def test_properties_absent_null_and_empty(spark):
    recs = [{"id": "1", "label": "L"}, {"id": "2", "properties": None}, {"id": "3", "properties": {}}]
    got = by_pos(parsed(spark, [page("t", "s", "pipelines", 0, recs)]), "properties")
    assert json.loads(got[0]) == {"id": "1", "label": "L"}
    assert got[1] == "null"
    assert json.loads(got[2]) == {}


def test_payload_keys_are_sorted(spark):
    recs = [{"z": 1, "a": {"y": 2, "b": 3}, "id": "1"}]
    got = by_pos(parsed(spark, [page("t", "s", "owners", 0, recs)]), "payload")
    assert got[0] == '{"a":{"b":3,"y":2},"id":"1","z":1}'


def test_time_field_priority_and_fall_through(spark):
    recs = [
        {"id": "1", "updatedAt": "", "properties": {"hs_lastmodifieddate": "2026-01-02T00:00:00Z"}},
        {"id": "2", "updatedAt": 0, "properties": {"lastmodifieddate": "2026-01-03T00:00:00Z"}},
        {"id": "3", "engagement": {"lastUpdated": 0}},
        {"id": "4", "engagement": {"lastUpdated": "1767225600000"}},
        {"id": "5", "updatedAt": "2026-01-01T02:00:00.123999+02:00"},
        {"id": "6", "updatedAt": "20260101"},
        {"id": "7"},
        {"id": "8", "updatedAt": "yesterday"},
        {"id": "9", "engagement": {"lastUpdated": ""}},
        {"id": "10", "updatedAt": "0", "properties": {"hs_lastmodifieddate": "2026-01-02T00:00:00Z"}},
    ]
    df = parsed(spark, [page("t", "s", "contacts", 0, recs)])
    ts = by_pos(df, "src_ts")
    bad = by_pos(df, "bad_time")
    assert ts[0] == datetime(2026, 1, 2)
    assert ts[1] == datetime(2026, 1, 3)
    assert ts[2] == datetime(1970, 1, 1)
    assert ts[3] == datetime(2026, 1, 1)
    assert ts[4] == datetime(2026, 1, 1, 0, 0, 0, 123000)
    assert ts[5] == datetime(1970, 1, 1, 5, 37, 40, 101000)
    assert ts[6] is None and not bad[6]
    assert ts[7] is None and bad[7]
    assert bad[8]
    # the string "0" is a value, so it is chosen and read as epoch 0
    assert ts[9] == datetime(1970, 1, 1)


def test_only_null_blank_and_zero_times_are_skipped(spark):
    later = {"hs_lastmodifieddate": "2026-01-02T00:00:00Z"}
    recs = [{"id": "1", "updatedAt": x, "properties": later} for x in (None, "", 0, False, [], {}, "1700000000000\n", "1700000000000")]
    rows = parsed(spark, [page("t", "s", "contacts", 0, recs)])
    assert by_pos(rows, "bad_time") == {0: False, 1: False, 2: False, 3: True, 4: True, 5: True, 6: True, 7: False}


def test_a_repeated_key_keeps_its_last_value(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = '{"results": [{"id": "1", "id": "2", "properties": {"a": "x", "a": "y"}}]}'
    row = parsed(spark, [page("t", "s", "contacts", 0, None, body=body)]).first()
    assert (row.id, row.properties, row.payload) == ("2", '{"a":"y"}', '{"id":"2","properties":{"a":"y"}}')


def test_format_timestamp_is_fixed_width_utc(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 1, 0, 0, 0, 123000),), (datetime(2026, 1, 1),)], "ts timestamp")
    got = [r[0] for r in df.select(format_timestamp(F.col("ts"))).collect()]
    assert got == ["2026-01-01T00:00:00.123+00:00", "2026-01-01T00:00:00.000+00:00"]


def test_links_numbers_become_digits_and_missing_id_rejects(spark):
    recs = [
        {"id": "1", "associations": {"companies": {"results": [{"id": "10"}, {"id": 11}]}}},
        {"id": "2", "associations": {"companies": {"results": [{"id": "10"}, {"type": "x"}]}}},
        {"id": "3"},
    ]
    df = landed_records(pages_df(spark, [page("t", "s", "deals", 0, recs)]), empty(spark, schemas.ASSOCIATION_PAGES))
    got = {r.record_pos: (list(r.company_ids), r.link_missing) for r in df.collect()}
    assert got[0] == (["10", "11"], False)
    assert got[1][1] is True
    assert got[2] == ([], False)


def test_continuation_pages_append_in_order_with_repeats(spark):
    recs = [{"id": "d1", "associations": {"companies": {"results": [{"id": "1"}], "paging": {"next": {"after": "a"}}}}}]
    links = [
        ("t", "s", "d1", 1, "b", None, T0, json.dumps({"results": [{"id": "3"}]})),
        ("t", "s", "d1", 0, "a", "b", T0, json.dumps({"results": [{"id": "2"}, {"id": "1"}]})),
        ("t", "s", "d1", 0, "a", "b", T0, json.dumps({"results": [{"id": "2"}, {"id": "1"}]})),
        ("t", "other-scan", "d1", 0, "a", None, T0, json.dumps({"results": [{"id": "9"}]})),
    ]
    df = landed_records(pages_df(spark, [page("t", "s", "deals", 0, recs)]),
                        spark.createDataFrame(links, schemas.ASSOCIATION_PAGES))
    assert [list(r.company_ids) for r in df.collect()] == [["1", "2", "1", "3"]]


def test_archived_flag_accepts_text_true(spark):
    recs = [{"id": "1", "archived": True}, {"id": "2", "archived": "TRUE"}, {"id": "3", "archived": "false"},
            {"id": "4"}, {"id": "5", "archived": 1}]
    got = by_pos(parsed(spark, [page("t", "s", "companies", 0, recs)]), "archived")
    assert got == {0: True, 1: True, 2: False, 3: False, 4: False}


def test_bad_bodies_yield_no_records_and_are_quarantined(spark):
    rows = [
        page("t", "s", "contacts", 0, None, body='{"results": [{"id": "1"'),
        page("t", "s", "contacts", 1, None, body='[1, 2]'),
        page("t", "s", "contacts", 2, None, body='{"results": []}'),
        page("t", "s", "contacts", 3, [{"id": "1", "updatedAt": "2026-01-01T00:00:00Z"}]),
    ]
    records = landed_records(pages_df(spark, rows), empty(spark, schemas.ASSOCIATION_PAGES), keep_pages=True)
    classified = classify(records, empty(spark, schemas.WATERMARK_LOG))
    got = sorted((r.page, r.record_pos, r.reason) for r in validate.rejected(classified).collect())
    assert got == [(0, None, "bad_body"), (1, None, "bad_body")]
    hist = history_rows(pages_df(spark, rows), empty(spark, schemas.ASSOCIATION_PAGES), empty(spark, schemas.WATERMARK_LOG))
    assert [(r.id, r.record_pos) for r in hist.collect()] == [("1", 0)]


def test_watermark_bound_is_inclusive_and_missing_time_reloads(spark):
    wm = datetime(2026, 1, 1)
    recs = [{"id": "before", "updatedAt": "2025-12-31T23:59:59.999Z"},
            {"id": "at", "updatedAt": "2026-01-01T00:00:00.000Z"},
            {"id": "none"}]
    log = spark.createDataFrame([("t", "owners", wm, wm, "old"), ("t", "owners", datetime(2025, 6, 1), wm, "older")],
                                schemas.WATERMARK_LOG)
    hist = history_rows(pages_df(spark, [page("t", "s", "owners", 0, recs)]),
                        empty(spark, schemas.ASSOCIATION_PAGES), log)
    assert sorted(r.id for r in hist.collect()) == ["at", "none"]


def test_filtered_out_records_skip_id_checks(spark):
    wm = datetime(2026, 1, 1)
    recs = [{"id": None, "updatedAt": "2025-01-01T00:00:00Z"}, {"id": None, "updatedAt": "2026-02-01T00:00:00Z"}]
    log = spark.createDataFrame([("t", "contacts", wm, wm, "old")], schemas.WATERMARK_LOG)
    records = landed_records(pages_df(spark, [page("t", "s", "contacts", 0, recs)]), empty(spark, schemas.ASSOCIATION_PAGES))
    got = {r.record_pos: r.reason for r in classify(records, log).collect()}
    assert got == {0: None, 1: "missing_id"}


def test_batch_identity_example(spark):
    df = spark.createDataFrame([("tenant-a", "crash-scan", "deals", 0)], "t string, s string, r string, p int")
    got = df.select(batch_identity(F.col("t"), F.col("s"), F.col("r"), F.col("p"))).first()[0]
    assert got == "1cffef054356297dccac85c7f9603af37114d8c80a4d8774ded91e9bfa4719bb"


def test_amount_forms(spark):
    texts = ["", "n/a", "1d", "1e3", " 250.5", "1,200.00", "0x1p3", ".5", "-2.5E-1", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [None, None, None, 1000.0, None, None, None, 0.5, -0.25, 12.0]


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_latest_version_wins_whatever_the_load_order(spark):
    old = ("t", "deals", "1", "s2", "b2", 0, '{"dealname":"old"}', "{}", [], False, datetime(2026, 1, 1), datetime(2026, 3, 1))
    new = ("t", "deals", "1", "s1", "b1", 0, '{"dealname":"new"}', "{}", [], True, datetime(2026, 2, 1), datetime(2026, 2, 2))
    for rows in ([old, new], [new, old]):
        got = cur.current_records(_history(spark, rows)).collect()
        assert [(r.scan_id, r.archived) for r in got] == [("s1", True)]


def test_archived_latest_version_hides_record_from_report(spark):
    rows = [
        ("t", "deals", "1", "s1", "b1", 0, '{"dealname":"d"}', "{}", [], False, datetime(2026, 1, 1), T0),
        ("t", "deals", "1", "s2", "b2", 0, '{"dealname":"d"}', "{}", [], True, datetime(2026, 1, 2), T0),
        ("t", "deals", "2", "s2", "b2", 1, '{"dealname":"e","amount":"5","pipeline":"p"}', "{}", ["c1", "c1", "cx"],
         False, datetime(2026, 1, 2), T0),
        ("t", "companies", "c1", "s2", "b3", 0, '{"name":"C","domain":"c.test"}', "{}", [], False, T0, T0),
        ("u", "companies", "cx", "s3", "b4", 0, '{"name":"X","domain":"x.test"}', "{}", [], False, T0, T0),
        ("t", "pipelines", "p", "s2", "b5", 0, '{"id":"p","label":"Pipe"}', "{}", [], False, T0, T0),
    ]
    report = sorted(tuple(r) for r in reports.deal_report(cur.current_records(_history(spark, rows))).collect())
    assert report == [
        ("t", "2", "e", 5.0, "", "p", "Pipe", "c1", "C", "c.test"),
        ("t", "2", "e", 5.0, "", "p", "Pipe", "c1", "C", "c.test"),
        ("t", "2", "e", 5.0, "", "p", "Pipe", "cx", "", ""),
    ]


def test_deal_without_links_gives_one_empty_row(spark):
    rows = [("t", "deals", "9", "s", "b", 0, '{"dealname":"lonely"}', "{}", [], False, T0, T0)]
    got = [tuple(r) for r in reports.explode_companies(cur.current_records(_history(spark, rows))).collect()]
    assert got == [("t", "9", 0, "")]


def test_cursor_cycles_are_found_without_pairing(spark):
    rows = [
        page("t", "s", "contacts", 0, [], cursor=None, next_cursor="A"),
        page("t", "s", "contacts", 1, [], cursor="A", next_cursor="B"),
        page("t", "s", "contacts", 2, [], cursor="B", next_cursor="A"),
        page("t", "s", "owners", 0, [], cursor="Z", next_cursor="Z"),
        page("t", "s", "tickets", 0, [], cursor=None, next_cursor="X"),
    ]
    links = [("t", "s", "d", 0, "a", "b", T0, "{}"), ("t", "s", "d", 1, "b", "a", T0, "{}")]
    got = sorted(tuple(r) for r in validate.cursor_cycles(
        pages_df(spark, rows), spark.createDataFrame(links, schemas.ASSOCIATION_PAGES)).collect())
    assert got == [("t", "s", "contacts", None, 2, "A"), ("t", "s", "deals", "d", 1, "a"),
                   ("t", "s", "owners", None, 0, "Z")]


def test_watermark_commit_is_capped_and_never_lowered(spark):
    stored = spark.createDataFrame([("t", "deals", datetime(2026, 1, 5))], "tenant_id string, resource string, watermark timestamp")
    newest = spark.createDataFrame(
        [("t", "s1", "deals", datetime(2026, 1, 9)), ("t", "s2", "owners", None), ("t", "s3", "deals", datetime(2026, 1, 2))],
        "tenant_id string, scan_id string, resource string, newest_seen timestamp")
    completed = spark.createDataFrame(
        [("s1", "t", ["deals"], datetime(2026, 1, 7)), ("s2", "t", ["owners"], datetime(2026, 1, 8)),
         ("s3", "t", ["deals"], datetime(2026, 1, 3))],
        "scan_id string, tenant_id string, resources array<string>, created_at timestamp")
    got = {(r.tenant_id, r.resource): r.watermark for r in
           inc.commit_watermarks(stored, inc.scan_contributions(newest, completed)).collect()}
    assert got == {("t", "deals"): datetime(2026, 1, 7)}


def test_retry_waits_follow_headers(spark):
    cases = [  # attempt, status, retry_after, interval_ms, error; outcome, wait
        (0, 502, "\t0.25 ", "9", None, "retry", 0.25),
        (3, 429, None, " 10000 ", None, "retry", 10.0),
        (1, 500, "later", "9", None, "retry", 2.0),
        (3, None, "5", None, "timeout", "retry", 8.0),
        (0, 429, "Sunday, 01-Mar-26 08:31:30 GMT", None, None, "retry", 90.0),
        (0, 429, "Sun Mar  1 08:31:30 2026", None, None, "retry", 90.0),
        (0, 429, "Sun, 01 Mar 2026 08:31:30 GMT", None, None, "retry", 90.0),
        (0, 599, "Sun, 01 Mar 2026 08:00:00 GMT", None, None, "retry", 0.0),
        (4, 429, "1", None, None, "exhausted", None),
        (0, 418, None, None, None, "fatal", None),
        (0, 200, None, None, None, "ok", None),
        (0, 200, None, None, "unreadable body", "fatal", None),
    ]
    asked = datetime(2026, 3, 1, 8, 30, 0)
    rows = [(k, "t", "s", "deals", 0, c[0], asked, *c[1:5]) for k, c in enumerate(cases)]
    got = {r.request_id: (r.outcome, r.wait_seconds)
           for r in runs.retry_schedule(spark.createDataFrame(rows, schemas.FETCH_LOG)).collect()}
    assert got == {k: c[5:] for k, c in enumerate(cases)}


def test_values_that_only_begin_well_are_rejected(spark):
    bodies = [('{"results":[{"id":"1"}]}', 1), (' {"results":[]} \n', 0), ('{"results":[{"id":"1"}]} more', None),
              ('{"results":[]},{"results":[]}', None), ('{"results":[{"id":"1"}', None), ("[]", None), ("", None), (None, None)]
    frame = spark.createDataFrame([(k, b) for k, (b, _) in enumerate(bodies)], "k int, body string")
    got = {r.k: r.n for r in frame.select("k", F.when(page_results(F.col("body")).isNotNull(), F.size(page_results(F.col("body")))).alias("n")).collect()}
    assert got == {k: n for k, (_, n) in enumerate(bodies)}
    amounts = spark.createDataFrame([("100",), ("100\n",), ("1e3",)], "t string").select(parse_amount(F.col("t"))).collect()
    assert [r[0] for r in amounts] == [100.0, None, 1000.0]


def test_times_in_any_session_zone(spark):
    texts = {
        "2026-01-15": "2026-01-15T00:00:00.000+00:00",
        "2026-01-15 10:00:00 Europe/Paris": None, "2026-01-15T10:00:00+02:00": "2026-01-15T08:00:00.000+00:00",
        "2026-01-15T10:00:00.1239": "2026-01-15T10:00:00.123+00:00", "2026-01-15T10:00:00Z\n": None, "2026-01-15T10:00Z": "2026-01-15T10:00:00.000+00:00",
    }
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert {r.t: r.u for r in frame.select("t", format_timestamp(parse_iso_timestamp(F.col("t"))).alias("u")).collect()} == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
