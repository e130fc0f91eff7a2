"""Random record shapes parsed by Spark and by the plain-Python model must agree.

All records are generated (made up for the test) from the field forms the
landing data can carry: ids as text, numbers, null or absent; times as ISO
text with and without zones and fractions, epoch numbers and digit text,
empty strings, zero and garbage; archived flags as booleans and text; and
company links with and without ids.
"""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crmlake import schemas
from crmlake.operators.normalize import parse_records
from crmlake.operators.pages import distinct_pages, unnest_pages
from tests import rule_model as rm

ABSENT = object()

iso = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1990, 2030), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23),
    st.integers(0, 59), st.integers(0, 59),
    st.sampled_from(["", ".5", ".123", ".123456", ".999999"]),
    st.sampled_from(["Z", "+00:00", "+02:00", "-05:30", ""]),
)
time_value = st.one_of(
    iso,
    st.integers(0, 2_000_000_000_000),
    st.integers(0, 2_000_000_000_000).map(str),
    st.sampled_from(["", 0, None, "yesterday", "2026-01", "0", False, True, 0.0, "  ", "20260101"]),
)
id_value = st.one_of(
    st.text(alphabet="abc0123456789-", min_size=1, max_size=8),
    st.integers(0, 10**12),
    st.just(None),
)
link = st.one_of(
    st.fixed_dictionaries({"id": st.one_of(st.text(alphabet="0123456789", min_size=1, max_size=5),
                                           st.integers(0, 99999))}),
    st.just({"type": "deal_to_company"}),
    st.just({"id": None}),
)


def maybe(key, strategy):
    return st.one_of(st.just((key, ABSENT)), strategy.map(lambda v: (key, v)))


@st.composite
def record(draw):
    rec = {}
    for key, value in [
        draw(maybe("id", id_value)),
        draw(maybe("updatedAt", time_value)),
        draw(maybe("archived", st.sampled_from([True, False, "true", "FALSE", "True", None, 1]))),
    ]:
        if value is not ABSENT:
            rec[key] = value
    props = {}
    for key in ("hs_lastmodifieddate", "lastmodifieddate"):
        k, v = draw(maybe(key, time_value))
        if v is not ABSENT:
            props[k] = v
    choice = draw(st.sampled_from(["dict", "absent", "null"]))
    if choice == "dict":
        rec["properties"] = props
    elif choice == "null":
        rec["properties"] = None
    if draw(st.booleans()):
        eng = {}
        k, v = draw(maybe("id", st.integers(0, 10**12)))
        if v is not ABSENT:
            eng["id"] = v
        k, v = draw(maybe("lastUpdated", time_value))
        if v is not ABSENT:
            eng["lastUpdated"] = v
        rec["engagement"] = eng
    if draw(st.booleans()):
        rec["associations"] = {"companies": {"results": draw(st.lists(link, max_size=3))}}
    return rec


def expected(rec):
    value = rm.chosen_time(rec)
    ok, ts = rm.parse_time(value) if value is not None else (True, None)
    a = rec.get("archived")
    return (
        rm.identity(rec),
        rm.text(value),
        ts,
        not ok,
        a is True or (isinstance(a, str) and a.lower() == "true"),
        tuple(rm.inline_links(rec)),
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record(), min_size=1, max_size=30))
def test_spark_parse_matches_model(spark, records):
    body = json.dumps({"results": records})
    page = [("t", "s", "contacts", 0, None, None, datetime(2026, 1, 1), body)]
    df = parse_records(unnest_pages(distinct_pages(spark.createDataFrame(page, schemas.RAW_PAGES))))
    got = {
        r.record_pos: (r.id, r.time_raw, r.src_ts, r.bad_time, r.archived, tuple(r.inline_ids or ()))
        for r in df.collect()
    }
    want = {i: expected(rec) for i, rec in enumerate(records)}
    for i in want:
        g, w = got[i], want[i]
        # a floating-point epoch value renders differently as text; compare its parsed time only
        if isinstance(rm.chosen_time(records[i]), float):
            g, w = g[:1] + g[2:], w[:1] + w[2:]
        assert g == w, (records[i], g, w)
