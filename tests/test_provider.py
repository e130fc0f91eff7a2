"""The provider source's request, paging and retry rules, on made-up responses.

No network is used: a small in-memory transport stands in for the API.
Every response below is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from crmlake.sources import provider as pv

NOW = datetime(2026, 3, 1, 8, 30, 0, tzinfo=timezone.utc)


class Scripted:
    """Answers from a list of responses per cursor, in order."""

    def __init__(self, answers):
        self.answers = {k: list(v) for k, v in answers.items()}
        self.calls = []

    def get(self, chain, path, params):
        self.calls.append((path, dict(params)))
        cursor = params.get("offset", params.get("after"))
        queue = self.answers.get(cursor)
        if not queue:
            return None
        status, headers, body = queue.pop(0)
        return pv.Response(status, headers, body, extracted_at=datetime(2026, 1, 1))


def ok(body):
    return (200, {}, json.dumps(body))


def test_queries_per_resource():
    assert pv.page_query("contacts", {}) == {
        "limit": 100, "properties": "firstname,lastname,email,phone,company,lastmodifieddate"}
    assert pv.page_query("engagements", {"limit": "-7"}) == {"limit": 1}
    assert pv.page_query("pipelines", {"limit": 50}) == {}
    assert pv.page_query("deals", {"limit": 101, "properties": "closedate", "archived": "False"}) == {
        "limit": 100, "associations": "companies", "archived": "false", "properties": "closedate"}


def test_next_cursors():
    cursor, offset = pv.PAGING["cursor"], pv.PAGING["offset"]
    assert cursor.following({"paging": {"next": {"after": 0}}}) == "0"
    assert [cursor.following(x) for x in ({}, {"paging": None}, {"paging": {"next": {}}})] == [None] * 3
    assert offset.following({"hasMore": True, "offset": 0}) == "0"
    assert offset.following({"hasMore": False, "offset": 3}) is None


def test_cursor_chain_follows_pages_and_keeps_bodies():
    first = json.dumps({"results": [{"id": "1"}], "paging": {"next": {"after": "next"}}}, indent=1)
    t = Scripted({None: [(200, {}, first)], "next": [ok({"results": [{"id": "2"}]})]})
    rows = list(pv.read_chain(t, pv.ChainPartition("t", "s", "contacts"), {}))
    assert [(r[3], r[4], r[5]) for r in rows] == [(0, None, "next"), (1, "next", None)]
    assert rows[0][7] == first


def test_offset_chain_uses_offset_parameter():
    t = Scripted({None: [ok({"results": [], "hasMore": True, "offset": 5})],
                  "5": [ok({"results": [], "hasMore": False, "offset": 9})]})
    rows = list(pv.read_chain(t, pv.ChainPartition("t", "s", "engagements"), {}))
    assert [r[5] for r in rows] == ["5", None]
    assert t.calls[1][1]["offset"] == "5"


def test_a_resumed_chain_repeats_no_page():
    answers = {None: [ok({"paging": {"next": {"after": "b"}}})], "b": [ok({"paging": {"next": {"after": "c"}}})], "c": [ok({})]}
    whole = list(pv.read_chain(Scripted(answers), pv.ChainPartition("t", "s", "owners"), {}))
    assert [r[3] for r in whole] == [0, 1, 2]
    reader = pv.CrmPagesReader({"chains": json.dumps([["t", "s", {"owners": [whole[0][5], 1]}]]), "resources": "owners,deals"})
    owners, deals = reader.partitions()
    assert (deals.cursor, deals.page) == (None, 0)
    assert list(pv.read_chain(Scripted(answers), owners, {})) == whole[1:]


def test_a_wrong_recording_folder_is_an_error(tmp_path):
    with pytest.raises(pv.ProviderError):
        pv.RecordedTransport(str(tmp_path / "missing"))


def test_repeated_cursor_is_a_cycle():
    t = Scripted({None: [ok({"results": [], "paging": {"next": {"after": "A"}}})],
                  "A": [ok({"results": [], "paging": {"next": {"after": "A"}}})]})
    with pytest.raises(pv.ProviderError):
        list(pv.read_chain(t, pv.ChainPartition("t", "s", "contacts"), {}))


def test_fetch_retries_then_succeeds_and_waits_as_told():
    waits = []
    t = Scripted({None: [(502, {"retry-after": " 0.25 "}, None),
                         (None, {}, None), (599, {}, None), ok({"results": []})]})
    data, _, _ = pv.fetch(t, ("t", "s", "contacts"), "/x", {}, sleep=waits.append)
    assert data == {"results": []}
    assert waits == [0.25, 2.0, 4.0]


def test_fetch_gives_up_after_four_retries():
    waits = []
    t = Scripted({None: [(500, {}, None)] * 5})
    with pytest.raises(pv.ProviderError):
        pv.fetch(t, ("t", "s", "contacts"), "/x", {}, sleep=waits.append)
    assert waits == [1.0, 2.0, 4.0, 8.0]


@pytest.mark.parametrize("status", [401, 403, 404, 400])
def test_fatal_statuses_fail_at_once(status):
    waits = []
    t = Scripted({None: [(status, {}, None)]})
    with pytest.raises(pv.ProviderError):
        pv.fetch(t, ("t", "s", "contacts"), "/x", {}, sleep=waits.append)
    assert waits == []


def test_malformed_json_fails():
    t = Scripted({None: [(200, {}, '{"results": [')]})
    with pytest.raises(pv.ProviderError):
        pv.fetch(t, ("t", "s", "contacts"), "/x", {}, sleep=lambda s: None)


@pytest.mark.parametrize(("headers", "seconds"), [
    ({"Retry-After": "7e0"}, 7.0),
    ({"Retry-After": "Sun, 01 Mar 2026 08:31:30 GMT"}, 90.0),
    ({"Retry-After": "Sunday, 01-Mar-26 08:31:30 GMT"}, 90.0),
    ({"Retry-After": "Sun Mar  1 08:31:30 2026"}, 90.0),
    ({"Retry-After": "Sun, 01 Mar 2026 08:00:00 GMT"}, 0.0),
    ({"Retry-After": "later", pv.RATE_LIMIT_INTERVAL_HEADER: "10"}, 8.0),
    ({pv.RATE_LIMIT_INTERVAL_HEADER: "10000"}, 10.0),
    ({pv.RATE_LIMIT_INTERVAL_HEADER: "10 s"}, 8.0),
])
def test_delay_stated_by_headers(headers, seconds):
    assert pv.delay_before_retry(pv.Response(429, headers, None), 3, NOW) == seconds


def test_missing_token_fails_before_any_request():
    with pytest.raises(pv.ProviderError):
        pv.HttpTransport("https://api.invalid", "")


def test_partitions_are_tenant_resource_chains_without_repeats():
    reader = pv.CrmPagesReader({"chains": json.dumps([["t1", "s1"], ["t2", "s2"]]),
                                "resources": "deals, owners,deals"})
    parts = [(p.tenant_id, p.scan_id, p.resource) for p in reader.partitions()]
    assert parts == [("t1", "s1", "deals"), ("t1", "s1", "owners"), ("t2", "s2", "deals"), ("t2", "s2", "owners")]
    assert len(pv.CrmPagesReader({"chains": json.dumps([["t1", "s1"]])}).partitions()) == 8
