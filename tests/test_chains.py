"""Pages reached by cursors, custom deal requests and property catalogs, from made-up pages and landed ones."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from crmlake import jobs, schemas
from crmlake.sources import chains
from crmlake.sources.landing import Landing

T0 = datetime(2026, 1, 1)


def pages(spark, *rows, resource="deals"):
    """Pages of (number, cursor, next cursor, records)."""
    made = [("t", "s", resource, n, cursor, after, T0, json.dumps({"results": records})) for n, cursor, after, records in rows]
    return spark.createDataFrame(made, schemas.RAW_PAGES)


@pytest.mark.parametrize(("links", "reached"), [
    ([(0, None, "a"), (1, "a", "b"), (2, "b", None)], [0, 1, 2]),
    ([(0, None, "a"), (1, "a", "b"), (3, "c", None)], [0, 1]),
    ([(0, None, "a"), (1, "x", "b"), (2, "b", None)], [0]),
    ([(0, None, "a"), (1, "a", "b"), (2, "b", "a"), (3, "a", "b"), (4, "b", None)], [0, 1, 2]),
    ([(1, "a", None)], []),
    ([(0, None, "a"), (0, None, "a"), (1, "a", None)], [0, 1]),
])
def test_cursors_are_followed_as_far_as_they_lead(spark, links, reached):
    found = chains.resource_pages(pages(spark, *((*x, []) for x in links)), ["deals"])
    assert sorted(r.page for r in found.collect()) == reached


def test_landed_chains_are_whole(spark, small_dir):
    found = jobs.source_multi_resource(spark, small_dir)
    landed = Landing(spark, small_dir).raw_pages.distinct()
    assert found.exceptAll(landed).count() == 0 and found.count() >= 0.9 * landed.count()
    parts = [jobs.source_cursor_pages, jobs.source_offset_pages, jobs.source_snapshot_pages]
    assert sum(part(spark, small_dir).count() for part in parts) == found.count()
    links, all_links = jobs.fetch_link_pages(spark, small_dir), Landing(spark, small_dir).association_pages.distinct()
    assert links.exceptAll(all_links).count() == 0 == all_links.exceptAll(links).count()


def test_custom_deals(spark):
    deals = [{"id": str(k), "properties": {"dealname": f"d{k}", "amount": "5"}, "archived": k == 3} for k in range(7)]
    raw = pages(spark, (0, None, "4", deals[:4]), (1, "4", None, deals[4:]))

    def asked(**options):
        rows = chains.custom_deals(raw, ["dealname", "closedate"], **options).orderBy("page").collect()
        return [(r.cursor, r.next_cursor, [x["id"] for x in json.loads(r.body)["results"]]) for r in rows], rows

    assert asked(limit=4)[0] == [(None, "4", ["0", "1", "2", "4"]), ("4", None, ["5", "6"])]
    assert asked(limit=-3, after="4")[0] == [("4", "5", ["5"]), ("5", None, ["6"])]
    assert asked(archived=True, limit=999)[0] == [(None, None, ["3"])]
    body = json.loads(asked(limit=4)[1][0].body)
    assert body["results"][0]["properties"] == {"dealname": "d0", "closedate": None} and body["paging"] == {"next": {"after": "4"}}


def test_property_catalog(spark):
    values = [{"a": "1", "b": "x", "c": None, "d": "2026-01-02T00:00:00Z"}, {"a": "2.5", "b": "3", "d": "", "e": "true"}]
    row = chains.property_catalog(pages(spark, (0, None, None, [{"id": str(k), "properties": p} for k, p in enumerate(values)]))).first()
    assert {x["name"]: (x["type"], x["filled"]) for x in json.loads(row.body)["results"]} == {
        "a": ("number", 2), "b": ("string", 2), "c": ("string", 0), "d": ("datetime", 1), "e": ("bool", 1)}
