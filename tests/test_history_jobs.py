"""Jobs over history, page chains and persons, row for row against plain Python."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from crmlake import jobs, schemas
from crmlake.operators.forecast import deal_forecast
from crmlake.operators.listings import reconcile_deletions
from crmlake.operators.versions import funnel_snapshots, record_changes
from tests.rule_model import PLAIN_NUMBER, Model, batch_id, text


@pytest.fixture(scope="module")
def model(table_dir):
    return Model(table_dir)


def order(h):
    return h["updated_at"], h["extracted_at"], h["batch_id"], h["record_pos"]


def by_record(rows):
    records = defaultdict(list)
    for h in sorted(rows, key=order):
        records[h["tenant_id"], h["resource"], h["id"]].append(h)
    return records


def bag(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def plain_changes(rows):
    told = {"hs_lastmodifieddate", "lastmodifieddate", "updatedAt"}
    for key, versions in by_record(rows).items():
        was, links, archived = {}, [], False
        for k, h in enumerate(versions):
            now = h["properties"] if isinstance(h["properties"], dict) else {}
            changed = tuple(sorted(x for x in (was.keys() | now.keys()) - told if was.get(x) != now.get(x)))
            kind = "created" if k == 0 else "updated" if h["archived"] == archived else "archived" if h["archived"] else "restored"
            if kind != "updated" or changed or h["company_ids"] != links:
                yield (*key, h["batch_id"], h["record_pos"], h["updated_at"], kind, changed, h["company_ids"] != links)
            was, links, archived = now, h["company_ids"], h["archived"]


def test_record_changes(spark, table_dir, model):
    found = bag(jobs.record_changes(spark, table_dir))
    assert found == Counter(plain_changes(model.history()))
    assert {"created", "updated"} <= {r[6] for r in found}


def plain_funnel(rows):
    found, deals = defaultdict(list), {k: v for k, v in by_record(rows).items() if k[1] == "deals"}

    def number(time):
        return time.year * 12 + time.month - 1

    for tenant in {k[0] for k in deals}:
        own = [v for k, v in deals.items() if k[0] == tenant]
        months = [number(h["updated_at"]) for v in own for h in v]
        for month in range(min(months), max(months) + 1):
            for versions in own:
                state = [h for h in versions if number(h["updated_at"]) <= month]
                if state and not state[-1]["archived"]:
                    pipeline, stage, amount = (Model.field_text(state[-1]["properties"], x) for x in ("pipeline", "dealstage", "amount"))
                    found[tenant, f"{month // 12}-{month % 12 + 1:02}", pipeline, stage].append(amount)
    for key, texts in found.items():
        amounts = [float(x) for x in texts if PLAIN_NUMBER.match(x)]
        yield key, (len(texts), math.fsum(amounts) if amounts else None)


def test_funnel_snapshots(spark, table_dir, model):
    rows = jobs.funnel_snapshots(spark, table_dir).collect()
    want = dict(plain_funnel(model.history()))
    assert len(rows) == len(want) > 0
    for r in rows:
        deals, total = want[tuple(r[:4])]
        assert r.deals == deals and (r.amount_total == pytest.approx(total) if total is not None else r.amount_total is None)


def deal(i, day, amount, stage="s", archived=False):
    """A version of a deal made up for the tests."""
    when = datetime(2026, 1, 1) + timedelta(day)
    return ("t", "deals", i, "scan", f"{i}-{day}", 0, f'{{"amount":"{amount}","dealstage":"{stage}"}}', "{}", [], archived, when, when)


def test_a_large_deal_that_left_the_funnel_leaves_no_trace(spark):
    rows = [deal("1", 0, "0.1"), deal("2", 0, "0.2"), deal("3", 0, "1e17"), deal("3", 40, "1e17", "won"), deal("4", 100, "", archived=True)]
    found = {(r.month, r.deal_stage): (r.deals, r.amount_total) for r in funnel_snapshots(spark.createDataFrame(rows, schemas.ENVELOPE)).collect()}
    assert found == {("2026-01", "s"): (3, 1e17), **{(f"2026-0{m}", "s"): (2, 0.3) for m in (2, 3, 4)}, **{(f"2026-0{m}", "won"): (1, 1e17) for m in (2, 3, 4)}}


def plain_forecast(rows):
    found = defaultdict(lambda: [0, [], 0, 0])
    for (tenant, resource, _), versions in by_record(rows).items():
        if resource == "deals" and not versions[-1]["archived"]:
            stages = [Model.field_text(h["properties"], "dealstage").lower() for h in versions]
            pipeline, amount = (Model.field_text(versions[-1]["properties"], x) for x in ("pipeline", "amount"))
            if stages[-1] in ("closedwon", "closedlost"):
                for stage in set(stages):
                    found[tenant, pipeline, stage][2] += 1
                    found[tenant, pipeline, stage][3] += stages[-1] == "closedwon"
            else:
                found[tenant, pipeline, stages[-1]][0] += 1
                found[tenant, pipeline, stages[-1]][1] += [float(amount)] if PLAIN_NUMBER.match(amount) else []
    return {k: v for k, v in found.items() if v[0]}


def test_deal_forecast(spark, table_dir, model):
    rows, want = jobs.deal_forecast(spark, table_dir).collect(), plain_forecast(model.history())
    assert len(rows) == len(want) > 0
    for r in rows:
        deals, amounts, ended, won = want[tuple(r[:3])]
        total = math.fsum(amounts) if amounts else None
        assert (r.open_deals, r.ended, r.won) == (deals, ended, won)
        assert r.open_amount == (None if total is None else pytest.approx(total))
        assert r.expected_amount == (None if total is None or not ended else pytest.approx(total * won / ended))


def test_a_deal_counts_once_in_the_forecast(spark):
    rows = [
        deal("1", 0, "10", "Offer"), deal("1", 1, "20", "offer"), deal("2", 0, "5", "OFFER"), deal("2", 1, "5", "offer"), deal("2", 2, "5", "ClosedWon"),
        deal("3", 0, "5", "offer"), deal("3", 1, "5", "closedlost"), deal("4", 0, "", "talk"), deal("5", 0, "9", "offer"), deal("5", 1, "9", "offer", archived=True),
    ]
    found = deal_forecast(spark.createDataFrame(rows, schemas.ENVELOPE)).collect()
    assert sorted(map(tuple, found)) == [("t", "", "offer", 1, 20.0, 2, 1, 10.0), ("t", "", "talk", 1, None, 0, 0, None)]


def test_reloading_an_unchanged_record_is_no_change(spark):
    rows = [deal("1", 0, "5"), deal("1", 3, "5"), deal("1", 4, "6"), deal("1", 5, "6", archived=True), deal("1", 6, "6")]
    found = record_changes(spark.createDataFrame(rows, schemas.ENVELOPE)).orderBy("updated_at").collect()
    assert [(r.kind, r.changed) for r in found] == [("created", ["amount", "dealstage"]), ("updated", ["amount"]), ("archived", []), ("restored", [])]


def test_reconcile_deletions(spark, table_dir, model):
    seen, listings, bad = {}, defaultdict(dict), {(p["scan_id"], p["resource"], p["page"]) for p in model.bad_bodies}
    for r in model.records:
        nested = r["rec"].get("engagement")
        i = r["id"] if r["id"] is not None else text(nested.get("id")) if isinstance(nested, dict) else None
        key = r["tenant_id"], r["resource"], i
        seen[key] = max(seen.get(key, r["extracted_at"]), r["extracted_at"])
    for p in model.pages:
        listings[p["tenant_id"], p["resource"], p["scan_id"]][p["page"]] = p
    complete = defaultdict(list)
    for (tenant, resource, scan), pages in listings.items():
        whole = sorted(pages) == list(range(len(pages))) and pages[max(pages)]["next_cursor"] is None
        if whole and not any((scan, resource, n) in bad for n in pages):
            complete[tenant, resource].append(pages[0]["extracted_at"])
    want = Counter((*k, seen[k], any(t > seen[k] for t in complete[k[:2]])) for k in model.current(model.history()))
    found = bag(jobs.reconcile_deletions(spark, table_dir))
    assert found == want


def test_only_a_later_complete_listing_deletes(spark):
    def listing(scan, day, *pages):
        """Pages of (number, ids or None for an unreadable body, next cursor), made up for the test."""
        when = datetime(2026, 1, day)
        return [("t", scan, "contacts", n, None, cursor, when, json.dumps({"results": [{"id": i} for i in ids]}) if ids is not None else '{"results": [')
                for n, ids, cursor in pages]

    current = spark.createDataFrame([("t", "contacts", i) for i in "1234"], "tenant_id string, resource string, id string")
    first = listing("a", 1, (0, "12", "x"), (1, "34", None))

    def gone(*later):
        pages = spark.createDataFrame([*first, *later], schemas.RAW_PAGES)
        return {r.id for r in reconcile_deletions(current, pages).collect() if r.deleted}

    assert gone() == set()
    assert gone(*listing("b", 2, (0, "1", "x"), (1, "3", None))) == {"2", "4"}
    assert gone(*listing("b", 2, (0, "", None))) == {"1", "2", "3", "4"}
    assert gone(*listing("b", 2, (0, "1", "x"), (1, "3", "y"))) == set()  # not finished
    assert gone(*listing("b", 2, (0, "1", "x"), (2, "3", None))) == set()  # a page is missing
    assert gone(*listing("b", 2, (0, "1", "x"), (1, None, None))) == set()  # a page can't be read
    assert gone(*listing("b", 2, (0, "1", None)), *listing("c", 3, (0, "2", "x"))) == {"3", "4"}


def test_merge_contacts(spark, table_dir, model):
    persons = defaultdict(list)
    for (tenant, resource, i), h in model.current(model.history()).items():
        if resource == "contacts" and not h["archived"]:
            email = Model.field_text(h["properties"], "email").strip().lower()
            persons[tenant, email or None, None if email else i].append(h)
    want = Counter()
    for (tenant, email, _), own in persons.items():
        own.sort(key=lambda h: (h["updated_at"], h["id"]), reverse=True)
        best = [next((v for h in own if (v := Model.field_text(h["properties"], f)).strip()), None) for f in ("firstname", "lastname", "phone", "company")]
        want[tenant, own[0]["id"], email, *best, tuple(sorted(h["id"] for h in own))] += 1
    assert bag(jobs.merge_contacts(spark, table_dir)) == want


def test_resume_points(spark, table_dir, model):
    bounds, want = defaultdict(list), Counter()
    newest, status = model.newest_per_chain(), model.scan_status()
    for s in model.completed().values():
        for resource in s["resources"] or []:
            if (top := newest.get((s["tenant_id"], s["scan_id"], resource))) is not None:
                bounds[s["tenant_id"], resource].append((s["created_at"], min(top, s["created_at"])))
    for scan, row in status.items():
        if row["status"] not in ("pending", "running", "pausing", "paused", "failed"):
            continue
        for resource in {x for r in model.scan_log if r["scan_id"] == scan for x in r["resources"] or []}:
            pages = {p["page"]: p for p in model.pages if (p["scan_id"], p["resource"]) == (scan, resource)}
            nxt = next(n for n in range(len(pages) + 1) if n not in pages)
            cursor = pages[nxt - 1]["next_cursor"] if nxt else None
            if nxt and cursor is None:
                continue
            tenant = row["tenant_id"]
            values = [w for created, w in bounds[tenant, resource] if created < row["created_at"]]
            values += [model.stored[tenant, resource]] if (tenant, resource) in model.stored else []
            repeated = cursor is not None and any(p["cursor"] == cursor for n, p in pages.items() if n < nxt)
            want[scan, tenant, resource, nxt, cursor, batch_id(tenant, scan, resource, nxt), max(values, default=None), repeated] += 1
    assert bag(jobs.resume_points(spark, table_dir)) == want
    assert want


def test_scan_durations(spark, table_dir, model):
    found = {r.scan_id: r for r in jobs.scan_durations(spark, table_dir).collect()}
    want = {s: r for s, r in model.scan_status().items() if r["status"] != "removed" and not r["removed"]}
    assert found.keys() == want.keys()
    for scan, row in want.items():
        pages = [p for p in model.pages if p["scan_id"] == scan]
        asked = [f["requested_at"] for f in model.fetch_log if f["scan_id"] == scan]
        lasted = (row["changed_at"] - row["created_at"]).total_seconds() if row["status"] in ("completed", "failed", "cancelled") else None
        span = (max(p["extracted_at"] for p in pages) - min(asked)).total_seconds() if pages and asked else 0
        assert found[scan].pages == len(pages) and found[scan].duration_seconds == pytest.approx(lasted)
        assert found[scan].pages_per_minute == pytest.approx(len(pages) / (span / 60) if span > 0 else None)
