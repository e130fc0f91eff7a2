"""A plain-Python model of the ingestion rules, used as the expected answer.

It reads the same Parquet tables with pyarrow and applies the documented
rules row by row with ``json`` and ``datetime``.  It shares no code with the
Spark library, so agreement between the two is evidence for both.  It is
only meant for the small test tables.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1)
ISO_START = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}")
PLAIN_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MAX_MS = 253402300799999


def load(root: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{root}/{name}.parquet").to_pylist()
    for row in rows:
        for k, v in row.items():
            if isinstance(v, datetime) and v.tzinfo is not None:
                row[k] = v.astimezone(timezone.utc).replace(tzinfo=None)
    return rows


def distinct_by(rows: list[dict], key: tuple[str, ...]) -> list[dict]:
    seen = {}
    for row in rows:
        seen.setdefault(tuple(row[k] for k in key), row)
    return list(seen.values())


def text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return json.dumps(v, sort_keys=True, separators=(",", ":"))


def given(v) -> bool:
    return v is not None and v != "" and not (v == 0 and not isinstance(v, bool))


def parse_time(v) -> tuple[bool, datetime | None]:
    """(ok, instant) for a chosen time value."""
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        ms = int(v // 1)
        if abs(ms) > MAX_MS:
            return False, None
        return True, EPOCH + timedelta(milliseconds=ms)
    if isinstance(v, str):
        if v.isascii() and v.isdigit():
            ms = int(v)
            if ms > MAX_MS:
                return False, None
            return True, EPOCH + timedelta(milliseconds=ms)
        if not ISO_START.match(v):
            return False, None
        try:
            d = datetime.fromisoformat(v.replace("Z", "+00:00").replace("z", "+00:00"))
        except ValueError:
            return False, None
        if d.tzinfo is not None:
            d = d.astimezone(timezone.utc).replace(tzinfo=None)
        return True, d.replace(microsecond=d.microsecond // 1000 * 1000)
    return False, None


def chosen_time(rec: dict):
    props = rec.get("properties") if isinstance(rec.get("properties"), dict) else {}
    eng = rec.get("engagement") if isinstance(rec.get("engagement"), dict) else {}
    for v in (rec.get("updatedAt"), props.get("hs_lastmodifieddate"), props.get("lastmodifieddate")):
        if given(v):
            return v
    return eng.get("lastUpdated")


def identity(rec) -> str | None:
    if not isinstance(rec, dict):
        return None
    if "id" in rec:
        return text(rec["id"])
    eng = rec.get("engagement")
    return text(eng.get("id")) if isinstance(eng, dict) else None


def inline_links(rec) -> list | None:
    a = rec.get("associations") if isinstance(rec, dict) else None
    c = a.get("companies") if isinstance(a, dict) else None
    res = c.get("results") if isinstance(c, dict) else None
    if not isinstance(res, list):
        return []
    return [text(item.get("id")) if isinstance(item, dict) else None for item in res]


def batch_id(t, s, r, p) -> str:
    return hashlib.sha256(f"{t}\0{s}\0{r}\0{p}".encode()).hexdigest()


class Model:
    def __init__(self, root: str):
        self.root = root
        self.raw = load(root, "raw_pages")
        self.assoc = load(root, "association_pages")
        self.scan_log = load(root, "scan_log")
        self.wm_log = load(root, "watermark_log")
        self.fetch_log = load(root, "fetch_log")
        self.pages = distinct_by(self.raw, ("tenant_id", "scan_id", "resource", "page"))
        self.stored = {}
        for w in self.wm_log:
            k = (w["tenant_id"], w["resource"])
            self.stored[k] = max(self.stored.get(k, w["watermark"]), w["watermark"])
        self.continuation = self._continuation()
        self.records, self.bad_bodies = self._records()

    def _continuation(self):
        links = defaultdict(list)
        for p in distinct_by(self.assoc, ("tenant_id", "scan_id", "deal_id", "page")):
            try:
                body = json.loads(p["body"])
            except ValueError:
                continue
            res = body.get("results") if isinstance(body, dict) else None
            if not isinstance(res, list):
                continue
            for pos, item in enumerate(res):
                links[(p["tenant_id"], p["scan_id"], p["deal_id"])].append(
                    (p["page"], pos, text(item.get("id")) if isinstance(item, dict) else None)
                )
        return {k: [x[2] for x in sorted(v)] for k, v in links.items()}

    def _records(self):
        out, bad = [], []
        for p in self.pages:
            try:
                body = json.loads(p["body"])
            except ValueError:
                body = None
            if not isinstance(body, dict) or not isinstance(body.get("results"), list):
                bad.append(p)
                continue
            for pos, rec in enumerate(body["results"]):
                r = dict(tenant_id=p["tenant_id"], scan_id=p["scan_id"], resource=p["resource"],
                         page=p["page"], record_pos=pos, extracted_at=p["extracted_at"],
                         next_cursor=p["next_cursor"], rec=rec)
                r["id"] = identity(rec)
                r["properties"] = rec.get("properties", rec) if isinstance(rec, dict) else rec
                v = chosen_time(rec) if isinstance(rec, dict) else None
                r["time_raw"] = text(v)
                ok, ts = parse_time(v) if v is not None else (True, None)
                r["bad_time"] = not ok
                r["src_ts"] = ts
                inline = inline_links(rec)
                cont = self.continuation.get((p["tenant_id"], p["scan_id"], r["id"]), []) if p["resource"] == "deals" else []
                r["inline_ids"] = inline
                r["company_ids"] = inline + cont
                r["link_missing"] = any(x is None for x in r["company_ids"])
                a = rec.get("archived") if isinstance(rec, dict) else None
                r["archived"] = a is True or (isinstance(a, str) and a.lower() == "true")
                r["batch_id"] = batch_id(p["tenant_id"], p["scan_id"], p["resource"], p["page"])
                wm = self.stored.get((p["tenant_id"], p["resource"]))
                r["watermark"] = wm
                passes = ts is None or wm is None or ts >= wm
                r["kept"] = ok and passes
                if not ok:
                    r["reason"] = "bad_time"
                elif passes and r["id"] is None:
                    r["reason"] = "missing_id"
                elif passes and r["link_missing"]:
                    r["reason"] = "link_without_id"
                else:
                    r["reason"] = None
                out.append(r)
        return out, bad

    # -- history and current state ----------------------------------------

    def history(self, bounds=None) -> list[dict]:
        rows = []
        for r in self.records:
            if bounds is not None:
                wm = bounds.get((r["tenant_id"], r["scan_id"], r["resource"]))
                passes = r["src_ts"] is None or wm is None or r["src_ts"] >= wm
                if r["bad_time"] or not passes or r["id"] is None or r["link_missing"]:
                    continue
            elif not (r["kept"] and r["reason"] is None):
                continue
            rows.append(dict(
                tenant_id=r["tenant_id"], resource=r["resource"], id=r["id"], scan_id=r["scan_id"],
                batch_id=r["batch_id"], record_pos=r["record_pos"], properties=r["properties"],
                payload=r["rec"], company_ids=r["company_ids"], archived=r["archived"],
                updated_at=r["src_ts"] or r["extracted_at"], extracted_at=r["extracted_at"],
            ))
        return rows

    @staticmethod
    def current(history: list[dict]) -> dict:
        best = {}
        for h in history:
            k = (h["tenant_id"], h["resource"], h["id"])
            v = (h["updated_at"], h["extracted_at"], h["batch_id"], h["record_pos"])
            if k not in best or v > best[k][0]:
                best[k] = (v, h)
        return {k: v[1] for k, v in best.items()}

    @staticmethod
    def field_text(obj, key) -> str:
        if not isinstance(obj, dict) or obj.get(key) is None:
            return ""
        return text(obj[key])

    def deal_report(self, current: dict) -> list[tuple]:
        companies = {(k[0], k[2]): v for k, v in current.items() if k[1] == "companies" and not v["archived"]}
        pipelines = {(k[0], k[2]): v for k, v in current.items() if k[1] == "pipelines" and not v["archived"]}
        out = []
        for k, d in current.items():
            if k[1] != "deals" or d["archived"]:
                continue
            p = d["properties"]
            amount_text = self.field_text(p, "amount")
            amount = float(amount_text) if PLAIN_NUMBER.match(amount_text) else None
            pid = self.field_text(p, "pipeline")
            pipe = pipelines.get((k[0], pid))
            pname = self.field_text(pipe["properties"], "label") if pipe else ""
            for cid in d["company_ids"] or [""]:
                c = companies.get((k[0], cid))
                out.append((k[0], k[2], self.field_text(p, "dealname"), amount,
                            self.field_text(p, "dealstage"), pid, pname, cid,
                            self.field_text(c["properties"], "name") if c else "",
                            self.field_text(c["properties"], "domain") if c else ""))
        return out

    # -- ledgers ----------------------------------------------------------------

    def scan_status(self) -> dict:
        best = {}
        for r in self.scan_log:
            if r["scan_id"] not in best or r["seq"] > best[r["scan_id"]]["seq"]:
                best[r["scan_id"]] = r
        return best

    def newest_per_chain(self) -> dict:
        newest = {}
        for r in self.records:
            k = (r["tenant_id"], r["scan_id"], r["resource"])
            if r["src_ts"] is not None:
                newest[k] = max(newest.get(k, r["src_ts"]), r["src_ts"])
        return newest

    def completed(self) -> dict:
        done = {}
        for r in self.scan_log:
            if r["status"] == "completed":
                if r["scan_id"] not in done or r["seq"] > done[r["scan_id"]]["seq"]:
                    done[r["scan_id"]] = r
        return done

    def commit_watermarks(self) -> dict:
        out = dict(self.stored)
        newest = self.newest_per_chain()
        for s in self.completed().values():
            for res in s["resources"] or []:
                n = newest.get((s["tenant_id"], s["scan_id"], res))
                if n is None:
                    continue
                k = (s["tenant_id"], res)
                c = min(n, s["created_at"])
                out[k] = max(out.get(k, c), c)
        return out

    def sync_bounds(self) -> dict:
        newest = self.newest_per_chain()
        created = {s: r["created_at"] for s, r in self.scan_status().items()}
        contributions = []
        for s in self.completed().values():
            for res in s["resources"] or []:
                n = newest.get((s["tenant_id"], s["scan_id"], res))
                if n is not None:
                    contributions.append((s["tenant_id"], res, s["created_at"], min(n, s["created_at"])))
        bounds = {}
        for p in self.pages:
            k = (p["tenant_id"], p["scan_id"], p["resource"])
            c = created.get(p["scan_id"])
            cands = [x[3] for x in contributions if c is not None and x[0] == k[0] and x[1] == k[2] and x[2] < c]
            st = self.stored.get((k[0], k[2]))
            vals = [v for v in [st, *cands] if v is not None]
            bounds[k] = max(vals) if vals else None
        return bounds

    def progress(self) -> list[dict]:
        hist = self.history()
        kept = defaultdict(int)
        for h in hist:
            kept[(h["tenant_id"], h["scan_id"], h["resource"])] += 1
        pages = defaultdict(list)
        for p in self.pages:
            pages[(p["tenant_id"], p["scan_id"], p["resource"])].append(p)
        newest = self.newest_per_chain()
        out = []
        for s in self.scan_status().values():
            if s["removed"]:
                continue
            for res in s["resources"] or []:
                k = (s["tenant_id"], s["scan_id"], res)
                ps = pages.get(k, [])
                nxt = max(ps, key=lambda p: p["page"])["next_cursor"] if ps else None
                vals = [v for v in [newest.get(k) if ps else None, self.stored.get((k[0], res))] if v is not None]
                out.append(dict(scan_id=s["scan_id"], tenant_id=s["tenant_id"], resource=res,
                                pages=len(ps), records=kept.get(k, 0), next_cursor=nxt,
                                done=bool(ps) and nxt is None, newest=max(vals) if vals else None))
        return out

    def summary(self) -> list[dict]:
        prog = defaultdict(list)
        for p in self.progress():
            prog[p["scan_id"]].append(p)
        out = []
        for s in self.scan_status().values():
            if s["removed"]:
                continue
            ps = prog.get(s["scan_id"], [])
            out.append(dict(scan_id=s["scan_id"], tenant_id=s["tenant_id"], status=s["status"],
                            records_extracted=sum(p["records"] for p in ps), resources_total=len(ps),
                            resources_done=sum(p["done"] for p in ps), all_done=all(p["done"] for p in ps),
                            created_at=s["created_at"]))
        return out

    def retry_schedule(self) -> list[tuple]:
        out = []
        for f in self.fetch_log:
            code, att = f["status_code"], f["attempt"]
            retryable = code is None or code == 429 or 500 <= code <= 599
            if retryable:
                outcome = "retry" if att < 4 else "exhausted"
            elif code == 200 and f["error"] is None:
                outcome = "ok"
            else:
                outcome = "fatal"
            wait = None
            if outcome == "retry":
                back = 2.0 ** att
                if code is None:
                    wait = back
                elif f["retry_after"] is not None:
                    ra = f["retry_after"].strip()
                    if PLAIN_NUMBER.match(ra):
                        wait = float(ra)
                    else:
                        try:
                            d = datetime.strptime(re.sub(r"^[A-Za-z]{3},\s*", "", ra), "%d %b %Y %H:%M:%S GMT")
                            wait = (d - f["requested_at"]).total_seconds()
                        except ValueError:
                            wait = back
                else:
                    iv = (f["interval_ms"] or "").strip()
                    wait = float(iv) / 1000 if f["interval_ms"] is not None and PLAIN_NUMBER.match(iv) else back
                wait = max(wait, 0.0)
            out.append((f["request_id"], outcome, wait))
        return out

    def cursor_cycles(self) -> set[tuple]:
        out = set()
        chains = defaultdict(list)
        for p in distinct_by(self.raw, ("tenant_id", "scan_id", "resource", "page")):
            chains[(p["tenant_id"], p["scan_id"], p["resource"], None)].append(p)
        for p in distinct_by(self.assoc, ("tenant_id", "scan_id", "deal_id", "page")):
            chains[(p["tenant_id"], p["scan_id"], "deals", p["deal_id"])].append(p)
        for k, ps in chains.items():
            for p in ps:
                n = p["next_cursor"]
                if n is None:
                    continue
                earlier = [q for q in ps if q["page"] < p["page"]]
                if n == p["cursor"] or any(n in (q["cursor"], q["next_cursor"]) for q in earlier):
                    out.add((k[0], k[1], k[2], k[3], p["page"], n))
        return out
