"""Reading pages from the CRM provider API as a Spark data source.

``spark.read.format("crm_pages")`` fetches page chains on executors, one
input partition per (tenant, scan, resource) chain, so tenants and
resources are fetched in parallel while each chain stays serial (a cursor
is only known after the previous page).  Every fetched page becomes one
``raw_pages`` row with its body unmodified; land those rows durably before
loading them, so that a retry never fetches or stamps a page again.

Paging styles:

* cursor resources follow ``paging.next.after`` until it is absent;
* engagements follow ``offset`` while ``hasMore`` is true (a numeric offset
  becomes text);
* pipelines are one unsized request, following a cursor if one comes back.

A next cursor that repeats an earlier cursor of the chain is a cycle: the
read fails (``on_cycle=fail``) or the chain ends after that page
(``on_cycle=stop``).

Options:

``chains``     JSON list of ``[tenant_id, scan_id]`` pairs to fetch; a third element
               such as ``{"deals": ["cursor", 7]}`` continues a resource's chain at
               that cursor, numbering its pages from 7
``resources``  comma-separated resources (default: all eight)
``limit``      page size, clamped to 1..100 (default 100)
``properties`` comma-separated deal properties (deals only; default list below)
``archived``   ``true`` to read archived deals
``transport``  ``http`` (with ``base_url`` and ``token_env``, the name of an
               executor environment variable holding the token) or
               ``recorded`` (with ``recorded_path``, see :class:`RecordedTransport`)
``on_cycle``   ``fail`` (default) or ``stop``
``catalog``    ``true`` to read each tenant's deal property definitions instead
"""

from __future__ import annotations

import http.client
import json
import os
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from datetime import datetime, timezone
from email.utils import mktime_tz, parsedate_tz
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Provider endpoints, requested properties and paging style of each resource.
RESOURCES = {
    "contacts": ("/crm/v3/objects/contacts", "firstname,lastname,email,phone,company,lastmodifieddate", "cursor"),
    "companies": ("/crm/v3/objects/companies", "name,domain,industry,hs_lastmodifieddate", "cursor"),
    "deals": ("/crm/v3/objects/deals", "dealname,amount,dealstage,pipeline,hs_lastmodifieddate", "cursor"),
    "tickets": (
        "/crm/v3/objects/tickets",
        "subject,content,hs_pipeline,hs_pipeline_stage,hs_ticket_priority,hs_lastmodifieddate",
        "cursor",
    ),
    "line_items": ("/crm/v3/objects/line_items", "name,quantity,price,amount,hs_product_id,hs_lastmodifieddate", "cursor"),
    "engagements": ("/engagements/v1/engagements/paged", "", "offset"),
    "pipelines": ("/crm/v3/pipelines/deals", "", "snapshot"),
    "owners": ("/crm/v3/owners/", "", "cursor"),
}

# Deal properties requested by a custom deal read when none are given.
DEFAULT_DEAL_PROPERTIES = [
    "dealname", "amount", "dealstage", "pipeline", "closedate", "createdate",
    "hs_lastmodifieddate", "dealtype", "description",
]

DEAL_PROPERTY_CATALOG = "/crm/v3/properties/deals"
DEAL_COMPANY_LINKS = "/crm/v3/objects/deals/{deal_id}/associations/companies"

PAGE_SCHEMA = (
    "tenant_id string, scan_id string, resource string, page int, cursor string, "
    "next_cursor string, extracted_at timestamp, body string"
)
CATALOG_SCHEMA = "tenant_id string, extracted_at timestamp, body string"

RETRIES = 4
RETRY_DELAY = 1.0
TIMEOUT = 30.0

# Header in which the provider API states its rate-limit interval, in milliseconds.
RATE_LIMIT_INTERVAL_HEADER = "X-HubSpot-RateLimit-Interval-Milliseconds"


def header(headers: dict, name: str) -> str | None:
    """A response header by name, ignoring case as HTTP does."""
    wanted = name.lower()
    for key, value in headers.items():
        if key.lower() == wanted:
            return value
    return None


class ProviderError(RuntimeError):
    """A fatal provider response (401, 403, 404, other 4xx, malformed JSON)."""


@dataclass
class Response:
    status: int | None
    headers: dict
    body: str | None
    error: str | None = None
    extracted_at: datetime | None = None


def plain_number(text: str | None) -> float | None:
    """A header value as a number when it is a plain decimal, with or without blanks around it."""
    return float(text) if text and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII) else None


def requested_delay(headers: dict, now: datetime) -> float | None:
    """Seconds that the provider asks to wait, None when it names no readable time.

    ``Retry-After`` holds seconds or a date; the rate-limit interval counts
    only when that header is absent.
    """
    after = header(headers, "Retry-After")
    if after is None:
        millis = plain_number(header(headers, RATE_LIMIT_INTERVAL_HEADER))
        return None if millis is None else millis / 1000
    seconds = plain_number(after)
    if seconds is not None:
        return seconds
    parts = parsedate_tz(after)
    return None if parts is None else mktime_tz(parts) - now.timestamp()


def delay_before_retry(response: Response, attempt: int, now: datetime) -> float | None:
    """Seconds until the next attempt; None for a response that another attempt cannot mend."""
    if response.status is None:
        return RETRY_DELAY * 2**attempt
    if response.status != 429 and response.status // 100 != 5:
        return None
    asked = requested_delay(response.headers, now)
    return RETRY_DELAY * 2**attempt if asked is None else max(asked, 0.0)


class HttpTransport:
    """Bearer-token GETs against the live provider API."""

    def __init__(self, base_url: str, token: str, timeout: float = TIMEOUT):
        if not token:
            raise ProviderError("the variable named by token_env holds no token")
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.timeout = timeout

    def get(self, chain: tuple[str, str, str], path: str, params: dict) -> Response | None:
        url = f"{self.base_url}{path}?{urllib.parse.urlencode(params)}" if params else f"{self.base_url}{path}"
        request = urllib.request.Request(url, headers={
            "Authorization": f"Bearer {self.token}", "Accept": "application/json",
        })
        stamp = datetime.now(timezone.utc)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as r:
                return Response(r.status, dict(r.headers), r.read().decode("utf-8"), extracted_at=stamp)
        except urllib.error.HTTPError as err:
            return Response(err.code, dict(err.headers or {}), None, str(err.code), stamp)
        except (OSError, http.client.HTTPException) as err:  # a response cut off half way is the latter
            return Response(None, {}, None, type(err).__name__, stamp)


class RecordedTransport:
    """Answers requests from recorded responses instead of the network.

    ``recorded_path`` holds JSON-lines files under
    ``pages/tenant_id=<t>/scan_id=<s>/resource=<r>/`` with fields ``cursor``,
    ``next_cursor``, ``extracted_at`` and ``body``: the response that was
    returned for ``cursor``.  A request with no recorded response ends the
    chain, as a scan that stopped there did.  Deal link continuation pages
    live under ``links/`` with ``deal_id`` partitions, and property
    catalogs under ``catalog/``.
    """

    def __init__(self, recorded_path: str):
        self.root = Path(recorded_path)
        if not self.root.is_dir():
            raise ProviderError(f"no recorded responses in {recorded_path}")
        self._chains: dict = {}

    def _load(self, folder: Path) -> dict:
        answers = {}
        for part in sorted(folder.glob("*.json")):
            with part.open() as fh:
                for line in fh:
                    row = json.loads(line)
                    answers[row.get("cursor")] = row
        return answers

    def _answers(self, *levels: str) -> dict:
        if levels not in self._chains:
            self._chains[levels] = self._load(self.root.joinpath(*levels))
        return self._chains[levels]

    def get(self, chain: tuple[str, str, str], path: str, params: dict) -> Response | None:
        tenant, scan, resource = chain
        if path == DEAL_PROPERTY_CATALOG:
            answers = self._answers("catalog", f"tenant_id={tenant}")
            cursor = None
        elif "/associations/" in path:
            deal_id = path.split("/")[-3]
            answers = self._answers("links", f"tenant_id={tenant}", f"scan_id={scan}", f"deal_id={deal_id}")
            cursor = params.get("after")
        else:
            answers = self._answers("pages", f"tenant_id={tenant}", f"scan_id={scan}", f"resource={resource}")
            cursor = params.get("offset", params.get("after"))
        row = answers.get(None if cursor is None else str(cursor))
        if row is None:
            return None
        stamp = datetime.fromisoformat(row["extracted_at"].replace("Z", "+00:00"))
        stamp = stamp if stamp.tzinfo else stamp.replace(tzinfo=timezone.utc)
        return Response(200, {}, row["body"], extracted_at=stamp)


def make_transport(options: dict):
    kind = options.get("transport", "http")
    if kind == "recorded":
        return RecordedTransport(options["recorded_path"])
    if kind == "http":
        return HttpTransport(options["base_url"], os.environ.get(options.get("token_env", ""), ""))
    raise ValueError(f"unknown transport {kind!r}")


def fetch(transport, chain, path: str, params: dict, sleep=time.sleep) -> tuple[dict, datetime, str] | None:
    """One request with retries.

    Returns (parsed JSON, extraction time, body text as received), or None
    when the transport has no answer (the end of a recorded chain).
    """
    for attempt in range(RETRIES + 1):
        response = transport.get(chain, path, params)
        if response is None:
            return None
        if response.status == 200 and response.body is not None:
            try:
                return json.loads(response.body), response.extracted_at, response.body
            except ValueError as err:
                raise ProviderError(f"{path} answered with text that is not JSON") from err
        wait = delay_before_retry(response, attempt, datetime.now(timezone.utc))
        if wait is None:
            raise ProviderError(f"{path} answered {response.status}, which asking again cannot mend")
        if attempt >= RETRIES:
            raise ProviderError(f"gave up on {path} after {RETRIES + 1} attempts, the last with status {response.status}")
        sleep(wait)
    return None


@dataclass(frozen=True)
class Paging:
    """How a resource's pages are asked for: the cursor's parameter, and whether a page size is allowed."""

    parameter: str
    sized: bool = True

    def following(self, answer: dict) -> str | None:
        """The cursor of the page after ``answer``, None on the last one."""
        if self.parameter == "offset":
            cursor = answer["offset"] if answer.get("hasMore") else None
        else:
            cursor = answer
            for name in ("paging", "next", "after"):
                cursor = cursor.get(name) if isinstance(cursor, dict) else None
        return None if cursor is None else str(cursor)


PAGING = {"cursor": Paging("after"), "offset": Paging("offset"), "snapshot": Paging("after", sized=False)}


def page_query(resource: str, options: dict) -> dict:
    """Query parameters that all pages of a resource's chain share."""
    _, fields, style = RESOURCES[resource]
    query = {"limit": sorted((1, int(options.get("limit", 100)), 100))[1]} if PAGING[style].sized else {}
    if resource == "deals":
        fields = options.get("properties") or fields
        query["associations"] = "companies"
        if "archived" in options:
            query["archived"] = str(options["archived"]).lower()
    return query | ({"properties": fields} if fields else {})


def follow(transport, chain, path: str, query: dict, paging: Paging, cursor: str | None, page: int = 0, on_cycle: str = "fail"):
    """All pages of a chain from ``cursor`` on: (number, cursor, next cursor, time, text) of each.

    Ends at the page that names no next cursor, or where a recording of an
    unfinished scan ends.
    """
    visited = set()
    while cursor not in visited:
        visited.add(cursor)
        answer = fetch(transport, chain, path, query if cursor is None else query | {paging.parameter: cursor})
        if answer is None:
            return
        content, stamp, text = answer
        following = paging.following(content)
        if following in visited and following is not None and on_cycle == "fail":
            raise ProviderError(f"page {page} of {chain} points back to {following!r}, so {path} would be read in circles")
        yield page, cursor, following, stamp, text
        if following is None:
            return
        cursor, page = following, page + 1


class ChainPartition(InputPartition):
    """One chain, and where to continue it."""

    def __init__(self, tenant_id: str, scan_id: str, resource: str, cursor: str | None = None, page: int = 0):
        super().__init__((tenant_id, scan_id, resource))
        self.tenant_id, self.scan_id, self.resource = tenant_id, scan_id, resource
        self.cursor, self.page = cursor, page


def read_chain(transport, partition: ChainPartition, options: dict):
    """Yields the raw page rows of one chain."""
    chain = (partition.tenant_id, partition.scan_id, partition.resource)
    path, _, style = RESOURCES[partition.resource]
    pages = follow(
        transport, chain, path, page_query(partition.resource, options), PAGING[style],
        partition.cursor, partition.page, options.get("on_cycle", "fail"),
    )
    for row in pages:
        yield (*chain, *row)


class CrmPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        chains = json.loads(self.options.get("chains", "[]"))
        if self.options.get("catalog", "false").lower() == "true":
            tenants = dict.fromkeys(chain[0] for chain in chains)
            return [ChainPartition(t, "", "catalog") for t in tenants]
        names = self.options.get("resources") or ",".join(RESOURCES)
        resources = list(dict.fromkeys(r.strip() for r in names.split(",") if r.strip()))
        return [
            ChainPartition(tenant, scan, resource, *(starts[0].get(resource, ()) if starts else ()))
            for tenant, scan, *starts in chains for resource in resources
        ]

    def read(self, partition: ChainPartition):
        transport = make_transport(self.options)
        if partition.resource == "catalog":
            chain = (partition.tenant_id, partition.scan_id, "catalog")
            fetched = fetch(transport, chain, DEAL_PROPERTY_CATALOG, {})
            if fetched is not None:
                yield (partition.tenant_id, fetched[1], fetched[2])
            return
        yield from read_chain(transport, partition, self.options)


class CrmPagesSource(DataSource):
    """The ``crm_pages`` data source (see the module documentation for options)."""

    @classmethod
    def name(cls) -> str:
        return "crm_pages"

    def schema(self) -> str:
        return CATALOG_SCHEMA if self.options.get("catalog", "false").lower() == "true" else PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return CrmPagesReader(dict(self.options))


def ship_by_value() -> None:
    """Sends this module's code to Python workers with each task.

    The module needs only the standard library and PySpark, so workers can
    run it even where this package is not installed on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register(spark) -> None:
    """Makes ``spark.read.format("crm_pages")`` available in this session."""
    ship_by_value()
    spark.dataSource.register(CrmPagesSource)


LINK_PAGE_SCHEMA = (
    "tenant_id string, scan_id string, deal_id string, page int, cursor string, "
    "next_cursor string, extracted_at timestamp, body string"
)


def link_continuations(deal_pages):
    """(tenant_id, scan_id, deal_id, after) for deals whose inline link list continues.

    Read with built-in JSON expressions from landed deal pages, so only the
    few continued deals reach the Python fetch below.
    """
    from pyspark.sql import functions as F

    records = deal_pages.select(
        "tenant_id", "scan_id",
        F.explode(F.from_json("body", "struct<results: array<string>>").getField("results")).alias("record"),
    ).select("tenant_id", "scan_id", F.try_parse_json("record").alias("v"))
    return records.select(
        "tenant_id", "scan_id",
        F.try_variant_get("v", "$.id", "string").alias("deal_id"),
        F.try_variant_get("v", "$.associations.companies.paging.next.after", "string").alias("after"),
    ).where(F.col("after").isNotNull() & F.col("deal_id").isNotNull()).distinct()


def fetch_link_pages(continuations, options: dict):
    """Fetches every continued deal's remaining company-link pages on executors.

    ``continuations`` comes from :func:`link_continuations`.  Each deal's
    chain follows ``paging.next.after`` 100 links at a time; a cursor seen
    before in the chain is a cycle and fails the read.  Returns
    ``association_pages`` rows.
    """
    import pandas as pd

    def fetch_partition(frames):
        transport = make_transport(options)
        for frame in frames:
            rows = [
                (tenant, scan, deal, *page)
                for tenant, scan, deal, after in frame.itertuples(index=False)
                for page in follow(transport, (tenant, scan, "deals"), DEAL_COMPANY_LINKS.format(deal_id=deal), {"limit": 100}, PAGING["cursor"], after)
            ]
            yield pd.DataFrame(rows, columns=["tenant_id", "scan_id", "deal_id", "page", "cursor",
                                              "next_cursor", "extracted_at", "body"])

    ship_by_value()
    return continuations.select("tenant_id", "scan_id", "deal_id", "after").mapInPandas(
        fetch_partition, LINK_PAGE_SCHEMA
    )
