"""Bulk download of listed files, one outcome row per file.

Requests are rows (directory, name, url); downloading happens inside Spark
tasks with `mapInPandas`, so a failure affects only its own row and the work
spreads over the cluster.  The transport is a plain function, which keeps the
job testable without a network: the default transport does real HTTP with an
identifying User-Agent and a timeout (`make_http_transport`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statsync.functions.html import is_unsafe_name

#: Session setting that says whom a server's operators can reach about the requests, such as a mail address.
CONTACT_SETTING = "spark.statsync.contact"
DEFAULT_TIMEOUT = 60.0
MAX_BATCH_ROWS = 10_000
RESULT_FIELDS = "url string, status int, content binary, error string, fetched_at timestamp"

# A transport maps (url, headers, timeout) to (status, content, error), and may add the answer's entity tag.
Transport = Callable[[str, dict, float], tuple]


def make_http_transport(retries: int = 2, backoff: float = 1.0) -> Transport:
    """A transport doing one HTTP GET per URL; HTTP errors and timeouts become an error text.

    The path is percent-encoded (existing escapes kept), and answers 429, 500,
    502, 503 and 504 are retried up to `retries` times with a doubling pause.
    Built as a closure so that it is shipped to executors by value.
    """

    def http_transport(url: str, headers: dict, timeout: float) -> tuple:
        import time
        import urllib.error
        import urllib.parse
        import urllib.request

        quoted = urllib.parse.quote(url, safe=":/?#[]@!$&'()*+,;=%~")
        status, error = None, None
        for attempt in range(retries + 1):
            req = urllib.request.Request(quoted, headers=headers)
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return getattr(resp, "status", None) or 200, resp.read(), None, resp.headers.get("ETag")
            except urllib.error.HTTPError as e:
                status, error = e.code, f"{e.code} {e.reason} for url: {url}"
                if e.code not in (429, 500, 502, 503, 504):
                    break
            except Exception as e:
                status, error = None, f"{type(e).__name__}: {e}"
                break
            if attempt < retries:
                time.sleep(backoff * (2 ** attempt))
        return status, None, error

    return http_transport


def user_agent(spark: SparkSession, contact: str | None = None) -> str:
    """The User-Agent of all requests; it holds the contact given, or else that of the session.

    Statistics servers refuse requests that do not say whom to contact, so it is an error to have none.
    """
    contact = contact or spark.conf.get(CONTACT_SETTING, None)
    if not contact:
        raise ValueError(f"pass a contact, or set {CONTACT_SETTING}: servers must know whom to reach about the requests")
    return f"statsync-mirror/0.1 ({contact})"


def file_requests(listing: DataFrame) -> DataFrame:
    """One request per listed file: directory, name and the file URL (directory URL + name)."""
    return listing.where(~is_unsafe_name("name")).select(
        "directory", "name", F.concat("url", "name").alias("url")
    )


def fetch(requests: DataFrame, transport: Transport | None = None,
          contact: str | None = None, timeout: float = DEFAULT_TIMEOUT,
          partitions: int | None = None, max_batch_bytes: int = 64 << 20,
          keys: tuple[str, ...] = ("directory", "name")) -> DataFrame:
    """Download every requested URL inside tasks, spread over `partitions` of them (by default four per core).

    Every action on the result requests anew, so write it once before use.

    `contact` tells the server's operators whom to reach (see `user_agent`).
    `keys` are string columns carried through to identify each request.
    Output batches are cut at about max_batch_bytes of content, so a task never
    holds many large downloads at once.
    """
    keys = tuple(keys)
    headers = {"User-Agent": user_agent(requests.sparkSession, contact)}
    transport = transport or make_http_transport()
    requests = requests.repartition(partitions or 4 * requests.sparkSession.sparkContext.defaultParallelism)

    def run(batches):
        from datetime import datetime, timezone

        import pandas as pd

        columns = [*keys, "url", "status", "content", "error", "fetched_at"]
        out, held = [], 0
        for pdf in batches:
            for row in zip(*[pdf[k] for k in keys], pdf["url"]):
                url = row[-1]
                try:
                    status, content, error = transport(url, headers, timeout)[:3]
                except Exception as e:
                    status, content, error = None, None, f"{type(e).__name__}: {e}"
                out.append((*row, status, content, error, datetime.now(timezone.utc).replace(tzinfo=None)))
                held += len(content or b"")
                # Downloads can be large: hand them on once a batch holds max_batch_bytes.
                if held >= max_batch_bytes:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
        if out:
            yield pd.DataFrame(out, columns=columns)

    schema = ", ".join([f"{k} string" for k in keys] + [RESULT_FIELDS])
    return requests.select(*keys, "url").mapInPandas(run, schema)


OUTCOME_SCHEMA = ("request_id bigint, url string, outcome string, n_bytes bigint, etag string, md5 string, "
                  "content binary, error string")


def fetch_changed(requests: DataFrame, kept: DataFrame, transport: Transport | None = None,
                  contact: str | None = None, timeout: float = DEFAULT_TIMEOUT,
                  partitions: int | None = None, max_batch_bytes: int = 64 << 20) -> DataFrame:
    """Request URLs, naming the version kept of each, so that unchanged files are not transferred.

    `requests` has request_id, url and requested_at; `kept` has url, etag and
    md5 of the version held.  Requests for one URL run in order, and a version
    that one of them brings is the one that the next names.  outcome is
    transferred, not_modified, empty or failed; only a transferred file has
    content and replaces the kept version.  A server that sends the same bytes
    in spite of the tag counts as not_modified too.

    URLs are spread over `partitions` tasks (by default four per core): requests
    are tiny rows, which Spark would otherwise gather in very few tasks.
    """
    headers = {"User-Agent": user_agent(requests.sparkSession, contact)}
    transport = transport or make_http_transport()

    def run(batches):
        import hashlib

        import pandas as pd

        columns = ["request_id", "url", "outcome", "n_bytes", "etag", "md5", "content", "error"]
        at_url, tag, digest = None, None, None
        out, held = [], 0
        for pdf in batches:
            for request_id, url, known_tag, known_digest in zip(pdf["request_id"], pdf["url"], pdf["etag"], pdf["md5"]):
                if url != at_url:
                    at_url, tag, digest = url, known_tag, known_digest
                asked = {**headers, "If-None-Match": tag} if tag else headers
                try:
                    status, content, error, *new_tag = transport(url, asked, timeout)
                except Exception as e:
                    status, content, error, new_tag = None, None, f"{type(e).__name__}: {e}", []
                found = None if content is None else hashlib.md5(content).hexdigest()
                if status == 304:
                    outcome, error = "not_modified", None
                elif content is None:
                    outcome = "failed"
                elif not len(content):
                    outcome = "empty"
                elif found == digest:
                    outcome = "not_modified"
                else:
                    outcome, tag, digest = "transferred", new_tag[0] if new_tag else None, found
                new = outcome == "transferred"
                row = (request_id, url, outcome, len(content) if new else 0, tag, digest, content if new else None, error)
                out.append(row)
                held += row[3]
                if held >= max_batch_bytes or len(out) >= MAX_BATCH_ROWS:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
        if out:
            yield pd.DataFrame(out, columns=columns)

    partitions = partitions or 4 * requests.sparkSession.sparkContext.defaultParallelism
    rows = requests.select("request_id", "url", "requested_at").join(kept.select("url", "etag", "md5"), "url", "left")
    in_order = rows.repartition(partitions, "url").sortWithinPartitions("url", "requested_at", "request_id")
    return in_order.mapInPandas(run, OUTCOME_SCHEMA)
