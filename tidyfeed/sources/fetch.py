"""Fetching every url of a manifest on the executors, politely and without stopping on errors.

Rows are spread by host and lane. A lane's requests run in one task, one after the other, with a
pause between them. Lanes that share a task take turns and don't wait for each other's pauses; different hosts are fetched in parallel. A host has one lane unless the
caller allows more.
Every url gives one payload row: status 200 carries the content; anything else,
including a network error, is a row with the status (when there is one) and the
error text, and the job goes on. Spark may run a task twice, so callers stage the
payloads before parsing them.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "source_id string, url string, host string, status int, content binary, error string"
PAYLOAD_COLUMNS = ["source_id", "url", "host", "status", "content", "error"]
# Payload bytes that a task gathers before it hands them on.
HELD_BYTES = 32 << 20

Opener = Callable[[str, float], tuple[int, bytes]]


def url_open(url: str, timeout: float) -> tuple[int, bytes]:
    """Default opener: follows redirects; file:// urls read local files."""
    request = urllib.request.Request(url, headers={"User-Agent": "tidyfeed"})
    with urllib.request.urlopen(request, timeout=timeout) as resp:
        return getattr(resp, "status", 200) or 200, resp.read()


def fetch_manifest(
    manifest: DataFrame,
    pause: float = 2.0,
    timeout: float = 30.0,
    partitions: int | None = None,
    opener: Opener | None = None,
    requests_per_host: int = 1,
) -> DataFrame:
    """One payload row per manifest row (``source_id``, ``url``).

    ``pause`` seconds separate consecutive requests of a host's lane; ``requests_per_host`` is the
    number of its lanes. ``partitions`` bounds how many lanes are fetched at once (default: the
    cluster's parallelism).
    """
    open_url = opener or url_open
    host = F.coalesce(F.nullif(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")), F.lit("local"))
    n = partitions or manifest.sparkSession.sparkContext.defaultParallelism
    spread = manifest.select(F.col("source_id").cast("string"), "url", host.alias("host"))
    spread = spread.withColumn("lane", F.pmod(F.xxhash64("url"), F.lit(requests_per_host))).repartition(n, "host", "lane")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: dict[tuple[str, int], float] = {}
        for pdf in batches:
            rows, held = [], 0
            # Lanes take turns, so that one is served while others pause.
            pdf = pdf.assign(turn=pdf.groupby(["host", "lane"]).cumcount()).sort_values("turn", kind="stable")
            for sid, url, h, lane in zip(pdf["source_id"], pdf["url"], pdf["host"], pdf["lane"]):
                wait = last.get((h, lane), 0.0) + pause - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                status, content, error = None, None, None
                try:
                    status, body = open_url(url, timeout)
                    if status == 200:
                        content = body
                    else:
                        error = f"status {status}"
                except urllib.error.HTTPError as exc:
                    status, error = exc.code, f"status {exc.code}"
                except Exception as exc:  # every failure becomes a row
                    error = f"{type(exc).__name__}: {exc}"
                last[h, lane] = time.monotonic()
                rows.append((sid, url, h, status, content, error))
                held += len(content or b"")
                if held >= HELD_BYTES:
                    yield pd.DataFrame(rows, columns=PAYLOAD_COLUMNS)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=PAYLOAD_COLUMNS)

    return spread.mapInPandas(fetch, PAYLOAD_SCHEMA)
