"""Resolution of "not modified" captures in web archives.

A crawler that asks again for a page it holds may get a short "304 Not Modified" answer,
archived as a revisit record without a body. Its content is that of the latest full
response captured earlier for the same URL, provided that the validators still agree.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpointed

NOT_MODIFIED = "server-not-modified"
#: Headers that describe one transfer or its body. A 304 answer must not replace them in
#: the stored response (RFC 9111, sections 3.1 and 3.2).
KEPT_HEADERS = frozenset({
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"})
_ORDER = ["url", "captured_at", "is_full", "record_id"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Find the response behind every not-modified revisit of ``records``.

    ``records`` has ``record_id`` (string), ``record_type`` (``response`` or
    ``revisit``), ``profile`` (of a revisit; its last path segment counts),
    ``target_uri``, ``captured_at`` (timestamp), ``status`` (int) and ``headers`` (the
    header lines as one string). Returns one row per not-modified revisit:
    ``record_id, url`` (canonical), ``captured_at, outcome, response_id, headers``.

    The candidate is the latest response with status 200 and an earlier ``captured_at``;
    of several at that instant, the one with the greatest id. ``outcome`` is ``resolved``
    if both name the same ``ETag`` (compared weakly), or, where one side has none, the
    same ``Last-Modified``, or if the revisit names neither; ``changed`` if the validators
    disagree or the response has none to check; ``unknown`` without a candidate. Only resolved
    rows have a ``response_id`` and ``headers``: those of the response, updated with the
    revisit's, except for headers that belong to one transfer or to the body.

    Rows without URL, time or id are neither revisits to answer nor candidates. Repeated
    rows are answered once each. Bodies are not moved: join them by ``response_id``.
    """
    profile = F.element_at(F.split("profile", "/"), -1)
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    revisit = (F.col("record_type") == "revisit") & (profile == NOT_MODIFIED)
    known = records.where((full | revisit) & F.col("record_id").isNotNull() & F.col("captured_at").isNotNull()
                          & F.col("target_uri").isNotNull())
    narrow = known.select(canonical_url(F.col("target_uri")).alias("url"), "captured_at",
                          full.alias("is_full"), "record_id", F.coalesce("headers", F.lit("")).alias("headers"))
    # Revisits sort before full responses of the same instant, so what came before a
    # revisit in its URL is earlier. Time is part of the key: one much-visited URL spreads
    # over many tasks, each of which then needs only what the ones before it ended with.
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    timeline = checkpointed(narrow.repartitionByRange(n, *_ORDER).sortWithinPartitions(*_ORDER))
    before = _carried(timeline.where("is_full").mapInArrow(
        _last_response, "part int, url string, record_id string, headers string").collect())
    return timeline.mapInArrow(
        lambda batches: _answer(batches, before),
        "record_id string, url string, captured_at timestamp, outcome string, response_id string, headers string")


def canonical_url(url: Column) -> Column:
    """Scheme dropped, host in lower case without ``www.`` and default port, no fragment, no slash at the end of the path."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1))
    rest = F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    return F.concat(F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", ""),
                    F.regexp_replace(rest, r"^([^?]*?)/(\?|$)", "$1$2"))


def _last_response(batches):
    """The last full response of a partition."""
    last = None
    for batch in batches:
        if batch.num_rows:
            last = batch.slice(batch.num_rows - 1).select(["url", "record_id", "headers"]).to_pylist()[0]
    if last:
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), **last}], pa.schema(
            [("part", pa.int32()), ("url", pa.string()), ("record_id", pa.string()), ("headers", pa.string())]))


def _carried(ends: list):
    """Partition number and last response of the partitions that have one, in order."""
    return sorted((e.part, e.url, e.record_id, e.headers) for e in ends)


def _answer(batches, before: list[tuple]):
    part = TaskContext.get().partitionId()
    url, response_id, headers = next((e[1:] for e in reversed(before) if e[0] < part), (None, None, None))
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["is_full"]:
                url, response_id, headers = row["url"], row["record_id"], row["headers"]
                continue
            answer = {k: row[k] for k in ("record_id", "url", "captured_at")}
            if row["url"] != url:
                out.append({**answer, "outcome": "unknown"})
            elif not validators_agree(held := parse_headers(headers), sent := parse_headers(row["headers"])):
                out.append({**answer, "outcome": "changed"})
            else:
                out.append({**answer, "outcome": "resolved", "response_id": response_id,
                            "headers": merge_headers(held, sent)})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("record_id", pa.string()), ("url", pa.string()), ("captured_at", batch.schema.field("captured_at").type),
            ("outcome", pa.string()), ("response_id", pa.string()), ("headers", pa.string())]))


def parse_headers(text: str) -> list[tuple[str, str]]:
    """Names and values in order; lines without a colon, such as a status line, are no headers."""
    pairs = (line.partition(":") for line in text.splitlines())
    return [(name.strip(), value.strip()) for name, colon, value in pairs if colon and name.strip()]


def validators_agree(held: list[tuple[str, str]], sent: list[tuple[str, str]]) -> bool:
    held, sent = ({name.lower(): value for name, value in side} for side in (held, sent))
    if "etag" in held and "etag" in sent:
        return held["etag"].removeprefix("W/") == sent["etag"].removeprefix("W/")
    if "last-modified" in sent:
        return held.get("last-modified") == sent["last-modified"]
    return "etag" not in sent


def merge_headers(held: list[tuple[str, str]], sent: list[tuple[str, str]]) -> str:
    """The stored headers, with each one that the revisit may update replaced by its values."""
    named = {part.strip().lower() for name, value in sent if name.lower() == "connection"
             for part in value.split(",")}
    update = [(name, value) for name, value in sent if name.lower() not in KEPT_HEADERS | named]
    replaced = {name.lower() for name, _ in update}
    return "\r\n".join(f"{name}: {value}" for name, value in
                       [h for h in held if h[0].lower() not in replaced] + update)
