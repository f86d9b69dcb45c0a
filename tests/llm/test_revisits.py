import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riskloom.llm.revisits import canonical_url, merge_headers, parse_headers, resolve_revisits, validators_agree

SCHEMA = ("record_id string, record_type string, profile string, target_uri string, captured_at timestamp, "
          "status int, headers string, outcome string")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def test_latest_earlier_response_of_every_revisit(spark):
    rng, start = random.Random(2), datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        full = rng.random() < 0.3
        url = "https://www.Site.example/busy/" if rng.random() < 0.5 else f"http://site.example:80/{rng.randint(0, 40)}#x"
        rows.append((f"r{i:04}", "response" if full else "revisit", None if full else REVISIT, url,
                     start + timedelta(hours=rng.randint(0, 200)), 200 if full else 304,
                     f"ETag: \"{rng.randint(0, 1)}\"\r\nX-Id: {i}", "x"))
    url_of = lambda r: "site.example/busy" if "busy" in r[3] else r[3][7:].replace(":80", "").split("#")[0]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == sum(r[1] == "revisit" for r in rows)
    for r in rows:
        if r[1] == "revisit":
            earlier = [o for o in rows if o[1] == "response" and url_of(o) == url_of(r) and o[4] < r[4]]
            best = max(earlier, key=lambda o: (o[4], o[0]), default=None)
            outcome = "unknown" if not best else "resolved" if best[6][:9] == r[6][:9] else "changed"
            assert (got[r[0]].url, got[r[0]].outcome) == (url_of(r), outcome)
            assert got[r[0]].response_id == (best[0] if outcome == "resolved" else None)


def test_headers():
    held = parse_headers("HTTP/1.1 200 OK\r\nETag: W/\"a\"\r\nContent-Length: 9\r\nAge: 1\r\nX-Old: 1")
    sent = parse_headers("etag: \"a\"\r\nContent-Length: 0\r\nage: 5\r\nConnection: X-Hop\r\nX-Hop: 1\r\nno header")
    assert validators_agree(held, sent) and not validators_agree(held, [("ETag", '"b"')])
    assert validators_agree(held, []) and not validators_agree(held, [("Last-Modified", "today")])
    assert merge_headers(held, sent).split("\r\n") == ["Content-Length: 9", "X-Old: 1", 'etag: "a"', "age: 5"]


def test_nulls_and_no_records(spark):
    rows = [("a", "revisit", REVISIT, None, None, None, None, None), (None,) * 8,
            ("b", "revisit", REVISIT, "u", datetime(2024, 1, 2), None, None, None),
            ("b", "revisit", REVISIT, "u", datetime(2024, 1, 2), None, None, None),
            ("c", "response", None, "u", datetime(2024, 1, 1), 200, None, None)]
    records = spark.createDataFrame(rows, SCHEMA)
    assert [(r.record_id, r.outcome, r.response_id) for r in resolve_revisits(records).collect()] == [
        ("b", "resolved", "c")] * 2
    assert resolve_revisits(records.limit(0)).collect() == []


def test_only_the_path_loses_its_last_slash(spark):
    urls = {"http://a.example/x/": "a.example/x", "https://www.A.example:443/": "a.example", "http://a.example/x/?next=/y/": "a.example/x?next=/y/",
            "http://a.example/?q": "a.example?q", "http://a.example?next=/y/#z/": "a.example?next=/y/", "a.example//": "a.example/"}
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select("u", canonical_url(F.col("u")).alias("c")).collect()
    assert {r.u: r.c for r in rows} == urls
