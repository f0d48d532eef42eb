"""URL rules, web archives and vector search against plain re-computations."""

from __future__ import annotations

import hashlib

import numpy as np

from starloom.llm import url_rules, web_archives


def test_longest_rule_decides(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("example.com", "/en/a", "allow"), ("b.example.com", "", "block")]
    urls = ["http://Example.com/en/x", "https://www.example.com/en/abc?q", "http://badexample.com/en/x", "http://b.example.com", "x", None, "",
            "http://a.b.example.com/en/abc", "http://org/", "://com/#f", "http://com?x", "http://example.com/en/x", "http://b..com/en/", "http://.com/"]

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        n = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:n].lower(), rest[n:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[2:] if fits else (None, "allow"))

    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + urls[:2])], "page_id long, url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULE_SCHEMA)).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [judge(u) for u in urls + urls[:2]]
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame([], url_rules.RULE_SCHEMA)).count() == 0


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up ARC file of the given version."""
    block = b"%d 0 Archive\nURL IP-address Archive-date ...\n" % version
    out = b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(block) + block
    for date, content in records:
        more = b"" if version == 1 else b" 200 - - 0 a.arc"
        out += b"\nhttp://x.org/a b 192.0.2.1 %s text/html%s %d\n" % (date.encode(), more, len(content)) + content
    return out + b"\n"


def test_archives_survive_conversion(spark):
    http, big = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n", b"\xffpayload\r\n\r\n\n" * 100
    files = {"one": arc(1, [("20020101000000", http + big), ("2003", b"")]), "two": arc(2, [("20040101000000", http + big), ("20050101000000", b"small")])}
    archives = spark.createDataFrame([(k, bytearray(v)) for k, v in [*files.items(), ("none", b"")]], "path string, content binary")
    path = web_archives.convert_archives(archives)
    got = {(r["archive"], r["payload_digest"]): (r["record_type"], r["payload_bytes"], r["response_archive"]) for r in web_archives.archive_index(spark, path).collect()}
    sha1 = lambda b: hashlib.sha1(b).hexdigest()
    assert got == {("one", sha1(big)): ("revisit", len(big), "two"), ("one", sha1(b"")): ("response", 0, None),
                   ("two", sha1(big)): ("response", len(big), None), ("two", sha1(b"small")): ("response", 5, None)}
    assert web_archives.timestamp("2003") == "2003-01-01T00:00:00Z"
