"""Weights of linked pages, against a dense solution of the same equations."""

import json
import os
import re

import brute
import numpy as np
import pytest

from crawltally.operators import links as L
from crawltally.plans.common import materialize


def solve(captures):
    """``uri -> (captured, links_in, score)`` for ``(uri, links)`` rows."""
    edges = {(u, t) for u, links in captures for t in links if u != t}
    nodes = sorted({u for u, _ in captures} | {t for _, t in edges})
    at, captured = {u: i for i, u in enumerate(nodes)}, {u for u, _ in captures}
    source, target = np.array([at[u] for u, _ in edges], int), np.array([at[t] for _, t in edges], int)
    degree, score = np.bincount(source, minlength=len(nodes)), np.full(len(nodes), 1 / max(len(nodes), 1))
    for _ in range(300):
        idle = score[degree == 0].sum()
        got = np.bincount(target, score[source] / degree[source], len(nodes))
        score = (0.15 + 0.85 * idle) / max(len(nodes), 1) + 0.85 * got
    into = np.bincount(target, minlength=len(nodes))
    return {u: (u in captured, int(into[i]), pytest.approx(score[i], rel=0.01)) for u, i in at.items()}


def read_links(root):
    for record in brute.distinct_records(root, "wat_records").values():
        try:
            envelope = json.loads(record["payload"])["Envelope"]
            response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
        except (ValueError, KeyError, TypeError):
            continue
        uri = envelope["WARC-Header-Metadata"].get("WARC-Target-URI")
        if not isinstance(uri, str):
            continue
        html = (response or {}).get("HTML-Metadata") or {}
        host, links = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", uri), set()
        for link in html.get("Links") or []:
            url = link.get("url") if link.get("path") == "A@/href" else None
            if isinstance(url, str) and url.startswith(("http://", "https://")):
                links.add(url.split("#")[0])
            elif isinstance(url, str) and re.match("/(?!/)", url) and host:
                links.add((host[0] + url).split("#")[0])
        yield uri.split("#")[0], links


@pytest.mark.parametrize("captures", [
    [],
    [("a", []), ("a", None)],
    [("a", ["b", "a"]), ("b", ["a"]), ("a", ["b", "c"])],
    [(f"p{i}", ["hub", f"leaf{i}"]) for i in range(300)] + [("hub", ["p1", "far"]), ("far", ["hub"])],
])
def test_small_graphs(spark, captures):
    rows = spark.createDataFrame(captures, "uri string, links array<string>")
    got = {r.uri: tuple(r)[1:] for r in L.rank_pages(rows, lambda df: materialize(df, "links")).collect()}
    assert got == solve([(u, links or []) for u, links in captures])


def test_links_of_odd_documents(spark):
    def record(uri, links):
        html = {"HTML-Metadata": {"Links": links}}
        payload = {"Envelope": {"WARC-Header-Metadata": {"WARC-Target-URI": uri}, "Payload-Metadata": {"HTTP-Response-Metadata": html}}}
        return "a.wat.gz", 1, "WARC/1.0\r\n", json.dumps(payload)

    a = [{"path": "A@/href", "url": u} for u in ("/x#top", "//cdn/x", "x", "HTTP://b/", "https://b/ c#d", 7, None, "/")]
    rows = [record("http://h:80?q#f", [*a, {"path": "IMG@/src", "url": "/i"}, "text", 3, {"url": "/n"}]),
            record("no-host/p", a), record(5, a), record("http://e/", "none")]
    got = L.page_links(spark.createDataFrame(rows, "archive_path string, record_idx int, header_text string, payload string")).collect()
    assert [(r.uri, r.links) for r in got] == [
        ("http://h:80?q", ["http://h:80/x", "https://b/ c", "http://h:80/"]), ("no-host/p", ["https://b/ c"]), ("http://e/", None)]
