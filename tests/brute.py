"""Straightforward pure-Python versions of the record semantics.

The tests compare the Spark jobs with these on whole tables: one Python loop
per record, written for clarity and with no shared code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def distinct_records(root, table):
    seen = {}
    for r in rows(root, table):
        seen.setdefault((r["archive_path"], r["record_idx"]), r)
    return seen


def header(text, name):
    for line in re.split(r"\r?\n", text):
        if ":" in line:
            k, v = line.split(":", 1)
            if k.strip().lower() == name.lower():
                return v.strip(" \t")
    return None


def content_length(text):
    v = header(text, "Content-Length")
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def payload_bytes(p):
    return p if isinstance(p, bytes) else p.encode("utf-8")


def complete(r):
    return len(payload_bytes(r["payload"])) == content_length(r["header_text"])


def topics(root):
    out = {}
    seen = set()
    for r in sorted(rows(root, "topic_terms"), key=lambda r: (r["topic_ord"], r["alias_ord"])):
        if (r["topic_ord"], r["alias_ord"]) in seen:
            continue
        seen.add((r["topic_ord"], r["alias_ord"]))
        out.setdefault(r["topic"], []).append(r["alias"])
    return out


def counts(payload, tops):
    text = payload.decode("utf-8", "ignore").lower()
    return {t: sum(text.count(a.lower()) for a in aliases) for t, aliases in tops.items()}


def date_parts(v):
    if v is None or not re.match(r"^\d{4}-\d{2}-\d{2}", v):
        return (None, None, None)
    try:
        d = dt.date(int(v[0:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return (None, None, None)
    return (d.year, d.month, d.day)


def mentions(root):
    tops = topics(root)
    out = {}
    for key, r in distinct_records(root, "wet_records").items():
        h = r["header_text"]
        t = header(h, "WARC-Type")
        if t is None or t.lower() != "conversion" or not complete(r):
            continue
        y, m, d = date_parts(header(h, "WARC-Date"))
        row = {"warc_id": header(h, "WARC-Record-ID"), "refers_to": header(h, "WARC-Refers-To"),
               "year": y, "month": m, "day": d}
        row.update(counts(r["payload"], tops))
        out[key] = row
    return out


def loads(p):
    try:
        return json.loads(p)
    except ValueError:
        return None


def dig(d, *path):
    for k in path:
        if not isinstance(d, dict) or k not in d:
            return None
        d = d[k]
    return d


def split_url(u):
    m = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", u)
    host = m.group(1) or ""
    path = re.sub(r";[^/]*$", "", m.group(2))
    q = m.group(3)
    return host, path + ("?" + q if q else "")


def metadata(root):
    out = {}
    for key, r in distinct_records(root, "wat_records").items():
        d = loads(r["payload"])
        pm = dig(d, "Envelope", "Payload-Metadata")
        if not isinstance(pm, dict) or "HTTP-Response-Metadata" not in pm:
            continue
        title = dig(pm, "HTTP-Response-Metadata", "HTML-Metadata", "Head", "Title")
        uri = dig(d, "Envelope", "WARC-Header-Metadata", "WARC-Target-URI")
        host, path = split_url(uri) if isinstance(uri, str) else (None, None)
        h = r["header_text"]
        out[key] = {"warc_id": header(h, "WARC-Record-ID"), "refers_to": header(h, "WARC-Refers-To"),
                    "title": title if isinstance(title, str) else None, "uri": uri, "host": host, "path": path}
    return out


def final_rows(root):
    tops = list(topics(root))
    ms = [m for m in mentions(root).values() if any(m[t] > 0 for t in tops)]
    by_key = {}
    for w in metadata(root).values():
        if w["refers_to"] is not None:
            by_key.setdefault(w["refers_to"], []).append(w)
    out = []
    for m in ms:
        for w in by_key.get(m["refers_to"], []) if m["refers_to"] is not None else []:
            row = {k: v for k, v in m.items() if k != "warc_id"}
            row.update({k: w[k] for k in ("title", "uri", "host", "path")})
            out.append(row)
    return out


def java_trim(s):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def normalize_language(v):
    if v is None or v == "":
        return None
    s = java_trim(v.lower()).split("-")[0].split("_")[0]
    return s if len(s) <= 10 else None


def best_language(detected, declared):
    d, c = normalize_language(detected), normalize_language(declared)
    if d:
        return d
    if c:
        return c
    return "unknown"


def country(uri):
    s = uri.split("://", 1)[1] if "://" in uri else uri
    s = s.split("/")[0].split("?")[0]
    if ":" in s:
        s = s[: s.rfind(":")]
    pieces = s.split(".")
    while pieces and pieces[-1] == "":
        pieces.pop()
    if len(pieces) < 2:
        return "unknown"
    last = pieces[-1].lower()
    return "com" if last in {"com", "net", "org", "info", "io", "gov", "edu"} else last


def dictionary(root):
    lines = sorted(rows(root, "keyword_lines"), key=lambda r: r["line_no"])
    out = []
    for i, r in enumerate(lines):
        line = r["line"]
        if i == 0 and line.startswith("\ufeff"):
            line = line[1:]
        t = java_trim(line)
        if not t or t.startswith("#"):
            continue
        parts = line.split(",")
        if len(parts) < 2:
            continue
        kw, label = java_trim(parts[0]).lower(), java_trim(parts[1])
        if kw and label:
            out.append((kw, label))
    return out


def profiles(root):
    out = {}
    for key, r in distinct_records(root, "wat_records").items():
        p = r["payload"]
        if not p.startswith("{"):
            continue
        d = loads(p)
        if not isinstance(d, dict):
            continue
        t = dig(d, "Envelope", "WARC-Header-Metadata", "WARC-Type")
        if not isinstance(t, str) or t.lower() != "response":
            continue
        uri = dig(d, "Envelope", "WARC-Header-Metadata", "WARC-Target-URI")
        hrm = dig(d, "Envelope", "Payload-Metadata", "HTTP-Response-Metadata")
        title = dig(hrm, "HTML-Metadata", "Head", "Title")
        langs = dig(hrm, "HTML-Metadata", "Languages")
        first = langs[0].get("code") if isinstance(langs, list) and langs and isinstance(langs[0], dict) else None
        out[key] = {"uri": uri if isinstance(uri, str) else "", "title": title if isinstance(title, str) else "",
                    "content_language": dig(hrm, "Headers", "Content-Language"), "detected_language": first,
                    "refers_to": header(r["header_text"], "WARC-Refers-To")}
    return out


def label_of(entries, uri, title):
    lu, lt = uri.lower(), title.lower()
    for kw, label in entries:
        if kw in lu or kw in lt:
            return label
    return None


def wet_positions(root):
    pos = {r["crawl_id"]: r["list_pos"] for r in rows(root, "crawl_catalog")}
    lines = {}
    for r in rows(root, "manifest_lines"):
        if r["kind"] == "wet":
            lines[(r["crawl_id"], r["line_no"])] = r["path"].strip()
    kept = [(k, p) for k, p in lines.items() if p]
    kept.sort(key=lambda kv: (pos.get(kv[0][0]) is None, pos.get(kv[0][0], 0), kv[0][0], kv[0][1]))
    return [p for _, p in kept]
