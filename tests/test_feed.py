"""Correction-feed parsing checked against Python's csv module line by line."""

import csv

from geoincidents.plans import feed
from geoincidents.sources.feed import parse_feed
from geoincidents.sources.incidents import RAW_COLUMNS


def _parsed_by_csv_module(lines):
    headers, records, bad = {}, [], []
    for file_name, line_no, line in sorted(lines):
        if line_no == 1:
            headers[file_name] = [n.strip().lower() for n in line.lstrip("\ufeff").split(",")]
            continue
        if line == "":
            continue
        if line.count('"') % 2 == 1:
            bad.append((file_name, line_no, "unclosed_quote", None))
            continue
        fields = next(csv.reader([line]))
        if len(fields) != 21:
            bad.append((file_name, line_no, "field_count", len(fields)))
            continue
        quoted = [f.startswith('"') for f in _raw_split(line)]
        values = {h: (None if (v == "" and not q) else v)
                  for h, v, q in zip(headers[file_name], fields, quoted)}
        records.append(tuple(values[c] for c in RAW_COLUMNS) + (file_name, line_no))
    return sorted(records, key=repr), sorted(bad, key=repr)


def _raw_split(line):
    out, cur, inq, i = [], "", False, 0
    while i < len(line):
        ch = line[i]
        if inq:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur += '""'
                i += 1
            elif ch == '"':
                inq = False
                cur += ch
            else:
                cur += ch
        elif ch == '"':
            inq = True
            cur += ch
        elif ch == ",":
            out.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    out.append(cur)
    return out


def test_parse_matches_csv_module(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/report_feed_lines.parquet")
    raw, bad = parse_feed(lines)
    want_records, want_bad = _parsed_by_csv_module([(r.file_name, r.line_no, r.line) for r in lines.collect()])
    assert sorted((tuple(r) for r in raw.collect()), key=repr) == want_records
    assert sorted((tuple(r) for r in bad.collect()), key=repr) == want_bad


def test_quoted_fields(spark):
    # Made-up correction file lines for the test.
    header = ",".join(RAW_COLUMNS)
    rec = ['1', 'AB1', '01/01/2024 01:00:00 AM', '"A, B"', 'x', '"SAID ""HI"""', 'd', '""', 'true',
           'false', '', '', '', '', '', '', '', '', '', '', '']
    lines = [("f.csv", 1, header), ("f.csv", 2, ",".join(rec)), ("f.csv", 3, ""),
             ("f.csv", 4, '1,"open'), ("f.csv", 5, "1,2")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    raw, bad = parse_feed(df)
    r = raw.collect()[0]
    assert r["block"] == "A, B" and r["primary_type"] == 'SAID "HI"' and r["location_description"] == ""
    assert r["beat"] is None
    assert sorted((b.line_no, b.reason, b.fields) for b in bad.collect()) == [
        (4, "unclosed_quote", None), (5, "field_count", 2)]


def test_typed_feed_has_file_and_line(spark, small_dir):
    df = feed.feed_csv_ingest(spark, small_dir)
    assert df.columns[-2:] == ["file_name", "line_no"] and len(df.columns) == 23
