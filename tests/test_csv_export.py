"""CSV export parsing: quoting, NULL versus empty, headers, ragged records."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from retentio.plans import jobs
from retentio.sources.tables import stored_table

HEADER = ",".join(["Row Id"] + [f"c{i}" for i in range(20)])


def record(*fields):
    return ",".join(fields)


def brute_parse(body: str):
    """Character-by-character reading of the export format, as an independent check."""
    if body.startswith("\ufeff"):
        body = body[1:]
    records, fields, field, quoted, in_quotes, i = [], [], "", False, False, 0
    started = False
    while i < len(body):
        ch = body[i]
        if in_quotes:
            if ch == '"' and i + 1 < len(body) and body[i + 1] == '"':
                field += '"'
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                field += ch
        elif ch == '"' and field == "" and not quoted:
            in_quotes, quoted, started = True, True, True
        elif ch == ",":
            fields.append(field if field or quoted else None)
            field, quoted, started = "", False, True
        elif ch == "\n" or body[i:i + 2] == "\r\n":
            i += ch == "\r"
            fields.append(field if field or quoted else None)
            records.append(fields)
            fields, field, quoted, started = [], "", False, False
        else:
            field += ch
            started = True
        i += 1
    if started or field or quoted or fields:
        fields.append(field if field or quoted else None)
        records.append(fields)
    return records[1:]


# Made-up export files: quoted commas, doubled quotes, line breaks inside
# quotes, CRLF endings, a byte-order mark, an empty quoted field, and
# records with 20 and 22 fields.
FILES = [
    (1, "\r\n".join([HEADER, record("1", '"a, b"', *["x"] * 19),
                     record("2", '"say ""hi"""', '""', *[""] * 18)]) + "\r\n"),
    (2, "\ufeff" + "\n".join([HEADER, record("3", '"two\nlines"', *["y"] * 19),
                              record(*["z"] * 20), record(*["w"] * 22)])),
    (3, HEADER + "\n"),
    (4, ""),
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(fid, f"landing/{fid}.csv", dt.datetime(2024, 1, 1), body) for fid, body in FILES]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, "
                                       "loaded_at timestamp_ntz, body string")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_blank_records_fail_a_path_load(spark, scratch, end):
    # Blank lines within a quoted field belong to it; made up for the test.
    record = ",".join(['"a' + end * 3 + 'b"', *map(str, range(20))])
    folder = os.path.join(scratch, "in")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write(end.join([HEADER, record, record, ""]))
    assert jobs.raw_path_load(spark, folder, warehouse_dir=scratch).count() == 2
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write(end.join([HEADER, record, "", record, ""]))
    with pytest.raises(ValueError, match="blank"):
        jobs.raw_path_load(spark, folder, warehouse_dir=scratch)
    assert stored_table(spark, os.path.join(scratch, "raw_path_load", "raw_lines")).count() == 2
