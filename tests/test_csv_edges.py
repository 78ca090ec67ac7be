"""CSV reading edge cases: odd bytes, odd rows, odd names.

Every file body here is made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from crimelens.sources.csv_files import read_street_csv, with_file_name, with_source_file

HEADER = "Id,Month,By,Within,Lon,Lat,Location,Code,Name,Type,Last outcome,Context"


def _folder(files: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="crimelens-csv-")
    for name, body in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(body)
    return root


def test_ids_coordinates_and_ragged_rows(spark):
    body = "\n".join(
        [
            HEADER,
            'x1,2018-07,F,F,abc,51.0,"A, B",L,N,Drugs,Open,',
            ' ,2018-07,F,F,1.0,2.0,Loc,L,N,Drugs,Open,',
            '"",2018-07,F,F,1.0,2.0,Loc,L,N,Drugs,Open,',
            "x2,2018-07,F",
            "x3,2018-07,F,F,1.0,2.0,Loc,L,N,Drugs,Open,ctx,extra,more",
            'x4,2018-07,F,F,1.0,2.0,"Café “quoted”",L,N,Drugs,"Open; later",',
        ]
    ).encode("utf-8")
    root = _folder({"2018-07-kent-street.csv": body})
    rows = {r["crimeId"]: r for r in read_street_csv(spark, f"{root}/*.csv").collect()}
    assert rows["x1"]["longitude"] is None and rows["x1"]["latitude"] == 51.0
    assert rows["x1"]["location"] == "A, B"
    assert " " in rows and None in rows
    assert rows["x2"]["reportedBy"] == "F" and rows["x2"]["context"] is None
    assert rows["x3"]["context"] == "ctx"
    assert rows["x4"]["location"] == "Café “quoted”"
    assert rows["x4"]["lastOutcomeCategory"] == "Open; later"


def test_bom_crlf_blank_line_and_header_only(spark):
    body = ("﻿" + HEADER + "\r\n" + "y1,2018-07,F,F,1.0,2.0,Loc,L,N,Drugs,Open,\r\n\r\n").encode("utf-8")
    root = _folder({"2018-07-kent-street.csv": body, "2018-08-kent-street.csv": (HEADER + "\n").encode()})
    rows = read_street_csv(spark, f"{root}/*.csv").collect()
    assert [(r["crimeId"], r["lastOutcomeCategory"], r["context"]) for r in rows] == [("y1", "Open", None)]


def test_file_name_keeps_encoded_space(spark):
    root = _folder({"2018-07-North Wales-street.csv": (HEADER + "\nz1,2018-07,F,F,,,,,,,,\n").encode()})
    df = with_file_name(with_source_file(read_street_csv(spark, f"{root}/*.csv")))
    row = df.first()
    assert row["fileName"] == "2018-07-North%20Wales-street.csv"
    assert row["sourceFile"].endswith("/2018-07-North%20Wales-street.csv")
