"""Parsing of wide CSV lines, including dirty lines.  The file contents are made up for the test."""

from framelab.sources import csv_uploads


def _lines(spark):
    header = "X1,X2,X3,estado,hora"
    rows = [
        ("a.csv", 1, header + "\r"),
        ("a.csv", 2, "0.1,0.2,0.3,abierta,05:59:00\r"),
        ("a.csv", 3, '0.1,NA,0.3,"cerrada",06:00:00\r'),
        ("a.csv", 4, "0.1,0.2\r"),
        ("a.csv", 5, ""),
        ("a.csv", 6, "0.1,x,0.3,abierta,06:00:00"),
        ("b.csv", 1, header),
        ("b.csv", 2, "1e-3,0.5,1,NA,2026-03-01 10:11:12"),
        ("b.csv", 3, "0.1,0.2,0.3,Abierta ,1O:00:00"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_ingest_and_quarantine(spark):
    good, bad = csv_uploads.ingest_csv_uploads(_lines(spark))
    rows = {(r.file_name, r.line_no): r for r in good.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2)}
    assert rows[("a.csv", 3)].pixels == [0.1, None, 0.3] and rows[("a.csv", 3)].estado == "cerrada"
    assert rows[("b.csv", 2)].estado is None and (rows[("b.csv", 2)].hour, rows[("b.csv", 2)].second) == (10, 12)
    reasons = {(r.file_name, r.line_no): r.reason for r in bad.collect()}
    assert reasons == {("a.csv", 4): "field count differs from header", ("a.csv", 5): "empty line",
                       ("a.csv", 6): "pixel is not a number", ("b.csv", 3): "unreadable time"}


def test_scan_numbers_valid_lines_and_header_match(spark):
    scanned = csv_uploads.scan_labelled(_lines(spark)).orderBy("id").collect()
    assert [r.id for r in scanned] == [1, 2, 3] and scanned[2].hora == "2026-03-01 10:11:12"
    names = {(r.pos, r.name) for r in csv_uploads.select_matching(_lines(spark), "X").collect()}
    assert names == {(1, "X1"), (2, "X2"), (3, "X3")}


def test_files_with_bad_headers_are_quarantined_and_good_ones_survive(spark):
    rows = [("good.csv", 1, "X1,X2,estado,hora"), ("good.csv", 2, "0.1,0.2,abierta,05:59:00"),
            ("no_label.csv", 1, "X1,X2,hora"), ("no_label.csv", 2, "0.1,0.2,05:59:00"),
            ("no_time.csv", 1, "X1,X2,estado"), ("no_time.csv", 2, "0.1,0.2,abierta"),
            ("no_pixels.csv", 1, "estado,hora"), ("no_pixels.csv", 2, "abierta,05:59:00")]
    good, bad = csv_uploads.ingest_csv_uploads(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert [(r.file_name, r.pixels) for r in good.collect()] == [("good.csv", [0.1, 0.2])]
    assert {r.file_name: r.reason for r in bad.collect()} == {
        "no_label.csv": "header lacks estado or hora", "no_time.csv": "header lacks estado or hora",
        "no_pixels.csv": "header lacks pixel columns"}
