"""Jobs that read the raw wide CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framelab.session import new_folder
from framelab.sources import csv_uploads
from framelab.sources.tables import Tables


def ingest_csv_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Typed frames from the upload lines, written beside the quarantine of rejected lines and read back.

    Both tables go below ``out_dir``, by default a fresh folder.
    """
    frames, _ = csv_uploads.write_ingested(Tables(spark, tables_dir).csv_lines, out_dir or new_folder(spark, "uploads"),
                                           "overwrite" if overwrite else "errorifexists")
    return spark.read.parquet(frames)


def upload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected upload lines with file, line number and reason."""
    _, bad = csv_uploads.ingest_csv_uploads(Tables(spark, tables_dir).csv_lines)
    return bad


def scan_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled frames from the upload lines, ids numbered in (file_name, line_no) order."""
    return csv_uploads.scan_labelled(Tables(spark, tables_dir).csv_lines)


def select_matching(spark: SparkSession, tables_dir: str, text: str = "x") -> DataFrame:
    """Header fields of the uploads whose names contain ``text``, case ignored."""
    return csv_uploads.select_matching(Tables(spark, tables_dir).csv_lines, text)


_PARSED_DUCK = r"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM csv_lines),
h AS (SELECT file_name, len(string_split(text, ',')) AS nf FROM l WHERE line_no = 1),
d AS (SELECT l.file_name, l.line_no, l.text, string_split(l.text, ',') AS f, h.nf
      FROM l JOIN h ON l.file_name = h.file_name WHERE l.line_no <> 1),
ok AS (SELECT * FROM d
       WHERE text <> '' AND len(f) = nf
         AND list_bool_and(list_transform(f[1:1200],
               lambda x: x = 'NA' OR regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
         AND regexp_full_match(f[1202], '([0-9]{4}-[0-9]{2}-[0-9]{2} )?[0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT file_name, line_no,
       list_transform(f[1:1200], lambda x: CASE WHEN x = 'NA' THEN NULL ELSE CAST(x AS DOUBLE) END) AS pixels,
       CASE WHEN f[1201] = 'NA' THEN NULL ELSE regexp_replace(f[1201], '^"(.*)"$', '\1') END AS estado,
       f[1202] AS hora
FROM ok
"""

INGEST_CSV_UPLOADS_SQL = f"""
SELECT file_name, line_no, pixels, estado,
       CAST(substr(right(hora, 8), 1, 2) AS INTEGER) AS hour,
       CAST(substr(right(hora, 8), 4, 2) AS INTEGER) AS minute,
       CAST(substr(right(hora, 8), 7, 2) AS INTEGER) AS second
FROM ({_PARSED_DUCK})
"""

SCAN_LABELLED_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS id, pixels, estado, hora FROM ({_PARSED_DUCK})
"""

SELECT_MATCHING_SQL = r"""
SELECT DISTINCT CAST(pos AS INTEGER) AS pos, name
FROM (SELECT generate_subscripts(n, 1) AS pos, unnest(n) AS name
      FROM (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS n FROM csv_lines WHERE line_no = 1))
WHERE contains(lower(name), 'x')
"""
