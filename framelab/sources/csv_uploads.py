"""Parser for wide CSV uploads stored as text lines (file_name, line_no, line).

A wide frame file has one header line (``X1,...,X1200,estado,hora``) followed by
data lines.  Such files are wider than Spark's CSV reader allows by default
(20,480 columns) and their label and time columns must be located by name, so lines
are parsed here with ``split`` and array functions, all JVM-side:

* a trailing carriage return is removed;
* every file's header (line 1) is summarized once - field count and the positions of
  the pixel, ``estado`` and ``hora`` fields - and joined to the file's data lines;
* a data line is accepted when its field count equals the header's, every pixel is a
  number or ``NA`` and ``hora`` reads ``HH:MM:SS`` or ``YYYY-MM-DD HH:MM:SS``;
* rejected lines go to a quarantine table with file, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelab.operators.numbering import number_rows

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} )?[0-9]{2}:[0-9]{2}:[0-9]{2}$"
PIXEL_NAME_PATTERN = r"^[Xx][0-9]+$"


def _clean_line() -> F.Column:
    return F.regexp_replace(F.col("line"), r"\r$", "")


def header_layouts(csv_lines: DataFrame) -> DataFrame:
    """(file_name, n_fields, pixel_mask, pixel_names, estado_idx, hora_idx) from line 1 of every file.

    ``pixel_mask`` flags the pixel fields (names X1, X2, ...) in header order, ``pixel_names`` lists them; indices are 1-based and
    null where the header lacks the field.
    """
    headers = csv_lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(_clean_line(), ",", -1).alias("names")).dropDuplicates(["file_name"])
    return headers.select(
        "file_name",
        F.size("names").alias("n_fields"),
        F.transform("names", lambda n: n.rlike(PIXEL_NAME_PATTERN)).alias("pixel_mask"),
        F.filter("names", lambda n: n.rlike(PIXEL_NAME_PATTERN)).alias("pixel_names"),
        F.nullif(F.array_position("names", "estado"), F.lit(0)).cast("int").alias("estado_idx"),
        F.nullif(F.array_position("names", "hora"), F.lit(0)).cast("int").alias("hora_idx"))


def header_fields(csv_lines: DataFrame) -> DataFrame:
    """(file_name, pos, name): every field of every header line, positions from 1."""
    headers = csv_lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(_clean_line(), ",", -1).alias("names"))
    return headers.select("file_name", F.posexplode("names").alias("_k", "name")).select(
        "file_name", (F.col("_k") + 1).cast("int").alias("pos"), "name")


def select_matching(csv_lines: DataFrame, text: str = "x") -> DataFrame:
    """Distinct (pos, name) of header fields whose name contains ``text``, case ignored."""
    return (header_fields(csv_lines)
            .where(F.lower(F.col("name")).contains(text.lower()))
            .select("pos", "name").distinct())


def pixel_names(csv_lines: DataFrame) -> DataFrame:
    """(file_name, names): the pixel fields of every file's header, in its own order."""
    return header_layouts(csv_lines).select("file_name", "pixel_names")


def parse_lines(csv_lines: DataFrame) -> DataFrame:
    """All data lines with parsed fields and a ``reason`` (null for accepted lines)."""
    data = csv_lines.where(F.col("line_no") != 1).select(
        "file_name", "line_no", _clean_line().alias("text"))
    layouts = header_layouts(csv_lines)
    joined = data.join(layouts, "file_name", "left").withColumn("fields", F.split("text", ",", -1))
    # Lambdas iterate over the split fields themselves and never index back into them: the
    # optimizer may inline the split into an expression, and indexing it per element would
    # re-split the whole line for every field.
    pixel_text = F.filter(F.col("fields"), lambda x, i: F.element_at(F.col("pixel_mask"), i + 1))
    estado_raw = F.element_at(F.col("fields"), F.col("estado_idx"))
    hora = F.element_at(F.col("fields"), F.col("hora_idx"))
    good_pixels = F.forall(pixel_text, lambda x: (x == "NA") | x.rlike(NUMBER_PATTERN))
    reason = (F.when(F.col("n_fields").isNull(), F.lit("file has no header line"))
              .when(F.col("estado_idx").isNull() | F.col("hora_idx").isNull(),
                    F.lit("header lacks estado or hora"))
              .when(~F.exists("pixel_mask", lambda is_pixel: is_pixel), F.lit("header lacks pixel columns"))
              .when(F.col("text") == "", F.lit("empty line"))
              .when(F.size("fields") != F.col("n_fields"), F.lit("field count differs from header"))
              .when(~good_pixels, F.lit("pixel is not a number"))
              .when(~hora.rlike(TIME_PATTERN), F.lit("unreadable time")))
    return joined.select(
        "file_name", "line_no", reason.alias("reason"),
        F.when(reason.isNull(), F.transform(pixel_text, lambda x: F.when(x == "NA", F.lit(None))
                                            .otherwise(x.cast("double"))))
        .alias("pixels"),
        F.when(estado_raw == "NA", F.lit(None))
        .otherwise(F.regexp_replace(estado_raw, r'^"(.*)"$', "$1")).alias("estado"),
        hora.alias("hora"))


def ingest_csv_uploads(csv_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed frames, quarantine): accepted lines as (file_name, line_no, pixels, estado, hour, minute, second)."""
    parsed = parse_lines(csv_lines)
    clock = F.substring(F.col("hora"), -8, 8)
    good = parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "pixels", "estado",
        F.substring(clock, 1, 2).cast("int").alias("hour"),
        F.substring(clock, 4, 2).cast("int").alias("minute"),
        F.substring(clock, 7, 2).cast("int").alias("second"))
    quarantine = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return good, quarantine


def write_ingested(csv_lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> tuple[str, str]:
    """Write typed frames and the quarantine of rejected lines as two Parquet folders."""
    good, quarantine = ingest_csv_uploads(csv_lines)
    frames_path, quarantine_path = f"{out_dir}/uploaded_frames", f"{out_dir}/upload_quarantine"
    good.write.mode(mode).parquet(frames_path)
    quarantine.write.mode(mode).parquet(quarantine_path)
    return frames_path, quarantine_path


def scan_labelled(csv_lines: DataFrame) -> DataFrame:
    """(id, pixels, estado, hora) for accepted lines, id numbering them in (file_name, line_no) order."""
    parsed = parse_lines(csv_lines).where(F.col("reason").isNull()).select(
        "file_name", "line_no", "pixels", "estado", "hora")
    numbered = number_rows(parsed, ["file_name", "line_no"], "id")
    return numbered.select("id", "pixels", "estado", "hora")
