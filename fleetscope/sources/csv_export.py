"""CSV export files: split into records, bind columns by header name, flag bad records.

Each export is one row of ``metric_exports`` whose ``body`` is the whole file.
The body is cut into records by one regular expression that follows Go's
``encoding/csv`` reader: a record is one line, unless a quoted field carries
line breaks; a bare quote in an unquoted field, or text after a closing
quote, spoils the rest of that line; a quote never closed swallows the rest
of the file. The records of a file are then exploded to rows, so everything
after the split is distributed over records rather than files.

The first record is the header. Its names are trimmed of Unicode white space
and compared case-sensitively; a repeated name binds its last position, and
the nine required names must all be present. Data records are numbered from 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import compute_once, trim_ws
from fleetscope.schema import CSV_REQUIRED
from fleetscope.sources.tables import spread

# A closed quoted field: doubled quotes inside, line breaks allowed.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# An unquoted field: no comma, quote or line feed (a carriage return may end it).
_PLAIN = r'[^,"\n]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
_END = r"(?:\n|\z)"

# One raw record and its line end. The alternatives after the run of good
# fields are: a good last field; text after a closing quote; a bare quote in
# an unquoted field; a quote left open to the end of the file.
RECORD_PATTERN = (
    f"(?:{_FIELD},)*+"
    f"(?:{_FIELD}\\r?{_END}"
    f"|{_QUOTED}[^\\n]*+{_END}"
    f'|[^,"\\n]++"[^\\n]*+{_END}'
    r'|"[^"]*+(?:""[^"]*+)*+\z)'
)

# A record that parses: fields separated by commas, each quoted or plain.
GOOD_RECORD_PATTERN = f"^(?:{_FIELD},)*+{_FIELD}\\z"

# One field, preceded by its comma (the record is prefixed with one comma).
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Status values of a whole file.
FILE_OK = "ok"
FILE_EMPTY = "empty"
FILE_MISSING_COLUMN = "missing_column"


def _split_records(body: Column) -> Column:
    """The non-empty records of a body, each without its final line end."""
    raw = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)
    stripped = F.transform(raw, lambda r: F.regexp_replace(r, r"(?:\r?\n|\r)\z", ""))
    return F.filter(stripped, lambda r: r != F.lit(""))


def split_fields(record: Column) -> Column:
    """Fields of a well-formed record, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _index_column(name: str) -> str:
    return f"_idx_{name}"


def export_files(exports: DataFrame, spread_input: bool = True) -> DataFrame:
    """One row per export file: header check, column positions and data records.

    Columns: file_name, producer_host, exported_at, status, missing,
    header_fields (count of header names), one ``_idx_<name>`` position per
    required column, and ``records`` (the raw data records, in file order).
    """
    first = F.regexp_replace(
        F.regexp_extract(F.col("body"), r"\A(?:\r?\n)*+(" + RECORD_PATTERN + ")", 1),
        r"(?:\r?\n|\r)\z", "",
    )
    source = spread(exports, "file_name") if spread_input else exports
    # Every column position and the status need the header and its names, so each is read once per file.
    files = compute_once(source, {"_header": F.nullif(first, F.lit(""))},
                         keep=["file_name", "producer_host", "exported_at", "body"])
    names = F.transform(split_fields(F.col("_header")), lambda n: trim_ws(n))
    files = compute_once(files, {
        "_names": F.when(F.col("_header").rlike(GOOD_RECORD_PATTERN), names).otherwise(F.array().cast("array<string>")),
    }).withColumn("_recs", _split_records(F.col("body")))
    n = F.size("_names")
    idx_cols = []
    for name in CSV_REQUIRED:
        rpos = F.array_position(F.reverse("_names"), F.lit(name))
        idx_cols.append(F.when(rpos > 0, (n - rpos + 1).cast("int")).alias(_index_column(name)))
    files = files.select("*", *idx_cols)
    missing = F.coalesce(
        *[F.when(F.col(_index_column(nm)).isNull(), F.lit(nm)) for nm in CSV_REQUIRED]
    )
    has_header = F.col("_header").isNotNull()
    status = (
        F.when(~has_header, F.lit(FILE_EMPTY))
        .when(missing.isNotNull(), F.lit(FILE_MISSING_COLUMN))
        .otherwise(F.lit(FILE_OK))
    )
    data = F.when(has_header, F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))))
    return files.select(
        "file_name",
        "producer_host",
        "exported_at",
        status.alias("status"),
        F.when(has_header, missing).alias("missing"),
        n.cast("int").alias("header_fields"),
        *[_index_column(nm) for nm in CSV_REQUIRED],
        F.coalesce(data, F.array().cast("array<string>")).alias("records"),
    )


def export_records(exports: DataFrame) -> DataFrame:
    """Every data record of every readable file, one row each, malformed ones included.

    Columns: file_name, producer_host, exported_at, record_no, raw, malformed
    ('quote', 'field_count' or null), and the nine required columns as they
    stand in the file (null for malformed records).
    """
    kept = ["file_name", "producer_host", "exported_at", "header_fields", *[_index_column(nm) for nm in CSV_REQUIRED]]
    # Exploding a list makes Spark ask first whether it is empty. Computed before, the list isn't split anew for that.
    files = compute_once(export_files(exports).filter(F.col("status") == FILE_OK), {"_list": F.col("records")}, keep=kept)
    exploded = files.select(*kept, F.posexplode("_list").alias("_pos", "raw")).repartition("file_name", "_pos")
    # A file's records leave the task that split it: field parsing, trimming and
    # checks then run over all tasks, however large one file is.
    good = F.col("raw").rlike(GOOD_RECORD_PATTERN)
    withf = compute_once(exploded, {
        "record_no": (F.col("_pos") + 1).cast("long"),
        "_fields": F.when(good, split_fields(F.col("raw"))),
    })
    malformed = (
        F.when(F.col("_fields").isNull(), F.lit("quote"))
        .when(F.size("_fields") != F.col("header_fields"), F.lit("field_count"))
    )
    withm = withf.withColumn("malformed", malformed)
    values = [
        F.when(F.col("malformed").isNull(), F.try_element_at("_fields", F.col(_index_column(nm)))).alias(nm)
        for nm in CSV_REQUIRED
    ]
    return withm.select(
        "file_name", "producer_host", "exported_at", "record_no", "raw", "malformed", *values
    )


def csv_scan(exports: DataFrame) -> DataFrame:
    """Well-formed records of readable files, all fields as strings, exactly as in the file."""
    recs = export_records(exports).filter(F.col("malformed").isNull())
    return recs.select("file_name", "record_no", *CSV_REQUIRED)


def file_failures(exports: DataFrame) -> DataFrame:
    """Files that cannot be read at all, with the reason: empty or the first missing column."""
    # Only headers are read here, so the bodies need not be spread first.
    files = export_files(exports, spread_input=False).filter(F.col("status") != FILE_OK)
    return files.select(
        "file_name",
        "status",
        F.when(F.col("status") == FILE_EMPTY, F.lit("empty"))
        .otherwise(F.concat(F.lit("missing_column:"), F.col("missing")))
        .alias("reason"),
    )


def malformed_records(exports: DataFrame) -> DataFrame:
    """Structurally bad records of readable files, with their raw text and reason."""
    recs = export_records(exports).filter(F.col("malformed").isNotNull())
    return recs.select("file_name", "record_no", "raw", F.col("malformed").alias("reason"))


def export_file_check(exports: DataFrame) -> DataFrame:
    """One row per export file: status, first missing column, record and malformed counts."""
    files = export_files(exports)
    good = F.lit(GOOD_RECORD_PATTERN)

    def _bad(r: Column) -> Column:
        fields = F.size(split_fields(r))
        return ~r.rlike(GOOD_RECORD_PATTERN) | (fields != F.col("header_fields"))

    ok = F.col("status") == FILE_OK
    del good
    return files.select(
        "file_name",
        "status",
        F.when(~ok, F.col("missing")).alias("missing"),
        F.when(ok, F.size("records")).otherwise(F.lit(0)).cast("long").alias("records"),
        F.when(ok, F.size(F.filter("records", _bad))).otherwise(F.lit(0)).cast("long").alias("malformed"),
    )
