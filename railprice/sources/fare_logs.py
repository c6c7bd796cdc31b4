"""Validation and typing of legacy CSV fare logs.

The logs arrive as a table of raw text lines (file, line number, text). A file is
accepted only when its first line is the expected header; each data line of an
accepted file is split, trimmed and typed, and a line that fails any rule goes to
quarantine with the first reason that applies:

``bad_header``  the file's header is not accepted (its header line included);
``empty``       nothing is left after removing one trailing carriage return;
``field_count`` the line does not hold exactly 11 comma-separated fields;
``bad_value``   a field fails its type or required rule.

Everything is a column expression except one join of the lines to a one-row-per-file
header table, which is broadcast when a count proves it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprice.functions.text import null_if_missing, utrim
from railprice.schema import FARE_COLUMNS, FARE_LOG_HEADER, PRICE_TYPE, SITES
from railprice.session import broadcast_if_small, spread

STRICT_CLOCK = r"^([01]\d|2[0-3]):[0-5]\d$"
SIGNED_INT = r"^[+-]?\d+$"
MONEY = r"^[+-]?\d+(\.\d{1,2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

REASONS = ("bad_header", "empty", "field_count", "bad_value")


def strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``header_ok`` when line 1, minus one trailing CR, is the
    expected header."""
    return (lines.where(F.col("line_no") == 1)
            .groupBy("log_file")
            .agg(F.max(strip_cr(F.col("line")) == F.lit(FARE_LOG_HEADER)).alias("header_ok")))


def _split_lines(lines: DataFrame) -> DataFrame:
    """Each line split once: its 11 fields trimmed, with missing markers as NULL
    (``_f0`` to ``_f10``), its field count and whether it is empty.

    The fields come out of a generator (``inline`` of a one-element array). Spark
    never pushes a filter on generator output below the generator, so rules and
    downstream filters that read the fields run after this step, on fields computed
    once per line, instead of each re-splitting the line inside the scan."""
    body = strip_cr(F.col("line"))
    parts = lines.select("log_file", "line_no", F.split(body, ",", -1).alias("_parts"),
                         (body == "").alias("_empty"), F.col("line").endswith("\r").alias("has_cr"))
    fields = F.struct(
        *[null_if_missing(utrim(F.get(F.col("_parts"), i))).alias(f"_f{i}") for i in range(len(FARE_COLUMNS))],
        F.size("_parts").alias("_n_fields"), F.col("_empty").alias("_empty"), F.col("has_cr").alias("has_cr"))
    return parts.select("log_file", "line_no", F.inline(F.array(fields)))


def type_fields(raw: dict) -> tuple[dict, Column]:
    """The 11 fare columns typed from their trimmed texts, and whether all values pass
    their rules."""
    def optional_ok(name, pattern, typed):
        v = raw[name]
        return v.isNull() | (F.regexp_like(v, F.lit(pattern)) & typed.isNotNull())

    def iso_date(name):
        return F.when(F.regexp_like(raw[name], F.lit(ISO_DATE)), F.try_to_date(raw[name], "yyyy-MM-dd"))

    minutes = raw["duration_min_clean"].try_cast("int")
    price = raw["price"].try_cast(PRICE_TYPE)
    values_ok = (
        optional_ok("departure_time", STRICT_CLOCK, raw["departure_time"])
        & optional_ok("arrival_time", STRICT_CLOCK, raw["arrival_time"])
        & optional_ok("duration_min_clean", SIGNED_INT, minutes)
        & optional_ok("price", MONEY, price)
        & iso_date("departure_date").isNotNull() & iso_date("scrapping_date").isNotNull()
        & F.coalesce(raw["scrapping_web"].isin(*SITES), F.lit(False))
    )
    return {**raw, "duration_min_clean": minutes, "price": price,
            "departure_date": iso_date("departure_date"), "scrapping_date": iso_date("scrapping_date")}, values_ok


def _typed_lines(split: DataFrame) -> DataFrame:
    """Split lines with their fields typed and ``_values_ok``."""
    typed, values_ok = type_fields({name: F.col(f"_f{i}") for i, name in enumerate(FARE_COLUMNS)})
    return split.select(
        "log_file", "line_no", *[typed[c].alias(c) for c in FARE_COLUMNS],
        "has_cr", "_n_fields", "_empty", values_ok.alias("_values_ok"),
    )


def classify_log_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every input line with its outcome and, for data lines, its typed fields.

    Output columns: ``log_file``, ``line_no``, the 11 fare columns, ``header_ok``,
    ``has_cr``, ``outcome`` (``accepted``, ``header`` or ``rejected``) and ``reason``
    (NULL unless rejected). ``headers`` (``log_file``, ``header_ok``) defaults to the
    headers among ``lines``; an incremental import passes the headers seen so far.
    """
    headers = broadcast_if_small(file_headers(lines) if headers is None else headers)
    typed = _typed_lines(_split_lines(spread(lines, "log_file", "line_no")))
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    reason = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(F.col("line_no") == 1, F.lit(None))
        .when(F.col("_empty"), F.lit("empty"))
        .when(F.col("_n_fields") != len(FARE_COLUMNS), F.lit("field_count"))
        .when(~F.col("_values_ok"), F.lit("bad_value"))
    )
    return (
        typed.join(headers, "log_file", "left")
        .select("log_file", "line_no", *FARE_COLUMNS, header_ok.alias("header_ok"), "has_cr",
                reason.alias("reason"))
        .withColumn("outcome",
                    F.when(F.col("reason").isNotNull(), F.lit("rejected"))
                    .when(F.col("line_no") == 1, F.lit("header"))
                    .otherwise(F.lit("accepted")))
    )


def accepted_fares(classified: DataFrame) -> DataFrame:
    """The typed fare rows of accepted lines, with ``log_file`` and ``line_no``."""
    return (classified.where(F.col("outcome") == "accepted")
            .select(*FARE_COLUMNS, "log_file", "line_no"))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with file, line number and reason."""
    return (classified.where(F.col("outcome") == "rejected")
            .select("log_file", "line_no", "reason"))


def import_fare_logs(lines: DataFrame) -> DataFrame:
    """Accepted, typed fare rows of the legacy logs; repeated lines are all kept."""
    return accepted_fares(classify_log_lines(lines))


def log_file_validation(lines: DataFrame) -> DataFrame:
    """Per file: header accepted, data lines, accepted and rejected lines, CRLF use."""
    per_file = classify_log_lines(lines).groupBy("log_file").agg(
        F.max("header_ok").alias("header_ok"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.max("has_cr").alias("crlf"),
    )
    return (per_file
            .select("log_file", "header_ok", "data_lines", "accepted",
                    (F.col("data_lines") - F.col("accepted")).alias("rejected"), "crlf"))


def quarantine_reason_counts(lines: DataFrame) -> DataFrame:
    """Rejected lines per file and reason."""
    return (quarantined_lines(classify_log_lines(lines))
            .groupBy("log_file", "reason").agg(F.count(F.lit(1)).alias("n")))


def import_outputs(classified: DataFrame) -> dict[str, DataFrame]:
    """What an import leaves: ``fares``, ``quarantine`` and accepted and rejected lines per file."""
    counts = classified.where("line_no > 1").groupBy("log_file").agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"))
    return {"fares": accepted_fares(classified), "quarantine": quarantined_lines(classified), "files": counts}


# DuckDB statement computing the accepted rows of the fare-log import over a view
# named fare_log_lines; the analyses' reference statements start from it.
FARE_LOG_IMPORT_SQL = r"""
WITH hdr AS (
    SELECT log_file,
           max(regexp_replace(line, '\r$', '') = 'departure_time,departure_station,arrival_time,arrival_station,duration_raw,duration_min_clean,price,train_company,departure_date,scrapping_date,scrapping_web') AS header_ok
    FROM fare_log_lines WHERE line_no = 1 GROUP BY log_file
), body AS (
    SELECT f.log_file, f.line_no, coalesce(h.header_ok, false) AS header_ok,
           regexp_replace(f.line, '\r$', '') AS body
    FROM fare_log_lines f LEFT JOIN hdr h ON f.log_file = h.log_file
), parts AS (
    SELECT log_file, line_no, header_ok, body,
           list_transform(string_split(body, ','), lambda x: nullif(nullif(nullif(
               regexp_replace(x, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
               ''), 'NA'), 'N/A')) AS v
    FROM body
), typed AS (
    SELECT log_file, line_no, header_ok, body, len(v) AS n_fields, v,
           v[1] AS departure_time, v[2] AS departure_station, v[3] AS arrival_time,
           v[4] AS arrival_station, v[5] AS duration_raw,
           TRY_CAST(v[6] AS INTEGER) AS duration_min_clean,
           TRY_CAST(v[7] AS DECIMAL(10,2)) AS price, v[8] AS train_company,
           CASE WHEN regexp_matches(v[9], '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(v[9] AS DATE) END AS departure_date,
           CASE WHEN regexp_matches(v[10], '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(v[10] AS DATE) END AS scrapping_date,
           v[11] AS scrapping_web
    FROM parts
), classified AS (
    SELECT *,
        CASE WHEN NOT header_ok THEN 'bad_header'
             WHEN line_no = 1 THEN NULL
             WHEN body = '' THEN 'empty'
             WHEN n_fields <> 11 THEN 'field_count'
             WHEN NOT (
                 (departure_time IS NULL OR regexp_matches(departure_time, '^([01]\d|2[0-3]):[0-5]\d$'))
                 AND (arrival_time IS NULL OR regexp_matches(arrival_time, '^([01]\d|2[0-3]):[0-5]\d$'))
                 AND (v[6] IS NULL OR (regexp_matches(v[6], '^[+-]?\d+$') AND duration_min_clean IS NOT NULL))
                 AND (v[7] IS NULL OR (regexp_matches(v[7], '^[+-]?\d+(\.\d{1,2})?$') AND price IS NOT NULL))
                 AND departure_date IS NOT NULL AND scrapping_date IS NOT NULL
                 AND coalesce(scrapping_web IN ('Ouigo', 'Renfe', 'Trainline'), false)
             ) THEN 'bad_value'
        END AS reason
    FROM typed
)
"""

LOG_FARES_CTE = FARE_LOG_IMPORT_SQL + r""", log_fares AS (
    SELECT departure_time, departure_station, arrival_time, arrival_station, duration_raw,
           duration_min_clean, price, train_company, departure_date, scrapping_date,
           scrapping_web, log_file, line_no
    FROM classified WHERE reason IS NULL AND line_no > 1
), priced AS (
    SELECT *, CAST(departure_date - scrapping_date AS INTEGER) AS lead_days
    FROM log_fares WHERE price IS NOT NULL
)
"""

IMPORT_FARE_LOGS_SQL = LOG_FARES_CTE + "SELECT * FROM log_fares"

LOG_FILE_VALIDATION_SQL = FARE_LOG_IMPORT_SQL + r"""
SELECT c.log_file, max(c.header_ok) AS header_ok,
       count(*) FILTER (WHERE c.line_no > 1) AS data_lines,
       count(*) FILTER (WHERE c.line_no > 1 AND c.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE c.line_no > 1) - count(*) FILTER (WHERE c.line_no > 1 AND c.reason IS NULL) AS rejected,
       max(f.line LIKE '%' || chr(13)) AS crlf
FROM classified c JOIN fare_log_lines f ON c.log_file = f.log_file AND c.line_no = f.line_no
GROUP BY c.log_file
"""

QUARANTINE_REASON_COUNTS_SQL = FARE_LOG_IMPORT_SQL + r"""
SELECT log_file, reason, count(*) AS n FROM classified WHERE reason IS NOT NULL
GROUP BY log_file, reason
"""
