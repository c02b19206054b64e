"""The doctors-and-appointments domain: table contracts, cleaning rules and step order.

Raw sheets hold every cell as text plus their source order (``_src_file``, ``_src_row``).
The cleaning order matters and is kept here in one place:

1. repeated header rows go first,
2. every field is parsed leniently (bad values become null),
3. rows with any null required field are dropped,
4. only then are duplicates resolved (earliest moment per booking, first row per doctor),
5. and only then are placeholder doctors added for ids the clean appointments use.

So an invalid early row never displaces a valid later one, and an id seen only on
rejected rows gets no placeholder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from tidyload.functions import (
    coerce_integer,
    map_vocabulary,
    parse_timestamp,
    strip_text,
    to_calendar_date,
    to_int32,
)
from tidyload.functions.dates import bound_moment, first_fitting_pattern, parse_with_pattern
from tidyload.operators.cleaning import (
    SOURCE_ORDER,
    dedup_keep_earliest,
    dedup_keep_first,
    drop_header_rows_containing,
    drop_header_rows_exact,
    fence,
    is_header_containing,
    keep_first,
    rank_within,
    where_fenced,
)
from tidyload.operators.integrity import add_placeholder_members, missing_keys
from tidyload.sinks.folders import materialize

APPOINTMENTS_SCHEMA = StructType(
    [
        StructField("booking_id", LongType(), False),
        StructField("patient_id", LongType(), False),
        StructField("doctor_id", IntegerType(), False),
        StructField("booking_date", DateType(), False),
        StructField("status", StringType(), False),
    ]
)
DOCTORS_SCHEMA = StructType(
    [
        StructField("doctor_id", IntegerType(), False),
        StructField("name", StringType(), False),
        StructField("specialty", StringType(), True),
    ]
)
ALLOWED_STATUS = ("confirmed", "cancelled")
PLACEHOLDER = {"name": "Unknown", "specialty": "Unknown"}
BOOKING_HEADER_TOKEN = "booking"
DOCTOR_HEADER_TOKEN = "doctor_id"
BOOKING_FIELDS = ("booking_id", "patient_id", "doctor_id", "booking_date", "status")
# Columns of the raw sheets as extracted from workbooks (after header normalisation).
BOOKING_SHEET_COLUMNS = (*BOOKING_FIELDS, "channel", "notes")
DOCTOR_SHEET_COLUMNS = ("doctor_id", "name", "specialty", "office")
BOOKING_FILES = "/appointments_"
DOCTOR_FILES = "/doctors_"
PARSED_FIELDS = ("booking_id", "patient_id", "doctor_id", "booking_ts", "status")


def _stripped(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Project the five raw fields stripped of outer white space, once.

    Stripping is computed in its own projection and referenced several times by the
    parsers; Catalyst keeps such a projection separate instead of inlining it, so each
    value is stripped once per row.
    """
    return raw.select(*keep, *[strip_text(c).alias(f"_t_{c}") for c in BOOKING_FIELDS])


def _parsed_columns(vocabulary: Mapping[str, str] | None = None) -> list[Column]:
    return [
        coerce_integer("_t_booking_id", strip=False).alias("booking_id"),
        coerce_integer("_t_patient_id", strip=False).alias("patient_id"),
        to_int32(coerce_integer("_t_doctor_id", strip=False)).alias("doctor_id"),
        parse_timestamp("_t_booking_date", strip=False, bounded=False).alias("_ts_unbounded"),
        map_vocabulary("_t_status", vocabulary, strip=False).alias("status"),
    ]


def _bounded(parsed: DataFrame) -> DataFrame:
    """Apply the day range to the parsed moment in a projection of its own."""
    cols = [c for c in parsed.columns if c != "_ts_unbounded"]
    at = cols.index("doctor_id") + 1
    return parsed.select(*cols[:at], bound_moment(F.col("_ts_unbounded")).alias("booking_ts"), *cols[at:])


def drop_booking_headers(raw: DataFrame) -> DataFrame:
    """Appointment sheet rows without repeated header rows (id cell containing 'booking')."""
    return drop_header_rows_containing(raw, "booking_id", BOOKING_HEADER_TOKEN)


def drop_doctor_headers(raw: DataFrame) -> DataFrame:
    """Doctor sheet rows without repeated header rows (id cell equal to 'doctor_id')."""
    return drop_header_rows_exact(raw, "doctor_id", DOCTOR_HEADER_TOKEN)


def _require(raw: DataFrame, cols: tuple[str, ...]) -> None:
    missing = [c for c in cols if c not in raw.columns]
    if missing:
        raise ValueError(f"appointment sheet lacks columns {missing}")


def parse_bookings(raw: DataFrame, vocabulary: Mapping[str, str] | None = None) -> DataFrame:
    """Header-free appointment rows with every field parsed; no row dropped."""
    _require(raw, (*SOURCE_ORDER, *BOOKING_FIELDS))
    stripped = _stripped(drop_booking_headers(raw), list(SOURCE_ORDER))
    return _bounded(stripped.select(*SOURCE_ORDER, *_parsed_columns(vocabulary)))


def valid_bookings(raw: DataFrame, vocabulary: Mapping[str, str] | None = None) -> DataFrame:
    """Parsed appointment rows whose five fields are all present."""
    complete = F.lit(True)
    for c in PARSED_FIELDS:
        complete = complete & F.col(c).isNotNull()
    return where_fenced(fence(parse_bookings(raw, vocabulary)), complete)


def earliest_bookings(raw: DataFrame, vocabulary: Mapping[str, str] | None = None) -> DataFrame:
    """Per booking, the valid row with the earliest moment (source order breaks ties).

    Only valid rows and the columns of the result are sorted. Spark keeps one candidate per
    booking in every map task before the shuffle, so a booking id holding a large share of
    the rows still sends one row per task across the network.
    """
    valid = valid_bookings(raw, vocabulary)
    return dedup_keep_earliest(valid, ["booking_id"], "booking_ts").select(*PARSED_FIELDS, *SOURCE_ORDER)


def clean_appointments(raw: DataFrame, vocabulary: Mapping[str, str] | None = None) -> DataFrame:
    """The clean appointments fact table: typed, valid, one row per booking."""
    return without_source(earliest_bookings(raw, vocabulary))


def without_source(survivors: DataFrame) -> DataFrame:
    """:func:`earliest_bookings` in the columns of the clean table."""
    return survivors.select(
        "booking_id", "patient_id", "doctor_id", to_calendar_date("booking_ts").alias("booking_date"), "status"
    )


def parse_doctors(raw: DataFrame) -> DataFrame:
    """Header-free doctor rows with the id parsed (32 bits) and text stripped.

    A null name or specialty becomes the text 'nan', as the sheet exports always did.
    """
    for c in (*SOURCE_ORDER, "doctor_id", "name", "specialty"):
        if c not in raw.columns:
            raise ValueError(f"doctor sheet lacks column {c!r}")
    return drop_doctor_headers(raw).select(
        *SOURCE_ORDER,
        to_int32(coerce_integer("doctor_id")).alias("doctor_id"),
        F.coalesce(strip_text(F.col("name").cast("string")), F.lit("nan")).alias("name"),
        F.coalesce(strip_text(F.col("specialty").cast("string")), F.lit("nan")).alias("specialty"),
    )


def parsed_doctors_with_id(raw: DataFrame) -> DataFrame:
    """Parsed doctor rows whose id is a valid 32-bit number."""
    return where_fenced(fence(parse_doctors(raw)), F.col("doctor_id").isNotNull())


def first_doctors(raw: DataFrame) -> DataFrame:
    """The first row per parsed doctor id in source order, with where it came from."""
    parsed = parsed_doctors_with_id(raw)
    return dedup_keep_first(parsed, ["doctor_id"]).select("doctor_id", "name", "specialty", *SOURCE_ORDER)


def sheet_doctors(raw: DataFrame) -> DataFrame:
    """The cleaned doctor sheet before placeholders."""
    return first_doctors(raw).select("doctor_id", "name", "specialty")


def clean_doctors(raw_doctors: DataFrame, appointments: DataFrame) -> DataFrame:
    """The clean doctors dimension: the cleaned sheet plus one Unknown row per doctor id
    that ``appointments`` (clean) use but the sheet lacks."""
    return add_placeholder_members(sheet_doctors(raw_doctors), appointments, "doctor_id", PLACEHOLDER)


def placeholder_ids(raw_doctors: DataFrame, appointments: DataFrame) -> DataFrame:
    """Doctor ids that need a placeholder."""
    return missing_keys(appointments, sheet_doctors(raw_doctors), "doctor_id")


def _first_failure() -> Column:
    return (
        F.when(F.col("booking_id").isNull(), F.lit("bad_booking_id"))
        .when(F.col("patient_id").isNull(), F.lit("bad_patient_id"))
        .when(F.col("doctor_id").isNull(), F.lit("bad_doctor_id"))
        .when(F.col("booking_ts").isNull(), F.lit("bad_booking_date"))
        .when(F.col("status").isNull(), F.lit("bad_status"))
    )


def judge_bookings(raw: DataFrame, vocabulary: Mapping[str, str] | None = None, tag: bool = False) -> DataFrame:
    """Every appointment sheet row, parsed, with ``_valid`` and ``_reason``.

    ``_reason`` is the first failure (header, bad_<field>) or null for a valid row.
    With ``tag`` each row also gets ``_uid``, a number unique to the physical row, which
    tells apart copies of one source row (see :func:`_written_once`).
    """
    _require(raw, (*SOURCE_ORDER, *BOOKING_FIELDS))
    carried = [*SOURCE_ORDER, "raw_booking_id", "_header", *(["_uid"] if tag else [])]
    marked = raw.withColumns(
        {"raw_booking_id": F.col("booking_id"), "_header": is_header_containing("booking_id", BOOKING_HEADER_TOKEN)}
        | ({"_uid": F.monotonically_increasing_id()} if tag else {})
    )
    parsed = _bounded(_stripped(marked, carried).select(*carried, *_parsed_columns(vocabulary)))
    reason = F.when(F.col("_header"), F.lit("header")).otherwise(_first_failure())
    return parsed.withColumn("_reason", reason).withColumn("_valid", F.col("_reason").isNull())


def _written_once(raw: DataFrame, vocabulary: Mapping[str, str] | None, *more: str) -> DataFrame:
    """The tagged rows of :func:`judge_bookings`, written to the shared folder and read back.

    An input that comes out of a shuffle can list its rows in another order each time it is
    computed, and every reader must see the same tags; the sheet is then parsed once however
    many readers follow. Only what decides a row's fate is written, and the columns ``more``.
    """
    judged = judge_bookings(raw, vocabulary, tag=True)
    return materialize(judged.select(*SOURCE_ORDER, "booking_id", "booking_ts", "_uid", "_reason", "_valid", *more), "judged-bookings")


def _tagged_survivors(judged: DataFrame) -> DataFrame:
    """Per booking id the ``_uid`` and source file of its surviving row (top-1 per key)."""
    valid = judged.where("_valid").select("booking_id", "booking_ts", *SOURCE_ORDER, "_uid")
    return keep_first(valid, ["booking_id"], ["booking_ts", *SOURCE_ORDER, "_uid"]).select("booking_id", "_uid", "_src_file")


def _fates(raw: DataFrame, vocabulary: Mapping[str, str] | None) -> DataFrame:
    """Every row with ``reason``: its own failure, duplicate, or null for the survivor.

    Survivors are a top-1 per key; all rows are matched back to them by a left join on
    (booking id, row tag). That key is unique per row, so the join spreads evenly however
    many rows one booking id (or the null id) has, and the sheet is parsed twice in all.
    """
    judged = _written_once(raw, vocabulary, "raw_booking_id")
    survivors = _tagged_survivors(judged).select("booking_id", "_uid", F.lit(True).alias("_kept"))
    matched = judged.join(survivors, ["booking_id", "_uid"], "left")
    reason = F.coalesce(F.col("_reason"), F.when(F.col("_kept").isNull(), F.lit("duplicate")))
    return matched.select(*SOURCE_ORDER, "raw_booking_id", reason.alias("reason"), F.col("_valid").alias("valid"))


def classify_bookings(raw: DataFrame, vocabulary: Mapping[str, str] | None = None) -> DataFrame:
    """Every appointment sheet row with its fate.

    Columns: source order, the raw booking id, ``reason`` (null for the surviving row of
    its booking, else header, bad_<field> or duplicate) and ``valid``.
    """
    return _fates(raw, vocabulary)


def rejected_bookings(raw: DataFrame, vocabulary: Mapping[str, str] | None = None) -> DataFrame:
    """Quarantine: every appointment row that does not survive, with the first reason."""
    return (
        _fates(raw, vocabulary)
        .where(F.col("reason").isNotNull())
        .select(*SOURCE_ORDER, F.col("raw_booking_id").alias("booking_id"), "reason")
    )


def file_ingest_audit(raw: DataFrame, vocabulary: Mapping[str, str] | None = None) -> DataFrame:
    """Per source file: rows read, repeated headers, valid rows and surviving rows.

    Two aggregates, each combined map-side before its shuffle: row counts per file over
    all rows, and survivors per file; they meet in a join of one row per file.
    """
    judged = _written_once(raw, vocabulary)
    counts = judged.groupBy("_src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_reason") == "header").alias("header_rows"),
        F.count_if(F.col("_valid")).alias("valid_rows"),
    )
    kept = _tagged_survivors(judged).groupBy("_src_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    return counts.join(kept, "_src_file", "left").select(
        "_src_file", "rows", "header_rows", "valid_rows", F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows")
    )


def rejected_doctors(raw: DataFrame) -> DataFrame:
    """Quarantine: every doctor row not kept before placeholders, with its reason.

    The first row per id is a top-1 per key; the other rows of an id are found by an
    anti-join on (id, row tag), which hashes evenly however many rows share one id. The
    tagged rows are written once and read back so that both sides see the same tags.
    """
    header = F.lower(F.col("doctor_id")).eqNullSafe(F.lit(DOCTOR_HEADER_TOKEN))
    parsed = raw.select(
        *SOURCE_ORDER,
        F.col("doctor_id").alias("raw_doctor_id"),
        header.alias("_header"),
        to_int32(coerce_integer("doctor_id")).alias("_id"),
        F.monotonically_increasing_id().alias("_uid"),
    )
    parsed = materialize(parsed, "tagged-doctors")  # both readers below must see the same row tags
    bad = parsed.where(F.col("_header") | F.col("_id").isNull()).select(
        *SOURCE_ORDER,
        F.col("raw_doctor_id").alias("doctor_id"),
        F.when(F.col("_header"), F.lit("header")).otherwise(F.lit("bad_doctor_id")).alias("reason"),
    )
    usable = parsed.where(~F.col("_header") & F.col("_id").isNotNull())
    first = usable.withColumn("_rank", rank_within(["_id"], [*SOURCE_ORDER, "_uid"])).where("_rank = 1")
    dupes = usable.join(first.select("_id", "_uid"), ["_id", "_uid"], "left_anti").select(
        *SOURCE_ORDER, F.col("raw_doctor_id").alias("doctor_id"), F.lit("duplicate").alias("reason")
    )
    return bad.unionByName(dupes)


def infer_date_pattern(raw: DataFrame) -> str | None:
    """Guess one date spelling for the whole column from its first value in source order.

    Runs one small aggregate job (a distributed ``min_by``) and brings a single pattern
    name back to the driver. None when the first value fits no spelling.
    """
    rows = drop_booking_headers(raw).where(F.col("booking_date").isNotNull())
    first = rows.agg(F.min_by("booking_date", F.struct(*SOURCE_ORDER)).alias("first"))
    return first.select(first_fitting_pattern("first").alias("p")).first()["p"]


def parse_timestamp_inferred(raw: DataFrame) -> DataFrame:
    """Header-free rows with ``booking_ts`` read by the one spelling guessed from the first value."""
    pattern = infer_date_pattern(raw)
    rows = drop_booking_headers(raw)
    ts = parse_with_pattern("booking_date", F.lit(pattern).cast("string"))
    return rows.select(*SOURCE_ORDER, "booking_date", ts.alias("booking_ts"))


def versions_per_booking(raw: DataFrame, vocabulary: Mapping[str, str] | None = None) -> DataFrame:
    """Booking ids whose valid rows disagree on patient, doctor, day or status."""
    valid = valid_bookings(raw, vocabulary).withColumn("_day", to_calendar_date("booking_ts"))
    grouped = valid.groupBy("booking_id").agg(
        F.count_distinct(F.struct("patient_id", "doctor_id", "_day", "status")).alias("versions"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where(F.col("versions") >= 2)


def extract_booking_sheets(files: DataFrame) -> DataFrame:
    """Raw appointment rows from every appointment workbook, repeated headers removed."""
    from tidyload.sources.xlsx import files_matching, sheet_rows

    rows = sheet_rows(files_matching(files, BOOKING_FILES), BOOKING_SHEET_COLUMNS)
    return drop_booking_headers(rows)


def extract_doctor_sheets(files: DataFrame) -> DataFrame:
    """Raw doctor rows from every doctor workbook, exact repeated headers removed."""
    from tidyload.sources.xlsx import files_matching, sheet_rows

    rows = sheet_rows(files_matching(files, DOCTOR_FILES), DOCTOR_SHEET_COLUMNS)
    return drop_doctor_headers(rows)
