"""Reports over a clean fact table of appointments and its doctor dimension.

Counting happens before joining: the fact table is reduced to one row per doctor with a
partial (map-side) aggregate, so a doctor holding a large share of the rows never
concentrates them in one task, and the join only sees one row per doctor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.operators.ordering import sequence_within
from tidyload.operators.ordering import top_k as _top_k
from tidyload.sinks.folders import materialize


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Rows whose columns equal the given values; a value of None means any."""
    cond = F.lit(True)
    for col, value in values.items():
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond)


def filter_date_range(df: DataFrame, col: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows whose date lies from ``start`` to ``end``, both included."""
    start_d = F.lit(start).cast("date")
    end_d = F.lit(end).cast("date")
    return df.where(F.col(col).between(start_d, end_d))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of a fact table to its dimension.

    No broadcast is forced: adaptive execution switches to a broadcast join when the
    dimension's measured size is under the threshold, and splits skewed key partitions
    of a sort-merge join otherwise.
    """
    return fact.join(dim, key, "inner")


def attach_dimension(
    df: DataFrame, dim: DataFrame, key: str, cols: list[str], fill: Mapping[str, str] | None = None
) -> DataFrame:
    """Attach dimension columns by key.

    Without ``fill`` this is an inner join. With ``fill`` the dimension may lack members
    that ``df`` uses (a dimension before its placeholder rows were added): the join is a
    left join and missing members get the ``fill`` values, which is what an inner join
    with the repaired dimension gives, without computing the repair separately.
    """
    picked = dim.select(key, *cols)
    if fill is None:
        return join_dimension(df, picked, key)
    joined = df.join(picked, key, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(fill[c])) for c in cols if c in fill})


def count_rows(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row holding the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_by(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
    """Row count per key combination; absent combinations are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def confirmed_by_doctor(appts: DataFrame, doctors: DataFrame, fill: Mapping[str, str] | None = None) -> DataFrame:
    """Confirmed appointments per doctor with the doctor's name, highest first."""
    counts = count_by(filter_equals(appts, status="confirmed"), ["doctor_id"], "confirmed_appointments")
    joined = attach_dimension(counts, doctors, "doctor_id", ["name"], fill)
    return joined.select("doctor_id", "name", "confirmed_appointments").orderBy(
        F.col("confirmed_appointments").desc(), F.col("doctor_id").asc()
    )


def top_doctor(appts: DataFrame, doctors: DataFrame, k: int = 1, fill: Mapping[str, str] | None = None) -> DataFrame:
    """The first ``k`` rows of :func:`confirmed_by_doctor`; the lower doctor id wins a tie."""
    return _top_k(
        confirmed_by_doctor(appts, doctors, fill),
        [F.col("confirmed_appointments").desc(), F.col("doctor_id").asc()],
        k,
    )


def patient_confirmed_count(appts: DataFrame, patient_id: int = 34) -> DataFrame:
    """One row: the patient's confirmed appointments over all dates."""
    return count_rows(
        filter_equals(appts, status="confirmed", patient_id=patient_id),
        f"confirmed_appointments_for_patient_{patient_id}",
    )


def cancelled_in_window(appts: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row: cancelled appointments dated from ``start`` to ``end`` inclusive."""
    return count_rows(
        filter_date_range(filter_equals(appts, status="cancelled"), "booking_date", start, end),
        "cancelled_in_window",
    )


def confirmed_by_patient(appts: DataFrame) -> DataFrame:
    """Confirmed appointments per patient, for every patient with at least one."""
    return count_by(filter_equals(appts, status="confirmed"), ["patient_id"], "confirmed_appointments")


def cancelled_by_doctor_in_window(
    appts: DataFrame,
    doctors: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    fill: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cancelled appointments per doctor between two dates, with the doctor's name."""
    window = filter_date_range(filter_equals(appts, status="cancelled"), "booking_date", start, end)
    counts = count_by(window, ["doctor_id"], "cancelled_appointments")
    return attach_dimension(counts, doctors, "doctor_id", ["name"], fill).select(
        "doctor_id", "name", "cancelled_appointments"
    )


def status_counts_by_doctor(appts: DataFrame, doctors: DataFrame, fill: Mapping[str, str] | None = None) -> DataFrame:
    """Confirmed and cancelled counts for every doctor, zero where there are none.

    With ``fill``, doctors that appointments use and ``doctors`` lacks are included with
    the fill name (one full outer join of the per-doctor counts with the dimension).
    """
    counts = appts.groupBy("doctor_id").agg(
        F.count_if(F.col("status") == "confirmed").alias("confirmed_appointments"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_appointments"),
    )
    how = "left" if fill is None else "full_outer"
    joined = doctors.select("doctor_id", "name").join(counts, "doctor_id", how)
    name = F.col("name") if fill is None else F.coalesce(F.col("name"), F.lit(fill["name"]))
    return joined.select(
        "doctor_id",
        name.alias("name"),
        F.coalesce("confirmed_appointments", F.lit(0)).cast("long").alias("confirmed_appointments"),
        F.coalesce("cancelled_appointments", F.lit(0)).cast("long").alias("cancelled_appointments"),
    )


def doctors_without_appointments(appts: DataFrame, doctors: DataFrame) -> DataFrame:
    """Doctors that no appointment refers to."""
    used = appts.select("doctor_id").distinct()
    return doctors.join(used, "doctor_id", "left_anti").select("doctor_id", "name", "specialty")


def appointments_by_day(appts: DataFrame) -> DataFrame:
    """Appointments per calendar day and status."""
    return count_by(appts, ["booking_date", "status"], "appointments")


def doctor_weekly_load(appts: DataFrame) -> DataFrame:
    """Confirmed and cancelled appointments per doctor and week (weeks start on Monday)."""
    week = F.date_trunc("week", F.col("booking_date")).cast("date").alias("week_start")
    return appts.groupBy("doctor_id", week).agg(
        F.count_if(F.col("status") == "confirmed").alias("confirmed_appointments"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_appointments"),
    )


def cancellation_rate_by_specialty(
    appts: DataFrame, doctors: DataFrame, fill: Mapping[str, str] | None = None
) -> DataFrame:
    """Share of cancelled appointments per doctor specialty.

    Spellings that differ only in case are one specialty, named by the spelling with the
    most lower case. All doctors count, also those without appointments; a specialty
    without any appointment has a null rate. Appointments are counted per doctor first
    (combined map-side); ``fill`` gives the specialty of doctors that ``doctors`` lacks.
    """
    per_doctor = appts.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_appointments"),
    )
    known = doctors.select("doctor_id", "specialty", F.lit(True).alias("known"))
    joined = known.join(per_doctor, "doctor_id", "left" if fill is None else "full")
    if fill is not None:
        joined = joined.withColumn("specialty", F.when(F.col("known"), F.col("specialty")).otherwise(F.lit(fill["specialty"])))
    return (
        joined.groupBy(F.lower("specialty").alias("folded"))
        .agg(
            F.max("specialty").alias("specialty"),
            F.count(F.lit(1)).alias("doctors"),
            F.coalesce(F.sum("appointments"), F.lit(0)).cast("long").alias("appointments"),
            F.coalesce(F.sum("cancelled_appointments"), F.lit(0)).cast("long").alias("cancelled_appointments"),
        )
        .drop("folded")
        .withColumn("cancellation_rate", F.try_divide("cancelled_appointments", "appointments"))
    )


def patient_appointment_history(appts: DataFrame) -> DataFrame:
    """Per patient, the appointments in date order (booking id breaking ties) with the
    visit number and the days since, and booking id of, the patient's previous one."""
    days = appts.select(
        "patient_id", "booking_id", "booking_date", "doctor_id", "status", F.unix_date("booking_date").alias("day")
    )
    seq = sequence_within(days, "patient_id", ["booking_date", "booking_id"], ["day", "booking_id"], "visit_number")
    return seq.select(
        "patient_id",
        "booking_id",
        "booking_date",
        "doctor_id",
        "status",
        "visit_number",
        (F.col("day") - F.col("previous_day")).cast("long").alias("days_since_previous"),
        "previous_booking_id",
    )


CUBE_KEYS = ("month", "doctor_id", "patient_segment")


def appointment_summary_cube(appts: DataFrame) -> DataFrame:
    """Confirmed and cancelled appointments and different patients, by month, doctor and
    patient segment, with every subtotal; null in a column means all its values together.

    A patient's first appointment (earliest day, then lowest booking id) is of the segment
    'new', all later ones are 'returning'. The first ones are found by an aggregate and
    matched back by booking id, so a patient with very many appointments is never gathered.
    Each level is counted on its own: counting different patients on all levels at once would
    hold every row eight times over.
    """
    first = appts.groupBy("patient_id").agg(F.min("booking_date").alias("booking_date"))
    first = (
        appts.select("patient_id", "booking_date", "booking_id").join(first, ["patient_id", "booking_date"])
        .groupBy("patient_id").agg(F.min("booking_id").alias("booking_id")).select("booking_id", F.lit("new").alias("patient_segment"))
    )
    segmented = appts.join(first, "booking_id", "left").select(
        F.trunc("booking_date", "month").alias("month"), "doctor_id", F.coalesce("patient_segment", F.lit("returning")).alias("patient_segment"),
        "patient_id", "status",
    )
    visits = materialize(
        segmented.groupBy(*CUBE_KEYS, "patient_id").agg(
            F.count_if(F.col("status") == "confirmed").alias("confirmed_appointments"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled_appointments"),
        ),
        "cube-visits",
    )
    subtotals = [_subtotal(visits, kept) for n in range(len(CUBE_KEYS) + 1) for kept in combinations(CUBE_KEYS, n)]
    return reduce(DataFrame.unionByName, subtotals)


def _subtotal(visits: DataFrame, kept: Sequence[str]) -> DataFrame:
    """One level of the cube: ``visits`` (a row per combination and patient) by the ``kept`` keys.

    With the rows dealt out by patient, a patient's rows meet in one task and count as one
    patient there; only totals are shuffled after that.
    """
    sums = [F.sum(c).alias(c) for c in ("confirmed_appointments", "cancelled_appointments")]
    per_patient = visits.repartition("patient_id").groupBy(*kept, "patient_id").agg(*sums)
    every = {c: F.lit(None).cast(visits.schema[c].dataType) for c in CUBE_KEYS if c not in kept}
    return per_patient.withColumns(every).groupBy(*CUBE_KEYS).agg(*sums, F.count(F.lit(1)).alias("patients"))
