"""The incident star schema: staging, nine dimensions and the incident fact.

Records are staged once (date keys, time key, age band and cleaned street
are derived in a single projection), the seven extracted dimensions come
from one grouping-sets aggregate over all staged rows, and the fact keeps
the rows whose report and occurrence dates are midnights inside the
calendar.  The two calendar joins reduce to a null test on the derived keys
and the clock join adds no column, so neither is planned.

Dimensions are numbered by first appearance in input order; ``Fact_ID``
follows input order, then Premis_ID, Weapon_ID, Status_ID, Crm_Cd_ID.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import (
    age_band,
    calendar_day_key_of_text,
    street_name,
    time_key,
)
from blotter.functions.dates import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR
from blotter.operators.dimensions import (
    DimensionSpec,
    ExtractedDimensions,
    date_dimension,
    extract_dimensions,
    grouping_set_id,
    time_dimension,
)
from blotter.operators.facts import attach_key, sized_broadcast
from blotter.operators.numbering import weighted_positions
from blotter.operators.versions import drop_repeat_deliveries
from blotter.schema import IGNORED_COLUMNS
from blotter.session import read_table

AREA = DimensionSpec(
    "Dim_Area", "Area_ID",
    ("area", "area_name", "rpt_dist_no"), ("Area_Code", "Area_Name", "Rpt_Dist_No"),
)
CRIME = DimensionSpec(
    "Dim_Crime", "Crm_Cd_ID",
    ("crm_cd", "crm_cd_desc", "part_1_2"), ("Crm_Cd", "Crm_Cd_Desc", "Part"),
    match=("crm_cd",),
)
VICTIM = DimensionSpec(
    "Dim_Victim", "Victim_ID",
    ("vict_band", "vict_sex", "vict_descent"), ("Vict_Age", "Vict_Sex", "Vict_Descent"),
)
PREMISES = DimensionSpec(
    "Dim_Premis", "Premis_ID",
    ("premis_cd", "premis_desc"), ("Premis_Cd", "Premis_Desc"),
    match=("premis_cd",),
)
WEAPON = DimensionSpec(
    "Dim_Weapon", "Weapon_ID",
    ("weapon_used_cd", "weapon_desc"), ("Weapon_Used_Cd", "Weapon_Desc"),
    match=("weapon_used_cd",),
)
STATUS = DimensionSpec(
    "Dim_Status", "Status_ID",
    ("status", "status_desc"), ("Status", "Status_Desc"),
    match=("status",),
)
LOCATION = DimensionSpec("Dim_Location", "Location_ID", ("street",), ("LOCATION",))

# Extracted dimensions in the order the fact joins them.
EXTRACTED = (AREA, VICTIM, PREMISES, WEAPON, STATUS, LOCATION, CRIME)
# Matched on every attribute: exactly one member per record.
FULL_MATCH = (AREA, VICTIM, LOCATION)
# Matched on the code alone, in Fact_ID order after input order.
CODE_ONLY = (PREMISES, WEAPON, STATUS, CRIME)

FACT_COLUMNS = (
    "DR_NO", "Date_Rptd_ID", "Date_Occ_ID", "Time_ID", "Area_ID", "Victim_ID",
    "Premis_ID", "Weapon_ID", "Status_ID", "Location_ID", "Crm_Cd_ID", "Fact_ID",
)
FACT_ORDER = ("_ord", "Premis_ID", "Weapon_ID", "Status_ID", "Crm_Cd_ID")

# Publish order: the fact first, so replacing it drops references to the
# dimensions before they are replaced.
TABLE_ORDER = (
    "Fact_Incidents", "Dim_Date", "Dim_Time", "Dim_Area", "Dim_Crime", "Dim_Victim",
    "Dim_Premis", "Dim_Weapon", "Dim_Status", "Dim_Location",
)
TABLE_KEYS = {
    "Dim_Date": "Date_ID", "Dim_Time": "Time_ID", "Dim_Area": "Area_ID",
    "Dim_Crime": "Crm_Cd_ID", "Dim_Victim": "Victim_ID", "Dim_Premis": "Premis_ID",
    "Dim_Weapon": "Weapon_ID", "Dim_Status": "Status_ID", "Dim_Location": "Location_ID",
    "Fact_Incidents": "Fact_ID",
}


def drop_ignored(incidents: DataFrame, ignored=IGNORED_COLUMNS) -> DataFrame:
    """Remove the columns the warehouse ignores; fails if any of them is missing."""
    missing = [c for c in ignored if c not in incidents.columns]
    if missing:
        raise ValueError(f"input lacks columns to drop: {missing}")
    return incidents.drop(*ignored)


def stage(
    incidents: DataFrame,
    order_col: str = "row_seq",
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Derive every warehouse attribute of each record in one projection.

    ``_ord`` is the input order that numbers members and facts.  Columns named in ``also`` are carried along.
    """
    return incidents.select(
        F.col(order_col).cast("long").alias("_ord"),
        F.col("dr_no").alias("DR_NO"),
        calendar_day_key_of_text("date_rptd", first_year, last_year).alias("Date_Rptd_ID"),
        calendar_day_key_of_text("date_occ", first_year, last_year).alias("Date_Occ_ID"),
        time_key("time_occ").alias("Time_ID"),
        "area", "area_name", "rpt_dist_no",
        "crm_cd", "crm_cd_desc", "part_1_2",
        age_band("vict_age").alias("vict_band"), "vict_sex", "vict_descent",
        "premis_cd", "premis_desc",
        "weapon_used_cd", "weapon_desc",
        "status", "status_desc",
        street_name("location").alias("street"),
        *also,
    )


def in_calendar(staged: DataFrame) -> DataFrame:
    """Rows whose report and occurrence dates both resolve to calendar days."""
    return staged.where(F.col("Date_Rptd_ID").isNotNull() & F.col("Date_Occ_ID").isNotNull())


def _ranked_members(dim: DataFrame, spec: DimensionSpec, i: int) -> DataFrame:
    """Members of a code-only dimension with their rank (0-based, by id) within their code."""
    code = dict(zip(spec.attributes, spec.names))[spec.match_columns[0]]
    per_code = Window.partitionBy(f"_c{i}").orderBy(spec.key)
    return dim.select(F.col(code).alias(f"_c{i}"), spec.key).select(
        f"_c{i}", spec.key, (F.row_number().over(per_code) - 1).alias(f"_r{i}"),
    )


def _code_member_counts(dim: DataFrame, spec: DimensionSpec, i: int) -> DataFrame:
    """Members per code of a code-only dimension (nulls form one code)."""
    code = dict(zip(spec.attributes, spec.names))[spec.match_columns[0]]
    return dim.groupBy(F.col(code).alias(f"_c{i}")).agg(F.count(F.lit(1)).alias(f"_n{i}"))


def _with_fanout(kept: DataFrame, dims: ExtractedDimensions) -> tuple[DataFrame, Column]:
    """Attach each code-only dimension's member count for the row's code.

    Returns the rows with ``_n0``..``_n3`` and the expression of the row's
    fact count, the product of those counts.  Every code of a kept row has at
    least one member (dimensions are extracted from all rows), so the count
    is never zero.  The count tables have one row per distinct code and are
    broadcast under the same measured bound as the dimensions.
    """
    fan = F.lit(1).cast("long")
    for i, spec in enumerate(CODE_ONLY):
        counts = sized_broadcast(
            _code_member_counts(dims[spec.table], spec, i), dims.member_counts[spec.table]
        )
        code = spec.match_columns[0]
        kept = kept.join(counts, kept[code].eqNullSafe(counts[f"_c{i}"]), "left").drop(f"_c{i}")
        fan = fan * F.col(f"_n{i}")
    return kept, fan


def fact_weights(staged: DataFrame, dims: ExtractedDimensions) -> DataFrame:
    """Kept rows with ``facts``: how many fact rows each one expands into.

    Counting facts from these weights gives the same totals as counting the
    assembled fact, without numbering facts (a shuffle of every kept row) or
    repeating rows per member.  ``dims`` must hold the code-only dimensions.
    """
    kept, fan = _with_fanout(in_calendar(staged), dims)
    return kept.withColumn("facts", fan).drop(*[f"_n{i}" for i in range(len(CODE_ONLY))])


def assemble_fact(staged: DataFrame, dims: ExtractedDimensions) -> DataFrame:
    """The incident fact: one row per kept record and combination of matching code members.

    Kept rows are numbered before they fan out: each row's fact count is the
    product of its codes' member counts, a running total of those counts in
    input order gives the facts before the row, and a fact's rank within its
    row is the mixed-radix number of its members' ranks within their codes.
    So the shuffle that orders facts moves the narrow kept rows, not the
    wider fanned-out facts, and the fan-out joins run after it.
    """
    kept = in_calendar(staged)
    for spec in FULL_MATCH:
        kept = attach_key(kept, dims[spec.table], spec, dims.member_counts[spec.table])
    kept, fan = _with_fanout(kept, dims)
    ranked = [
        (spec, spec.match_columns[0], _ranked_members(dims[spec.table], spec, i))
        for i, spec in enumerate(CODE_ONLY)
    ]
    # Exact repeats share an order value; their facts interleave by combination.
    positioned = weighted_positions(kept, ["_ord"], fan, "_before", dims.bucketing, shared_ties=True)
    combo = F.lit(0).cast("long")
    for i, (spec, code, members) in enumerate(ranked):
        lookup = sized_broadcast(members, dims.member_counts[spec.table])
        positioned = positioned.join(
            lookup, positioned[code].eqNullSafe(lookup[f"_c{i}"]), "left"
        ).drop(f"_c{i}")
        combo = combo * F.col(f"_n{i}") + F.col(f"_r{i}")
    fact_id = F.col("_before") + combo * F.col("_ties") + F.col("_tie_index") + F.lit(1)
    return positioned.withColumn("Fact_ID", fact_id).select(*FACT_COLUMNS)


@dataclass
class Warehouse:
    """The ten warehouse tables, lazily defined over checkpointed dimensions."""

    tables: dict[str, DataFrame]
    dimensions: ExtractedDimensions

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def build_warehouse(
    incidents: DataFrame,
    order_col: str = "row_seq",
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
) -> Warehouse:
    """Build all ten tables from incident records."""
    spark = incidents.sparkSession
    staged = stage(incidents, order_col, first_year, last_year)
    dims = extract_dimensions(staged, list(EXTRACTED))
    tables = {
        "Fact_Incidents": assemble_fact(staged, dims),
        "Dim_Date": date_dimension(spark, first_year, last_year),
        "Dim_Time": time_dimension(spark),
    }
    for spec in EXTRACTED:
        tables[spec.table] = dims[spec.table]
    return Warehouse({name: tables[name] for name in TABLE_ORDER}, dims)


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def _one_dimension(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    staged = stage(_incidents(spark, data_dir))
    return extract_dimensions(staged, [spec])[spec.table]


def dim_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area dimension: distinct (area, area name, district), keyed by first appearance."""
    return _one_dimension(spark, data_dir, AREA)


def dim_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence dimension: distinct (code, description, class), keyed by first appearance."""
    return _one_dimension(spark, data_dir, CRIME)


def dim_victim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim dimension: distinct (age band, sex, descent), keyed by first appearance."""
    return _one_dimension(spark, data_dir, VICTIM)


def dim_premis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premises dimension: distinct (code, description), keyed by first appearance."""
    return _one_dimension(spark, data_dir, PREMISES)


def dim_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weapon dimension, including the all-null member for records without a weapon."""
    return _one_dimension(spark, data_dir, WEAPON)


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case status dimension: distinct (code, label), keyed by first appearance."""
    return _one_dimension(spark, data_dir, STATUS)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension: distinct cleaned street names, keyed by first appearance."""
    return _one_dimension(spark, data_dir, LOCATION)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension for 2020-2023 (independent of the records)."""
    return date_dimension(spark)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock dimension, one row per minute of the day (independent of the records)."""
    return time_dimension(spark)


def fact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factless incident fact with ten foreign keys and ``Fact_ID``."""
    return build_warehouse(_incidents(spark, data_dir))["Fact_Incidents"]


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging projection: incident rows without the eight ignored columns."""
    return drop_ignored(_incidents(spark, data_dir))


def incident_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows with exact repeat deliveries removed (one row per ``row_seq``).

    Rows sharing a ``row_seq`` are whole-row copies of one delivery, so the
    shuffle keys on that one column.
    """
    return drop_repeat_deliveries(_incidents(spark, data_dir), ["row_seq"])


def in_calendar_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the calendar joins, with both day keys."""
    staged = stage(_incidents(spark, data_dir))
    return in_calendar(staged).select(
        F.col("_ord").alias("row_seq"), F.col("DR_NO").alias("dr_no"),
        "Date_Rptd_ID", "Date_Occ_ID",
    )


def incident_day_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-calendar incidents with both day keys and their area key."""
    staged = stage(_incidents(spark, data_dir))
    dims = extract_dimensions(staged, [AREA])
    kept = attach_key(in_calendar(staged), dims[AREA.table], AREA, dims.member_counts[AREA.table])
    return kept.select("DR_NO", "Date_Rptd_ID", "Date_Occ_ID", "Area_ID")


def fact_fanout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows that the code-only joins turn into more than one fact."""
    staged = stage(_incidents(spark, data_dir))
    dims = extract_dimensions(staged, list(CODE_ONLY))
    rows = in_calendar(staged)
    count_cols = {
        PREMISES.table: "premis_members", WEAPON.table: "weapon_members",
        STATUS.table: "status_members", CRIME.table: "crime_members",
    }
    for spec in CODE_ONLY:
        code = spec.match_columns[0]
        name = dict(zip(spec.attributes, spec.names))[code]
        per_code = (
            dims[spec.table].groupBy(F.col(name).alias("_code"))
            .agg(F.count(F.lit(1)).alias(count_cols[spec.table]))
        )
        per_code = sized_broadcast(per_code, dims.member_counts[spec.table])
        rows = rows.join(per_code, rows[code].eqNullSafe(per_code["_code"]), "left").drop("_code")
    facts = F.lit(1).cast("long")
    for c in count_cols.values():
        facts = facts * F.col(c)
    return (
        rows.select(
            F.col("_ord").alias("row_seq"), F.col("DR_NO").alias("dr_no"),
            *count_cols.values(), facts.alias("facts"),
        ).where(F.col("facts") > 1)
    )


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the extracted dimensions that no fact row uses.

    A fact row carries a full-match member when a kept row holds the
    member's whole tuple, and every member of a code-only dimension whose
    code a kept row holds.  So the used members follow from the distinct
    match values of the kept rows, found by one grouping-sets aggregate,
    without assembling the fact.
    """
    staged = stage(_incidents(spark, data_dir))
    dims = extract_dimensions(staged, list(EXTRACTED))
    match_cols = [a for spec in EXTRACTED for a in spec.match_columns]
    held = in_calendar(staged).groupingSets(
        [[F.col(a) for a in spec.match_columns] for spec in EXTRACTED], *match_cols
    ).agg(F.grouping_id().alias("_gid"))
    unused = None
    for spec in EXTRACTED:
        renamed = dict(zip(spec.attributes, spec.names))
        values = held.where(F.col("_gid") == grouping_set_id(match_cols, spec.match_columns)).select(
            *[F.col(a).alias(f"_h_{a}") for a in spec.match_columns]
        )
        # Never more distinct values than the dimension has members.
        values = sized_broadcast(values, dims.member_counts[spec.table])
        dim = dims[spec.table]
        cond = None
        for a in spec.match_columns:
            term = dim[renamed[a]].eqNullSafe(values[f"_h_{a}"])
            cond = term if cond is None else cond & term
        ids = dim.join(values, cond, "left_anti").select(
            F.lit(spec.table).alias("dimension"), F.col(spec.key).alias("member_id")
        )
        unused = ids if unused is None else unused.unionByName(ids)
    return dims.members.join(unused, ["dimension", "member_id"]).select(
        "dimension", "member_id", "rows"
    )
