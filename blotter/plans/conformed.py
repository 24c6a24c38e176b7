"""A warehouse that counts every incident once.

The incident warehouse has a fact for every delivery, and more where a code has several
descriptions.  This one takes each incident's latest version with its present status,
and gives every code the description that most incidents have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dimensions import grouping_set_id
from blotter.operators.facts import sized_broadcast
from blotter.operators.versions import current_incidents
from blotter.plans.audits import audit_warehouse
from blotter.plans.loading import publish_warehouse, warehouse_target
from blotter.plans.members import MEMBER_VALUES, joined_members
from blotter.plans.status import distinct_updates, present_status
from blotter.plans.warehouse import TABLE_ORDER, Warehouse, build_warehouse
from blotter.schema import IGNORED_COLUMNS
from blotter.session import materialize, read_table

# What each code determines.
DESCRIBED_BY = {
    "area_name": "area", "crm_cd_desc": "crm_cd", "part_1_2": "crm_cd", "premis_desc": "premis_cd",
    "weapon_desc": "weapon_used_cd", "status_desc": "status",
}


def with_usual_descriptions(incidents: DataFrame) -> DataFrame:
    """Replace every description by the most frequent one of its code; the smallest of several, null without a code."""
    columns = list(dict.fromkeys([*DESCRIBED_BY.values(), *DESCRIBED_BY]))
    sets = [[F.col(code), F.col(value)] for value, code in DESCRIBED_BY.items()]
    counted = materialize(incidents.groupingSets(sets, *columns).agg(
        F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid")))
    order = incidents.columns
    for value, code in DESCRIBED_BY.items():
        usual = materialize(
            counted.where(F.col("_gid") == grouping_set_id(columns, (code, value))).where(F.col(code).isNotNull() & F.col(value).isNotNull())
            .groupBy(code).agg(F.min_by(value, F.struct(-F.col("_n"), value)).alias(value)))
        incidents = incidents.drop(value).join(sized_broadcast(usual, usual.count()), code, "left")
    return incidents.select(*order)


def conformed_incidents(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """The latest version of every incident, with its present status and one description per code."""
    others = tuple(c for c in incidents.columns if c not in ("dr_no", "status", "status_desc"))
    present = present_status(current_incidents(incidents), distinct_updates(updates), also=others)
    return with_usual_descriptions(materialize(present.select(*incidents.columns)))


def publish_conformed(incidents: DataFrame, updates: DataFrame, target) -> Warehouse:
    """Build the warehouse of conformed incidents, replace its ten tables at ``target`` and audit them."""
    # Columns that the warehouse has no use for are left out before incidents are shuffled.
    wh = build_warehouse(conformed_incidents(incidents.drop(*IGNORED_COLUMNS), updates))
    publish_warehouse(wh, target)
    published = Warehouse({name: target.read(incidents.sparkSession, name) for name in TABLE_ORDER}, wh.dimensions)
    failed = audit_warehouse(published).where("not passed").count()
    if failed:
        raise RuntimeError(f"{failed} key checks failed on the warehouse of conformed incidents")
    return published


def conformed_warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse of conformed incidents and return its facts with their members' values."""
    published = publish_conformed(
        read_table(spark, data_dir, "incident_reports"), read_table(spark, data_dir, "status_updates"),
        warehouse_target(spark, "incident_warehouse_conformed"))
    return joined_members(published).select("DR_NO", "Date_Rptd_ID", "Date_Occ_ID", "Time_ID", *MEMBER_VALUES)
