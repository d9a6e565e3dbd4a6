"""People and department jobs: flags, filters, projections, joins and reshaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.text import split_part
from feedload.operators import relational as rel
from feedload.plans.context import table


def staff_age(profile: str = "profile") -> Column:
    """Age from the profile's text, trimmed; NULL when missing or not an integer."""
    return rel.text_to_int(F.col(f"{profile}.age"))


def gender() -> Column:
    return F.col("profile.gender")


def staff_age_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Staff older than 30, false whenever the age is missing or unreadable."""
    staff = table(spark, folder, "staff")
    return staff.select("id", staff_age().alias("age"), rel.flag_when(staff_age() > 30)
                        .alias("over_30"))


def staff_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Staff over 30 or whose team text contains a lower-case 'a'."""
    staff = table(spark, folder, "staff")
    keep = F.coalesce(staff_age() > 30, F.lit(False)) | F.coalesce(F.col("team").contains("a"),
                                                                   F.lit(False))
    return staff.filter(keep).select("id", "first_name", "second_name", "team")


def staff_team_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Full name, the two untrimmed parts of the team text, and a constant source."""
    staff = table(spark, folder, "staff")
    return staff.select("id", F.concat_ws(" ", "first_name", "second_name").alias("full_name"),
                        split_part("team", ",", 0).alias("area"),
                        split_part("team", ",", 1).alias("zone"),
                        F.lit("staff").alias("source"))


def fill_staff_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls of staff's numeric and text columns replaced by 0 and ''."""
    return rel.fill_nulls(table(spark, folder, "staff"))


def sample_staff(spark: SparkSession, folder: str, fraction: float = 0.1,
                 seed: int = 42) -> DataFrame:
    """Repeatable sample of about ``fraction`` of staff, whatever the partitioning."""
    staff = table(spark, folder, "staff")
    return rel.hash_sample(staff, "id", fraction, seed).select("id", "first_name", "second_name")


def staff_without_department(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose department id matches no department (or is NULL)."""
    staff, deps = table(spark, folder, "staff"), table(spark, folder, "departments")
    return rel.anti_join(staff, deps, "dep_id", "id").select("id", "dep_id")


def dedupe_staff_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """One row per gender value: the staff row with the smallest id."""
    staff = table(spark, folder, "staff")
    picked = rel.first_per_key(staff, gender(), ["id"], ["id", "first_name", "second_name"])
    return picked.select(F.col("_key").alias("gender"), "id", "first_name", "second_name")


def staff_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Two staff selections united by column name, the flag NULL where missing."""
    staff = table(spark, folder, "staff")
    first = staff.filter(F.col("dep_id") <= 20).select(
        "id", "first_name", "second_name", "dep_id",
        rel.flag_when(staff_age() > 30).alias("over_30"))
    second = staff.filter(F.col("salary") >= 5000).select("second_name", "first_name", "id",
                                                          "dep_id")
    return rel.union_by_name(first, second).select("id", "first_name", "second_name", "dep_id",
                                                   "over_30")


def gender_age_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and youngest age per gender value (NULL is a group)."""
    staff = table(spark, folder, "staff")
    return staff.groupBy(gender().alias("gender")).agg(F.count(F.lit(1)).alias("n"),
                                                       F.min(staff_age()).alias("min_age"))


def gender_pivot(staff: DataFrame) -> DataFrame:
    counts = rel.pivot_count(staff.select("dep_id", gender().alias("gender")), "dep_id", "gender",
                             ["F", "M"])
    return counts.select("dep_id", F.col("F").cast("bigint").alias("f_count"),
                         F.col("M").cast("bigint").alias("m_count"))


def department_gender_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Staff counts per department by gender 'F' and 'M', zeros for empty cells."""
    return gender_pivot(table(spark, folder, "staff"))


def department_gender_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """The department-by-gender table back in long form, zero cells kept."""
    wide = gender_pivot(table(spark, folder, "staff")).select(
        "dep_id", F.col("f_count").alias("F"), F.col("m_count").alias("M"))
    return rel.unpivot(wide, ["dep_id"], ["F", "M"], "gender", "n")


def salary_plus_age_udf(spark: SparkSession, folder: str) -> DataFrame:
    """A user function adding salary and age, returning text (no type was declared)."""
    staff = table(spark, folder, "staff")
    total = rel.apply_udf(rel.add_as_text, "string", F.col("salary"), staff_age())
    return staff.select("id", total.alias("total"))


def id_plus_salary_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff row mapped to id + salary as a 64-bit integer."""
    staff = table(spark, folder, "staff")
    return staff.select("id", (F.col("id") + F.col("salary").cast("bigint")).alias(
        "id_plus_salary"))
