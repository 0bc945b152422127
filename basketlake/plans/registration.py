"""Find people who are registered already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators import recommend as rec
from basketlake.operators.names import comparable_name, similar_names
from basketlake.operators.versions import latest_versions
from basketlake.session import read_table

#: Tills enter this date for an unknown one.
UNKNOWN_BIRTH_DATE = "1900-01-01"


def _known_birth_date() -> Column:
    return F.when(F.col("birth_date") != F.lit(UNKNOWN_BIRTH_DATE).cast("date"), F.col("birth_date"))


def _day_and_month_exchanged(date: Column) -> Column:
    """The date with day and month exchanged, NULL where that is no date."""
    return F.when(F.day(date) <= 12, F.make_date(F.year(date), F.day(date), F.month(date)))


def registered_customers(forms: DataFrame, shoppers: DataFrame, most_edits: int = 2) -> DataFrame:
    """Customers whose name is within ``most_edits`` of a form's and whose birth date is the same.

    Case, accents and spacing of names don't count, and day and month may be
    exchanged. A form without a customer has one row with NULLs.
    """
    forms = forms.dropDuplicates(["form_id"])
    people = latest_versions(shoppers, rec.CUSTOMER, "updated_at").select(
        rec.CUSTOMER, _known_birth_date().alias("born"), comparable_name("full_name").alias("name")
    )
    born = _known_birth_date()
    dates = F.explode(F.array_distinct(F.array(born, _day_and_month_exchanged(born))))
    asked = forms.select("form_id", dates.alias("born"), comparable_name("full_name").alias("name"))
    found = similar_names(asked, people, ["born"], "name", most_edits)
    return forms.select("form_id").join(found, "form_id", "left").select(
        "form_id", rec.CUSTOMER, F.col("distance").alias("name_distance")
    )


def match_card_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered customers behind every paper loyalty-card form, so that nobody is registered twice."""
    return registered_customers(read_table(spark, tables_dir, "card_forms"), read_table(spark, tables_dir, "shoppers"))
