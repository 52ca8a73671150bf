"""Dealer master jobs: text building, nested values, nested filters and user-defined Python functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetload.plans import sqlparts as q
from fleetload.session import read_table, ship_package


def _dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dealers")


def text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display texts: upper-cased name, strict and loose contact names, code prefix and an ASCII slug."""
    d = _dealers(spark, data_dir)
    first, middle, last = F.col("contact.firstname"), F.col("contact.middlename"), F.col("contact.lastname")
    return d.select("dealer_code", F.upper(F.trim("dealer_name")).alias("name_upper"),
                    F.concat(first, F.lit(" "), last).alias("strict_contact"),
                    F.concat_ws(" ", first, middle, last).alias("loose_contact"),
                    F.substring("dealer_code", 1, 3).alias("code3"),
                    F.regexp_replace("dealer_name", "[^A-Za-z0-9]", "_").alias("slug"))


TEXT_FUNCTIONS_SQL = """
SELECT dealer_code, replace(upper(trim(dealer_name)), 'ẞ', 'SS') AS name_upper,
       contact.firstname || ' ' || contact.lastname AS strict_contact,
       CASE WHEN contact IS NULL THEN '' ELSE concat_ws(' ', contact.firstname, contact.middlename, contact.lastname) END
         AS loose_contact,
       substr(dealer_code, 1, 3) AS code3, regexp_replace(dealer_name, '[^A-Za-z0-9]', '_', 'g') AS slug
FROM dealers
"""


def nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and build nested values: first brand, brand count, a code array and a JSON object per dealer."""
    d = _dealers(spark, data_dir)
    info = F.struct(F.col("dealer_code").alias("code"), F.col("region"), F.col("brands"))
    return d.select("dealer_code", F.get("brands", 0).alias("first_brand"),
                    F.when(F.col("brands").isNotNull(), F.size("brands")).alias("n_brands"),
                    F.array("region", "market").alias("codes"),
                    F.to_json(info, {"ignoreNullFields": "false"}).alias("info_json"))


NESTED_VALUES_SQL = """
SELECT dealer_code, brands[1] AS first_brand, CAST(len(brands) AS INTEGER) AS n_brands, [region, market] AS codes,
       to_json({'code': dealer_code, 'region': region, 'brands': brands})::VARCHAR AS info_json
FROM dealers
"""


def dealer_nested_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers carrying a brand (or led by one) whose contact has a last name; NULL tests count as false."""
    d = _dealers(spark, data_dir)
    brand = F.coalesce(F.array_contains("brands", "Kestrel"), F.lit(False)) \
        | F.coalesce(F.get("brands", 0) == "Lumo", F.lit(False))
    keep = brand & F.col("contact.lastname").isNotNull()
    return d.filter(keep).select("dealer_code",
                                 F.concat_ws(" ", "contact.firstname", "contact.lastname").alias("full_name"),
                                 "brands")


DEALER_NESTED_FILTER_SQL = """
SELECT dealer_code, concat_ws(' ', contact.firstname, contact.lastname) AS full_name, brands FROM dealers
WHERE (coalesce(list_contains(brands, 'Kestrel'), false) OR coalesce(brands[1] = 'Lumo', false))
  AND contact.lastname IS NOT NULL
"""


def greet(name: str | None) -> str | None:
    """'Hello <name>' with the name stripped of surrounding white space; None stays None."""
    if name is None:
        return None
    return "Hello " + name.strip()


def join_name(first: str | None, middle: str | None, last: str | None) -> str | None:
    """Name parts joined by single spaces; NULL or empty parts are left out."""
    parts = [p for p in (first, middle, last) if p]
    return " ".join(parts)


def python_udfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one- and multi-argument Python functions (Arrow-batched) from the API and, registered, from SQL.

    The SQL registration is dropped afterwards; the result keeps the SQL column, checked equal to the API one.
    """
    ship_package(spark)
    greet_udf = F.udf(greet, "string", useArrow=True)
    full_udf = F.udf(join_name, "string", useArrow=True)
    d = _dealers(spark, data_dir)
    names = ["contact.firstname", "contact.middlename", "contact.lastname"]
    spark.udf.register("full_name_of", full_udf)
    try:
        both = d.select("dealer_code", greet_udf("dealer_name").alias("greeting"),
                        F.when(F.col("contact").isNotNull(), full_udf(*names)).alias("full_name"),
                        F.expr(f"CASE WHEN contact IS NOT NULL THEN full_name_of({', '.join(names)}) END").alias("_sql"))
    finally:
        spark.sql("DROP TEMPORARY FUNCTION IF EXISTS full_name_of")
    same = F.col("full_name").eqNullSafe(F.col("_sql"))
    return both.select("dealer_code", "greeting",
                       F.when(same, F.col("full_name"))
                       .otherwise(F.raise_error(F.lit("SQL and API results differ"))).alias("full_name"))


PYTHON_UDFS_SQL = f"""
SELECT dealer_code, 'Hello ' || {q.strip('dealer_name')} AS greeting,
       CASE WHEN contact IS NULL THEN NULL ELSE concat_ws(' ', nullif(contact.firstname, ''),
            nullif(contact.middlename, ''), nullif(contact.lastname, '')) END AS full_name
FROM dealers
"""
