"""What moved the charges of the series that the monthly monitor flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.functions import dates, measures
from volumewatch.operators import periods
from volumewatch.plans.common import DEFAULT_THRESHOLD, in_limited_tasks, resolve_as_of
from volumewatch.plans.monthly import trailing_lines
from volumewatch.sources.warehouse import scan_tables

# The attribute that explains a change, by the dimension that holds it.
DRIVERS = {
    "dim_client": "client_code",
    "dim_provider": "provider_code",
    "dim_network": "network_name",
    "dim_service_type_category": "service_type_category",
    "dim_discount_method": "discount_method",
    "dim_claim_type": "claim_type",
    "dim_claim_status": "claim_status",
}


def charges_by_value(lines: DataFrame) -> DataFrame:
    """``client, product, month_id, attribute, value, charges`` of lines that carry the seven attributes.

    A task holds a sum for each value among its lines, so it gets a limited number of them;
    the lines of one series and month stay together, as they share most values.
    """
    series_month = ["client", "product", "month_id"]
    values = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in DRIVERS.values()])
    return (
        in_limited_tasks(lines, *series_month)
        .select(*series_month, "charges_w", F.inline(values))
        .groupBy(*series_month, "attribute", "value")
        .agg(F.sum("charges_w").cast("decimal(38,2)").alias("charges"))
    )


def alert_drivers(
    spark: SparkSession, location: str, as_of=None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Each flagged series' change in charges, split by the values of seven attributes.

    Per value: its projected charges this month, those of the series' previous month with
    data, the difference and its share of the series' difference. Within a series and
    attribute the impacts add up to the series' change.

    Lines are summed per series, month and attribute value before anything is joined, so
    a series that holds a third of all lines is a few rows per value by then.
    """
    wh = scan_tables(spark, location)
    day = resolve_as_of(wh, as_of)
    factor = dates.run_rate_factor(day)

    compared = periods.previous_period(
        periods.monthly_volume(trailing_lines(wh, day)), measure_cols=("claims", "charges", "month_id")
    )
    scored = periods.project_and_compare(periods.money_to_double(periods.current_month(compared, day)), factor)
    flagged = periods.flag_changes(scored, threshold).select(
        F.col("client").alias("_client"),
        F.col("product").alias("_product"),
        F.col("month_id").alias("_month"),
        F.col("month_id_prev").alias("_month_prev"),
        (F.col("charges_mtd") - F.col("charges_prev")).alias("_change"),
    )

    by_value = charges_by_value(trailing_lines(wh, day, attributes=DRIVERS))

    def charges(month: str):
        return F.coalesce(F.sum(F.when(F.col("month_id").eqNullSafe(F.col(month)), F.col("charges"))), F.lit(0)).cast("double")

    same_series = F.col("client").eqNullSafe(F.col("_client")) & F.col("product").eqNullSafe(F.col("_product"))
    # Days of the calendar without a month form a month of their own, which is NULL.
    of_the_two_months = F.col("month_id").eqNullSafe(F.col("_month")) | F.col("month_id").eqNullSafe(F.col("_month_prev"))
    return (
        by_value.join(flagged, same_series & of_the_two_months)
        .groupBy("client", "product", "attribute", "value")
        .agg(
            measures.run_rate(charges("_month"), factor).alias("charges_mtd"),
            charges("_month_prev").alias("charges_prev"),
            F.first("_change").alias("_change"),
        )
        .withColumn("impact", F.col("charges_mtd") - F.col("charges_prev"))
        .select(
            "client",
            "product",
            "attribute",
            "value",
            "charges_mtd",
            "charges_prev",
            "impact",
            F.try_divide("impact", "_change").alias("share"),
        )
    )


# Reference SQL (DuckDB): the charges of every attribute value in every month of the window.
VALUE_CHARGES_SQL = """
WITH lines AS (
  SELECT c.client_parent_name_short AS client, p.product, d.date_month_id AS month_id, f.cm_allowed,
         c.client_code, pr.provider_code, n.network_name, st.service_type_category,
         dm.discount_method, ct.claim_type, cs.claim_status
  FROM fact_claim f
  JOIN dim_date d ON f.dimdatereceivedkey = d.dimdatekey
  JOIN dim_client c ON f.dimclientkey = c.dimclientkey
  JOIN dim_claim_eligible e ON f.dimclaimeligiblekey = e.dimclaimeligiblekey
  JOIN dim_discount_method dm ON f.dimdiscountmethodkey = dm.dimdiscountmethodkey
  JOIN dim_provider pr ON f.dimproviderkey = pr.dimproviderkey
  JOIN dim_service_type_category st ON f.dimservicetypecategorykey = st.dimservicetypecategorykey
  JOIN dim_network n ON f.dimnetworkkey = n.dimnetworkkey
  JOIN dim_product p ON f.dimproductkey = p.dimproductkey
  JOIN dim_claim_type ct ON f.dimclaimtypekey = ct.dimclaimtypekey
  JOIN dim_claim_status cs ON f.dimclaimstatuskey = cs.dimclaimstatuskey
  WHERE e.claim_eligible = 'Eligible'
    AND d.date_day BETWEEN CAST({as_of} - INTERVAL 120 DAY AS DATE) AND {as_of}
)
SELECT client, product, month_id, '{attribute}' AS attribute, {attribute} AS value,
       CAST(coalesce(sum(cm_allowed), 0) AS DOUBLE) AS charges
FROM lines GROUP BY client, product, month_id, {attribute}"""
