"""Jobs over the delivered country price links (table ``price_index_by_month``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainprice.functions.sql import register_index_functions
from chainprice.operators import alignment, grids, levels, resolve
from chainprice.plans import indices, reports
from chainprice.sources import (
    load_table,
    read_back,
    read_price_json,
    read_price_table,
    work_path,
    write_partitioned_table,
    write_price_json,
    write_table,
)

PRICE_TABLE = "price_index_by_month"


def price_links(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered price links, conformed to the declared five-column schema."""
    return read_price_table(spark, f"{folder.rstrip('/')}/{PRICE_TABLE}.parquet")


def _stored(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    path = out or work_path(spark, name)
    write_table(df, path)
    return read_back(spark, path, df)


def quarter_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarter-on-quarter index per country and year, stored as a table."""
    return _stored(spark, indices.quarter_index(price_links(spark, folder)), "quarter_index", out)


def year_to_date_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Year-to-date index per country and year, stored as a table."""
    return _stored(spark, indices.ytd_index(price_links(spark, folder)), "year_to_date_index", out)


def monthly_min_links(spark: SparkSession, folder: str) -> DataFrame:
    """One link per country-month, repeated deliveries resolved by the minimum."""
    return resolve.monthly_links(price_links(spark, folder), "min")


def monthly_mean_links(spark: SparkSession, folder: str) -> DataFrame:
    """One link per country-month, repeated deliveries resolved by the mean."""
    return resolve.monthly_links(price_links(spark, folder), "mean")


def quarter_aligned_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links keyed by quarter slot, fourth quarters repeated as quarter 0 of the next year."""
    return alignment.quarter_aligned_links(price_links(spark, folder))


def year_aligned_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links in their own year and again, month negated, in the following year."""
    return alignment.year_aligned_links(price_links(spark, folder))


def quarter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen links per country-year that the quarter index reads."""
    return grids.quarter_grid(price_links(spark, folder))


def two_year_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty-four links per country-year that the year-to-date index reads."""
    return grids.two_year_grid(price_links(spark, folder))


def observed_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean links pivoted to one column per month value present in the data."""
    return grids.observed_month_pivot(price_links(spark, folder))


def monthly_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Price level of each month against the preceding December."""
    return levels.monthly_price_levels(price_links(spark, folder))


def cumulative_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Running sums of the monthly price levels over each year."""
    return levels.cumulative_price_levels(price_links(spark, folder))


def december_on_december_index(spark: SparkSession, folder: str) -> DataFrame:
    """Product of each year's twelve links per country."""
    return indices.december_on_december(price_links(spark, folder))


def annual_link_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each year's twelve links per country."""
    return indices.annual_link_sum(price_links(spark, folder))


def quarter_index_long(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter index unpivoted to one row per country, year and quarter."""
    q = indices.quarter_index(price_links(spark, folder))
    return reports.unpivot(q, ["country", "year"], indices.QUARTERS, "quarter")


def ytd_index_long(spark: SparkSession, folder: str) -> DataFrame:
    """The year-to-date index unpivoted to one row per country, year and month."""
    pt = indices.ytd_index(price_links(spark, folder))
    return reports.unpivot(pt, ["country", "year"], indices.YTD_MONTHS, "month")


def named_quarter_index(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter index with each economy's code, region and currency.

    The economies list is a small reference table; Spark broadcasts it when
    its estimated size is under the broadcast threshold and sort-merges
    otherwise.
    """
    q = indices.quarter_index(price_links(spark, folder))
    econ = load_table(spark, folder, "economies").select("country", "code", "region", "currency")
    joined = q.join(econ, "country", "left")
    return joined.select("year", "country", "code", "region", "currency", *indices.QUARTERS)


def country_ytd_index(spark: SparkSession, folder: str, country: str = "Norvania") -> DataFrame:
    """Year-to-date index of one country; the filter reaches the Parquet scan."""
    links = price_links(spark, folder).where(F.col("country") == F.lit(country))
    return indices.ytd_index(links)


def country_year_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter and year-to-date indices side by side per country and year."""
    links = price_links(spark, folder)
    return indices.both_indices(links)


def quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Print the input schema and the first 100 quarter-index rows by country, then year."""
    links = price_links(spark, folder)
    return reports.console_report(links, indices.quarter_index(links), 100)


def ytd_report(spark: SparkSession, folder: str) -> DataFrame:
    """Print the input schema and the first 20 year-to-date rows by country, then year."""
    links = price_links(spark, folder)
    return reports.console_report(links, indices.ytd_index(links), 20)


def price_json_read(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the delivered links as JSON Lines files and read them back with the declared schema."""
    path = out or work_path(spark, "price_links_json")
    write_price_json(price_links(spark, folder), path)
    return read_price_json(spark, path)


def price_json_to_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the delivered links as a table partitioned by year; a rerun replaces it."""
    links = price_links(spark, folder)
    path = out or work_path(spark, "price_links_by_year")
    write_partitioned_table(links, path, ["year"])
    return read_back(spark, path, links)


def index_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the index functions for SQL and apply the calendar ones to every delivered link."""
    register_index_functions(spark)
    return spark.sql(
        "SELECT country, year, month, yearmo(year, month) AS yearmo, quart(month) AS quart, "
        "monthquart(month) AS monthquart, next_year(year) AS next_year FROM {links}",
        links=price_links(spark, folder),
    )
