"""Export tables and reports as CSV. Each export is written to its own subfolder of the output folder."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, isnull, length, lit

from platemart.functions.timestamps import DEFAULT_AS_OF
from platemart.model import (
    FACT,
    LISTINGS,
    RESTAURANT,
    STAR_TABLES,
    Table,
    TableSource,
    text_columns,
)
from platemart.operators.columns import cast_decimals_to_double, union_all
from platemart.operators.ranking import asc_nulls_last, desc_nulls_first
from platemart.operators.sizing import repartition_if_small
from platemart.plans.star import rebuild_star
from platemart.reports.combined import (
    REPORT_ROWS,
    StandardReports,
    report_rows,
    standard_reports,
)
from platemart.reports.costs import mean_cost_by_cuisine
from platemart.reports.ratings import best_rated
from platemart.session import run_concurrently
from platemart.sources.csv_export import REPLACED_FOLDER, export_csv, read_export
from platemart.sources.data_folder import DataFolder, open_warehouse, read_listings
from platemart.sources.files import escape_glob
from platemart.sources.scratch import materialize, resolve_output_folder, scratch_scope
from platemart.sources.warehouse import Change

BUNDLE_FOLDER = "exports/all_exports"
REPORT_FOLDER = "exports/combined_report"
TOP_RATED_FOLDER = "exports/top_rated_restaurants"
BUDGET_CUISINES_FOLDER = "exports/top_budget_cuisines"


def get_bundle_tables(tables: TableSource) -> dict[str, DataFrame]:
    """Return the bundle's six tables (the landing table and the star schema), keyed by name."""
    return {
        LISTINGS.name: repartition_if_small(tables.read(LISTINGS)),
        **{table.name: tables.read(table) for table in STAR_TABLES},
    }


def get_bundle_reports(reports: StandardReports) -> dict[str, DataFrame]:
    """Return the bundle's five reports, keyed by name."""
    return {
        "top_rated_restaurants": reports.top_rated_restaurants,
        "top_cuisines_by_city": reports.cuisines_by_city,
        "avg_cost_by_type": reports.avg_cost_by_type,
        "budget_friendly_cuisines": reports.budget_cuisines_raw_token,
        "top_cities_by_restaurant_count": reports.top_cities.orderBy(
            desc_nulls_first("total_restaurants")
        ),
    }


def export_below(
    rows: DataFrame, output_dir: str, folder: str, *, single_file: bool = False
) -> str:
    """Export to a subfolder of ``output_dir`` and return its path. Any previous export is moved out of ``exports``."""
    export_path = f"{output_dir}/{folder}"
    export_csv(
        rows,
        export_path,
        single_file=single_file,
        replaced_dir=f"{output_dir}/{REPLACED_FOLDER}",
    )
    return export_path


def export_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> str:
    """Export the datasets concurrently, each to a bundle subfolder named after it. Returns the bundle path."""
    jobs = [
        partial(export_below, df, output_dir, f"{BUNDLE_FOLDER}/{name}")
        for name, df in datasets.items()
    ]
    run_concurrently(spark, jobs)
    return f"{output_dir}/{BUNDLE_FOLDER}"


def compute_control_totals(
    spark: SparkSession, datasets: Mapping[str, DataFrame], bundle_dir: str
) -> DataFrame:
    """Read exported datasets back and count their records, null fields and characters for downstream reconciliation."""

    def compute_dataset_totals(name: str, columns: list[str]) -> DataFrame:
        records_df = read_export(
            spark, f"{bundle_dir}/{name}", Table(name, text_columns(*columns)).schema
        )
        null_count = sum(isnull(column).cast("int") for column in columns)
        return records_df.agg(
            lit(name).alias("dataset"),
            count("*").alias("records"),
            coalesce(F.sum(null_count), lit(0)).alias("null_fields"),
            coalesce(F.sum(length(concat_ws("", *columns))), lit(0)).alias(
                "characters"
            ),
        )

    return union_all(
        compute_dataset_totals(name, df.columns) for name, df in datasets.items()
    )


def write_report(
    change: Change,
    tables: TableSource,
    reports: StandardReports,
    as_of: datetime | None,
) -> DataFrame:
    """Create or replace the combined report table, export all its rows as one CSV file, and return them."""
    report_df = change.replace(REPORT_ROWS, report_rows(tables, reports, as_of))
    export_below(report_df, change.root.uri, REPORT_FOLDER, single_file=True)
    return report_df


def combined_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Union the ten standard reports into one table of string columns, store it and export it as a single CSV file."""
    data = DataFolder(spark, data_dir)
    with scratch_scope(), open_warehouse(spark, output_dir).change() as change:
        return write_report(change, data, standard_reports(data), as_of)


def export_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the landing table, the stored star schema and five reports. Returns each dataset's control totals."""
    data, output_dir = DataFolder(spark, data_dir), resolve_output_folder(
        spark, output_dir
    )

    def export(datasets: Mapping[str, DataFrame]) -> DataFrame:
        return compute_control_totals(
            spark, datasets, export_datasets(spark, datasets, output_dir)
        )

    jobs = [
        lambda: export(get_bundle_tables(data)),
        lambda: export(get_bundle_reports(standard_reports(data))),
    ]
    with scratch_scope():
        return union_all(run_concurrently(spark, jobs))


def export_listings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the landing table, and return the records as read back from the files."""
    listings_df = repartition_if_small(read_listings(spark, data_dir))
    export_path = export_below(
        listings_df,
        resolve_output_folder(spark, output_dir),
        f"exports/{LISTINGS.name}",
    )
    return read_export(spark, export_path, LISTINGS.schema)


def export_fact_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored fact table, and return the lines of the files, such as ``7,12,3,\\N,1,450,4,88``."""
    facts_df = DataFolder(spark, data_dir).read(FACT)
    export_path = export_below(
        facts_df, resolve_output_folder(spark, output_dir), f"exports/{FACT.name}"
    )
    return spark.read.text(escape_glob(export_path)).toDF("csv_line")


def export_top_rated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the listings in lenient mode, and export its ten top-rated facts."""
    data = DataFolder(spark, data_dir)
    warehouse = data.stored_warehouse(output_dir, tables=())
    with warehouse.change() as change:
        facts_df = rebuild_star(change, data.read(LISTINGS), lenient=True)
    top_rated_df = materialize(best_rated(facts_df, change.read(RESTAURANT.table)))
    export_below(top_rated_df, warehouse.root.uri, TOP_RATED_FOLDER)
    return top_rated_df


def export_budget_cuisines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all cuisines ranked by mean cost, cheapest first, and return the records as read back."""
    ranking_df = mean_cost_by_cuisine(read_listings(spark, data_dir))
    export_path = export_below(
        ranking_df, resolve_output_folder(spark, output_dir), BUDGET_CUISINES_FOLDER
    )
    return cast_decimals_to_double(
        read_export(spark, export_path, ranking_df.schema)
    ).orderBy(asc_nulls_last("avg_cost"))
