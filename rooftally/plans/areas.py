"""Derive each portal's search areas from the manually maintained district sheet."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import comma_separated, literals, aliased_columns
from rooftally.functions.text import is_blank, strip
from rooftally.sources.tables import read_sheet

# Districts for which portal c never returns results.
EXCLUDED_DISTRICTS = (
    "EC1P",
    "EC3P",
    "EC2P",
    "UB18",
    "E77",
    "E98",
    "SW99",
    "SW95",
    "EC4P",
    "W1A",
)

# Portal b is searched as a single town, regardless of the sheet's contents.
PORTAL_B_TOWN = "capital"

_SHEET_AREA = {
    "a": "outcode",
    "c": f"IF(pincode IN ({literals(EXCLUDED_DISTRICTS)}), NULL, lower(pincode))",
}


def get_planned_areas(sheet: DataFrame) -> DataFrame:
    """Return the distinct ``portal`` and ``area`` pairs to search. Sheet values are not trimmed."""
    stack_args = comma_separated(
        f"'{portal}', {area_expr}" for portal, area_expr in _SHEET_AREA.items()
    )
    districts = sheet.selectExpr(
        f"stack({len(_SHEET_AREA)}, {stack_args}) AS (portal, area)"
    )
    town = sheet.sparkSession.sql(f"SELECT 'b' AS portal, '{PORTAL_B_TOWN}' AS area")
    return districts.filter("area IS NOT NULL").distinct().union(town)


def filter_to_sheet_areas(pages: DataFrame, sheet: DataFrame, portal: str) -> DataFrame:
    """Filter pages from portal a or c to the search areas derived from the sheet."""
    return pages.join(
        sheet.selectExpr(f"{_SHEET_AREA[portal]} AS area"), "area", "left_semi"
    )


def area_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the areas to search: outcodes on portal a, one town on b, lower-case districts on c."""
    return get_planned_areas(read_sheet(spark, input_dir))


def areas_after_exclusions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List portal c's districts, filtered by the exclusion table instead of the built-in list."""
    districts = read_sheet(spark, input_dir).filter("pincode IS NOT NULL")
    included_districts = districts.join(
        read_sheet(spark, input_dir, "area_exclusions"), "pincode", "left_anti"
    )
    return included_districts.groupBy(aliased_columns(area="lower(pincode)")).agg(
        *aliased_columns(n_sheet_rows="count(*)")
    )


def sheet_faults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the district sheet and return one row per data quality issue to fix manually.

    The crawl plan uses sheet values as is: extra whitespace produces a URL with no results, and a
    lower-case pincode bypasses the exclusions.
    """
    checks = {
        "no_outcode": f"{is_blank('outcode')} IS NOT FALSE",
        "no_pincode": f"{is_blank('pincode')} IS NOT FALSE",
        "outer_space": f"outcode != {strip('outcode')} OR pincode != {strip('pincode')}",
        "lower_case": "pincode != upper(pincode)",
        "repeated": "n_rows > 1",
    }
    error_exprs = comma_separated(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    row_counts = (
        read_sheet(spark, input_dir)
        .groupBy("outcode", "pincode")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    return row_counts.selectExpr(
        "outcode",
        "pincode",
        f"explode(array_compact(array({error_exprs}))) AS fault",
        "n_rows",
    )
