"""Monthly loan payments and affordability metrics for the inventory."""

from pyspark.sql import DataFrame

from forecourt.functions import finance
from forecourt.functions.sql import with_sql_columns
from forecourt.scale.joins import cross_join_options
from forecourt.scale.quantiles import describe_by_group

# Spark treats NaN as greater than any number, so NaN budgets must be excluded explicitly.
FITS_BUDGET = "(monthly_payment <= monthly_budget AND NOT isnan(monthly_budget))"


def filter_valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Return the financing scenarios with valid loan terms."""
    return scenarios.filter(finance.HAS_VALID_LOAN_TERMS)


def with_payment(offers: DataFrame) -> DataFrame:
    """Add `principal` and `monthly_payment`, computed from each row's price and loan terms."""
    return with_sql_columns(
        with_sql_columns(
            offers, principal=finance.principal("listing_price", "down_payment")
        ),
        monthly_payment=finance.monthly_payment(
            "principal", "annual_rate", "term_months"
        ),
    )


def _quote_all(vehicles: DataFrame, scenarios: DataFrame) -> DataFrame:
    return with_payment(
        cross_join_options(vehicles, filter_valid_scenarios(scenarios), spread_by="vin")
    )


def loan_quotes(vehicles: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute the monthly payment for every vehicle under every valid scenario."""
    return _quote_all(vehicles, scenarios).select(
        "vin", "scenario_id", "listing_price", "principal", "monthly_payment"
    )


def affordable_inventory(vehicles: DataFrame, scenarios: DataFrame) -> DataFrame:
    """For each scenario, return the vehicles whose payment is within its monthly budget."""
    affordable = _quote_all(vehicles, scenarios).filter(FITS_BUDGET)
    vehicle_columns = [
        "vin",
        "listing_id",
        "make",
        "model",
        "year",
        "mileage",
        "listing_price",
    ]
    return affordable.select("scenario_id", *vehicle_columns, "monthly_payment")


def affordability_by_market(vehicles: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Summarize the count, share, price and mileage of affordable vehicles by scenario and state."""
    quotes = with_sql_columns(
        _quote_all(vehicles, scenarios), fits=f"{FITS_BUDGET} IS TRUE"
    )
    market_stats = describe_by_group(
        quotes,
        ["scenario_id", "state"],
        "if(fits, mileage, NULL)",
        {"median_mileage": 0.5},
        affordable=("sum", "int(fits)"),
        highest_price=("max", "if(fits, listing_price, NULL)"),
    )
    return market_stats.selectExpr(
        "scenario_id",
        "state",
        "row_count AS vehicles",
        "affordable",
        "affordable / row_count AS affordable_share",
        "highest_price",
        "median_mileage",
    )
