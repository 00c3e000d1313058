"""Vehicle exclusion rules for the sales reports.

Shop sales, staff purchases and home delivery are recorded against placeholder vehicles. The three
base rules below exclude different subsets, and match model names exactly as spelled in the vehicle
table: ``RetailShop``, ``RetailSHop`` and ``Retailshop`` are three distinct models. The exclusion
audit quantifies the differences between the rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import parse_hms
from fieldmetrics.operators.filters import ExclusionRule

# Vehicle registration shared by all delivery riders.
HOME_DELIVERY = "Home Delivery"

# Keeps road vehicles, for the terminal and daily vehicle reports.
FLEET = ExclusionRule(
    {
        "vehicle_reg": [HOME_DELIVERY],
        "vehicle_model": ["Virtual", "virtual", "RetailShop", "RetailSHop", "STAFF"],
    }
)
# Keeps sales to trade customers; retail shops are identified by the customer's region.
NON_RETAIL = ExclusionRule(
    {
        "vehicle_reg": [HOME_DELIVERY],
        "vehicle_model": ["Virtual", "virtual", "STAFF"],
        "region_name": ["Retail Shops"],
    }
)
# Keeps the scorecard's selling vehicles, including home delivery.
SELLING = ExclusionRule(
    {"vehicle_model": ["Virtual", "virtual", "Retailshop", "RetailSHop", "STAFF"]}
)
SELLING_ON_ROAD = ExclusionRule({"vehicle_reg": [HOME_DELIVERY], **SELLING.values})

# Minimum time in market that counts as a long day for a vehicle.
LONG_DAY_THRESHOLD = "06:00:00"


def is_long_day(min_duration: str = LONG_DAY_THRESHOLD) -> Column:
    """Return whether ``time_end`` is at least ``min_duration`` after ``time_start``."""
    return F.col("time_end") - F.col("time_start") >= parse_hms(min_duration)
