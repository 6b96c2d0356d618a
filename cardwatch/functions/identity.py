"""Alert identities and customer display names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULLs are skipped, two NULLs give ''."""
    return F.concat_ws(" ", first, last)


def high_value_alert_id(transaction_id: Column) -> Column:
    return F.concat_ws("-", F.lit("ALERT"), transaction_id)


def fraud_alert_id(transaction_id: Column, watchlist_id: Column) -> Column:
    return F.concat_ws("-", F.lit("FRAUD"), transaction_id, watchlist_id)
