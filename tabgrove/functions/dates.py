"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
