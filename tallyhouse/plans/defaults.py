"""Default dates and sale parameters for jobs."""

from datetime import date, datetime
from decimal import Decimal

SALES_YEAR = 2017
PERIOD_START = date(2025, 10, 1)
PERIOD_END = date(2025, 12, 31)
BONUS_DATE = date(2025, 11, 15)
HISTORY_START = date(2017, 1, 1)

# The latest full year, used as a separate batch by loads and as the holdout period by models.
LATEST_YEAR_START = date(2025, 1, 1)
LATEST_HALF_YEAR_START = date(2025, 7, 1)
NEXT_YEAR_START = date(2026, 1, 1)

# Start dates of the weekly runs after the first.
WEEK_STARTS = (date(2026, 1, 8), date(2026, 1, 15), date(2026, 1, 22))

# The New Year sale: category, percentage price change, start time and the user who applies it.
SALE_CATEGORY = 1
SALE_PERCENT = Decimal(-10)
SALE_START_TIME = datetime(2026, 1, 1, 9)
SALE_USER = "svc_repricer"
