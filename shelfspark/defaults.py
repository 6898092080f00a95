"""Default reporting period for jobs.

Jobs take the run time as a parameter instead of reading the system clock, so runs are reproducible.
"""

from datetime import date, datetime

RUN_TIME = datetime(2019, 1, 7)
HISTORY_START = date(2018, 1, 1)
FUND_YEAR = "2018"
