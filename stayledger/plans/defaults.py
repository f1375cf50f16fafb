"""Default date parameters for jobs."""

from datetime import date, datetime

# Timestamp for new rows. Passed in rather than read from the clock so reruns are deterministic.
RUN_TIME = datetime(2026, 2, 1)

# Date range for period reports and searches.
PERIOD_START = date(2025, 6, 1)
PERIOD_END = date(2025, 6, 10)

# Models train on data before this date and predict from this date onward.
TRAINING_CUTOFF = date(2025, 7, 1)
