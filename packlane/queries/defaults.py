"""The default reporting period for queries: the first twelve weeks of 2024."""

from datetime import date, datetime, timedelta

PERIOD_START = date(2024, 1, 1)

# The baseline snapshot date for change feeds and dimension merges.
MID_PERIOD = date(2024, 2, 12)

# Models train on orders before TRAINING_CUTOFF; forecasts use history up to HISTORY_END.
TRAINING_CUTOFF = date(2024, 2, 26)
HISTORY_END = date(2024, 3, 10)

RUN_TIME = datetime(2024, 3, 25)
RUN_DATE = RUN_TIME.date()
DAY_BEFORE_RUN = RUN_DATE - timedelta(days=1)

# The dates of the scheduled maintenance cycles, and of the load later found to be faulty.
CYCLE_DAYS = (MID_PERIOD, date(2024, 3, 11), RUN_DATE)
FAULTY_LOAD_DATE = date(2024, 2, 26)
