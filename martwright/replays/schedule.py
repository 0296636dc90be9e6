"""Default schedules for replays."""

from datetime import datetime

# Start times of watermark loads.
LOAD_START_TIMES = (datetime(2017, 9, 1), datetime(2018, 9, 1), datetime(2019, 1, 1))

# Start times of end-to-end refreshes.
REFRESH_START_TIMES = (datetime(2017, 9, 1), datetime(2018, 1, 1), datetime(2019, 1, 1))

# Start times of loads that are each followed by a reconciliation.
AUDITED_START_TIMES = (
    datetime(2018, 9, 1),
    datetime(2018, 10, 1),
    datetime(2019, 1, 1),
)

# Commit-time cutoffs that split a feed into three batches.
BATCH_CUTOFFS = (datetime(2017, 9, 1), datetime(2018, 9, 1))
