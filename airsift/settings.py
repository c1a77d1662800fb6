"""Default parameters of the air-quality jobs.

Every job takes these as keyword arguments; the values here are the defaults.
"""

import datetime

# PM2.5 daily guideline in µg/m³; a reading strictly above it is a breach.
BREACH_THRESHOLD = 15.0

# Values strictly above this are physically implausible and flagged as outliers (kept, not nulled).
OUTLIER_THRESHOLD = 500.0

# Fixed anchor of the dashboard's week-over-week trend.
TREND_ANCHOR = datetime.datetime(2026, 7, 8, 0, 0, 0)

# Length of one trend period.
TREND_PERIOD_DAYS = 7

# Attempts per site and poll that decide its outcome; later attempts are ignored.
MAX_ATTEMPTS = 3

# Poll interval of the continuous monitor.
POLL_INTERVAL = "60 seconds"

# Decimal places kept from each value before an exact mean is taken.
MEAN_INPUT_SCALE = 6

# Source tags of the stored readings table.
SOURCE_LIVE = "live"
SOURCE_DIRTY = "dirty"
