"""Default dates for the built-in queries, in UTC.

Operators take ``now`` and ``today`` as arguments instead of reading the system clock, so results are reproducible.
The ``queries`` modules default to these values, while the CLI defaults to the current time.
"""

from datetime import date, datetime

PLAYS_UNTIL = datetime(2025, 1, 15, 18)
SNAPSHOTS_UNTIL = datetime(2025, 3, 5, 18)
RESPONSES_UNTIL = datetime(2025, 3, 15, 18)

TODAY = PLAYS_UNTIL.date()
DAILY_TOTALS_FROM = date(2024, 12, 1)

RECOMMENDATION_CUTOFF = datetime(2024, 10, 15)
LAPSE_CUTOFF = datetime(2024, 12, 15)
