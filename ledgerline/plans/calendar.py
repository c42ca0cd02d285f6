"""Default run dates of the shop's weekly pipeline.

The stored warehouse reflects the weekly runs up to ``LAST_RUN``; the next
run's clock is ``NEXT_RUN_CLOCK``; the landed feed files end with the run of
``FEED_RUN_CLOCK``.  Type-2 versions start on run dates, the first of which
is ``FIRST_VERSIONED_RUN``; runs from ``FIRST_BAD_RUN`` on are those that an undo
takes back.  Customers without a sale since ``LAST_ACTIVE_DAY`` count as gone.  Every job takes these as overridable parameters
and never reads the wall clock, so a rerun gives the same result.
"""

from __future__ import annotations

import datetime as dt

FIRST_VERSIONED_RUN = dt.date(2025, 6, 2)
FIRST_BAD_RUN = dt.date(2026, 3, 16)
LAST_RUN = dt.date(2026, 3, 30)
LAST_ACTIVE_DAY = dt.date(2025, 10, 1)
SNAPSHOT_DAY = dt.date(2026, 1, 5)
NEXT_RUN_CLOCK = dt.datetime(2026, 4, 6, 6, 0, 0)
NEXT_RUN = NEXT_RUN_CLOCK.date()
FEED_RUN_CLOCK = dt.datetime(2026, 6, 29, 12, 0, 0)
FEED_RUN = FEED_RUN_CLOCK.date()

# Look-back lengths, in days, of the reports and of the staging re-read.
TOP_CUSTOMER_DAYS = 7
LATE_ORDER_DAYS = 30
EXTRACT_DAYS = 30
TOP_K = 10
