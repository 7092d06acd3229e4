"""Default parameters of the ready-made jobs.

The app's logs cover one year of activity, [2025-06-01, 2026-06-01), and installs
from 2025-01-01. A job run without parameters covers that whole span; a scheduler
passes its own dates.
"""

ACTIVITY_START = "2025-06-01"
ACTIVITY_END = "2026-06-01"
INSTALL_START = "2025-01-01"
RUN_DATE = "2026-06-01"
AS_OF = "2026-06-01"
