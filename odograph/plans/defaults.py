"""Default job parameters."""

from datetime import date, datetime

from odograph.operators.reports import Route

LOAD_TIME = datetime(2024, 3, 12, 2)
BAD_LOAD_DATE = date(2024, 3, 4)
SILENCE_CHECK_TIME = datetime(2024, 3, 6)
# Models are trained on events before this time and tested on the rest.
TRAINING_CUTOFF = datetime(2024, 3, 2)
ROUTE = Route("VEH_0003", datetime(2024, 3, 4), datetime(2024, 3, 5, 23, 59, 59))
