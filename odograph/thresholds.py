"""Business thresholds. Operators use them as defaults that callers can override."""

# Speeds above this are treated as tracker faults.
MAX_SPEED_KMH = 150
# Speeds above this count as speeding.
OVERSPEED_KMH = 80
# Fuel levels below this raise the low-fuel alarm.
LOW_FUEL_PCT = 15
# Events that take longer than this to arrive are assumed to be delayed by lack of coverage.
LATE_MINUTES = 5
# Map cells are coordinates rounded to this many decimal places, about 111 m of latitude.
CELL_DECIMAL_PLACES = 3
# Number of rows in top-N rankings.
TOP_N = 10
# Maximum gap between consecutive events for inferring what happened between them.
MAX_STEP_MINUTES = 5
# A gap longer than this ends a shift or an outage.
BREAK_MINUTES = 30
# Position changes shorter than this are treated as GPS noise, regardless of elapsed time.
GPS_JUMP_KM = 0.5
# A stationary vehicle that loses at least this much fuel in one step is flagged for review.
SUDDEN_DROP_PCT = 2
# Minimum fuel level increase that counts as a refill; smaller increases are sensor noise.
REFILL_PCT = 5
# A vehicle with no events for longer than this is considered to have lost its signal.
SILENCE_HOURS = 24
