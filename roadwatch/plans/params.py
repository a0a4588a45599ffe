"""Standard parameters of the recurring reports."""

# Speed radar: eastbound reports above 80 mph in segments 40-49, per 5 minutes.
RADAR_START_SEGMENT = 40
RADAR_END_SEGMENT = 49
RADAR_SPEED_LIMIT = 80
RADAR_WINDOW_SECONDS = 300

# Segment whose per-vehicle hourly averages are reported.
WATCHED_SEGMENT = 30

# Number of fastest vehicles ranked per expressway and hour.
TOP_K = 3

# Window length of the windowed report counts, in seconds.
COUNT_WINDOW_SECONDS = 600

# Allowed lateness for streams replaying a whole observed period (6 hours).
FULL_PERIOD_LATENESS_SECONDS = 21600
