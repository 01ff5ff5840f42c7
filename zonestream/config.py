"""Service settings that decide query results.

These are the defaults of the geofencing service; every operator that uses one
takes it as a keyword argument, so a caller can override it per job.
"""

# A position older than this at arrival is dropped as stale (exactly 10 s is kept).
MAX_AGE_US = 10_000_000

# Minimum spacing of location events sent per device, in milliseconds.
THROTTLE_INTERVAL_MS = 200

# Time zone in which devices write naive (zone-less) timestamps.
DEVICE_TIME_ZONE = "Europe/Kyiv"

# Largest number of locations framed into one ingest message.
MESSAGE_BATCH_SIZE = 500

# Client list length of recent alerts per user.
RECENT_ALERTS = 30

# Map view for a user without zones, and the zoom levels used.
DEFAULT_VIEW_LATITUDE = 46.4825
DEFAULT_VIEW_LONGITUDE = 30.7233
DEFAULT_VIEW_ZOOM = 11
ZONE_VIEW_ZOOM = 12

# Zone body limits.
ZONE_NAME_MAX = 255
ZONE_RADIUS_MIN = 1.00
ZONE_RADIUS_MAX = 50000.00
ZONE_RADIUS_DEFAULT = 500
USER_ID_MAX = 128

# Device id length limits.
DEVICE_ID_MAX = 100
