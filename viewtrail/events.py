"""Field names, event types and subscription tiers used in the event feed."""

# Fields that clients send with every event, all as strings.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "event_timestamp",
    "device_type",
    "app_version",
    "properties",
)

# The event types that clients may send.
EVENT_TYPES = (
    "page_view",
    "search",
    "content_play",
    "content_pause",
    "content_resume",
    "content_complete",
    "content_abandon",
    "ad_impression",
    "ad_click",
    "conversion",
    "add_to_watchlist",
    "subscription_change",
)

CONTENT_TYPES = tuple(name for name in EVENT_TYPES if name.startswith("content_"))
ENGAGEMENT_TYPES = ("content_play", "content_complete", "content_abandon")
AD_TYPES = ("ad_impression", "ad_click", "conversion")

SUBSCRIPTION_TIERS = ("free", "basic", "premium")
