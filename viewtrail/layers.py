"""Names of the intermediate tables between the event bus and the star schema."""

BRONZE = "bronze_events"
CORRUPT_MESSAGES = "corrupt_messages"
INVALID_MESSAGES = "invalid_messages"
STREAM_DEAD_LETTERS = "dead_letter_stream"
DEAD_LETTERS = "dead_letter_events"
VALIDATED = "silver_validated_events"
DEDUPED = "silver_deduped_events"
DISPLACED = "silver_displaced_events"
FLAT_EVENTS = "silver_sessionized_events"
AWARE_EVENTS = "silver_sessionized_events_aware"
SESSIONS = "silver_sessions"
AWARE_SESSIONS = "silver_sessions_aware"
STREAKS = "silver_viewing_streaks"
SENSITIVITY = "sessionization_sensitivity"
LIVE_SESSIONS = "live_sessions"
IMPRESSION_OUTCOMES = "impression_outcomes"
LATE_EVENTS = "late_events"
