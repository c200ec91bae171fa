"""Inactivity timeout rules that define session boundaries and session ids."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SessionRule:
    """A sessionization rule: a gap of more than ``timeout`` whole seconds ends a session.

    An activity-aware rule applies ``content_timeout`` between two content events instead, because
    clients send no events for long periods during playback.
    """

    timeout: int = 1800
    content_timeout: int | None = None

    def __post_init__(self) -> None:
        if min(self.timeouts) < 1:
            raise ValueError("a session timeout is at least one second")

    @property
    def is_aware(self) -> bool:
        return self.content_timeout is not None

    @property
    def timeouts(self) -> tuple[int, ...]:
        return (
            (self.timeout, self.content_timeout) if self.is_aware else (self.timeout,)
        )

    @property
    def suffix(self) -> str:
        """The suffix that distinguishes an activity-aware rule's column names and session ids."""
        return "_aware" if self.is_aware else ""

    @property
    def flag_column(self) -> str:
        return f"is_new_session{self.suffix}"

    @property
    def number_column(self) -> str:
        return f"session_number{self.suffix}"

    @property
    def id_column(self) -> str:
        return f"computed_session_id{self.suffix}"

    @property
    def label_columns(self) -> tuple[str, ...]:
        """The columns added to events when they are sessionized under this rule."""
        aware_cols = (
            ("is_content_continuation", "effective_timeout") if self.is_aware else ()
        )
        return (
            "gap_seconds",
            *aware_cols,
            self.flag_column,
            self.number_column,
            self.id_column,
        )

    def allowed_gap(self) -> Column:
        """Return each row's effective timeout, based on ``is_content_continuation``."""
        if not self.is_aware:
            return F.lit(self.timeout)
        is_continuation = F.col("is_content_continuation")
        return F.when(is_continuation, self.content_timeout).otherwise(self.timeout)

    def starts_session(self) -> Column:
        """Return 1 if ``gap_seconds`` is null or exceeds the row's timeout, otherwise 0."""
        return F.when(F.col("gap_seconds") <= self.allowed_gap(), 0).otherwise(1)

    def session_id(self, number_col: str) -> Column:
        """Return the session id: an MD5 hash of the user id, rule suffix and session number."""
        return F.md5(
            F.concat(
                "user_id", F.lit(f"{self.suffix}_"), F.col(number_col).cast("string")
            )
        )


FLAT_RULE = SessionRule(timeout=1800)
ACTIVITY_AWARE_RULE = SessionRule(timeout=1800, content_timeout=3600)
