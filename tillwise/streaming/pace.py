"""Trigger and batch size settings for streaming queries. These never affect the results."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TriggerConfig:
    """Streaming trigger settings. If ``every`` is unset, the query processes all available files and stops.

    With an interval such as ``"1 minute"``, the query polls for new files until it is stopped.
    """

    every: str | None = None
    files_per_batch: int = 1000

    @property
    def trigger(self) -> dict:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = TriggerConfig()
