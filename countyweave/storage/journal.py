"""A durable log of refresh progress."""

from countyweave.storage import paths
from countyweave.storage.store import TableStore


class Journal:
    """An event log stored as empty marker files named ``<run>.<event>.<subject>``, so each write is atomic.

    A refresh starts with a ``begin`` event, may be resumed by later runs and finishes with an ``end`` event.
    """

    def __init__(self, store: TableStore):
        self.spark = store.spark
        self.folder = store.path("_journal")
        entries = [
            name.split(".", 2) for name in paths.list_names(self.spark, self.folder)
        ]
        self._events = [(int(run), event, subject) for run, event, subject in entries]
        self.run = 1 + max((run for run, _, _ in self._events), default=0)

    def begin_or_resume(self, fingerprint: str) -> None:
        """Resume the latest refresh if it is incomplete and has the same fingerprint, otherwise begin a new one."""
        event_to_subject = {
            event: subject for _, event, subject in self._latest_refresh()
        }
        is_resumable = (
            event_to_subject.get("begin") == fingerprint
            and "end" not in event_to_subject
        )
        self._record("resume" if is_resumable else "begin", fingerprint)

    def finish_task(self, task: str) -> None:
        """Record that all of a task's tables have been written."""
        self._record("done", task)

    def end(self) -> None:
        """Mark the refresh as no longer resumable, because it is complete or its tables are being replaced."""
        self._record("end", "refresh")

    def finished_tasks(self) -> dict[str, int]:
        """Map each finished task of the latest refresh to the run that completed it."""
        return {
            subject: run
            for run, event, subject in self._latest_refresh()
            if event == "done"
        }

    def _latest_refresh(self) -> list[tuple[int, str, str]]:
        first_run = max(
            (run for run, event, _ in self._events if event == "begin"), default=0
        )
        return [entry for entry in self._events if entry[0] >= first_run]

    def _record(self, event: str, subject: str) -> None:
        paths.create_marker(
            self.spark, f"{self.folder}/{self.run:06d}.{event}.{subject}"
        )
        self._events.append((self.run, event, subject))
