"""Crash-safe replacement of a directory or some of its entries.

New data is staged in a sibling directory. A single rename commits it, and further renames swap it
with the old data. A crash before the commit leaves the directory unchanged. After a later crash,
:meth:`DirectorySwap.finish` completes the swap. Old data is archived, never deleted.
"""

import threading
import uuid
from dataclasses import dataclass
from functools import cached_property

from flagfall.sources.storage import Location

# Prevents threads in the same job from observing or finishing each other's in-progress swaps.
swap_lock = threading.RLock()


@dataclass(frozen=True)
class DirectorySwap:
    """Swaps data into ``live``, whose entries are ``depth`` levels deep. Not multi-process safe."""

    live: Location
    depth: int = 1

    @cached_property
    def workshop(self) -> Location:
        """The hidden sibling directory of ``live`` for staged and archived (``retired``) data."""
        return self.live.parent / f"_{self.live.name}"

    def new_draft(self) -> Location:
        """Return a unique staging location for new data."""
        return self.workshop / "drafts" / uuid.uuid4().hex

    def replace_all(self, staging_dir: Location) -> None:
        """Replace the entire live directory with ``staging_dir``."""
        self._commit(staging_dir, "next")

    def replace_entries(self, staging_dir: Location) -> None:
        """Replace live entries by name. An empty staged directory only archives the live entry."""
        self._commit(staging_dir, "next-entries")

    def is_unfinished(self) -> bool:
        with swap_lock:
            return any(
                (self.workshop / commit_name).exists()
                for commit_name in ("next", "next-entries")
            )

    def finish(self) -> None:
        """Complete the pending swap, if any."""
        pending_dir = self.workshop / "next"
        pending_entries_dir = self.workshop / "next-entries"
        archive_dir = self.workshop / "retired" / uuid.uuid4().hex
        with swap_lock:
            if pending_dir.exists():
                if self.live.exists():
                    self.live.rename_to(archive_dir)
                pending_dir.rename_to(self.live)
            elif pending_entries_dir.exists():
                self.live.make_folder()
                for name in pending_entries_dir.children(self.depth):
                    live_entry, pending_entry = (
                        self.live / name,
                        pending_entries_dir / name,
                    )
                    if live_entry.exists():
                        live_entry.rename_to(archive_dir / name)
                    if not pending_entry.is_empty_folder():
                        pending_entry.rename_to(live_entry)
                pending_entries_dir.rename_to(archive_dir / "_finished")

    def _commit(self, staging_dir: Location, commit_name: str) -> None:
        with swap_lock:
            self.finish()
            staging_dir.rename_to(self.workshop / commit_name)
            self.finish()
