"""Atomic publication of data directories through a commit log.

A failed overwrite loses the old data, and a failed append can leave partial output
behind. To avoid both, every write goes to a new directory, and a small commit file then
records which directories are current. Readers use the latest commit and never see a
write in progress. This module never deletes data; see :meth:`VersionedFolder.superseded`.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from barmill.sources.storage import HadoopFolder


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was published, so the job can be retried."""


@dataclass(frozen=True)
class Commit:
    """A published snapshot: its data directories and writer metadata (``notes``)."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder(HadoopFolder):
    """A directory whose contents are defined by its latest commit."""

    def head(self) -> Commit:
        """Return the latest commit, or version 0 if nothing has been published."""
        name = self.last_matching("_commits/*.json")
        return (
            Commit(**json.loads(self.read_text(f"_commits/{name}")))
            if name
            else Commit()
        )

    def new_name(self, after: Commit) -> str:
        """Return a unique directory name for the version that follows ``after``."""
        return f"v{after.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def publish(self, after: Commit, **changes: Any) -> None:
        """Commit ``changes`` on top of ``after``. Raises ``ConcurrentWriteError`` if another writer committed first."""
        commit = replace(after, version=after.version + 1, **changes)
        try:
            self.create_text(
                f"_commits/{commit.version:012d}.json", json.dumps(asdict(commit))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.uri} has moved past version {after.version}"
            ) from exc

    def current(self) -> list[str]:
        """Return the URIs of the published data directories."""
        return [self.path(name) for name in self.head().folders]

    def superseded(self) -> list[str]:
        """Return the URIs of superseded and orphaned directories, for a retention policy to expire."""
        head = self.head()
        partially_referenced = {name.partition("/")[0] for name in head.folders} - set(
            head.folders
        )
        version_dirs = [
            name
            for name in self.matching("v[0-9]*-*")
            if int(name[1:].partition("-")[0]) <= head.version
        ]
        partition_dirs = [
            f"{name}/{partition}"
            for name in version_dirs
            if name in partially_referenced
            for partition in self.matching(f"{name}/*=*")
        ]
        return [
            self.path(name)
            for name in sorted(
                {*version_dirs, *partition_dirs}
                - partially_referenced
                - set(head.folders)
            )
        ]
