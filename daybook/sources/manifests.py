"""Manifests that track the files in each table partition, such as a month of activities.

Every commit includes one small metadata file. It contains the new manifest of each modified
partition and, for every other partition, the path of the commit that holds its manifest. A job
can therefore locate its partitions' files without listing or opening any others, and manifests
are published by the same rename as the data they describe.
"""

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from daybook.sources.files import Folder

_MANIFEST_FILE = "_manifests.json"


class FileSet(NamedTuple):
    """The immutable files written by one commit for one change type and partition."""

    batch: int
    change: str
    part: int
    rows: int
    files: int
    size: int
    most_rows_in_a_file: int

    @property
    def path(self) -> str:
        """The folder containing these files, relative to the table root."""
        return f"batch={self.batch}/change={self.change}/part={self.part}"

    @property
    def replaces_rows(self) -> bool:
        """Whether these files supersede rows with the same keys in earlier batches."""
        return self.change in ("update", "delete")


class Manifest(NamedTuple):
    """A partition's live files, oldest first, and the batch that holds its summary."""

    file_sets: tuple[FileSet, ...]
    summary_batch: int

    @property
    def batches(self) -> int:
        """The number of batches scanned when reading the partition."""
        return len({file_set.batch for file_set in self.file_sets})

    @property
    def files(self) -> int:
        """The number of files scanned when reading the partition."""
        return sum(file_set.files for file_set in self.file_sets)

    @property
    def rows(self) -> int | None:
        """The live row count, or ``None`` between a merge and the next compaction."""
        return (
            None
            if self.has_merges
            else sum(file_set.rows for file_set in self.file_sets)
        )

    @property
    def has_merges(self) -> bool:
        """Whether reads must filter out superseded or deleted rows."""
        return any(file_set.replaces_rows for file_set in self.file_sets)


class Version:
    """The table at ``root`` as of the commit at ``commit_path``; empty if that is ``None``."""

    def __init__(self, root: Folder, commit_path: str | None):
        self._root, self._commits = root, {}
        commit_paths = self._commit(commit_path)["places"] if commit_path else {}
        self._places = {int(part): path for part, path in commit_paths.items()}

    def manifests(self, parts: Iterable[int] | None = None) -> dict[int, Manifest]:
        """Return the manifests of partitions that have files, optionally limited to ``parts``."""
        selected_parts = (
            self._places.keys() if parts is None else self._places.keys() & set(parts)
        )
        manifests = {}
        for part in sorted(selected_parts):
            raw_manifest = self._commit(self._places[part])["manifests"][str(part)]
            file_sets = tuple(FileSet(**entry) for entry in raw_manifest["file_sets"])
            manifests[part] = Manifest(file_sets, raw_manifest["summary_batch"])
        return manifests

    def write_successor(
        self, staging: Folder, commit_path: str, updated: Mapping[int, Manifest]
    ) -> None:
        """Write the next version's metadata to ``staging``, to be moved to ``commit_path``.

        A partition whose new manifest has no files is dropped from the table.
        """
        manifests = {
            part: {
                "file_sets": [file_set._asdict() for file_set in file_sets],
                "summary_batch": batch,
            }
            for part, (file_sets, batch) in updated.items()
            if file_sets
        }
        unchanged_paths = {
            part: path for part, path in self._places.items() if part not in updated
        }
        commit_paths = unchanged_paths | dict.fromkeys(manifests, commit_path)
        staging.write_text(
            _MANIFEST_FILE, json.dumps({"places": commit_paths, "manifests": manifests})
        )

    def is_empty(self) -> bool:
        """Return whether this version has no data files."""
        return not self._places

    def _commit(self, path: str) -> dict:
        if path not in self._commits:
            self._commits[path] = json.loads(
                self._root.read_text(f"{path}/{_MANIFEST_FILE}")
            )
        return self._commits[path]
