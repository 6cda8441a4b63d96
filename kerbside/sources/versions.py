"""A table's version log. The latest version lists the active Parquet files."""

import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from kerbside.errors import TableError
from kerbside.schemas import Schema
from kerbside.sources.folder import Folder


class MicroBatch(NamedTuple):
    """A micro-batch identifier. A table applies each batch exactly once, even if it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. Version 0 means the table does not exist yet.

    Attributes:
        number: Sequential version number, starting at 1 with no gaps.
        schema: The declared table schema.
        paths: The active data directories and files.
        last_batches: The last committed micro-batch number for each stream.
        counts: For a merge, the number of rows inserted, updated, deleted and copied.
    """

    number: int = 0
    schema: Schema = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: MicroBatch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and batch.number <= self.last_batches.get(
            batch.stream, -1
        )


class VersionLog:
    """A commit log stored as a directory with one small JSON file per version."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._latest: TableVersion | None = None

    def latest(self) -> TableVersion:
        """Return the latest version.

        The directory is listed once; later calls only check for subsequent version files.
        """
        if self._latest is None:
            file_names = self._folder.names()
            self._latest = self._load(file_names[-1]) if file_names else TableVersion()
        while self._folder.contains(
            file_name := _format_file_name(self._latest.number + 1)
        ):
            self._latest = self._load(file_name)
        return self._latest

    def publish(self, version: TableVersion) -> None:
        """Commit a version, or raise ``TableError`` if its version number already exists."""
        try:
            self._folder.publish_text(
                _format_file_name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise TableError(
                f"another job published {error} meanwhile; run again"
            ) from error
        self._latest = version

    def _load(self, file_name: str) -> TableVersion:
        return TableVersion(**json.loads(self._folder.read_text(file_name)))


def _format_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
