"""A crash-recoverable commit protocol for replacing a table's files.

New files are written once, to a staging directory that readers skip. A manifest of the moves is saved before any file
is moved, so the next job can complete an interrupted commit. Replaced files are archived, never deleted.
"""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farelake.session import run_concurrently
from farelake.sources import storage

log = logging.getLogger(__name__)

RETIRED_DIR = "_retired"
_PENDING = "_pending"
_MOVES = "moves.json"
_READY = "ready"
_DONE = "done"


class Swap:
    """A single change to the table in `table_dir`. All paths passed to its methods are relative to that directory."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark, self._folder = spark, table_dir
        self._pending = storage.ManagedFolder(spark, storage.join(table_dir, _PENDING))
        self._name = self._pending.path.rpartition("/")[2]
        self._outgoing: list[tuple[str, str]] = []
        self._incoming: list[tuple[str, str]] = []
        self.new_files = storage.join(self._pending.path, "files")

    def retire(self, path: str, to: str | None = None) -> None:
        """Schedule a file or directory to be moved out of the table, by default into `_retired`."""
        self._outgoing.append((path, to or storage.join(RETIRED_DIR, self._name, path)))

    def publish(self, path: str) -> None:
        """Schedule a file or directory under `new_files` to be moved to the same relative path in the table."""
        self._incoming.append((storage.join(_PENDING, self._name, "files", path), path))

    def commit(self) -> None:
        """Write the manifest, apply the scheduled moves and delete the staging directory."""
        manifest = json.dumps([self._outgoing, self._incoming])
        storage.write_text(
            self._spark, storage.join(self._pending.path, _MOVES), manifest
        )
        storage.write_text(self._spark, storage.join(self._pending.path, _READY), "")
        _apply_moves(self._spark, self._folder, self._pending.path)
        self._pending.discard(_READY)
        self._pending.discard()


def list_pending_swaps(spark: SparkSession, table_dir: str) -> list[str]:
    """List the swaps in `table_dir` that have started committing but not finished."""
    started = [
        path.removesuffix(f"/{_READY}")
        for path in storage.find_paths(spark, table_dir, f"{_PENDING}/*/{_READY}")
    ]
    return [
        swap_dir
        for swap_dir in started
        if not storage.exists(spark, storage.join(swap_dir, _DONE))
    ]


def recover_swaps(spark: SparkSession, table_dir: str) -> None:
    """Apply the remaining moves of any interrupted swaps."""
    for swap_dir in list_pending_swaps(spark, table_dir):
        _apply_moves(spark, table_dir, swap_dir)
        storage.write_text(spark, storage.join(swap_dir, _DONE), "")
        log.warning(
            "Finished an interrupted change of %s; %s is no longer needed",
            table_dir,
            swap_dir,
        )


def _apply_moves(spark: SparkSession, table_dir: str, swap_dir: str) -> None:
    def apply_move(move: Sequence[str]) -> None:
        source, target = (storage.join(table_dir, path) for path in move)
        if not storage.exists(spark, target):
            storage.move(spark, source, target)

    for moves in json.loads(storage.read_text(spark, storage.join(swap_dir, _MOVES))):
        run_concurrently(spark, apply_move, moves)
