"""Table storage layout: one folder per write, named by write number, kind and label::

    orders_clean/00000001-replace-run-1/
    orders_clean/00000002-upsert-load-2024-01-29.rows-14200/

A write is committed once its folder contains Spark's ``_SUCCESS`` marker and has no leading
underscore, so in-progress and failed writes are never visible. Folders are never deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from packlane.sources import files

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
COMPACT = "compact"

_FOLDER_NAME = re.compile(r"_?(\d{8})-([a-z]+)-([\w.-]*)")


class Write(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str

    @property
    def hidden_folder(self) -> str:
        """The temporary path that hides uncommitted files from streaming readers."""
        parent, _, name = self.folder.rpartition("/")
        return f"{parent}/_{name.lstrip('_')}"


class WriteFolders:
    """Tracks the writes under ``path``. Commits are checked lazily and cached once confirmed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._complete: set[Write] = set()
        self._sizes: dict[Write, int] = {}

    def newest_first(
        self, predicate: Callable[[Write], bool] = lambda _: True
    ) -> Iterator[Write]:
        """Yield committed writes matching ``predicate``, from the newest to the last replace."""
        for write in reversed(self._attempts()):
            if (predicate(write) or write.kind == REPLACE) and self._is_complete(write):
                if predicate(write):
                    yield write
                if write.kind == REPLACE:
                    return

    def current(self) -> list[Write]:
        """Return the active writes, oldest first. A compaction supersedes all earlier writes."""
        active = []
        for write in self.newest_first():
            active.append(write)
            if write.kind == COMPACT:
                break
        return active[::-1]

    def last_change(self) -> Write | None:
        return next(self.newest_first(lambda write: write.kind != COMPACT), None)

    def changes_after(self, version: int) -> list[Write] | None:
        """Return the appends and upserts committed after ``version``.

        Return None if the table has since been replaced or a later write's folder was removed.
        """
        attempts = [write for write in self._attempts() if write.number > version]
        committed = list(filter(self._is_complete, attempts))
        has_gap = bool(attempts) and attempts[-1].number - version != len(attempts)
        if has_gap or any(write.kind == REPLACE for write in committed):
            return None
        return [write for write in committed if write.kind != COMPACT]

    def unused(self) -> list[Write]:
        """Return the replaced, compacted and failed writes that are no longer needed.

        Writes after the last commit are excluded because they may still be in progress. The latest
        append or upsert per label prefix, such as ``load-...``, is retained to track job progress.
        """
        retained = set(self.current())
        latest = max((write.number for write in retained), default=0)
        deltas = list(self.newest_first(lambda write: write.kind in (APPEND, UPSERT)))
        retained.update(
            {write.label.partition("-")[0]: write for write in deltas[::-1]}.values()
        )
        return [w for w in self._attempts() if w.number < latest and w not in retained]

    def next(self, kind: str, label: str) -> Write:
        """Return the next write, with a folder that no earlier attempt has used."""
        number = max((write.number for write in self._attempts()), default=0) + 1
        name = f"{number:08d}-{kind}-{label}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"A label may hold letters, digits, '.', '_' and '-': {label!r}"
            )
        return Write(number, kind, label, f"{self._path}/{name}")

    def size(self, writes: list[Write]) -> int:
        """Return the total size in bytes of the given committed ``writes``."""
        for write in set(writes) - set(self._sizes):
            self._sizes[write] = files.size(self._spark, write.folder)
        return sum(self._sizes[write] for write in writes)

    def _is_complete(self, write: Write) -> bool:
        needs_check = (
            write not in self._complete and write.folder != write.hidden_folder
        )
        if needs_check and files.exists(self._spark, f"{write.folder}/_SUCCESS"):
            self._complete.add(write)
        return write in self._complete

    def _attempts(self) -> list[Write]:
        matches = map(
            _FOLDER_NAME.fullmatch, files.list_folder(self._spark, self._path)
        )
        return sorted(
            Write(int(m[1]), m[2], m[3], f"{self._path}/{m[0]}") for m in matches if m
        )
