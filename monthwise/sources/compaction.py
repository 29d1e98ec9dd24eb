"""On-demand compaction of the small files left by repeated appends. Row data is unchanged."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from monthwise.sources.warehouse import Release, Warehouse

TARGET_FILE_BYTES = 128 << 20


class CompactionResult(NamedTuple):
    """Data file counts on disk before and after compaction, and the obsolete folders that were not deleted."""

    files_before: int
    files_after: int
    obsolete: list[str]


def compact(
    warehouse: Warehouse, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the table's small files into files of about `target_bytes`, in a single commit.

    New readers always see the same rows, a failed run is safe to retry, and the release metadata that streams use
    to detect replayed batches is preserved. Afterwards some of the table's folders are obsolete: either superseded
    or orphaned by a failed run. Those written by this application are deleted, so earlier releases of the table can
    no longer be read. Folders written by other runs are never deleted; they are returned for their owner to clean up.
    """
    draft = warehouse.draft()
    files_before = count_data_files(warehouse, table)
    for parts, n_files in (
        merges := list(_plan_merges(warehouse, draft, table, target_bytes))
    ):
        draft.merge(table, parts, n_files)
    current = draft.commit() if merges else warehouse.current()

    table_path = f"data/{table}"
    referenced = {
        _relative_path(warehouse, folder).split("/")[2]
        for folder in current.folders(table).values()
    }
    unreferenced = [
        f"{table_path}/{name}"
        for name in sorted(warehouse.root.entries(table_path).keys() - referenced)
    ]
    obsolete = [
        warehouse.root.child(folder)
        for folder in unreferenced
        if not warehouse.root.discard(folder)
    ]
    return CompactionResult(files_before, count_data_files(warehouse, table), obsolete)


def count_data_files(warehouse: Warehouse, table: str) -> int:
    """Count a table's data files, including superseded and uncommitted ones."""
    return len(warehouse.root.file_sizes(f"data/{table}"))


def _relative_path(warehouse: Warehouse, folder: str) -> str:
    return folder.removeprefix(warehouse.root.child(""))


def _plan_merges(
    warehouse: Warehouse, release: Release, table: str, target_bytes: int
) -> Iterator[tuple[list[str], int]]:
    """Yield each group of partitions that has too many files for its size, with its target file count."""
    sizes = {
        part: warehouse.root.file_sizes(_relative_path(warehouse, uri))
        for part, uri in release.folders(table).items()
    }
    groups = [[part] for part in sizes]
    if release.is_appended(table):
        sorted_parts = sorted(sizes, key=lambda part: int(part.partition("..")[0]))
        runs = groupby(
            sorted_parts,
            key=lambda part: 2 * sum(sizes[part]) < target_bytes * len(sizes[part]),
        )
        groups = [list(parts) for has_small_files, parts in runs if has_small_files]
    for parts in groups:
        file_sizes = [size for part in parts for size in sizes[part]]
        if len(file_sizes) > (n_files := sum(file_sizes) // target_bytes + 1):
            yield parts, n_files
