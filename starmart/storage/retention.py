"""Find and vacuum data files left by superseded versions and uncommitted writes."""

from collections.abc import Sequence

from starmart.storage import files
from starmart.storage.snapshot import Snapshot


def find_unreferenced_files(
    latest: Snapshot, tables: Sequence[str], keep: int
) -> dict[str, int]:
    """Return ``{relative_path: size}`` for data files not referenced by the last ``keep`` versions."""
    if keep < 1:
        raise ValueError("At least one version has to be kept.")
    retained_snapshots = _load_versions(
        latest, range(latest.version - keep + 1, latest.version + 1)
    )
    referenced_paths = {
        path
        for snapshot in retained_snapshots
        for path in _get_data_files(snapshot, tables)
    }
    return {
        path: size
        for table in tables
        for write_id in files.list_names(latest.spark, f"{latest.path}/{table}")
        for name, size in files.get_file_sizes(
            latest.spark, f"{latest.path}/{table}/{write_id}"
        ).items()
        if (path := f"{table}/{write_id}/{name}") not in referenced_paths
    }


def vacuum_unreferenced_files(
    latest: Snapshot, tables: Sequence[str], keep: int
) -> int:
    """Delete unreferenced files written by this process and return the number of bytes freed.

    Files from other runs may belong to a load in progress, so they are skipped and must be expired
    externally. A version is marked as freed before its files are deleted, so it cannot be opened incomplete.
    """
    unreferenced_files = find_unreferenced_files(latest, tables, keep)
    deletable_files = {
        path: size
        for path, size in unreferenced_files.items()
        if files.was_written_by_this_process(f"{latest.path}/{path}")
    }
    for snapshot in _load_versions(latest, range(latest.version - keep + 1)):
        if deletable_files.keys() & _get_data_files(snapshot, tables):
            snapshot.mark_freed()
    for path in deletable_files:
        files.remove_written_file(latest.spark, f"{latest.path}/{path}")
    return sum(deletable_files.values())


def _load_versions(latest: Snapshot, versions: range) -> list[Snapshot]:
    readable_versions = [
        version for version in versions if version > 0 and not latest.is_freed(version)
    ]
    return [
        Snapshot(latest.spark, latest.path, version) for version in readable_versions
    ]


def _get_data_files(snapshot: Snapshot, tables: Sequence[str]) -> set[str]:
    return {
        path
        for table in tables
        if table in snapshot
        for path in snapshot.data_files(table)
    }
