"""Tests for warehouse maintenance: load approval, vacuuming old loads, line recovery and customer erasure."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col
from starmart.functions.date_spellings import DATE_PARSERS, parse_first_matching_format
from starmart.session import create_local_dataframe
from starmart.storage.retention import (
    vacuum_unreferenced_files,
    find_unreferenced_files,
)
from starmart.storage.snapshot import Snapshot

DATE_PARSING_CASES = {
    " 31/1/2024T17:05\t": (datetime(2024, 1, 31, 17, 5), "day_first"),
    "2/29/24": (datetime(2024, 2, 29), "short_year"),
    "12/1/99 8:26:05": (datetime(2099, 12, 1, 8, 26, 5), "short_year"),
    "3/31/2024 1:30 AM": (datetime(2024, 3, 31, 1, 30), "am_pm"),
    "1/5/2024 12:00:01 AM": (datetime(2024, 1, 5, 0, 0, 1), "am_pm"),
    "1/5/2024 12:30 PM": (datetime(2024, 1, 5, 12, 30), "am_pm"),
    "1/5/2024 05:30 PM ": (datetime(2024, 1, 5, 17, 30), "am_pm"),
    "45296": (datetime(2024, 1, 5), "serial"),
    "45296.00015625": (datetime(2024, 1, 5, 0, 0, 14), "serial"),
    "45296.999999": (datetime(2024, 1, 6), "serial"),
    **dict.fromkeys(
        [None, "", "2/29/23", "1/5/202", "31/2/2024", "45296.", "4529", "452960"]
    ),
    **dict.fromkeys(
        [
            "1/5/2024 0:30 AM",
            "1/5/2024 13:30 PM",
            "1/5/2024 5:30 pm",
            "2024-01-05 5:30 PM",
        ]
    ),
}


def test_dates_are_parsed_with_first_matching_format(spark):
    input_df = create_local_dataframe(spark, zip(DATE_PARSING_CASES), "text string")
    assert (
        dict(
            input_df.select(
                "text", parse_first_matching_format(col("text"), DATE_PARSERS)
            ).collect()
        )
        == DATE_PARSING_CASES
    )
    with pytest.raises(ValueError, match="roman"):
        parse_first_matching_format(col("text"), ["roman"])


def test_vacuum_deletes_only_unreferenced_managed_files(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    for write in (snapshot.replace, snapshot.replace, snapshot.append):
        write("t", spark.range(1).coalesce(1))
        snapshot.publish()
    Snapshot(spark, snapshot.path).replace("t", spark.range(1).coalesce(1))
    spark.range(1).coalesce(1).write.parquet(f"{snapshot.path}/t/foreign")
    (first_version_file,) = Snapshot(spark, snapshot.path, 1).data_files("t")
    note_file = (tmp_path / first_version_file).with_name("note.txt")
    note_file.write_text("not the library's")

    unreferenced_files = find_unreferenced_files(snapshot, ["t"], keep=1)
    (unmanaged_file,) = [path for path in unreferenced_files if "foreign" in path]
    assert len(unreferenced_files) == 3 and first_version_file in unreferenced_files
    assert [vacuum_unreferenced_files(snapshot, ["t"], keep=1) for _ in range(2)] == [
        sum(unreferenced_files.values()) - unreferenced_files[unmanaged_file],
        0,
    ]
    assert (
        list(find_unreferenced_files(snapshot, ["t"], keep=3)) == [unmanaged_file]
        and note_file.exists()
    )
    assert [
        Snapshot(spark, snapshot.path, version).read("t").count() for version in (2, 3)
    ] == [1, 2]
    with pytest.raises(FileNotFoundError, match="freed"):
        Snapshot(spark, snapshot.path, 1)
    with pytest.raises(ValueError, match="At least one"):
        vacuum_unreferenced_files(snapshot, ["t"], keep=0)
