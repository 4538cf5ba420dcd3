"""Tests for loading CSV exports. All records, including the malformed ones, are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.jobs import load_order_files
from kerbside.plans.feeds import order_files
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at

HEADER = "order_id,last_updated,order_status,scheduled_time,amount,locality"
VALID_CSV_FIELDS = "2025-03-17 09:00:00.000001,5,2025-03-17 08:00:00,12.30"


@pytest.fixture
def load(spark, tmp_path):
    (tmp_path / "export").mkdir()

    def write_and_load(*lines: str):
        if lines:
            file_name = f"{len(list((tmp_path / 'export').iterdir()))}.csv"
            (tmp_path / "export" / file_name).write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
        return load_order_files(
            spark, str(tmp_path / "export"), str(tmp_path / "store")
        )

    return write_and_load


def test_text_fields_round_trip_unchanged(load):
    texts = [
        "",
        " ",
        " Old Town ",
        'say "hi", ok',
        '""',
        "a\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        "null",
        "Ü" * 27000,
    ]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    loaded_df = load(
        HEADER,
        *[
            f"{key},{VALID_CSV_FIELDS},{field}"
            for key, field in enumerate([*quoted, "", " bare "])
        ],
    )
    assert [row.locality for row in loaded_df.orderBy("order_id").collect()] == [
        *texts,
        None,
        " bare ",
    ]
    assert collect_sorted_rows(loaded_df.drop("order_id", "locality").distinct()) == [
        (at("09:00:00.000001"), 5, at("08:00"), Decimal("12.30"), "accepted")
    ]


def test_malformed_records_are_quarantined_with_raw_fields(spark, load, tmp_path):
    loaded_df = load(
        HEADER,
        "1,2025-03-17 09:00:00,5,0000-00-00 00:00:00,n/a,a",
        "2,2025-03-17 09:00:00,5,2025-03-17 08:00:00,n/a,b",
        f"three,{VALID_CSV_FIELDS},c",
        f"4,{VALID_CSV_FIELDS},d,surplus",
        f"5,{VALID_CSV_FIELDS},e",
    )
    assert collect_sorted_rows(loaded_df.select("locality", "order_id", "outcome")) == [
        ("a", 1, "bad_time"),
        ("b", 2, "bad_amount"),
        ("c", None, "bad_key"),
        ("d", 4, "bad_record"),
        ("e", 5, "accepted"),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "store/order_files/quarantine"))
    assert quarantine_df.where("order_id = '1'").first()[3:5] == (
        "0000-00-00 00:00:00",
        "n/a",
    )
    assert (tmp_path / "store/order_files/accepted/updated_date=2025-03-17").is_dir()


def test_files_are_loaded_exactly_once_after_failure_between_writes(load, monkeypatch):
    assert (
        load(HEADER, f"1,{VALID_CSV_FIELDS},a", f"1,{VALID_CSV_FIELDS},a").count() == 2
    )
    original_write = order_files.write_partitions

    def fail_on_quarantine_write(df, output_dir, partition_by):
        if output_dir.name == "quarantine":
            raise OSError("stopped by the test")
        original_write(df, output_dir, partition_by)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(order_files, "write_partitions", fail_on_quarantine_write)
        load(HEADER, f"2,{VALID_CSV_FIELDS},b", "3,,,,,")
    assert [load().count(), load().count()] == [4, 4]


def test_header_mismatch_fails_load(load):
    with pytest.raises(StreamingQueryException, match="header"):
        load(
            HEADER.replace("scheduled_time,amount", "amount,scheduled_time"),
            f"1,{VALID_CSV_FIELDS},a",
        )
