from datetime import date

from kerbside.files import HadoopPath
from kerbside.sinks.period_folders import overwrite_period_partitions
from tests.support.compare import collect_sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (10, 11, 12))


def test_rerun_overwrites_only_partitions_in_range_even_with_empty_input(
    spark, tmp_path
):
    def overwrite(rows, *date_range):
        df = spark.createDataFrame(rows, "day date, run int")
        return collect_sorted_rows(
            overwrite_period_partitions(
                df, HadoopPath(spark, str(tmp_path)), ["day"], *date_range
            )
        )

    overwrite([(MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1)])
    assert overwrite([(TUESDAY, 2)], TUESDAY, WEDNESDAY) == [(MONDAY, 1), (TUESDAY, 2)]
    assert overwrite([], MONDAY, MONDAY) == [(TUESDAY, 2)]
    assert overwrite([(WEDNESDAY, 3)], WEDNESDAY) == [(TUESDAY, 2), (WEDNESDAY, 3)]
