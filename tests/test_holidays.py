"""The rule-based holiday calendar reproduces the published calendar table."""

from panelcast.sources.holidays import public_holidays
from panelcast.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


def test_generated_calendar_equals_table(spark):
    table = read_table(spark, data_dir("sf0.001"), "holiday_calendar")
    generated = public_holidays(spark, 2018, 2026)
    assert_same_rows(rows_of_spark(generated), rows_of_spark(table), "holidays")
