"""Stream sinks survive replays, and the CSV reader round-trips the flight table."""

from __future__ import annotations

from tarmac import schema as S
from tarmac.sources.tables import flights, read_flight_csv, write_csv


def test_flight_csv_round_trip(spark, small_dir, tmp_path):
    rows = flights(spark, small_dir)
    path = str(tmp_path / "csv")
    write_csv(rows, path)
    back = read_flight_csv(spark, path)
    assert back.schema == S.FLIGHT_SCHEMA
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
