"""Delivered CSV files into keyed tables."""

from __future__ import annotations

from tarmac.plans import feeds, loads
from tarmac.schemas import FILE_COLUMNS
from tarmac.session import new_location


def test_later_delivery_updates_the_same_table(spark, tmp_path):
    header = "flight_id,origin_airport,dest_airport,airline,flight_date,scheduled_departure,actual_departure,scheduled_arrival,actual_arrival,departure_delay_min,arrival_delay_min,delay_cause"
    target = new_location(spark, "samples")
    for delivery, lines in ((1, ["F1,,,AA,2023-01-01,,,,,5,6,", "F2,,,AA,2023-01-01,,,,,1,1,"]), (2, ["F1,,,AA,2023-01-01,,,,,7,12.99999999999,"])):
        (tmp_path / f"{delivery}.csv").write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
        report = loads.load_csv_file(spark, str(tmp_path / f"{delivery}.csv"), feeds.SAMPLES, delivery, target)
        assert report.rows_stored == 2
    got = loads.keyed_table(spark, feeds.SAMPLES, target).read()
    assert {r["id_vuelo"]: (r["retraso_salida"], r["retraso_llegada"]) for r in got.collect()} == {"F1": (7, 12), "F2": (1, 1)}
    assert spark.read.parquet(target + "_reports").count() == 2


def station_file(path, station, rows, reverse):
    """A station file of 126 columns; the values of unused ones are made up."""
    names = FILE_COLUMNS["stations"] + [f"Unused{i}" for i in range(126 - len(FILE_COLUMNS["stations"]))]
    names = names[::-1] if reverse else names
    lines = [",".join(names)]
    for time, temperature in rows:
        values = {"STATION": station, "DATE": time, "NAME": '"TOWN, XX"', "HourlyDryBulbTemperature": temperature}
        lines += [",".join(values.get(n, "") for n in names), ""]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_station_folders_update_one_table(spark, tmp_path):
    hour = "2023-01-01T{:02d}:00:00".format
    old, new = tmp_path / "old" / "stations", tmp_path / "new" / "stations"
    old.mkdir(parents=True)
    new.mkdir(parents=True)
    station_file(old / "LCD_1_2022.csv", "1", [(hour(0), "40"), (hour(1), "41"), (hour(1), "42"), ("no time", "1")], False)
    station_file(old / "LCD_2_2023.csv", "2", [(hour(0), "50s")], True)
    station_file(new / "LCD_2_2023.csv", "2", [(hour(0), "51"), (hour(5), "52")], True)
    target = new_location(spark, "delivered")

    def changes():
        report = loads.load_csv_deliveries(spark, str(tmp_path), ["old", "new"], target).where("target = 'stations'")
        return {r["delivery"]: tuple(r)[2:] for r in report.collect()}

    # Read, valid, set aside, added, replaced, stored afterwards.
    assert changes() == {"old": (5, 4, 0, 3, 0, 3), "new": (2, 2, 0, 1, 1, 4)}
    stored = {(r["estacion_m"], r["fecha_medicion"].hour): (r["nombre_estacion_m"], r["temp_ambiente"])
              for r in loads.keyed_table(spark, feeds.STATIONS, f"{target}/stations").read().collect()}
    assert stored == {("1", 0): ("TOWN, XX", 40), ("1", 1): ("TOWN, XX", 42), ("2", 0): ("TOWN, XX", 51), ("2", 5): ("TOWN, XX", 52)}
    assert changes() == {"old": (5, 4, 0, 0, 0, 4), "new": (2, 2, 0, 0, 0, 4)}


def test_later_file_of_a_delivery_wins(spark, tmp_path):
    names = FILE_COLUMNS["samples"]
    folder = tmp_path / "new" / "samples"
    folder.mkdir(parents=True)
    # The first file is longer, so that its last line begins further from the start.
    for part, delays in enumerate(([5, 6, 7], [8])):
        lines = [",".join({"flight_id": "F1", "flight_date": "2023-01-01", "arrival_delay_min": str(d)}.get(n, "") for n in names) for d in delays]
        (folder / f"samples-{part}.csv").write_text("\n".join([",".join(names), *lines]) + "\n", encoding="utf-8")
    table, _ = loads.load_csv_folder(spark, str(folder), feeds.SAMPLES, 0)
    assert [r["retraso_llegada"] for r in table.read().collect()] == [8]
