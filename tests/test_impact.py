"""Where weather delays begin, on made-up flights."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.plans.impact import delay_origins


def test_ends_with_bad_weather(spark):
    day = "2024-01-01 "
    # The flight leaves A at 10:00, planned and real, and reaches the other airport at 12:00, an hour late.
    flights = spark.createDataFrame([(d, "A", d) for d in "BCDE"], "id_vuelo string, codigo_aeropuerto_origen string, codigo_aeropuerto_destino string")
    for name, at in (("salida_programada", "10:00"), ("salida_real", "10:00"), ("llegada_programada", "11:00"), ("llegada_real", "12:00")):
        flights = flights.withColumn(name, F.lit(f"{day}{at}:00").cast("timestamp"))
    seen = [("A", "09:00", False), ("A", "08:59", True), ("B", "12:00", True), ("C", "10:00", False), ("C", "12:01", True), ("D", "13:00", True)]
    readings = spark.createDataFrame([(a, f"{day}{t}:00", b) for a, t, b in seen], "airport_code string, at string, bad boolean")
    found = {r[0]: tuple(r)[1:] for r in delay_origins(flights, readings.withColumn("at", F.col("at").cast("timestamp"))).collect()}
    # All, here, elsewhere, both, neither, unknown.
    assert found == {"A": (4, 0, 1, 0, 1, 2), "B": (1, 1, 0, 0, 0, 0), "C": (1, 0, 0, 0, 1, 0), "D": (1, 0, 0, 0, 0, 1), "E": (1, 0, 0, 0, 0, 1)}
