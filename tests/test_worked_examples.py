"""Small hand-made inputs with the rows that each job must give for them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from plantwatch import schemas
from plantwatch.functions import cleaning as C
from plantwatch.plans import  models, quality
from plantwatch.plans.layers import enrich_readings, silver_equipment
from plantwatch.sources.tables import export_csv, overwrite_table, scan_table

DAY = dt.date(2024, 3, 1)


def fact_rows(spark, rows):
    """``rows`` of (sensor, asset, level, day after the first)."""
    dated = [(s, a, None, None, level, dt.datetime.combine(DAY + dt.timedelta(days=d), dt.time(8)), DAY + dt.timedelta(days=d)) for s, a, level, d in rows]
    return spark.createDataFrame(dated, schemas.GOLD_FACT_SENSOR_LOG)


def test_json_must_end_with_its_value(spark):
    # made-up equipment lines, some with text behind the object
    good = ['{"equipment_id": 1, "name": "a", "group_name": "g"}', ' {"equipment_id": 2} ']
    bad = ['{"equipment_id": 3} trailing', '{"equipment_id": 4}]', '{"equipment_id": 5}}', '{"equipment_id": 6},{"equipment_id": 7}', '{"equipment_id": 8}, "b": 1', "[1]", "{"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    assert sorted(r["equipment_id"] or 0 for r in silver_equipment(lines).collect()) == [0] * len(bad) + [1, 2]
    arrays = spark.createDataFrame([("[1, 2]",), ("[1] x",), ("[]",), ("[1]]",)], "t string")
    assert [r[0] for r in arrays.select(C.json_elements("t").isNotNull()).collect()] == [True, False, True, False]


def test_long_chain_of_equipment_is_one_component(spark):
    chain = spark.range(300).selectExpr("explode(array(struct(id AS equipment_id, id AS sensor_id), struct(id + 1 AS equipment_id, id AS sensor_id))) AS e").select("e.*")
    got = quality.equipment_components(chain).collect()
    assert len(got) == 301 and {(r["component"], r["size"]) for r in got} == {(0, 301)}


def test_misdated_line_leaves_forecasts_alone(spark):
    bridge = spark.createDataFrame([(k, k) for k in (1, 2, 3)], "equipment_id long, sensor_id long")

    def forecasts(rows):
        """From ``rows`` of (file day, sensor, level, line date), days counted from the first."""
        lines = [(f"{d}.log", dt.datetime.combine(DAY, dt.time()) + dt.timedelta(days=d + 1), f"[{date} 8:0:0]\t{level}\tsensor[{s}]:\tt\t1, v\t1)") for d, s, level, date in rows]
        readings = models.well_dated_readings(spark.createDataFrame(lines, schemas.SENSOR_LOG_LINES))
        return {r["asset_id"]: tuple(r) for r in models.forecast_next_day(enrich_readings(readings, bridge)).collect()}

    def on(day: int) -> str:
        return (DAY + dt.timedelta(days=day)).isoformat()

    rows = [(d, 1, "ERROR", on(d)) for d in range(10) for _ in range(5)] + [(3, 2, "INFO", on(3))]
    usual = forecasts(rows)
    assert forecasts(rows + [(4, 3, "ERROR", "2099-01-01"), (5, 3, "ERROR", "2001-01-01"), (40, 3, "ERROR", "2098-01-01")]) == usual
    assert usual[1][2] == 5.0 and usual[2][2] == 0.0
    # days after a pause of months count like any other
    later = forecasts(rows + [(d, 1, "ERROR", on(d)) for d in range(120, 125)])
    assert later[1][1] == DAY + dt.timedelta(days=125) and later[1][3] == 55 / 125
    assert models.forecast_next_day(fact_rows(spark, [])).count() == 0


def test_large_readings_are_clustered(spark):
    rows = [(float(t), float(v), "INFO") for t in range(10) for v in range(10)] + [(2_000_000.0, 1.0, "ERROR")]
    got = models.cluster_readings(spark.createDataFrame(rows, "temperature double, vibration double, log_type string"), k=2).collect()
    assert sum(r["readings"] for r in got) == 101 and max(r["temp_max"] for r in got) == 2_000_000


def test_empty_and_undated_facts_survive_a_round_trip(spark, scratch):
    undated = fact_rows(spark, [(1, 1, "INFO", 0)]).withColumn("log_date", F.lit(None).cast("date"))
    for name, fact in (("none", fact_rows(spark, [])), ("undated", undated)):
        path = os.path.join(scratch, name)
        overwrite_table(fact, path, schemas.GOLD_FACT_SENSOR_LOG, ("log_date",))
        assert sorted(map(str, scan_table(spark, path, schemas.GOLD_FACT_SENSOR_LOG).select(*fact.columns).collect())) == sorted(map(str, fact.collect()))


def test_csv_export_keeps_texts(spark, scratch):
    rows = [(1, " padded "), (2, ""), (3, None), (4, 'a "b", c')]
    export_csv(spark.createDataFrame(rows, "id int, name string").repartition(3), os.path.join(scratch, "csv"), ["id"])
    (part,) = [f for f in os.listdir(os.path.join(scratch, "csv")) if f.endswith(".csv")]
    with open(os.path.join(scratch, "csv", part), encoding="utf-8") as f:
        assert f.read().splitlines()[:4] == ["id,name", "1, padded ", '2,""', "3,"]
