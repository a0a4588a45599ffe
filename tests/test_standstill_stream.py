"""Standstill alerts over a stream that stops and starts again."""

import duckdb
from pyspark.sql import functions as F

from compare import rows_of, spark_rows
from roadwatch.sources.tables import read_table, table_path
from roadwatch.streaming.runner import run_available
from roadwatch.streaming.standstill import STOPPED_VEHICLE_ALERTS_SQL, arrival_stream, stopped_vehicle_alerts


def test_alerts_equal_the_whole_table_across_a_restart(spark, small_dir, scratch):
    reports = read_table(spark, small_dir, "incident_reports")
    middle = reports.agg(F.percentile_approx("arrival_seq", 0.5)).first()[0]
    for part in (reports.where(F.col("arrival_seq") <= middle), reports.where(F.col("arrival_seq") > middle)):
        part.write.mode("append").parquet(f"{scratch}/in")
        run_available(stopped_vehicle_alerts(arrival_stream(spark, f"{scratch}/in")), f"{scratch}/out", f"{scratch}/state")
    columns, got = spark_rows(spark.read.parquet(f"{scratch}/out"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incident_reports AS FROM read_parquet('{table_path(small_dir, 'incident_reports')}')")
    assert got and got == rows_of(con.execute(STOPPED_VEHICLE_ALERTS_SQL).df(), columns)


def test_places_between_and_repeats(spark, scratch):
    # Made-up reports of one vehicle: (time, pos), in order of arrival.
    seen = [(1, 5), (2, 5), (2, 5), (3, 5), (1, 9), (4, None), (5, 5), (6, 5), (7, 8), (8, 5), (9, 5), (10, 5), (11, 5)]
    rows = [(i, i, t, 1, 0, 0, 1, 0, 0, pos) for i, (t, pos) in enumerate(seen)]
    from roadwatch.streaming.standstill import ARRIVAL_SCHEMA
    spark.createDataFrame(rows, ARRIVAL_SCHEMA).write.parquet(f"{scratch}/in")
    run_available(stopped_vehicle_alerts(arrival_stream(spark, f"{scratch}/in")), f"{scratch}/out", f"{scratch}/state")
    assert sorted((r.arrival_seq, r.since) for r in spark.read.parquet(f"{scratch}/out").collect()) == [(6, 1), (12, 8)]
