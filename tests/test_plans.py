"""Plan shapes that keep the jobs fast on a large archive: filters and column
pruning reach the Parquet scan, no distinct expansion, one shuffle to decode
slabs, and the fan-out of point series runs on the grid side."""

from __future__ import annotations

from basingrid.operators import climate, grid, quality, rainfall
from basingrid.sources import slabs
from basingrid.sources.tables import read_table


def _plan(df) -> str:
    """The physical plan with scan metadata (pushed filters, read schema) in full."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_cell_mean_reads_only_needed_columns(spark, data_dir):
    g = read_table(spark, f"{data_dir}/sf0.001", "grid_obs")
    plan = _plan(climate.mean_temperature(g))
    assert "EqualTo(variable,t2m)" in plan
    schema = plan[plan.index("ReadSchema"):].split("\n", 1)[0]
    assert "file_name" not in schema and "loaded_at" not in schema


def test_steps_are_shuffled_once(spark, data_dir):
    g = read_table(spark, f"{data_dir}/sf0.001", "grid_obs")
    steps = _plan(grid.step_values(grid.cell_rows(g)))
    assert steps.count("Exchange") == 1 and "collect_set" not in steps
    for job in (climate.mean_temperature, climate.total_precipitation, climate.cell_monthly_precipitation):
        assert _plan(job(g)).count("Exchange") == 2
    assert "collect_set" not in _plan(grid.unique_steps(g, "tp"))


def test_duplicate_report_has_no_distinct_expansion(spark, data_dir):
    g = read_table(spark, f"{data_dir}/sf0.001", "grid_obs")
    assert "Expand" not in _plan(quality.duplicate_keys(g))


def test_slab_decoding_shuffles_once_and_joins_nothing(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "hourly_slabs")
    plan = _plan(slabs.decode(raw))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def _grid_rows(spark):
    return spark.range(2000).selectExpr(
        "'a.nc' AS file_name", "element_at(array('tp', 'precipitation'), int(id % 2) + 1) AS variable",
        "timestamp_ntz'2019-01-01 00:00:00' + make_dt_interval(int(id div 20)) AS time", "float(50 + id div 2 % 10 / 10) AS lat",
        "float(-10) AS lon", "double(1) AS value", "timestamp_ntz'2021-01-01 00:00:00' AS loaded_at")


def _shuffles(df) -> int:
    return _plan(df).count("Exchange ")


def test_corrections_shuffle_the_steps_once(spark):
    assert _shuffles(rainfall.corrected_precipitation(_grid_rows(spark))) == 1


def test_daily_weather_shuffles_the_steps_once(spark):
    assert _shuffles(climate.daily_weather(grid.cell_rows(_grid_rows(spark)))) == 1
