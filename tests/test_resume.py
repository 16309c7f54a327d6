"""Jobs that go on where an earlier run stopped."""

from __future__ import annotations

import pytest

from mixwright.plans import sales
from mixwright.session import completed_stage, job_dir, run_fingerprint


def test_sales_job_resumes_after_a_stop(spark, sf01, monkeypatch):
    built = []
    real = sales.completed_stage

    def counted(spark, path, build):
        return real(spark, path, lambda: built.append(path.rsplit("/", 1)[1]) or build())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(sales, "completed_stage", counted)
    with monkeypatch.context() as broken:
        broken.setattr(sales, "fit_bounds", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            sales.sales_modelling_job(spark, sf01, seed=7)
    assert {"sales_clean", "features", "split"} <= set(built)
    built.clear()
    resumed = sales.sales_modelling_job(spark, sf01, seed=7)
    assert built == ["bounds", "train_capped", "model", "scored"]
    whole = sales.sales_modelling_job(spark, sf01, seed=7, run_id="whole")
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))


def test_changed_input_is_another_run(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.range(3).write.parquet(table)
    first = run_fingerprint(spark, [table], seed=1)
    assert first == run_fingerprint(spark, [table], seed=1) != run_fingerprint(spark, [table], seed=2)
    spark.range(1).write.mode("append").parquet(table)
    assert run_fingerprint(spark, [table], seed=1) != first


def test_unfinished_attempts_are_left_alone(spark):
    path = job_dir(spark, "attempts")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/0")
    assert completed_stage(spark, path, lambda: spark.range(2)).count() == 2
    assert completed_stage(spark, path, lambda: spark.range(5)).count() == 2
    assert spark.read.parquet(f"{path}/0").count() == 9
