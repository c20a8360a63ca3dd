"""The command line runs a job in its own process and writes the result."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run([sys.executable, "-m", "tidemill", "--master", "local[2]", *args],
                          env=env, capture_output=True, text=True, timeout=600)


def test_cli_job_and_baskets(spark, data_dir, workdir):
    lake = os.path.join(data_dir, "sf0.001")
    done = _run("job", "materials_per_order", lake, os.path.join(workdir, "mpo"))
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(os.path.join(workdir, "mpo")).columns == ["prodorder", "n_materials", "n_postings"]
    done = _run("baskets", lake, os.path.join(workdir, "b"), "--k", "5")
    assert done.returncode == 0, done.stderr[-2000:]
    top = spark.read.json(os.path.join(workdir, "b", "top")).collect()
    assert len(top) == 5 and [r.basket_rank for r in sorted(top, key=lambda r: r.basket_rank)] == [1, 2, 3, 4, 5]
