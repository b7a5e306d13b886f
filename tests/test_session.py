"""Jobs in a new process, on a machine where nothing is configured."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
JOB = """
import sys
from quarry.plans.brazil import brazil_describe
from quarry.session import local_session
spark = local_session("2", 2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert brazil_describe(spark, sys.argv[1]).count() == 2
"""


def test_local_session_without_checkpoint_folder(data_root, tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-c", JOB, os.path.join(data_root, "sf0.001")], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
