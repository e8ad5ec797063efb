import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
spark.sparkContext.setCheckpointDir({ckpt!r})
from circulation.plans.streams import stream_availability
print("ROWS", stream_availability(spark, {root!r}, out={out!r}).count())
spark.stop()
"""


def test_python_workers_need_no_installed_package():
    # The package is on the driver's path only; Python workers start elsewhere.
    tmp = tempfile.mkdtemp(prefix="workers-")
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    code = SCRIPT.format(repo=REPO, ckpt=os.path.join(tmp, "ckpt"), root=root, out=os.path.join(tmp, "run"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    res = subprocess.run([sys.executable, "-c", code], cwd=tmp, env=env, capture_output=True, text=True, timeout=600)
    assert "ROWS" in res.stdout, res.stderr[-2000:]
    assert int(res.stdout.split("ROWS")[1].split()[0]) > 0
