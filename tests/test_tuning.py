import os
import subprocess
import sys
import textwrap

from crashlens.tuning import MB, recommended_settings


def test_partitions_follow_input_size():
    small = recommended_settings(10 * MB, 8)
    big = recommended_settings(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 * 1024 // 128


def test_rocksdb_state_store_runs_a_dedupe_stream(tmp_path):
    # A separate process, since the state store provider is fixed per session.
    script = textwrap.dedent(f"""
        from pyspark.sql import SparkSession
        from crashlens.tuning import recommended_settings
        conf = recommended_settings(1024, 2, streaming_state=True)
        spark = SparkSession.builder.master("local[2]").config(map=conf).config("spark.ui.enabled", "false").getOrCreate()
        spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int").write.parquet("{tmp_path}/in")
        s = spark.readStream.schema("k string, v int").parquet("{tmp_path}/in").dropDuplicates(["k"])
        q = (s.writeStream.format("parquet").option("path", "{tmp_path}/out")
             .option("checkpointLocation", "{tmp_path}/ck").trigger(availableNow=True).start())
        q.awaitTermination()
        print("ROWS", spark.read.parquet("{tmp_path}/out").count())
    """)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, cwd=repo)
    assert "ROWS 2" in out.stdout, out.stderr[-2000:]
