import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUTS = ["song_catalog", "listen_log", "log_lines", "catalog_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-test-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("starmart.output.dir", os.path.join(scratch, "out"))
    yield session
    session.stop()


def duck_for(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(root: str, sql: str):
    """Run reference SQL; dates stay dates, as Spark returns them."""
    rel = duck_for(root).sql(sql)
    if hasattr(rel, "to_arrow_table"):
        table = rel.to_arrow_table()
    elif hasattr(rel, "fetch_arrow_table"):
        table = rel.fetch_arrow_table()
    else:
        table = rel.arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return table.to_pandas(date_as_object=True)


@pytest.fixture(autouse=True)
def fresh_output(request, tmp_path):
    """Every test writes its tables under its own folder."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").conf.set("starmart.output.dir", str(tmp_path / "out"))
    yield
