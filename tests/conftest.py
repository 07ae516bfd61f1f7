import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    state = tmp_path_factory.mktemp("state")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("visitwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(state))
        .config("spark.sql.warehouse.dir", str(state / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", repr(x)) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def duck_rows(sql: str, folder: str, tables=None):
    import duckdb

    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(folder) if f.endswith(".parquet")]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(folder, n + '.parquet')}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, expected_rows, columns=None):
    got = normalize([tuple(r) for r in df.collect()])
    exp = normalize(expected_rows)
    if columns is not None:
        assert list(df.columns) == list(columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"\n got {g}\n exp {e}"


def make_sources(spark, appointment=(), patient=(), patient_language=(), dim_patient=(), zips=(), panel=(), updates=()):
    """Sources built from rows given as dicts; missing columns are NULL."""
    from visitwise.schemas import SOURCE_SCHEMAS
    from visitwise.sources.tables import Sources

    def frame(name, rows):
        schema = SOURCE_SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        return spark.createDataFrame(data, schema)

    return Sources(
        appointment=frame("appointment", appointment),
        patient=frame("patient", patient),
        patient_language=frame("patient_language", patient_language),
        dim_patient=frame("dim_patient", dim_patient),
        population_zipcode_irs=frame("population_zipcode_irs", zips),
        provider_panel=frame("provider_panel", panel),
        appointment_updates=frame("appointment_updates", updates),
    )
