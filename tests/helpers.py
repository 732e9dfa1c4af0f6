"""Comparison helpers: Spark rows against DuckDB or plain-Python results."""

import datetime as dt

import duckdb

TABLES = ("swipe_history", "change_log", "doors", "events")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(norm(x) for x in r) for r in out), key=repr)


def kept_columns(spark, sample, monkeypatch, folder, job):
    """Columns of each DataFrame that ``job`` persists over the first messages of ``sample``."""
    log = spark.read.parquet(f"{sample}/change_log.parquet").where("log_offset < 60")
    log.write.parquet(f"{folder}/change_log.parquet")
    spark.read.parquet(f"{sample}/doors.parquet").write.parquet(f"{folder}/doors.parquet")
    kept, frame = [], type(log)
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(set(df.columns)) or persist(df, *level))
    job(spark, str(folder))
    return kept
