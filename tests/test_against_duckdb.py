"""Each job with a DuckDB statement of its result is compared with it."""

from datetime import timezone

import pytest

from tests.compare import assert_frames_equal, duck
from tickwright.plans import queries, sql
from tickwright.operators import extremes


@pytest.mark.parametrize("name", sql.names())
def test_matches_duckdb_sf001(spark, sf001, name):
    want = duck(sf001).execute(sql.statement(name)).df()
    got = getattr(queries, name)(spark, sf001).toPandas()
    assert_frames_equal(got, want)


@pytest.mark.parametrize("name", sql.names())
def test_matches_duckdb_odd(spark, odd, name):
    want = duck(odd).execute(sql.statement(name)).df()
    got = getattr(queries, name)(spark, odd).toPandas()
    assert_frames_equal(got, want)


def test_replay_from_a_middle_offset(spark, sf001):
    con = duck(sf001)
    start = con.execute("SELECT quantile_disc(msg_id, 0.5) FROM raw_messages").fetchone()[0]
    path = f"{sf001}/raw_messages.parquet"
    con.execute(f"CREATE OR REPLACE VIEW raw_messages AS SELECT * FROM read_parquet('{path}') "
                f"WHERE msg_id >= {start}")
    want = con.execute(sql.statement("latest_per_symbol")).df()
    got = queries.replay_from_offset(spark, sf001, start=start).toPandas()
    assert_frames_equal(got, want)


def test_snapshot_as_of_a_past_time(spark, sf001):
    con = duck(sf001)
    as_of = con.execute("SELECT quantile_disc(written_at, 0.5) FROM store_writes").fetchone()[0]
    stamp = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    path = f"{sf001}/store_writes.parquet"
    con.execute(f"CREATE OR REPLACE VIEW store_writes AS SELECT * FROM read_parquet('{path}') "
                f"WHERE written_at <= TIMESTAMPTZ '{stamp.isoformat()}+00'")
    for name in ("store_snapshot", "enrich_from_snapshot"):
        want = con.execute(sql.statement(name)).df()
        got = getattr(queries, name)(spark, sf001, as_of=stamp.isoformat()).toPandas()
        assert_frames_equal(got, want)
