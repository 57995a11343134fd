"""Test that streaming matches batch results regardless of order, batching, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql, values
from tiltbook.cli import main
from tiltbook.operators.history import get_manual_sector_history
from tiltbook.queries import exports, streams
from tiltbook.sources.tables import read_table, stream_table
from tiltbook.storage.editions import get_current_version_path
from tiltbook.streaming import ingest, monitors, reports

NUM_PARTS = 3


@pytest.fixture
def feed(spark, hostile_dir, tmp_path):
    """Return a function that streams a table out of order, replaying batch 0 after a restart."""

    def run_stream(table_name: str, start_job):
        source_table = pq.read_table(f"{hostile_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        input_dir.mkdir(parents=True)

        def write_and_process(parts):
            for part in parts:
                part_table = source_table.take(
                    list(range(part, len(source_table), NUM_PARTS))
                )
                pq.write_table(part_table, input_dir / f"part-{part}.parquet")
            stream_df = stream_table(
                spark, str(input_dir.parent), table_name, files_per_batch=1
            )
            return start_job(stream_df, str(tmp_path / "job")).when_done()

        write_and_process([0])
        delete_checkpoint_commit(tmp_path / "job", batch=0)
        return write_and_process(range(1, NUM_PARTS)).toArrow()

    return run_stream


def delete_checkpoint_commit(job_dir: Path, batch: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between writing and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    (commits_dir / str(batch)).unlink()
    (commits_dir / f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("table", "start", "sql"),
    [
        (
            "asset_rows",
            reports.live_stock_selection,
            streams.STREAM_STOCK_SELECTION_SQL,
        ),
        ("style_rows", reports.live_latest_style, streams.STREAM_LATEST_STYLE_SQL),
        (
            "factor_rows",
            reports.live_factor_attribution,
            streams.STREAM_FACTOR_ATTRIBUTION_SQL,
        ),
        ("factor_rows", monitors.live_readiness, streams.STREAM_REPORT_READINESS_SQL),
        ("style_rows", monitors.live_feed_days, streams.STREAM_LATE_EXPORTS_SQL),
    ],
    ids=[
        "stock_selection",
        "latest_style",
        "factor_attribution",
        "readiness",
        "feed_days",
    ],
)
def test_stateful_job_matches_reference_sql(feed, hostile_dir, table, start, sql):
    assert_same_rows(feed(table, start), run_sql(sql, hostile_dir))


def test_sector_history_matches_reference_sql(spark, feed, hostile_dir):
    portfolios_df = read_table(spark, hostile_dir, "portfolios")
    history_df = get_manual_sector_history(
        read_table(spark, hostile_dir, "exposure_history")
    )
    actual = feed(
        "sector_rows",
        lambda df, job_dir: reports.start_sector_history_stream(
            df, portfolios_df, history_df, job_dir
        ),
    )
    assert_same_rows(actual, run_sql(streams.STREAM_SECTOR_HISTORY_SQL, hostile_dir))


def test_export_ingest_matches_reference_sql_and_quarantines_unmatched_files(
    spark, feed, hostile_dir, tmp_path
):
    portfolios_df = read_table(spark, hostile_dir, "portfolios")
    actual = feed(
        "export_files",
        lambda df, job_dir: ingest.start_export_ingest(df, portfolios_df, job_dir),
    )
    assert_same_rows(actual, run_sql(streams.STREAM_EXPORT_INGEST_SQL, hostile_dir))

    quarantined_df = ingest.get_unmatched_files_table(
        spark, str(tmp_path / "job")
    ).read()
    unmatched_df = exports.unused_export_files(spark, hostile_dir).filter(
        "reason = 'unmatched'"
    )
    assert values(quarantined_df, "file_path") == values(unmatched_df, "file_path")


def test_delivery_dates_use_utc_regardless_of_session_time_zone(spark, hostile_dir):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        actual = streams.stream_late_exports(spark, hostile_dir).toArrow()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(actual, run_sql(streams.STREAM_LATE_EXPORTS_SQL, hostile_dir))


def test_state_store_uses_rocksdb_regardless_of_session_conf(
    spark, hostile_dir, tmp_path
):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    stream_df = stream_table(spark, hostile_dir, "factor_rows")
    job = reports.live_factor_attribution(stream_df, str(tmp_path))
    job.when_done()
    assert (
        "rocksdbSstFileSize"
        in job.query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(conf_key)


def test_cli_exports_full_snapshot_of_keyed_table(spark, feed, hostile_dir, tmp_path):
    feed("asset_rows", reports.live_stock_selection)
    table_path = str(tmp_path / "job/table")
    output_path = str(tmp_path / "exported")
    with pytest.raises(SystemExit, match="use export"):
        main(["current", "--out", table_path])
    main(["export", "--table", table_path, "--out", output_path])
    exported = spark.read.parquet(
        get_current_version_path(spark, output_path)
    ).toArrow()
    assert_same_rows(exported, run_sql(streams.STREAM_STOCK_SELECTION_SQL, hostile_dir))
