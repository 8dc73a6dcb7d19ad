"""Check that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and failures."""

import pytest

from pricewright import Location, PriceModels, VersionedFolder
from pricewright.models import LINEAR_ONLY
from pricewright.operators.encoding import CategoryEncoder
from pricewright.operators.scaling import Scaler
from pricewright.queries import ingest_sql, streams_sql
from pricewright.queries.warehouse import (
    AREA_FEATURES,
    CATEGORICAL_FEATURES,
    PRICE_PER_SQFT_COLUMNS,
    STANDARD_FEATURES,
    houses,
)
from pricewright.sources.csv_lines import CsvFeed
from pricewright.sources.tables import read_table, stream_table
from pricewright.streaming.csv_ingest import CsvIngest
from pricewright.streaming.listings import (
    CurrentListings,
    ListingEventScorer,
    FeatureDriftMonitor,
    UnseenCategoryMonitor,
)
from pricewright.streaming.refit import IncrementalLinearFit
from pricewright.streaming.valuer_scores import WeeklyValuerScores
from tests import odd_warehouse
from tests.support import assert_matches_sql, settings

ROWS = odd_warehouse.generate_tables()
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
JOIN_STATE_FORMAT_KEY = "spark.sql.streaming.join.stateFormatVersion"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def output(spark, tmp_path):
    """Return a factory that reopens the same output folder on each call, simulating a process restart."""
    return lambda: VersionedFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Return a runner that writes the source tables in three parts, starts a new job for each, and returns the last job.

    Two failures are injected into the second part's micro-batch: one just before it is committed and one just after.
    """
    original_write_json = Location.write_json

    def fail_before_commit(location, document):
        raise OSError("power cut")

    def fail_after_commit(location, document):
        original_write_json(location, document)
        raise OSError("power cut")

    def run(make_job, *sources):
        def process_available_data():
            job = make_job()
            job.start(
                *(stream_table(spark, str(tmp_path), source) for source in sources)
            ).awaitTermination()
            return job

        for part in range(3):
            for source in sources:
                odd_warehouse.write_part(tmp_path, source, ROWS[source][part::3], part)
            for failing_write in (
                (fail_before_commit, fail_after_commit) if part == 1 else ()
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="power cut"
                ):
                    patch.setattr(Location, "write_json", failing_write)
                    process_available_data()
            job = process_available_data()
        return job

    return run


def test_csv_ingest(spark, odd_dir, output, run_with_stops):
    feed = CsvFeed.of(read_table(spark, odd_dir, "csv_sources"))
    job = run_with_stops(lambda: CsvIngest(feed, output()), "csv_lines")
    quarantine_sql = f"SELECT * EXCLUDE (reason) FROM ({ingest_sql.CSV_BAD_LINES}) WHERE reason = 'surplus_fields'"
    assert_matches_sql(job.status(), odd_dir, streams_sql.STREAM_LOAD_CSV)
    assert_matches_sql(job.rows(), odd_dir, ingest_sql.READ_CSV)
    assert_matches_sql(job.quarantine(), odd_dir, quarantine_sql)


def test_listing_event_scorer(spark, odd_dir, output, run_with_stops):
    models = PriceModels.fit(houses(spark, odd_dir), STANDARD_FEATURES, LINEAR_ONLY)
    job = run_with_stops(lambda: ListingEventScorer(models, output()), "listings")
    assert_matches_sql(job.read(), odd_dir, streams_sql.STREAM_SCORE_LISTINGS)


def test_current_listings(odd_dir, output, run_with_stops):
    job = run_with_stops(
        lambda: CurrentListings(AREA_FEATURES + CATEGORICAL_FEATURES, output()),
        "listings",
    )
    assert_matches_sql(job.read(), odd_dir, streams_sql.STREAM_CURRENT_LISTINGS)


def test_feature_drift_monitor(spark, odd_dir, output, run_with_stops):
    scaler = Scaler.fit(houses(spark, odd_dir), AREA_FEATURES)
    job = run_with_stops(lambda: FeatureDriftMonitor(scaler, output()), "listings")
    assert_matches_sql(job.read(), odd_dir, streams_sql.STREAM_FEATURE_MONITOR)


def test_unseen_category_monitor(spark, odd_dir, output, run_with_stops):
    encoder = CategoryEncoder.fit(houses(spark, odd_dir), CATEGORICAL_FEATURES)
    job = run_with_stops(lambda: UnseenCategoryMonitor(encoder, output()), "listings")
    assert_matches_sql(job.read(), odd_dir, streams_sql.STREAM_UNSEEN_CATEGORIES)


def test_weekly_valuer_scores(odd_dir, output, run_with_stops):
    job = run_with_stops(lambda: WeeklyValuerScores(output()), "estimates", "closings")
    assert_matches_sql(job.read(), odd_dir, streams_sql.STREAM_WEEKLY_RMSLE)


@pytest.mark.parametrize(
    ("chosen", "n_stores"),
    [
        ({}, 1),
        ({JOIN_STATE_FORMAT_KEY: 2}, 4),
        ({STATE_STORE_PROVIDER_KEY: HDFS_STATE_STORE_PROVIDER}, 4),
    ],
)
def test_join_uses_one_state_store_per_partition_unless_initial_config_overrides(
    spark, odd_dir, tmp_path, output, chosen, n_stores
):
    sources = ("estimates", "closings")
    for part, conf_overrides in enumerate((chosen, {})):
        for source in sources:
            odd_warehouse.write_part(tmp_path, source, ROWS[source][part::2], part)
        job = WeeklyValuerScores(output())
        with settings(spark, {"spark.sql.shuffle.partitions": 1, **conf_overrides}):
            query = job.start(
                *(stream_table(spark, str(tmp_path), source) for source in sources)
            )
            query.awaitTermination()
        store_counts = {
            op.operatorName: op.numStateStoreInstances
            for op in query.lastProgress.stateOperators
        }
        assert store_counts["symmetricHashJoin"] == n_stores
    assert_matches_sql(job.read(), odd_dir, streams_sql.STREAM_WEEKLY_RMSLE)


def test_incremental_linear_fit(odd_dir, output, run_with_stops):
    job = run_with_stops(
        lambda: IncrementalLinearFit(
            PRICE_PER_SQFT_COLUMNS, "saleprice", "saledate", output()
        ),
        "houses",
    )
    assert_matches_sql(job.read(), odd_dir, streams_sql.STREAM_LINEAR_REFIT)


def test_small_batches_are_compacted_into_new_base_snapshot(
    spark, odd_dir, tmp_path, output
):
    for part in range(19):
        odd_warehouse.write_part(tmp_path, "listings", ROWS["listings"][part::19], part)
    job = CurrentListings(AREA_FEATURES + CATEGORICAL_FEATURES, output())
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        job.start(
            stream_table(spark, str(tmp_path), "listings", batch_bytes=1)
        ).awaitTermination()
    assert [version.names() for version in output().versions()[-2:]] == [
        ["base"],
        ["changes"],
    ]
    assert_matches_sql(job.read(), odd_dir, streams_sql.STREAM_CURRENT_LISTINGS)


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark, tmp_path, output):
    odd_warehouse.write_part(tmp_path, "listings", ROWS["listings"][:1] * 50_000)
    job = CurrentListings(AREA_FEATURES, output())
    query = job.start(stream_table(spark, str(tmp_path), "listings"))
    query.awaitTermination()
    assert [row.n_events for row in job.read().collect()] == [1]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_running_job_processes_new_files_and_stores_state_in_rocksdb(
    spark, tmp_path, output
):
    job = CurrentListings(AREA_FEATURES + CATEGORICAL_FEATURES, output())
    odd_warehouse.write_part(tmp_path, "listings", [])
    query = job.start(
        stream_table(spark, str(tmp_path), "listings"), every="100 milliseconds"
    )
    try:
        for part in (1, 2):
            staging_dir = tmp_path / f"arrival-{part}"
            odd_warehouse.write_part(
                staging_dir, "listings", ROWS["listings"][part::2], part
            )
            for file in (staging_dir / "listings.parquet").iterdir():
                file.rename(tmp_path / "listings.parquet" / file.name)
            query.processAllAvailable()
            assert_matches_sql(
                job.read(), str(tmp_path), streams_sql.STREAM_CURRENT_LISTINGS
            )
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
