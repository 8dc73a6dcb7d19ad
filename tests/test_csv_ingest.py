"""Tests for how streaming CSV ingestion routes each line and how often it parses it. All lines are synthetic."""

import pytest

from pricewright import VersionedFolder
from pricewright.sources.csv_lines import CsvFeed
from pricewright.sources.tables import stream_table
from pricewright.streaming.csv_ingest import CsvIngest
from tests import odd_warehouse
from tests.support import assert_same_rows, table, collect_tuples

HEADERS = [(1, "Id,SalePrice"), (2, "Id"), (3, None)]
LINES = [
    (1, 1, "a,10"),
    (1, 1, "a,10"),
    (2, 1, '"b,c",40'),
    (3, 1, "short"),
    (4, 1, "d,999,surplus"),
    (5, 1, " \t"),
    (6, 1, None),
    (7, 2, None),
    (8, 3, "no file,1"),
    (9, None, "no source,1"),
]


@pytest.fixture
def load(spark, tmp_path):
    def run_ingest():
        records = [
            dict(zip(("line_id", "source_id", "raw_line"), line)) for line in LINES
        ]
        odd_warehouse.write_part(tmp_path, "csv_lines", records)
        feed = CsvFeed.of(table(spark, "source_id long, header_line string", HEADERS))
        job = CsvIngest(
            feed,
            VersionedFolder(spark, str(tmp_path / "output")),
            {"Id": "string", "SalePrice": "double"},
        )
        job.start(stream_table(spark, str(tmp_path), "csv_lines")).awaitTermination()
        return job

    return run_ingest


def test_handles_null_blank_duplicate_and_malformed_lines(load):
    job = load()
    assert_same_rows(
        collect_tuples(job.rows()),
        [(1, "a", 10.0), (1, "a", 10.0), (1, "b,c", 40.0), (1, "short", None)],
    )
    assert collect_tuples(job.quarantine()) == [(4, 1, 3, "d,999,surplus")]
    assert_same_rows(
        collect_tuples(job.status()),
        [(1, 4, 1, 1, 3, 20.0, False), (2, 0, 0, 0, 0, None, False)],
    )


def test_parses_once_for_rows_quarantine_and_status_counts(load, monkeypatch):
    parse_calls, original_parse = [], CsvFeed.parse
    monkeypatch.setattr(
        CsvFeed,
        "parse",
        lambda feed, df: parse_calls.append(df) or original_parse(feed, df),
    )
    load()
    assert len(parse_calls) == 1
