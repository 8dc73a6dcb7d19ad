"""Tests for CSV reading, fallback between candidate files, and feed export. All file contents are synthetic."""

import gzip
from itertools import product
from pathlib import Path

import pandas as pd
import pytest

from pricewright import DataError, DatasetRules, Location, VersionedFolder, read_csv
from pricewright.plans.deliveries import load_deliveries
from pricewright.plans.loading import load_first_valid
from pricewright.sources import csv_files
from pricewright.sources.csv_files import (
    ROW_NUMBER,
    CsvFile,
    with_row_numbers,
    write_csv,
)
from pricewright.sources.csv_lines import CsvFeed, get_export_path
from pricewright.storage.location import materialize
from tests.support import (
    get_bytes_read,
    get_executed_plan,
    settings,
    table,
    collect_tuples,
)

SMALL_RULES = DatasetRules(rows_above=2, columns_above=1)


def write(directory, file_name, *lines):
    path = directory / file_name
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_types_and_values_match_pandas(spark, tmp_path):
    path = write(
        tmp_path,
        "a file.csv",
        'whole,gappy,text,day,suffixed,nothing,flag,"quoted, name"',
        '1,10,None,2024-01-02,1d,,true,"x ""q"", y"',
        "",
        " 2,NA,x,2024-01-03,2f,,FALSE,C:\\new",
        '-3,3e1,N/A,2024-01-04,3,NULL,True,""" "',
    )
    df = read_csv(spark, path)
    expected = pd.read_csv(path)
    spark_types = {
        "int64": "bigint",
        "float64": "double",
        "bool": "boolean",
        "object": "string",
    }
    assert df.dtypes == [
        (name, spark_types[str(dtype)]) for name, dtype in expected.dtypes.items()
    ]
    assert collect_tuples(df) == [
        tuple(None if pd.isna(value) else value for value in row)
        for row in expected.values
    ]


def test_special_character_combinations_are_read_unchanged(spark, tmp_path):
    texts = [
        "".join(characters)
        for size in (1, 2, 3)
        for characters in product('a \t,"\\#\0\ufeff', repeat=size)
    ]
    fields = {'"' + text.replace('"', '""') + '"': text for text in texts}
    fields |= {text: text for text in texts if not set(text) & set(',"')}
    path = write(
        tmp_path, "mixes.csv", "first,last", *(f"{field},{field}" for field in fields)
    )
    assert collect_tuples(read_csv(spark, path)) == [
        (text, text) for text in fields.values()
    ]


def test_short_lines_are_padded_and_extra_fields_raise(spark, tmp_path):
    assert collect_tuples(
        read_csv(spark, write(tmp_path, "short.csv", "a,b", "1,2", "3"))
    ) == [(1, 2.0), (3, None)]
    malformed_path = write(tmp_path, "surplus.csv", "a,b", "1,2", "3,4,")
    with pytest.raises(DataError, match="more fields"):
        read_csv(spark, malformed_path)
    with pytest.raises(Exception, match="more fields"):
        read_csv(spark, malformed_path, {"a": "long"}).collect()


def test_explicit_schema_selects_columns_by_name(spark, tmp_path):
    path = write(tmp_path, "stated.csv", "a,b,c", "007,1d,x", "NA,2,y")
    assert collect_tuples(read_csv(spark, path, {"b": "double", "a": "string"})) == [
        (None, "007"),
        (2.0, None),
    ]
    with pytest.raises(DataError, match="lacks B"):
        read_csv(spark, path, {"B": "double"})


def test_duplicate_column_names_are_suffixed_but_target_name_is_preserved(
    spark, tmp_path
):
    df = read_csv(
        spark, write(tmp_path, "clash.csv", "saleprice,SalePrice,SalePrice,", "1,2,3,4")
    )
    assert df.first().asDict() == {
        "saleprice.2": 1,
        "SalePrice": 2,
        "SalePrice.1": 3,
        "Unnamed: 3": 4,
    }


def test_reads_gzip_with_byte_order_mark_and_multiline_fields(spark, tmp_path):
    path = tmp_path / "windows.csv.gz"
    path.write_bytes(gzip.compress('\ufeffa,b\r\n1,"two\nlines"\r\n2,x\r\n'.encode()))
    df = read_csv(spark, str(path), multi_line=True)
    assert (df.columns, collect_tuples(df)) == (
        ["a", "b"],
        [(1, "two\nlines"), (2, "x")],
    )


def test_quoted_line_breaks_are_detected_without_changing_rows_or_types(
    spark, tmp_path, caplog
):
    df = read_csv(
        spark,
        write(
            tmp_path,
            "notes.csv",
            "id,note,n",
            '1,"a,b',
            "",
            'c",2',
            " \t",
            '3,5" pipe,4',
            "5,,6",
        ),
    )
    assert collect_tuples(df) == [(1, "a,b\n\nc", 2), (3, '5" pipe', 4), (5, None, 6)]
    assert "line breaks" in caplog.text


def test_unclosed_quote_does_not_consume_subsequent_lines(spark, tmp_path, caplog):
    assert (
        read_csv(
            spark, write(tmp_path, "stray.csv", "id,note", '1,"open', '2,"x"', "3,y")
        ).count()
        == 3
    )
    assert "never closed" in caplog.text


def test_strings_round_trip_through_write_and_read(spark, tmp_path):
    texts = [
        "".join(characters)
        for size in (1, 2, 3)
        for characters in product('a ,"\\\r\n', repeat=size)
    ]
    write_csv(
        table(spark, "id long, text string", list(enumerate([None, *texts]))),
        str(tmp_path / "out"),
    )
    assert sorted(collect_tuples(read_csv(spark, str(tmp_path / "out")))) == list(
        enumerate([None, *texts])
    )


@pytest.mark.parametrize("multi_line", [None, False])
def test_truncated_candidate_is_skipped(spark, tmp_path, multi_line):
    compressed = gzip.compress(
        "".join(["a,SalePrice\n", *(f"{n},{n * n}\n" for n in range(50_000))]).encode()
    )
    (tmp_path / "cut.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    paths = [
        str(tmp_path / "cut.csv.gz"),
        write(tmp_path, "good.csv", "a,SalePrice", "1,2", "1,2", "3,4"),
    ]
    attempts = load_first_valid(
        spark,
        paths,
        VersionedFolder(spark, str(tmp_path / "sales")),
        SMALL_RULES,
        multi_line,
    )
    assert [attempt.outcome for attempt in attempts] == ["unparsable", "loaded"]


@pytest.mark.parametrize("in_memory_bytes", [0, 10**6])
def test_corrupt_files_are_reported_and_add_no_rows(spark, tmp_path, in_memory_bytes):
    compressed = gzip.compress(
        b"id,note\n" + b"".join(b"%d,x\n" % row_id for row_id in range(50_000))
    )
    corrupt_files = {
        "cut.csv.gz": compressed[: len(compressed) // 2],
        "empty.csv.gz": b"",
        "garbled.csv.gz": gzip.compress(b"id,note\n7,x\n8,\xff\n"),
        "plain.csv.gz": b"id,note\n9,x\n",
        "ragged.csv": b"id,note\n10,x\n11,x,y\n",
        "other.csv": b"key,note\n12,x\n",
    }
    valid_files = {
        "a +%.csv.gz": gzip.compress(b'id,note\n1,"two\nlines"\n2,NA\n'),
        "b.csv": b"note,id\nx,3\n",
        "c.csv": b"id,note\n",
    }
    (tmp_path / "inbox").mkdir()
    for name, content in (corrupt_files | valid_files).items():
        (tmp_path / "inbox" / name).write_bytes(content)
    output = VersionedFolder(spark, str(tmp_path / "sales"))
    column_types = {"id": "int", "note": "string"}
    report_df = load_deliveries(
        Location(spark, str(tmp_path / "inbox")), column_types, output, in_memory_bytes
    )
    assert {
        row.file_name: (row.outcome, row.n_rows, bool(row.error))
        for row in report_df.collect()
    } == {
        **dict.fromkeys(corrupt_files, ("unreadable", None, True)),
        **{
            name: ("loaded", n_rows, False)
            for name, n_rows in zip(valid_files, (2, 1, 0))
        },
    }
    assert sorted(collect_tuples(output.read("table").drop("file_name"))) == [
        (1, "two\nlines"),
        (2, None),
        (3, "x"),
    ]


@pytest.mark.parametrize("split_bytes", [700, 1_000_000])
def test_row_numbers_follow_file_order_regardless_of_partitioning(
    spark, tmp_path, split_bytes
):
    path = write(tmp_path, "long.csv", "place", *range(1000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = materialize(CsvFile.open(spark, path).infer().rows)
    assert sorted(collect_tuples(with_row_numbers(df).select("place", ROW_NUMBER))) == [
        (n, n) for n in range(1000)
    ]


def test_candidates_are_tried_in_order_until_one_is_valid(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path / "sales"))
    candidates = {
        str(tmp_path / "nowhere.csv"): ("absent", None, None),
        write(tmp_path, "empty.csv"): ("unparsable", None, None),
        write(tmp_path, "ragged.csv", "Price", "1,2"): ("unparsable", None, None),
        write(tmp_path, "commas.csv", "a,SalePrice", "," * 30_000): (
            "unparsable",
            None,
            None,
        ),
        write(tmp_path, "misspelt.csv", "a,saleprice", "1,2"): ("no_target", 1, 2),
        write(tmp_path, "brief.csv", "a,SalePrice", "1,2", "1,2"): (
            "too_few_rows",
            2,
            2,
        ),
        write(tmp_path, "narrow.csv", "SalePrice", 1, 2, 3): ("too_few_columns", 3, 1),
        write(tmp_path, "good.csv", "a,SalePrice", "1,2", "1,2", "3"): ("loaded", 3, 2),
        str(tmp_path / "later.csv"): ("not_tried", None, None),
    }
    attempts = load_first_valid(spark, list(candidates), output, SMALL_RULES)
    assert attempts == [(path, *outcome) for path, outcome in candidates.items()]
    assert collect_tuples(output.read("table")) == [(1, 2.0), (1, 2.0), (3, None)]


def test_nothing_is_written_without_a_valid_file_and_rerun_overwrites_table(
    spark, tmp_path
):
    output = VersionedFolder(spark, str(tmp_path / "sales"))
    load_first_valid(spark, [str(tmp_path / "train.csv")], output, SMALL_RULES)
    assert not output.root.exists()
    for price in (5, 6):
        load_first_valid(
            spark,
            [write(tmp_path, "train.csv", "a,SalePrice", *[f"x,{price}"] * 3)],
            output,
            SMALL_RULES,
        )
        assert collect_tuples(output.read("table")) == [("x", price)] * 3


def test_export_shuffles_only_when_ordered_and_never_shuffles_headers(spark):
    feed = CsvFeed.of(
        table(spark, "source_id long, header_line string", [(1, "SalePrice")])
    )
    lines_df = table(
        spark, "line_id long, source_id long, raw_line string", [(1, 1, "5")]
    )
    _, pre_shuffle_plan = get_executed_plan(
        feed.exported_text(lines_df, in_order=True)
    ).split("Exchange")
    assert "header" not in pre_shuffle_plan and "SalePrice" not in pre_shuffle_plan
    assert "Exchange" not in get_executed_plan(
        feed.exported_text(lines_df, in_order=False)
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_exported_part_files_each_have_a_header_and_cover_all_lines(
    spark, tmp_path, in_order
):
    feed = CsvFeed.of(
        table(
            spark,
            "source_id long, header_line string",
            [(1, "a"), (2, "b,c"), (3, "d"), (4, None)],
        )
    )
    lines = [
        (line_id, 1 + line_id % 2, f"line {line_id}") for line_id in range(400)
    ] + [(900, 4, "orphan")]
    export_dir = Location(spark, str(tmp_path / "files"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lines_df = table(
            spark, "line_id long, source_id long, raw_line string", lines
        ).repartition(3)
        feed.export(lines_df, export_dir, in_order)

    for source_id, header in ((1, '"a"'), (2, '"b","c"'), (3, '"d"')):
        parts = [
            part.read_text().splitlines()
            for part in sorted(
                Path(get_export_path(export_dir, source_id)).glob("part*")
            )
        ]
        assert {part[0] for part in parts} == {header}
        actual = [line for part in parts for line in part[1:]]
        expected = [text for _, key, text in lines if key == source_id]
        assert actual == expected if in_order else sorted(actual) == sorted(expected)
        assert len(parts) > 1 or source_id == 3
    assert not Path(get_export_path(export_dir, 4)).exists()


def test_inference_skips_known_string_columns_but_scans_others_to_last_row(
    spark, tmp_path, monkeypatch
):
    scanned_dfs = []
    original_infer_types = csv_files.infer_types
    monkeypatch.setattr(
        csv_files,
        "infer_types",
        lambda df: scanned_dfs.append(df) or original_infer_types(df),
    )
    lines = [*["x,1,1,1,2024-01-02,true,true,"] * 2_999, "5,2,2.5,1d,6,false,NA,late"]
    inferred = CsvFile.open(
        spark, write(tmp_path, "long.csv", "a,b,c,d,e,f,g,h", *lines)
    ).infer()
    assert inferred.types == (
        "string",
        "long",
        "double",
        "string",
        "string",
        "boolean",
        "string",
        "string",
    )
    assert inferred.n_rows == 3_000
    assert collect_tuples(
        scanned_dfs[-1].selectExpr("count(*)", "max(size(fields))")
    ) == [(3_000, 6)]


@pytest.mark.parametrize("n_rows", [999, 1_000, 3_000])
def test_string_only_file_is_fully_counted_and_validated(spark, tmp_path, n_rows):
    lines = ["a,b", *["x,y"] * n_rows]
    inferred = CsvFile.open(spark, write(tmp_path, "text.csv", *lines)).infer()
    assert (inferred.types, inferred.n_rows) == (("string", "string"), n_rows)
    with pytest.raises(DataError, match=f"1 of {n_rows + 1} lines have more fields"):
        CsvFile.open(spark, write(tmp_path, "ragged.csv", *lines, "x,y,z")).infer()


def test_store_at_parses_file_once(spark, tmp_path):
    path = write(
        tmp_path,
        "long.csv",
        "id,area,note",
        *(f'{n},{n % 7 or "NA"},"a\n{"b" * 200}"' for n in range(10**5)),
    )
    bytes_before = get_bytes_read(spark)
    stored_df = read_csv(
        spark, path, multi_line=True, store_at=Location(spark, str(tmp_path / "table"))
    )
    assert 1 <= (get_bytes_read(spark) - bytes_before) / Path(path).stat().st_size < 1.5
    assert (stored_df.count(), stored_df.dtypes) == (
        10**5,
        [("id", "bigint"), ("area", "double"), ("note", "string")],
    )


@pytest.mark.parametrize(
    "last_line",
    [
        '+7,-0,FALSE,1e3,"two\nlines"',
        "NA,NA,NA,NA,NA",
        "9223372036854775808,1d,1,true,5",
        "2.5,1e999,true,late",
        "3",
    ],
)
def test_stored_schema_matches_inferred_schema_when_last_row_determines_types(
    spark, tmp_path, last_line
):
    lines = ["-0,1.50,TRUE,,x", " 007 ,NA,false,NULL,"] * 6_000
    path = write(
        tmp_path, "long.csv", "whole,a.b,fields,column_0,n_rows", *lines, last_line
    )
    stored_df = read_csv(spark, path, store_at=Location(spark, str(tmp_path / "table")))
    inferred_df = read_csv(spark, path)
    assert (
        spark.read.parquet(str(tmp_path / "table")).dtypes
        == stored_df.dtypes
        == inferred_df.dtypes
    )
    assert sorted(map(repr, collect_tuples(stored_df))) == sorted(
        map(repr, collect_tuples(inferred_df))
    )
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["long.csv", "table"]


def test_store_at_supports_header_only_files_and_explicit_schemas(spark, tmp_path):
    output_dir = Location(spark, str(tmp_path))
    empty_df = read_csv(
        spark, write(tmp_path, "empty.csv", "a,b"), store_at=output_dir / "empty"
    )
    assert (empty_df.dtypes, collect_tuples(empty_df)) == (
        [("a", "string"), ("b", "string")],
        [],
    )
    read_csv(
        spark,
        write(tmp_path, "stated.csv", "a,b", "007,1"),
        {"a": "string"},
        store_at=output_dir / "stated",
    )
    assert collect_tuples((output_dir / "stated").read_table()) == [("007",)]


def test_store_at_leaves_no_output_for_malformed_file_and_never_overwrites(
    spark, tmp_path
):
    target = Location(spark, str(tmp_path / "out" / "table"))
    with pytest.raises(DataError, match="2 of 12002 lines have more fields"):
        read_csv(
            spark,
            write(tmp_path, "ragged.csv", "a,b", "x,y,z", *["x,y"] * 12_000, "x,y,z"),
            store_at=target,
        )
    assert not list((tmp_path / "out").iterdir())
    read_csv(spark, write(tmp_path, "first.csv", "a", 1), store_at=target)
    with pytest.raises(FileExistsError):
        read_csv(spark, write(tmp_path, "second.csv", "a", 2), store_at=target)
    assert collect_tuples(target.read_table()) == [(1,)]
