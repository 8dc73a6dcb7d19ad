"""Generate a small test warehouse of edge-case rows. All names, prices and malformed lines are synthetic.

The data covers nulls and NaN, negative ids and prices, a constant and an empty column, ties, duplicate feed rows,
skewed keys that account for a third of their table, and text whose code-point order differs from its UTF-16 order.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright.sources.tables import SCHEMAS
from tests.support import NAN

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NEIGHBORHOODS = ["Hot"] * 6 + [
    "hot",
    " Hot",
    "",
    "Ｈot",
    "🏡",
    "Café",
    "Cafe\u0301",
    "NA",
    "it's",
    None,
]
_STYLES = ["10", "2", "Loft", "loft", "Unknown", None]
_WIDE_HEADER = 'Id,"Lot, area",GrLivArea,neighborhood,Neighborhood,RoofStyle,Cooled,Big,Blank,GrLivArea,,SalePrice'


def write(warehouse_dir, n_parts=3):
    """Write each table as a directory of Parquet part files."""
    for table_name, rows in generate_tables().items():
        for part_index in range(n_parts):
            write_part(warehouse_dir, table_name, rows[part_index::n_parts], part_index)


def write_part(warehouse_dir, table_name, rows, part_index=0):
    """Write one Parquet part file for a table. Rows are dicts; missing columns are written as null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    (warehouse_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        warehouse_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet",
    )


def generate_tables():
    """Return each table's rows in random order, keyed by table name."""
    rng = random.Random(7)
    sources, lines = _generate_csv_feed(rng)
    tables = {
        "houses": _generate_houses(rng),
        "amendments": _add_duplicates(rng, _generate_amendments(rng)),
        "listings": _add_duplicates(rng, _generate_listings(rng)),
        "closings": _add_duplicates(rng, _generate_closings(rng)),
        "estimates": _add_duplicates(rng, _generate_estimates(rng)),
        "valuers": [
            {"valuer_id": valuer_id, "valuer_name": f"Valuer {valuer_id % 4}"}
            for valuer_id in (1, 2, 3, 5, 6)
        ],
        "csv_sources": sources,
        "csv_lines": lines,
    }
    return {
        table_name: rng.sample(rows, len(rows)) for table_name, rows in tables.items()
    }


def _maybe_replace(rng, value, *replacements):
    return rng.choice(replacements) if rng.random() < 0.1 else value


def _random_timestamp(rng):
    """Return a timestamp, usually at or just before midnight, to exercise week and month boundaries and ties."""
    midnight = datetime(2025, 1, 1) + timedelta(
        days=rng.choice([0, 5, 31, 67, 68, 120, 151, 152, 180])
    )
    return midnight + timedelta(microseconds=rng.choice([-1, 0, 0, 9_000_000_000]))


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _features(rng):
    return {
        "grlivarea": _maybe_replace(rng, rng.randrange(400, 9000), None),
        "totalbsmtsf": _maybe_replace(
            rng, rng.randrange(8000) / 4, None, NAN, 0.0, -0.0
        ),
        "lotarea": _maybe_replace(rng, 10**7 + rng.randrange(3000), None),
        "garagearea": _maybe_replace(rng, float(rng.randrange(31)), None, NAN),
        "neighborhood": rng.choice(_NEIGHBORHOODS),
        "housestyle": rng.choice(_STYLES),
        "bldgtype": rng.choice(["a", "b", "B", None]),
        "roofstyle": rng.choice(["", " ", "Flat", None]),
    }


def _generate_house(rng, house_id):
    features = _features(rng)
    price = 20_000 + 90 * (features["grlivarea"] or 1500) + rng.randrange(60_000)
    return features | {
        "id": house_id,
        "dwellingcode": rng.choice([2, 10, 115, -3, None]),
        "zoning": rng.choice(["town", "town", "", None]),
        "street": _maybe_replace(
            rng, f"Street {rng.randrange(400)}", None, "Long " * 60
        ),
        "lotfrontage": _maybe_replace(rng, rng.randrange(31) / 10, None, NAN),
        "centerdist": _maybe_replace(rng, rng.gauss(0, 1e-5), None, NAN),
        "quality": rng.randrange(1, 11),
        "yearbuilt": _maybe_replace(rng, rng.randrange(1900, 2021), None),
        "bedrooms": _maybe_replace(rng, 3, None),
        "centralair": rng.choice([True, False, None]),
        "saletype": ["tied b", "tied a", None, None][house_id % 4],
        "saledate": _maybe_replace(
            rng,
            date(rng.choice([2016, 2019, 2023, 2024, 2025]), 1, 1),
            None,
            date(2023, 12, 31),
        ),
        "remarks": _maybe_replace(rng, None, "", "x" * 20_000, "x" * 20_000 + "y"),
        "saleprice": _maybe_replace(rng, price, None, None, price * 10, 0, -1, -500),
    }


def _generate_houses(rng):
    rows = [_generate_house(rng, house_id) for house_id in range(-200, 1000)]
    rows[0] |= {"neighborhood": "Unpriced", "saleprice": None}
    rows[1] |= {
        "neighborhood": "Alone",
        "saleprice": 100_000,
        "saledate": date(2001, 5, 5),
    }
    for row in rows[2:42]:
        row |= {"neighborhood": "Alike", "grlivarea": 1000}
    for living_area, row in enumerate(rows[42:82], start=1000):
        row |= {
            "neighborhood": "Collinear",
            "grlivarea": living_area,
            "totalbsmtsf": living_area / 2,
        }
    return rows + [row | {"id": row["id"] + 5_000_000_000} for row in rows[100:140]]


def _generate_amendments(rng):
    rows = []
    for change_id in range(300):
        house_id = 5 if change_id % 3 == 0 else rng.randrange(950, 1030)
        is_delete = rng.random() < 0.3
        payload = {"id": house_id} if is_delete else _generate_house(rng, house_id)
        rows.append(
            payload
            | {
                "change_id": change_id,
                "changed_at": _random_timestamp(rng),
                "is_delete": is_delete,
            }
        )
    return rows


def _skewed_listing_id(rng):
    return 7 if rng.random() < 1 / 3 else rng.randrange(150)


def _generate_listings(rng):
    unseen_values = [
        {"neighborhood": "HOT"},
        {"housestyle": ""},
        {"grlivarea": -9999},
        {"roofstyle": "new", "bldgtype": "new"},
    ]
    rows = []
    for event_id in range(500):
        event = _features(rng) | {
            "event_id": event_id,
            "listing_id": _skewed_listing_id(rng),
            "event_time": _random_timestamp(rng),
        }
        rows.append(event | _maybe_replace(rng, {}, *unseen_values))
    return rows


def _generate_closings(rng):
    return [
        {
            "listing_id": listing_id,
            "closed_at": _random_timestamp(rng),
            "saleprice": (
                250_000
                if listing_id == 7
                else _maybe_replace(rng, rng.randrange(10**5, 10**6), None, 0, -1)
            ),
        }
        for listing_id in (7, *range(40, 170))
    ]


def _generate_estimates(rng):
    rows = [
        {
            "estimate_id": estimate_id,
            "listing_id": _maybe_replace(rng, _skewed_listing_id(rng), None, 160),
            "valuer_id": rng.randrange(1, 5),
            "estimated_at": _random_timestamp(rng),
            "amount": _maybe_replace(rng, rng.uniform(1e5, 1e6), None, NAN, -5.0, 0.0),
        }
        for estimate_id in range(1500)
    ]
    return rows + [
        rows[1] | {"estimate_id": -1, "valuer_id": 5, "listing_id": 7, "amount": NAN}
    ]


def _generate_csv_feed(rng):
    def generate_wide_line(row_index):
        fields = [
            str(row_index % 50),
            rng.choice([" 12 ", "+7", "-0", '"15"']),
            rng.choice(["1500", "1.5e3", ".5", "7.", "NA", '"#N/A N/A"', ""]),
            rng.choice(["low", "1d"]),
            rng.choice(
                [
                    '"a, b"',
                    '"say ""hi"""',
                    '""""',
                    "C:\\new\\",
                    '"ends\\"',
                    " NA",
                    "None",
                    '""',
                    "#1",
                    "🏡",
                ]
            ),
            rng.choice(["Flat", "Hip", "1e999"]),
            rng.choice(["true", "FALSE", "True"]),
            rng.choice(["1", "9223372036854775808"]),
            rng.choice(["", "nan"]),
            "second",
            '"' + 'long, ""text"" ' * 2000 + '"' if row_index == 500 else "2024-01-02",
            rng.choice([str(100_000 + row_index), "NULL", "2e5"]),
        ]
        return ",".join(fields[:-2] if row_index % 200 == 0 else fields)

    short_lines = ["1,100", "2,cheap", "3,", "4", "Id,SalePrice", "5,1,", ",", "\x0c"]
    invalid_numeric_lines = ["6,0x10", "7,Infinity", "8,5\u2028"]
    files = {
        -1: (None, ["belongs,to,no,file"]),
        2: (
            "Id,SalePrice",
            [*short_lines, *invalid_numeric_lines, '9,1,"' + "long, " * 5000 + '"'],
        ),
        3: ("Id, SalePrice", ["1,2", "Id, SalePrice", "\x0b"]),
        4: ("SalePrice,Id", []),
        5: ("", ["alone", "alone"]),
        6: ("SalePrice,Flag", ["1,true", "2,"] * 501),
        7: (
            _WIDE_HEADER,
            [generate_wide_line(row_index) for row_index in range(1000)] + ["", " \t "],
        ),
        8: (
            _WIDE_HEADER,
            ["", *(generate_wide_line(row_index) for row_index in range(1001)), "\t"],
        ),
        9: ("A,B", ["1,2,3"]),
    }
    sources = [
        {
            "source_id": source_id,
            "file_path": "train.csv",
            "header_line": files[source_id][0],
        }
        for source_id in files
    ]
    source_lines = [
        (source_id, line) for source_id, (_, lines) in files.items() for line in lines
    ] + [(99, "unlisted,source")]
    lines = [
        {"line_id": 3 * i - 20, "source_id": source_id, "raw_line": line}
        for i, (source_id, line) in enumerate(source_lines)
    ]
    return sources, lines
