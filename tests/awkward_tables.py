"""Synthetic source tables with many ties, boundary values, nulls and malformed strings."""

import math
from datetime import datetime, timedelta
from random import Random

from forecourt import schemas
from forecourt.sources.csv_load import HEADER

PLACEHOLDER_VIN = "0" * 17
MAKES = ["Ford", "Ford", "FORD", "Land", "Land Rover", "Haul ", " Kia", "Škoda", "A%_"]
MAKES += ["", " ", None]

EDGE_CASE_VINS = [None, "", " ", "\t", "abc", "ABC", " abc", "ñ1", "1" * 17]
EDGE_CASE_MAKES = [None] * 8 + [
    "",
    " ",
    " ford ",
    "FORD",
    "d'or",
    "o-v",
    "škoda",
    "😀",
    "\uffee",
]
EDGE_CASE_MODELS = [
    *(
        None,
        "",
        " ",
        "\u00a0",
        "-",
        "--",
        "---",
        "/",
        "n/a",
        " Na ",
        "none\n",
        "UNKNOWN",
    ),
    *("$99 down", " *new*", "(300)", "\t/x"),
    *("ford", "ford ", "ford  n/a", "FORD f-150", " ford ka"),
    *(
        "land rover  sport ",
        "land cruiser",
        "haul x",
        "haul  x",
        " kia rio",
        "škoda ŽIŽ",
        "a%_ z",
    ),
    *(
        "axy z",
        "frod ka",
        "fordd ka",
        "lnad rovr x",
        "skoda x",
        "a~ b~c",
        "2.4T d'OR x_y\tz",
    ),
]
EDGE_CASE_PRICES = [
    None,
    -1,
    0,
    1,
    99,
    100,
    499,
    500,
    100_001,
    1_000_000,
    1_000_001,
    5_000_000_000,
]
EDGE_CASE_MILEAGES = [None, -1, 0, 300_000, 999_998, 999_999, 1_000_000, 7_000_000_000]
EDGE_CASE_TITLES = [None, "", "SALVAGE", "salvage ", "parts only", "parts-only"]
EDGE_CASE_TITLES += ["Missing", " missing", "lien"]
TEXTS = [
    *(
        None,
        "",
        " ",
        "plain",
        " padded\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"a",b',
        "back\\slash\\",
    ),
    *(
        '\\"',
        "two\nlines",
        "two\r\nlines\r\n",
        "\r",
        "\n",
        "#hash",
        "\\N",
        "null",
        "🚗 é",
        "x" * 70,
    ),
]
COORDINATES = [
    *(
        (None, None),
        (None, 181.0),
        (91.0, 0.0),
        (math.nan, 0.0),
        (0.0, math.inf),
        (0.0, 0.0),
    ),
    *((90.0, -180.0), (89.99, 10.0), (89.99, -170.0)),
    *((10.0, 179.99), (10.0, -179.99), (-90.0, 5.0)),
]
STATUSES = ["approved", "updated"] * 4 + [
    "rejected",
    "rejected",
    "pending",
    None,
    "",
    "Approved",
]

CSV_NUMBERS = [
    "",
    '""',
    "-7",
    "007",
    "5.0",
    '"12"',
    "5.00",
    "+5",
    " 5",
    "5\t",
    "1e3",
    "12d",
    "NaN",
]
CSV_NUMBERS += [
    ".5",
    "5.",
    "-1.5E-2",
    "2147483648",
    "9223372036854775807.0",
    "9223372036854775808",
]
CSV_TIMES = [
    "",
    "2024-03-10T02:30:00-0800",
    "2024-12-31T23:59:59+0530",
    "2024-02-29T00:00:00-0030",
]
CSV_TIMES += [
    "2023-02-29T00:00:00-0500",
    "2024-05-04T24:00:00-0500",
    "2024-05-04T12:31:60-0500",
]
CSV_TIMES += [
    "2024-05-04T12:31:18",
    "2024-05-04T12:31:18-0560",
    "2024-5-4T12:31:18-0500",
    "soon",
]


def generate_source_tables(seed: int, num_ads: int = 1200) -> dict[str, list[dict]]:
    """Generate rows for every source table. About a third of listings share a placeholder VIN."""
    generator = _RandomDataGenerator(seed, num_ads)
    return {
        "raw_listings": generator.with_repeats(
            [generator.advertisement() for _ in range(num_ads)]
        ),
        "listing_reviews": generator.with_repeats(
            [generator.review() for _ in range(num_ads // 2)]
        ),
        "manufacturers": [{"manufacturer": name} for name in MAKES],
        "listing_csv_records": generator.csv_records(num_ads // 3),
        "financing_scenarios": _make_scenarios(),
        "saved_searches": [{"search_id": 0}]
        + [generator.search(search_id) for search_id in range(1, 60)],
    }


def csv_field(text: str | None) -> str:
    """Format `text` as an RFC 4180 CSV field, quoting it if needed."""
    if text and any(character in text for character in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text or ""


def _make_scenarios() -> list[dict]:
    loan_terms = [
        (2000, 0.06, 60, 154.66),
        (0, 0.0, 200, 60.0),
        (20_000, 0.1, 12, 0.0),
        (0, 0.05, 24, math.nan),
        (0, 0.05, 24, None),
        (1, 0.3, 7, math.inf),
        (-1, 0.05, 24, 500.0),
        (None, 0.05, 24, 500.0),
        (0, math.nan, 24, 500.0),
        (0, math.inf, 24, 500.0),
        (0, -0.01, 24, 500.0),
        (0, 0.05, 0, 500.0),
    ]
    return [
        dict(zip(schemas.SCENARIOS.names, (i, *row)))
        for i, row in enumerate(loan_terms)
    ]


class _RandomDataGenerator(Random):
    def __init__(self, seed: int, num_ads: int):
        super().__init__(seed)
        self.ids = range(-3, num_ads * 3 // 4)
        self.vins = [f"1AB{serial:014d}" for serial in range(num_ads // 4)]

    def mostly(self, common_values, edge_cases, share=0.12):
        return self.choice(edge_cases if self.random() < share else common_values)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def time(self) -> datetime:
        """Return a random timestamp.

        Values are often exactly a day, a week or two weeks apart, and span DST transitions.
        """
        base_times = [
            datetime(2024, 3, 3, 2, 30),
            datetime(2024, 9, 24),
            datetime(2024, 11, 2),
        ]
        base_time = self.choice(base_times)
        days = self.mostly([0, 1, 2, 7, 8, 14, 28, 29], range(-200, 60), share=0.3)
        return base_time + timedelta(
            days=days, microseconds=self.mostly([0], [-1, 1], share=0.2)
        )

    def vin(self) -> str | None:
        return (
            PLACEHOLDER_VIN
            if self.random() < 1 / 3
            else self.mostly(self.vins, EDGE_CASE_VINS, 0.2)
        )

    def place(self) -> tuple:
        nearby = (round(self.uniform(39, 41), 2), round(self.uniform(-106, -104), 2))
        return self.mostly([nearby], COORDINATES, share=0.3)

    def advertisement(self) -> dict:
        lat, long = self.place()
        return {
            "id": self.mostly(self.ids, [None], share=0.05),
            "price": self.mostly(
                [4000, 8000, 10_000, self.randrange(600, 30_000)], EDGE_CASE_PRICES
            ),
            "vin": self.vin(),
            "manufacturer": self.mostly(
                ["ford", "ford", "kia"], EDGE_CASE_MAKES, share=0.3
            ),
            "model": self.mostly(
                ["ka", "ka", "Ka ", "cr-v"], EDGE_CASE_MODELS, share=0.3
            ),
            "year": self.mostly(
                [2014, 2015, 2019], [None, -1, 0, 1950, 2025, 2026, 1999]
            ),
            "odometer": self.mostly(
                [9000, 10_000, 11_001, self.randrange(99) * 1000], EDGE_CASE_MILEAGES
            ),
            "fuel": self.mostly(["gas", "diesel"], [None, "", "GAS", "plug-in hybrid"]),
            "transmission": self.choice(["manual", " manual", None]),
            "drive": self.choice(["fwd", "4wd", None]),
            "paint_color": self.choice(["blue", "OFF-WHITE", None]),
            "condition": self.choice(["like new", "good", None]),
            "title_status": self.mostly(["clean"], EDGE_CASE_TITLES),
            "image_url": self.mostly(
                [None, "stock", f"p{self.randrange(900)}"], ["", " ", *self.vins]
            ),
            "description": self.choice(TEXTS),
            "posting_date": self.mostly([self.time()], [None]),
            "region": self.mostly(["north", "south bay", "a / b"], [None, "NORTH", ""]),
            "state": self.mostly(["co", "tx"], [None, "", "CO", " co", "wy"]),
            "lat": lat,
            "long": long,
            "loaded_at": self.time(),
        }

    def review(self) -> dict:
        return {
            "listing_id": self.mostly(self.ids, [None, 10**9], share=0.05),
            "approval_status": self.choice(STATUSES),
            "corrected_vin": self.mostly([None], [self.vin()], share=0.5),
            "corrected_make": self.mostly([None, "Ford"], EDGE_CASE_MAKES),
            "corrected_model": self.mostly([None, "Ka"], EDGE_CASE_MODELS),
            "corrected_listing_price": self.mostly([None, 8000], EDGE_CASE_PRICES),
            "corrected_mileage": self.mostly([None, 10_000], EDGE_CASE_MILEAGES),
            "corrected_title_status": self.mostly(
                [None, "Clean"], EDGE_CASE_TITLES, share=0.3
            ),
            "review_notes": self.choice(TEXTS),
            "reviewed_at": self.mostly([self.time()], [None]),
        }

    def search(self, search_id: int) -> dict:
        latitude, longitude = self.mostly([self.place()], COORDINATES, share=0.3)
        return {
            "search_id": search_id,
            "make": self.choice([None, None, " FORD", "kia", ""]),
            "model": self.choice([None, None, "KA", "cr-v "]),
            "min_price": self.choice([None, None, 8000]),
            "max_price": self.choice([None, None, 4000, 10_000]),
            "max_mileage": self.choice([None, 10_000]),
            "state": self.choice([None, None, "co", ""]),
            "latitude": latitude,
            "longitude": longitude,
            "radius_km": self.mostly(
                [0.0, 5.0, 64.0, 9e3, 2e4], [None, math.nan, math.inf, -1.0], share=0.2
            ),
            "scenario_id": self.choice([None, None, None, 0, 0, 1, 2, 3, 5, 6, 99]),
        }

    def csv_record(self) -> str:
        def generate_field(column) -> str:
            if column.dataType == schemas.TEXT:
                return self.mostly([csv_field(self.choice(TEXTS))], ['""', '"quoted"'])
            if column.dataType == schemas.TIMESTAMP:
                return self.choice(CSV_TIMES)
            return self.mostly([str(self.choice(self.ids) * 2)], CSV_NUMBERS, share=0.2)

        fields = [generate_field(column) for column in schemas.ADVERTISEMENT]
        if self.random() < 0.2:
            malformed_field = self.choice(
                ['a"b', '"a"b', '"open', "a,b", "a\n", ' "a"']
            )
            fields[self.choice([0, 4, 19])] = malformed_field
        return self.mostly(
            [",".join(fields)], ["", HEADER, "1,2", "," * 19], share=0.05
        )

    def csv_records(self, count: int) -> list[dict]:
        files = {
            "a.csv": [HEADER] + [self.csv_record() for _ in range(count)],
            "wrong header.csv": [HEADER.upper(), self.csv_record()],
            "header only.csv": [HEADER],
        }
        records = [
            (name, *record)
            for name, texts in files.items()
            for record in enumerate(texts)
        ]
        return [
            dict(zip(schemas.CSV_RECORDS.names, (i, *row)))
            for i, row in enumerate(records)
        ]
