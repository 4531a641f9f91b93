"""A small synthetic dataset of edge cases and deliberately malformed records."""

import random
from datetime import datetime, timedelta

from tests.builders import (
    HEADER,
    make_delivery,
    make_flight,
    make_landing_line,
    make_archive_rows,
)

AIRLINES = ["K1", "K1", "K1", "K2", "X5", "k1", "K1 ", "", None, "TOO-LONG-A-CODE"]
AIRPORTS = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "aaa",
    "",
    None,
    "～",
    "\U0001d400",
]
CLOCK_TIMES = [None, -5, 0, 5, 59, 60, 130, 230, 1275, 1945, 2359, 2400, 9999]
DELAYS = [None, -151, -150, -61, -60, 15, 16, 16, 40, 40, 500, 501]
AIRPORT_NAMES = [
    None,
    "",
    ": Colon First",
    "A: B: C",
    "Town:\t\x0b Tab ",
    " Plain ",
    "N" * 201,
]

EDGE_CASE_VALUES = {
    "flightdate": [
        None,
        0,
        -20230101,
        2022011,
        202301011,
        20230229,
        20231301,
        20230100,
        99999999,
        20240229,
    ]
    + [
        20191230,
        20200131,
        20200201,
        20210103,
        20220615,
        20230312,
        20231105,
        20231231,
        20240101,
        20171231,
    ],
    "airlinename": [
        None,
        "",
        "Red (a) Kite: R1 (b)",
        "Red Kite: r1",
        " Kite K2: K2 ()",
        "Kite (open: K",
    ]
    + [
        "Two\nLines: K1\n(x\ny)",
        "Aéro: K1",
        "Aéro: x: K1",
        "L" * 101 + f" ({'n' * 501})",
    ],
    "tailnum": [None, "", "NOTAIL", "T2", "t1"],
    "origairportname": AIRPORT_NAMES,
    "destairportname": AIRPORT_NAMES,
    "origincityname": [None],
    "deststatename": [None, "S" * 51],
    "crsdeptime": CLOCK_TIMES,
    "deptime": CLOCK_TIMES,
    "crsarrtime": CLOCK_TIMES,
    "arrtime": CLOCK_TIMES,
    "depdelay": DELAYS,
    "arrdelay": DELAYS,
    "actualelapsedtime": [None, 20, 999],
    "cancelled": [None, True, False],
    "distance": [
        None,
        "",
        " ",
        "0",
        ".",
        "5.",
        ".5",
        "1.2.3",
        "-85 miles",
        "1,500 mi",
        "1500.5",
        "100.495",
        "3000.49",
    ]
    + [
        "3000.5",
        "5000.004",
        "5000.005",
        "99999999.994",
        "99999999.995",
        "9" * 38,
        "9" * 39,
        "２７０",
    ]
    + ["0" * 50 + "7", "100.4" + "9" * 50, "9" * 38 + ".5"],
}

# Keep name variants rare, because each one causes join fan-out of its flights in the view.
EDGE_CASE_PROBABILITIES = {
    column: 0.02 if "name" in column else 0.5 for column in EDGE_CASE_VALUES
}

EDGE_CASE_RAW_FIELDS = {
    "transactionid": ["", '""', "999999999.4", "999999999.5", "1e3"],
    "flightnum": [
        "+7",
        "-0.5",
        "0009999.49",
        "9999.5",
        "-9999.5",
        " 7",
        "7.",
        ".5",
        '"12"',
        "７",
        "1" * 60,
    ],
    "crselapsedtime": ["999", "1000"],
    "tailnum": [
        '"a|b"',
        '"a""b"',
        '""',
        '""""',
        '"',
        '"a"b',
        'a"b',
        'a""b',
        '"a" ',
        ' "a"',
        "a\\",
        '"a\\"',
        '"|"',
    ],
    "cancelled": ["TRUE", "t", "Yes", "N", "0", '"1"', "", "2", " t", "maybe", "yeſ"],
    "distance": ["", '"415', '"1,200 miles"', "415|", '415|"', "x" * 20000],
}

AIRPORT_TIMEZONES = {
    "AAA": "America/New_York",
    "BBB": "America/Los_Angeles",
    "CCC": "PST",
    "DDD": "+02:00",
    "EEE": "MST",
} | {
    "aaa": "america/new_york",
    "": None,
    "～": "America/Nowhere",
    "\U0001d400": "Australia/Lord_Howe",
}

QUERY_TEXTS = [
    None,
    "",
    "select 1 from VW_FLIGHTS",
    "select 2\nfrom vw\nflights",
    "vw\U0001d400flights",
    "vwflights",
    "vw_flİghts",
    "select * from t where a in ('x''y', 'z', 3.5)",
]


def generate_edge_case_tables():
    rng = random.Random(7)
    ids = [None, 77, -3, 10000500, *range(1, 400)]
    flights = [
        make_flight(rng.choice(ids), **_generate_flight_overrides(rng))
        for _ in range(500)
    ]
    flights += [
        make_flight(900, dest="ONLY", destairportname=name)
        for name in ("X: One", "X: Two")
    ] + flights[:20]
    deliveries = [
        make_delivery(
            3 * n,
            rng.choice([None, *range(300, 500)]),
            2 + n // 100,
            **_generate_flight_overrides(rng, "NEW", "N2"),
        )
        for n in range(300)
    ]
    deliveries += [
        make_delivery(1000 + n, 1000 + n, 9, flightdate=20250107 + n % 3)
        for n in range(30)
    ]
    rng.shuffle(deliveries)
    return {
        "stg_flights": flights,
        "flight_deliveries": deliveries,
        "flight_lines": _generate_landing_lines(rng),
        "airport_zones": [
            {"airport": airport, "tz_name": tz_name}
            for airport, tz_name in AIRPORT_TIMEZONES.items()
        ],
        "load_log": [_generate_load_log_entry(rng, n) for n in range(200)],
        "query_log": [_generate_query_log_entry(rng, n) for n in range(200)],
    }


def _generate_flight_overrides(rng, *new_codes):
    airlines = AIRLINES + list(new_codes)
    airports = AIRPORTS + list(new_codes)
    codes = {
        "airline": rng.choice(airlines),
        "origin": rng.choice(airports),
        "dest": rng.choice(airports),
    }
    return codes | {
        column: rng.choice(values)
        for column, values in EDGE_CASE_VALUES.items()
        if rng.random() < EDGE_CASE_PROBABILITIES[column]
    }


def _generate_landing_lines(rng):
    raw_field_lines = [
        make_landing_line(**{column: value})
        for column, values in EDGE_CASE_RAW_FIELDS.items()
        for value in values
    ]
    random_lines = [
        make_landing_line(n, **_generate_flight_overrides(rng)).replace("\n", " ")
        for n in range(150)
    ]
    lines = make_archive_rows(
        {
            "spellings.gz": [
                HEADER,
                *raw_field_lines,
                "",
                "|" * 30,
                "|" * 29,
                HEADER,
                "",
            ],
            "a b+%[1].gz": [HEADER, *random_lines],
            "_hidden.gz": [
                HEADER,
                make_landing_line(flightdate=20100101),
                make_landing_line(flightdate=20100105),
            ],
            "no:extension": ["", make_landing_line(flightdate=20100105), "", "5"],
            "Undated.gz": [make_landing_line(5), make_landing_line(6, flightdate=0)],
            "header_only.gz": [HEADER],
            "commas.gz": [
                HEADER.replace("|", ","),
                make_landing_line().replace("|", ","),
            ],
        }
    )
    rng.shuffle(lines)
    return lines


def _generate_load_log_entry(rng, load_id):
    noon = datetime(2025, 1, 31, 12)
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    return {
        "load_id": load_id,
        "table_name": rng.choice(
            ["stg_flights", "STG_FLIGHTS", "stg_flights ", "ÉTÉ", "été"]
        ),
        "file_name": rng.choice(["a.gz", "b.gz"]),
        "loaded_at": noon
        - rng.choice(
            [
                -microsecond,
                0 * microsecond,
                hour,
                hour + microsecond,
                hour * rng.randrange(3000),
            ]
        ),
        "status": rng.choice(["loaded", "partial", "failed", "aborted", "FAILED"]),
        "file_bytes": rng.choice([None, 2**40]),
        "rows_parsed": rng.choice([None, 0, 100]),
        "rows_loaded": rng.choice([None, 0, 95, 96]),
        "error_count": rng.choice([None, 5]),
        "first_error": rng.choice([None, "", f"bad line {load_id}"]),
    }


def _generate_query_log_entry(rng, query_id):
    return {
        "query_id": query_id,
        "user_name": rng.choice([None, "ada", "Ada"]),
        "query_text": rng.choice(QUERY_TEXTS),
        "start_time": datetime(2024, 12, 29, 23, 59, 59)
        + timedelta(seconds=rng.choice([0, 1, -query_id * 50000])),
        "elapsed_ms": rng.choice([None, None, 5, 900]),
        "bytes_scanned": rng.choice([None, 10]),
        "status": rng.choice(["success", "failed", "Failed"]),
    }
