"""Edge-case test data for both feeds. All data, including the malformed records, is synthetic.

Values are sampled from small pools so that ties, collisions, amendments and nulls are common.
"""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from starplate.sources.feeds import CHICAGO, DALLAS, Feed
from tests.rows import chicago_row, dallas_row, file_lineage

LOAD_TIMES = [
    datetime(2022, 11, 6, 6, 30, tzinfo=UTC),
    datetime(2022, 11, 6, 7, 30, tzinfo=UTC),
    datetime(2023, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
    datetime(2024, 7, 1, tzinfo=UTC),
    datetime(2025, 1, 27, 2, tzinfo=UTC),
]
RESEND_TIME = datetime(2024, 4, 1, tzinfo=UTC)
_DAYS = [
    start + timedelta(days)
    for start in (date(2021, 1, 1), date(2023, 3, 31), date(2023, 12, 31))
    for days in (0, 1, 30, 31, 365, 366)
]
_NAMES = [
    "CAFE A",
    "cafe a ",
    "CAFE\u00a0A #12",
    "CAF\u00c9 A",
    "CAFE\u0301 A",
    "CAFE \U0001f35c",
    "GRILL",
    "#7",
    "",
]
_ADDRESSES = ["1 MAIN ST", "1 main  st", " 1 MAIN ST", "NA", None]
_POINTS = [
    (41.88 + north * 0.0017, -87.63 + east * 0.0021)
    for north in (0, 1, 2, 7)
    for east in (0, 1, 5)
]
_BAD_POINTS = [(None, None), (0.0, 0.0), (-0.0, 0.0), (-87.63, 41.88)]
_LONG_TEXT = "long " * 900
_TEXTS = [
    "leak",
    "Leak",
    "non-critical dust",
    "URGENT\nflies",
    "serious priority",
    "Serious",
    "",
    " ",
    _LONG_TEXT,
    None,
]
_RESULTS = [
    "Pass",
    "Pass ",
    "pass w/conditions",
    "Fail",
    "FAIL",
    "Fail",
    "No Entry",
    "Out of Business",
]
_NEED_QUOTES = ["a,b", 'a 2" gap', "two\nlines", "two\r\nlines", '"', "\n\n"]

_FIELD_VALUES_BY_TYPE = {
    "string": ["plain", " padded ", *_NEED_QUOTES, "c:\\", "#\u8336\U0001f35c", ""],
    "int": ["7", "+7", "-0", "007", "2147483647", ""] * 4
    + ["2147483648", " 7", "7.0", "FY2025", "7\n", "\u0667"],
    "bigint": ["3000000001", "-1", ""] * 4 + ["9223372036854775808", "n/a"],
    "double": ["41.5", "-87", ".5", "5.", "1e-3", ""] * 4 + ["NaN", "1d", "1,5"],
    "date": ["2025-01-31", "2024-02-29", ""] * 4
    + ["2025-02-29", "2025-1-5", "03/14/2025", "2025"],
}


def chicago_rows() -> list[dict]:
    rng = random.Random(1)
    choice = rng.choice
    rows = []
    for _ in range(420):
        license = choice(
            [1, 1, 1, 2, 3, None, rng.randrange(4, 60), rng.randrange(4, 60)]
        )
        use_address_pool = license is None or license < 12
        latitude, longitude = choice(_POINTS + _BAD_POINTS)
        inspection = chicago_row(
            inspection_id=_maybe_null(rng, rng.randrange(260)),
            dba_name=_maybe_null(rng, choice(_NAMES)),
            new_dba_name=choice([None, None, None, "GRILL"]),
            address=(
                choice(_ADDRESSES) if use_address_pool else f"{license // 2} OAK ST"
            ),
            license=license,
            risk=choice(["High", "Low", None]),
            zip=_maybe_null(rng, choice([60601, 60601, 4251])),
            inspection_date=_maybe_null(rng, choice(_DAYS)),
            inspection_type=_maybe_null(
                rng,
                choice(["Canvass", "License Complaint", "complaint", "F\u00eate", ""]),
            ),
            results=_maybe_null(rng, choice(_RESULTS)),
            latitude=latitude,
            longitude=longitude,
            violation_count=choice([1, 2, 3, None]),
            valid_zip=choice(["Valid"] * 20 + ["valid", None]),
            **file_lineage(choice(["a.csv", "b.csv", "B.csv"]), choice(LOAD_TIMES)),
        )
        for _ in range(rng.randint(1, 4)):
            code, description = choice(["7", "07", "10", "9", "19A", None]), choice(
                _TEXTS
            )
            comment = choice(
                [
                    "",
                    " - Comments: saw flies",
                    " - Comments: FOUND a leak. Comments: again",
                ]
            )
            violation = {
                "violation_code": code,
                "violation_description": description,
                "violations": code and code + comment,
            }
            rows.append(inspection | violation)
            if rng.random() < 0.2:
                overrides = choice(
                    [
                        {},
                        {"dba_name": "GRILL"},
                        {"risk": None},
                        {"violation_count": 9},
                        {"city": ""},
                    ]
                )
                rows.append(rows[-1] | overrides)
    overflow_row = chicago_row(
        inspection_id=999, license=999, violation_description=None
    )
    rows += [overflow_row | {"violation_code": str(code)} for code in range(30)]
    rows.append(
        chicago_row(
            inspection_id=998,
            inspection_type="Audit",
            **file_lineage("late.csv", LOAD_TIMES[-1]),
        )
    )
    rows += [row | file_lineage("resent.csv", RESEND_TIME) for row in rows[:20]]
    return rows


def dallas_rows() -> list[dict]:
    rng = random.Random(2)
    choice = rng.choice
    rows = []
    for _ in range(420):
        inspection_date = choice(_DAYS)
        all_slots = [f"text {slot}" for slot in range(25)]
        descriptions = choice(
            [
                [],
                all_slots,
                [None] * 24 + ["urgent"],
                *([rng.choices(_TEXTS, k=rng.randint(1, 6))] * 9),
            ]
        )
        latitude, longitude = choice(_POINTS[:1] + _BAD_POINTS)
        rows.append(
            dallas_row(
                *descriptions,
                restaurant_name=_maybe_null(rng, choice(_NAMES + ["GRILL"] * 9)),
                street_address=choice(_ADDRESSES),
                zip_code=choice(
                    ["75201"] * 20
                    + ["75202", "75201\n", "75201 ", "75201-1234", "7520", None]
                ),
                inspection_date=_maybe_null(rng, inspection_date),
                inspection_type=_maybe_null(
                    rng, choice(["Routine", "Routine", "routine"])
                ),
                inspection_score=choice([100, 101, 90, 89, 89, 75, 60, -5, None]),
                inspection_year=_maybe_null(rng, inspection_date.year),
                inspection_month=choice([inspection_date.month] * 8 + [1, None]),
                has_critical=choice(["Yes", " no ", "NO", "Y", None]),
                latitude=latitude,
                longitude=longitude,
                **file_lineage(choice(["a.csv", "b.csv", "B.csv"]), choice(LOAD_TIMES)),
            )
        )
        if rng.random() < 0.25:
            overrides = choice(
                [
                    {},
                    {"inspection_score": 70},
                    {"violation_description_2": "other"},
                    {"street_unit": "9"},
                ]
            )
            rows.append(rows[-1] | overrides)
    rows += [row | file_lineage("resent.csv", RESEND_TIME) for row in rows[:20]]
    return rows


def chicago_files() -> dict[str, str]:
    return _files(CHICAGO)


def dallas_files() -> dict[str, str]:
    return _files(DALLAS)


def csv_line(fields: Sequence[str]) -> str:
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",\r\n') else field
        for field in fields
    )


def _files(feed: Feed) -> dict[str, str]:
    rng = random.Random(3)
    columns = list(feed.header)

    def generate_csv(
        header: Sequence[str], num_records: int, line_endings: Sequence[str] = ("\n",)
    ) -> str:
        lines = [csv_line(header)]
        for _ in range(num_records):
            fields = [
                rng.choice(_FIELD_VALUES_BY_TYPE[feed.header.get(name, "string")])
                for name in header
            ]
            lines.append(
                csv_line(
                    rng.choice(
                        [fields] * 8 + [fields[:5], [*fields, "surplus"], [*fields, ""]]
                    )
                )
            )
        return "".join(line + rng.choice(line_endings) for line in lines)

    plain_csv = generate_csv(columns, 12)
    header = csv_line(columns)
    return {
        "plain.csv": plain_csv,
        "again.csv": plain_csv,
        "crlf.csv": "\ufeff" + generate_csv(columns, 12, ["\r\n"]).removesuffix("\r\n"),
        "empty.csv": "",
        "mixed ends + 100%41 [\u00e9].csv": "\r\n\n"
        + generate_csv(columns, 40, ["\n", "\r\n", "\n\n"]),
        "blank.csv": "\ufeff\n\r\n",
        "_hidden:12.csv": generate_csv(columns, 2),
        "header_only.csv": header,
        "reordered.csv": generate_csv(columns[::-1], 5),
        "added.csv": generate_csv([*columns, "Badge", columns[0].upper(), "Badge"], 5),
        "dropped.csv": generate_csv(columns[1:], 5),
        "trailing_comma.csv": generate_csv([*columns, ""], 2),
        "quoted_header.csv.gz": ",".join(f'"{name}"' for name in columns)
        + '\n1,a 2" gap,"",x\n \n,\n',
        "typed.csv": (
            "Small,Large,Real,Day,Flag,Mixed,Unused\n+1,1,1,2024-02-29,TRUE,1,\n-02,2147483648,1e3,,false,true,\n"
        ),
        "empty_too.csv": "",
        "thrice.csv": plain_csv,
    }


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.03 else value
