"""A small synthetic dataset of edge cases: ties, nulls, duplicates and boundary values."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    HEADER,
    csv_line,
    make_delivery_rows,
    message,
    report,
    format_export_time,
    write_dataset,
)

_BASE_TIMESTAMPS = [
    datetime(2000, 12, 31, 23, 50),
    datetime(2001, 1, 28, 12, 0),
    datetime(2019, 3, 14, 23, 59, 59),
    datetime(2020, 2, 29),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 10, 31, 1, 30),
    datetime(2022, 3, 14, 5, 59, 59),
    datetime(2022, 10, 17, 21, 45),
    datetime(2022, 12, 31, 23, 55),
]
_TIME_OFFSETS_SECONDS = [0, 0, 0, 1, 600, 900, 901, 1800, 72 * 3600, 72 * 3600 + 1]
_TIME_OFFSETS_SECONDS += [days * 86400 for days in (7, 8, 14, 15, 30)]
_EDGE_CASE_TIMES = [
    "1/1/0002 1:1:1 am",
    "10/10/1582 12:00:00 PM",
    "12/31/1969 11:59:59 PM",
]
_INVALID_TIMES = [
    "",
    "soon",
    "02/29/2021 01:00:00 AM",
    "01/01/2021 00:30:00 AM",
    "2021-01-01",
]
_CATEGORIES = ["THEFT", "BURGLARY", "ROBBERY", "VEHICLE THEFT", "ARSON"] * 4
_CATEGORIES += [
    "Theft",
    " burglary",
    "ROBBERY ",
    "VEHICLE - THEFT",
    "Größe",
    "É",
    "",
    "--",
    None,
]
_BLOCKS = ["001XX N ELM ST"] * 4 + [
    "001xx n elm st ",
    "002XX S ÖLM AVE",
    "002XX S ölm AVE",
]
_BLOCKS += [f"{number:03}XX W OAK RD" for number in range(14)] + ["", None]
_TEXTS = ["PLAIN", 'said "no", left', "C:\\dir\\", '\\"', " padded ", "#1", '"']
_TEXTS += ["😀", "\uffff", "", None]
_FLAGS = ["true", "false", "false", " True ", "FALSE", "unknown", "", None]
_COORDINATE_OFFSETS = [
    0,
    0,
    0,
    1,
    250,
    300,
    400,
    500,
    600,
    707,
    708,
    800,
    1000,
    1001,
    2000,
    2500,
    4000,
]
_DEGREES = [
    36.5,
    36.5001,
    -48.25,
    85.0,
    -85.0,
    85.1,
    180.0,
    -180.0,
    0.0,
    -0.0,
    1e-7,
    None,
]

# Deliberately malformed CSV lines, plus valid lines that only look malformed.
_MALFORMED_LINES = [
    "",
    "  ",
    HEADER,
    "1,2,3",
    "," * 22,
    "," * 21,
    '7,"open' + "," * 20,
    '7,mis"placed' + "," * 20,
    '7,"early"close' + "," * 20,
    '7, "spaced"' + "," * 20,
    '"8","",""' + "," * 19,
    '+9,"""",,"a""",\r' + "," * 17,
    "9223372036854775807" + "," * 21,
    "9223372036854775808" + "," * 21,
    " 5" + "," * 21,
    "5.0,,bad date" + "," * 19,
    "5,,02/30/2021 01:00:00 AM" + "," * 19,
    *(
        "6" + "," * 19 + f"{number},,"
        for number in ("NaN", "1d", "1.", ".5", "-1e-3", ".", "1e")
    ),
]


def write_edge_case_dataset(
    output_dir: Path, invalid_times: bool, seed: int = 0
) -> str:
    """Write the dataset. Disable ``invalid_times`` for jobs that must fail on invalid timestamps."""
    generator = _EdgeCaseGenerator(seed)
    incidents = [generator.report(invalid_times) for _ in range(700)]
    for row in incidents[:40]:
        row["description"] = generator.pick(["two\nlines", "cr\rand crlf\r\n", "\n"])
        row["latitude"] = generator.pick([math.nan, math.inf, 36.5])
    incidents += incidents[-60:] + [incidents[-1]] * 20 + [report()]
    incidents += [
        {**row, "case_number": f"X{generator.pick(range(6))}"}
        for row in incidents[-90:]
    ]
    updates = [
        generator.message(update_id)
        for update_id in generator.random.sample(range(-9, 999), 500)
    ]
    updates += generator.random.sample(updates, 40)
    return write_dataset(
        output_dir,
        incidents=incidents,
        incident_updates=updates,
        landing_lines=generator.delivery(),
        **_build_lookup_tables(),
    )


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self, base_timestamps: list[datetime], invalid: bool) -> str | None:
        if self.random.random() < 0.08:
            return self.pick(
                [None, *_EDGE_CASE_TIMES, *(_INVALID_TIMES if invalid else ())]
            )
        text = format_export_time(
            self.pick(base_timestamps)
            + timedelta(seconds=self.pick(_TIME_OFFSETS_SECONDS))
        )
        return self.pick(
            [text, text, text, f" {text.lower()} ", text.removeprefix("0")]
        )

    def code(self, *numbers: int) -> str | None:
        number = self.pick(numbers)
        common_formats = [str(number)] * 12 + [f"{number:04}", f" {number}.0 "] * 3
        return self.pick(
            common_formats
            + [None, self.pick(["N/A", f"{number}.00", "-1", "0", "9" * 10])]
        )

    def report(
        self, invalid_times: bool, base_timestamps: list[datetime] = _BASE_TIMESTAMPS
    ) -> dict:
        is_outlier = self.random.random() < 0.02
        x, y = (
            (
                self.pick([1, 999_999_999])
                if is_outlier
                else 3000 + self.pick(_COORDINATE_OFFSETS)
            )
            for _ in "xy"
        )
        return report(
            id=self.pick(
                [None, -1, 0, 2**63 - 1, *range(2**32, 2**32 + 400), *[7] * 40]
            ),
            case_number=self.pick(
                [None, "", "a1", "A1 ", *(f"A{n}" for n in range(40))]
            ),
            date_text=self.time(base_timestamps, invalid_times),
            block=self.pick(_BLOCKS),
            iucr=self.pick(["0110", "110", " 110 ", "041a", "0810", "99999", "", None]),
            primary_type=self.pick(_CATEGORIES),
            description=self.pick(_TEXTS),
            location_description=self.pick(["STREET", "street", "HOUSE", "", None]),
            arrest=self.pick(_FLAGS),
            domestic=self.pick(_FLAGS),
            beat=self.code(111, 112, 211, 999),
            district=self.code(1, 1, 2, 31),
            ward=self.code(1 + (x > 3500)),
            community_area=self.code(1, 2, 77),
            x_coordinate=self.code(x),
            y_coordinate=self.code(y),
            incident_year=self.pick([2000, 2001, 2021, 2022, 2023, None]),
            updated_on=self.time(_BASE_TIMESTAMPS[-2:], invalid=True),
            latitude=self.pick(_DEGREES),
            longitude=self.pick(_DEGREES),
            location_text=self.pick(_TEXTS),
        )

    def message(self, update_id: int) -> dict:
        month_starts = [datetime(2023, month, 1) for month in (3, 6, 7, 12)]
        hours = self.pick([0, 0, 1, 24, 719, 720, 721, 744])
        published_at = self.pick(month_starts) + timedelta(
            hours=hours, microseconds=self.pick([0, 0, -1])
        )
        values = self.report(True, [*month_starts, _BASE_TIMESTAMPS[-1]])
        operation = self.pick(["insert", "insert", "update", "update", "delete"])
        if operation == "delete":
            values = {name: values[name] for name in ("id", "updated_on")}
        return message(update_id, operation, published_at, **values)

    def delivery(self) -> list[dict]:
        first_batch, second_batch, third_batch = (
            [self.report(False) for _ in range(60)] for _ in range(3)
        )
        updated_rows = [
            {**row, "ward": "5", "latitude": None} for row in second_batch[:10]
        ]
        lines = make_delivery_rows(
            {
                "landing/incidents_2020_00.csv": [
                    HEADER,
                    *map(csv_line, first_batch + first_batch[:5]),
                    "",
                ],
                "landing/incidents_2021_00.csv": ["", *map(csv_line, second_batch)],
                "landing/incidents_2022 a+b=100%.csv": [
                    *map(csv_line, third_batch),
                    "," * 21 + "cr\r",
                ],
                "landing/incidents_2023_00.csv": ["\ufeff" + HEADER],
                "landing/incidents_2023_00.csv.tmp": [HEADER, "cut,off"],
                "landing/notes.txt": ["notes", "more notes"],
                "resend/incidents_2020_00.csv": [HEADER],
                "resend/incidents_2021_00.csv": [
                    HEADER,
                    *map(csv_line, updated_rows + second_batch[20:]),
                ],
                "resend/incidents_2021_01.csv": [HEADER, *_MALFORMED_LINES],
                "loose.csv": [HEADER, csv_line(first_batch[0])],
            }
        )
        self.random.shuffle(lines)
        return lines


def _build_lookup_tables() -> dict[str, list[dict]]:
    def make_polygon(*vertices: tuple[int, int]) -> list[dict]:
        return [{"x": x, "y": y} for x, y in vertices]

    def make_rows(columns: str, *values: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row)) for row in values]

    concave = make_polygon(
        (3000, 3000), (4000, 3000), (4000, 4000), (3500, 3500), (3000, 4000)
    )
    adjacent = make_polygon((4000, 3000), (4000, 5000), (7000, 5000), (5500, 3000))
    overlapping = make_polygon((2500, 3300), (3600, 3300), (3600, 7000))
    return {
        "offense_codes": make_rows(
            "iucr primary_type offense_group harm_weight",
            ("0110", " Robbery", "violent", 300),
            ("041A", "THEFT", "property", None),
            ("0000", "ARSON", "other", 1),
        ),
        "beats": make_rows(
            "beat district officers boundary",
            ("0112", "001", 4, concave),
            ("0111", "001", 0, adjacent),
            ("0211", "002", None, overlapping),
        ),
        "community_areas": make_rows(
            "community_area area_name boundary",
            ("1", "Notch", concave),
            ("02", "Side", adjacent),
            ("3.0", "Wedge", overlapping),
        ),
        "area_census": make_rows(
            "community_area census_year residents",
            ("1", 2000, 500),
            ("1", 2020, None),
            ("2.0", 2010, 70),
            ("2", 2022, 0),
        ),
        "facilities": make_rows(
            "facility_id facility_kind x y",
            (5, "station", 3000, 3000),
            (4, "station", 3000, 3000),
            (3, "station", 4000, 3000),
            (2, "station", None, 3000),
            (1, "station", -90_000, 0),
            (6, "school", 5000, 7000),
            (7, "park", 7000, 5000),
            (8, "tavern", 7000, 3000),
        ),
    }
