"""Small raw tables of dirty test data. All names and values are synthetic, and the corrupt ones are intentional."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tripmart.sources.tables import BUS_COLUMNS

TOWNS = [
    "Ashby",
    "brill",
    " CORVE ",
    "d'Évry",
    "Ashby\xa0",
    "elm 3rd gate",
    'Fen, "Old"',
    "𐐨𐐩",
    "ｚed",
    "",
    None,
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "inf",
    "-inf",
    "1,250",
    "12 approx",
    "1e9",
    "1e400",
    "0x1F",
    "4d",
    "١٢",
]
EDGE_CASE_NUMBERS = [
    "-7",
    "0",
    "-0",
    " 41.0\t",
    "1.2E+02",
    "+5",
    ".5",
    "33.25",
    "999999999",
    "17.",
]
INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "01/02/2024",
    "2024-1-5",
    "2024-03-01 10:00:00",
    "0000-01-01",
    "20240301",
]
EDGE_CASE_DATES = [
    "2018-06-01",
    " 2024-11-01\xa0",
    "2024-11-01",
    "2024-02-29",
    "2026-01-01",
    "2026-01-02",
    "2021-01-03",
]


class DirtyDataGenerator(random.Random):
    def number(self, low: int, high: int) -> str | None:
        return self.choice(
            self.choices(
                [INVALID_NUMBERS, EDGE_CASE_NUMBERS, [str(self.randint(low, high))]],
                [1, 1, 8],
            )[0]
        )

    def day(self) -> str | None:
        valid_date = str(date(2024, 7, 20) + timedelta(self.randrange(130)))
        return self.choice(
            self.choices([INVALID_DATES, EDGE_CASE_DATES, [valid_date]], [1, 3, 8])[0]
        )

    def route(self) -> str | None:
        random_route = self.choice(["-", " - ", "-via-", " "]).join(
            self.choices(TOWNS[:-1], k=2)
        )
        return self.choice(
            [
                "Ashby-Brill",
                "ASHBY-brill ",
                "Brill-Corve",
                random_route,
                random_route,
                self.choice([None, "x" * 250]),
            ]
        )

    def with_repeats(self, rows: list[dict], id_column: str = "row_id") -> list[dict]:
        """Assign signed 64-bit IDs and add duplicates, mostly under new IDs. One row is heavily duplicated for skew."""
        with_duplicates = rows + self.sample(rows, 10) + [rows[0]] * (len(rows) // 2)
        ids = self.sample(range(-(2**40), 2**58), len(with_duplicates))
        rows_with_ids = [
            row | {id_column: row_id} for row, row_id in zip(with_duplicates, ids)
        ]
        return self.sample(rows_with_ids + rows_with_ids[:5], len(rows_with_ids) + 5)

    def bus_trip(self) -> dict:
        numeric_columns = (
            "capacity",
            "passengers",
            "occupancy_rate",
            "distance_km",
            "fare_per_passenger",
            "fuel_consumed_liters",
        )
        return {
            "bus_id": self.choice(["B1", " b2", None]),
            "route": self.route(),
            "bus_type": self.choice(
                ["Night Berth", "night BERTH", "Day Coach", "Twin-berth", None]
            ),
            "depot": self.choice(TOWNS),
            "trip_date": self.day(),
            **{name: self.number(5, 95) for name in numeric_columns},
            "revenue": self.number(100, 90000),
            "month_name": self.choice(["may", None]),
            "day_of_week": self.choice(["FRIDAY", "\t"]),
        }

    def schedule(self) -> dict:
        times = [
            "06:05",
            "7:30",
            "23:59:10",
            " 8 : 5 ",
            "24:00",
            "25:70",
            "9999:1",
            "--",
            "9",
            "9:15 PM",
            "1:23456",
            None,
        ]
        services = [
            "SF Express",
            "Sf",
            "memu",
            "Garib Rath",
            "Bypass",
            "RAJDHANI Duronto",
            "Intercity and then some",
        ]
        return {
            "train_no": self.choice(["007", "12", None]),
            "train_name": self.choice(
                [None, f"Ashby {self.choice(services)} ", f"𐐨 {self.choice(services)}"]
            ),
            "source_station": self.choice(TOWNS),
            "destination_station": self.choice(TOWNS[:3]),
            "departure_time": self.choice(times),
            "arrival_time": self.choice(times),
            "distance_km": self.choice([self.number(20, 1500), "400", "1000"]),
            "days_of_week": self.choice(
                [
                    "Mon,Thu",
                    "SATURDAY",
                    "Daily",
                    "mon,tue,wed,thu,fri,sat,sun",
                    "monsoon",
                    None,
                ]
            ),
            "classes": self.choice(
                ["1A,SL", " 2A ,\xa03A", "sl", "GN,", "", " ", "1A1A", None]
            ),
            "intermediate_stops": self.choice(["A|B|C", "A", "A|", " ", None]),
            "passengers": self.number(50, 900),
        }

    def flight(self) -> dict:
        times = [
            "00:00",
            "7:5",
            "23:59",
            "24:00",
            "12:60",
            "02:10 +1 day",
            " 9:30 ",
            "noon",
            None,
        ]
        durations = [
            "2h 30min",
            "3h",
            "45min",
            "2h 30m",
            " 2H05 ",
            "2 h 5 min",
            "2:30",
            "few min",
            "12345h",
            "",
            None,
        ]
        return {
            "airline": self.choice(
                ["GullAir", "gullair ", "Tern", "Petrel", "Unlisted", None]
            ),
            "date_of_journey": self.day(),
            "source_city": self.choice(TOWNS),
            "destination_city": self.choice(TOWNS[:4]),
            "route": self.choice(["AS → BR", None]),
            "dep_time": self.choice(times),
            "arrival_time": self.choice(times),
            "duration": self.choice(durations),
            "total_stops": self.choice(
                [
                    "non-stop",
                    "1 stop",
                    "\xa02 stops",
                    "2+ stops",
                    "3 NONstop",
                    "4",
                    "1\tstop",
                    None,
                ]
            ),
            "additional_info": self.choice(["no info", None]),
            "price": self.number(2000, 9000),
            "passengers": self.number(20, 260),
        }

    def request(self) -> dict:
        amounts = [
            None,
            0.0,
            -12.5,
            75.0,
            450.0,
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        return {
            "requested_at": datetime(2025, 6, self.randint(1, 30), 23, 59, 59),
            "transport_mode": self.choice(
                ["Bus", " BUSES", "train", "Railways\t", "flight", "ferry", "", None]
            ),
            "route": self.route(),
            "trip_date": self.day(),
            "service_type": self.choice(
                ["night berth", "Local", "Tern", "Nothing Known", None]
            ),
            "distance_km": self.choice(amounts),
            "capacity": self.choice([None, 0, -1, 45, 300, 2**31 - 1]),
            "fare_per_passenger": self.choice(amounts),
            "is_holiday": self.choice([None, 0, 1, 2]),
            "vehicle_capacity": self.choice([None, 0, -3, 1, 40]),
            "depot": self.choice(TOWNS),
        }


def format_csv_line(values) -> str:
    return ",".join(
        "" if value is None else '"' + value.replace('"', '""') + '"'
        for value in values
    )


def make_delivered_files(bus_trips: list[dict]) -> list[dict]:
    existing_trip_lines = [
        format_csv_line(trip[name] for name in BUS_COLUMNS) for trip in bus_trips[:30]
    ]
    file_specs = [
        (
            "bus",
            "raw",
            "a.csv",
            "\n".join(
                [",".join(BUS_COLUMNS), *existing_trip_lines, *existing_trip_lines[:3]]
            ),
        ),
        ("bus", "datasets", "a.csv", "route,trip_date\nShadowed-Route,2024-01-01\n"),
        ("bus", "datasets", "b.csv", "route\nOlder-Upload\n"),
        (
            "bus",
            "datasets",
            "b.csv",
            '\N{BOM}\r\n Trip Date ,"ROUTE",route,extra\r\n\r\n2024-01-01,New-Way,second\r\nbad,Lost-Way',
        ),
        (
            "bus",
            "raw",
            "c.csv",
            'route,depot\n"open,x\na"b,c\n"a"b,c\na,b,c\n""," ""q"", r "\n,\n \nmid\rdle,last\r',
        ),
        (
            "bus",
            "raw",
            "again.csv",
            "trip_date,route\n2024-01-01,New-Way\n2024-01-01,New-Way\n",
        ),
        ("bus", "raw", "d.csv", '"route,depot\nA-B,C\n'),
        ("bus", "raw", "é/?.csv", "\N{BOM}\N{BOM}route,depot\nA-B,C"),
        ("bus", "archive", "e.csv", "route\nArchived-Route\n"),
        ("bus", "raw", "empty.csv", ""),
        ("bus", "raw", "null.csv", None),
        ("bus", "raw", "header.csv", "route\n\n"),
        (
            "rail",
            "raw",
            "a.csv",
            'Source-Station,Destination Station,classes\nASHBY,zed,"1A,SL"\n,,\n',
        ),
        (
            "flights",
            "datasets",
            "a.csv",
            "index,route,source_city\n0,AS → BR,Ünder\n1,AS → BR,Ünder\n",
        ),
    ]
    return [
        dict(
            zip(("dataset", "folder", "file_name", "file_text"), file_spec),
            file_id=file_id,
            delivered_at=datetime(2025, 7, 1),
        )
        for file_id, file_spec in enumerate(file_specs, start=-2)
    ]


HOLIDAYS = [
    {"month_day": day, "holiday_name": f"Feast {day}"}
    for day in ("11-01", "02-29", "01-01", "8-15", "13-45", "soon")
]
AIRLINE_TIERS = [
    {"airline": name, "tier": tier}
    for name, tier in (("Gullair", 1), ("Tern", 3), ("Petrel", 7), ("UNLISTED", 1))
]
HUBS = [
    {
        "hub_name": name,
        "hub_code": "X",
        "longitude": 0.0,
        "latitude": 0.0,
        "hub_type": "hub",
        "in_home_region": is_home,
    }
    for name, is_home in (("Ashby", True), ("Brill", True), ("Corve", False))
]


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = DirtyDataGenerator(seed)
    bus_trips = generator.with_repeats([generator.bus_trip() for _ in range(300)])
    return {
        "bus_trips": bus_trips,
        "rail_schedules": generator.with_repeats(
            [generator.schedule() for _ in range(90)]
        ),
        "flights": generator.with_repeats([generator.flight() for _ in range(120)]),
        "trip_requests": generator.with_repeats(
            [generator.request() for _ in range(120)], "request_id"
        ),
        "csv_files": make_delivered_files(bus_trips),
        "holidays": HOLIDAYS,
        "airline_tiers": AIRLINE_TIERS,
        "transit_hubs": HUBS,
    }
