"""A small synthetic snapshot of edge cases: nulls, NaN, duplicates, ties, unusual names and boundary timestamps."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import INF, NAN, write_topic_file, numbered, utc
from tickloom.queries.snapshot import AS_OF
from tickloom.schemas import INPUT_SCHEMAS

PAIRS = [
    "USDKRW",
    "usdkrw",
    "",
    "A_B",
    'A/"B"',
    "환율",
    "\N{BANKNOTE WITH YEN SIGN}",
    "\N{FULLWIDTH WON SIGN}",
]
MODELS = [
    "dlinear",
    "gru",
    "lstm",
    "arima",
    "gruh5",
    "LSTMH5",
    "arimah7",
    "dlinearh5h7",
    "h5",
    "",
    " gru",
    "B_gru",
]
VALUES = [1.5, -2.25, 0.0, 1 / 128, 1300.1234565, 7e8, None, NAN, INF, -INF]
PRICES = ["1.5", " -0.0000005", "0", "1.4e+03", "999999.9999995", "NaN", ""]
INSTANTS = [
    utc(text)
    for text in (
        "2025-04-17T14:59:59.999999",
        "2025-04-17T15:00:00",
        "2025-10-14T14:59:59.999999",
        "2025-10-14T15:00:00",
        "2025-10-14T15:00:00.000001",
        "2025-10-14T15:00:01",
        "2025-10-15T15:00:00",
    )
]


def write_edge_case_snapshot(output_dir: Path) -> None:
    """Write each table as a directory of two Parquet files, with rows in random order."""
    rng = random.Random(7)
    for table_name, rows in _generate_tables(rng).items():
        rng.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            write_topic_file(
                output_dir / f"{table_name}.parquet",
                file_rows,
                INPUT_SCHEMAS[table_name],
            )


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_date():
        return AS_OF + timedelta(days=choice([-200, -15, -14, -13, -1, 0, 0, 1, 1, 2]))

    def random_tick() -> dict:
        return {
            "pair": choice(PAIRS),
            "price": choice(PRICES),
            "ts": choice([*map(str, INSTANTS), "20251015", "2025-10"]),
        }

    def random_quote_csv() -> str | None:
        bars = [
            f"{choice([random_date(), random_date(), 'n/a'])},{choice(PRICES)}"
            for _ in range(rng.randrange(9))
        ]
        return choice(
            [
                None,
                "",
                "\r\n".join(["Date,Close", *bars]),
                "\n".join(["Date,Close,Volume", *bars, ""]),
            ]
        )

    def random_archive_object(key: str) -> tuple:
        lines = [
            f"{random_date()},{choice(PAIRS)},{choice(MODELS)},{choice(VALUES)},{choice(VALUES)}"
            for _ in range(6)
        ]
        if "yf_daily" in key:
            body = "ts_utc,pair,price\n" + "".join(
                "{ts},{pair},{price}\n".format(**random_tick()) for _ in range(9)
            )
        else:
            body = choice(
                [
                    None,
                    "",
                    "\r\n".join(
                        [
                            "kst_date,pair,model,y_true,y_pred",
                            *lines,
                            lines[0],
                            "",
                            "2025-",
                        ]
                    ),
                ]
            )
        return key, choice(INSTANTS), len(body or ""), body

    forecast_keys = [
        (
            choice(["daily", "h5", "h7", "long"]),
            random_date(),
            choice(PAIRS),
            choice(MODELS),
        )
        for _ in range(600)
    ]
    forecasts = [
        (*key, *rng.choices(VALUES, k=4), choice([*INSTANTS, None]))
        for key in dict.fromkeys(forecast_keys)
    ]
    file_names = [
        f"forecast_{pair}_{model}{choice(['.csv', '.csv.tmp'])}"
        for pair in PAIRS
        for model in MODELS
    ]
    sources = [
        ("primary", "KRW=X"),
        ("primary", "A_B=X"),
        ("secondary", "usdkrw"),
        ("Primary", "KRW=X"),
    ]
    batch_predictions = [
        choice([None, rng.choices(VALUES, k=rng.randrange(8)), [1.0, 2.0]])
        for _ in range(300)
    ]
    return {
        "tick_lines": numbered(
            [None, "", ",,,", *[",".join(random_tick().values()) for _ in range(200)]]
        ),
        "tick_json": numbered(
            [
                None,
                "[]",
                '{"pair":',
                "{}",
                *[json.dumps(random_tick()) for _ in range(200)],
            ]
        ),
        "rates": [
            (ts, pair, Decimal(choice(["1.5", "0", "-999999.999999"])))
            for ts in INSTANTS[:5]
            for pair in PAIRS
        ],
        "market_features": [
            (INSTANTS[0],),
            (INSTANTS[3], Decimal(100), None, Decimal(4), Decimal(2000)),
        ],
        "point_predictions": [
            (INSTANTS[3], Decimal(2)),
            (INSTANTS[6], Decimal(3), "gru"),
        ],
        "collector_runs": [
            (
                run_id,
                choice(INSTANTS),
                choice([None, "", " , ", ", ".join(rng.choices(PAIRS, k=6))]),
            )
            for run_id in range(25)
        ],
        "quote_files": [
            (file_id, rng.randrange(27), *choice(sources), random_quote_csv())
            for file_id in range(250)
        ],
        "daily_series": [
            (
                pair,
                AS_OF - timedelta(days=age),
                choice(VALUES) if age % 9 == 0 else rng.uniform(-1, 3),
            )
            for pair, days in zip(PAIRS, [150, 104, 140, 16, 3, 2, 1])
            for age in range(days)
        ],
        "forecast_requests": [
            (
                request_id,
                None,
                choice([*MODELS, None]),
                choice([1, 5, 7, 10, 0, -1, None]),
            )
            for request_id in range(60)
        ],
        "forecast_batches": [
            (
                batch_id,
                choice(PAIRS),
                choice(MODELS),
                choice([1, 5, 7, 0]),
                random_date(),
                choice(VALUES),
                predictions,
                run_ts,
            )
            for batch_id, (predictions, run_ts) in enumerate(
                zip(
                    batch_predictions,
                    rng.choices([*INSTANTS, None], k=len(batch_predictions)),
                )
            )
        ],
        "forecasts": forecasts + forecasts[:40] + [forecasts[0]] * 60,
        "archive_objects": [
            random_archive_object(f"2025/10/15/{name}")
            for name in [*file_names, "forecast_x", "yf_daily_090500.csv"]
        ],
    }
