"""A small synthetic market dataset covering the edge cases the jobs must handle.

All symbols, prices, log messages and malformed files are synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np

from barcast.constants import PRICE_COLUMNS

NAN = float("nan")
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
REGULAR_SYMBOLS = ("ALFA", "BETA", "GAMA", "DELT", "EPSI")
_NON_PORTABLE_SYMBOL = "\u00c4\u00d6 9/0"

_DAYS = [datetime(2019, 6, 3) + timedelta(days=offset) for offset in range(1700)]
WEEKDAYS = [day for day in _DAYS if day.weekday() < 5]
_HISTORY_DAYS = [day for day in WEEKDAYS if day < datetime(2023, 1, 20)]
_LANDED_DAYS = [day for day in WEEKDAYS if day >= datetime(2023, 1, 2)]


def random_walk(
    rng: random.Random, length: int, start_price: float = 50.0
) -> list[float]:
    """Generate random-walk prices that are exact in float32, so outlier bounds do not depend on rounding."""
    log_returns = np.cumsum([rng.gauss(0, 0.015) for _ in range(length)])
    return [
        float(np.float32(round(start_price * math.exp(log_return), 2)))
        for log_return in log_returns
    ]


def bar(
    symbol: str, bar_time: datetime, price: float | None, **overrides: object
) -> dict:
    prices = dict.fromkeys(PRICE_COLUMNS, price)
    defaults = {"volume": 1000, "received_at": bar_time + timedelta(hours=18)}
    return {"symbol": symbol, "bar_time": bar_time, **prices, **defaults, **overrides}


def daily_bars(symbol: str, prices: list) -> list[dict]:
    return [
        bar(symbol, day, price)
        for day, price in zip(_HISTORY_DAYS, prices, strict=False)
    ]


def numbered(
    rows: list[dict], id_column: str, rng: random.Random | None = None
) -> list[dict]:
    """Assign sequential IDs. If ``rng`` is given, shuffle the rows first so IDs do not follow time order."""
    shuffled = rng.sample(rows, len(rows)) if rng else rows
    return [{id_column: row_id, **row} for row_id, row in enumerate(shuffled, 1)]


def make_uneven_bars() -> list[dict]:
    """Build rising series with windows in all, some or no splits, including a null symbol and a duplicated series."""
    rising = [10.0 + day + day % 3 for day in range(700)]
    series = {
        "WHOLE": rising,
        None: rising[:490] + [5 * price for price in rising[490:]],
        "SHORT": rising[:100],
        "TINY": rising[:30],
        "BLANK": [None] * 700,
        "LATE": [None] * 470 + rising[470:],
        "GAP": [*rising[:530], NAN, *rising[531:]],
        "ENDLESS": [*rising[:530], math.inf, *rising[531:]],
        "TWICE": rising[:350],
    }
    bars = numbered(
        [
            bar
            for symbol, prices in series.items()
            for bar in daily_bars(symbol, prices)
        ],
        "bar_id",
    )
    return bars + [bar for bar in bars if bar["symbol"] == "TWICE"]


def _make_dirty_deliveries(rng: random.Random, bars: list[dict]) -> list[dict]:
    deliveries = []
    for row in bars:
        row["volume"] = (
            rng.choice([None, 0, 2**33])
            if rng.random() < 0.03
            else rng.randrange(900, 1500)
        )
        for column in PRICE_COLUMNS:
            if rng.random() < (0.003 if column == "open_price" else 0.04):
                row[column] = rng.choice(
                    [None, None, NAN, NAN, 0.0, -row[column], 8 * row[column]]
                )
        if rng.random() < 0.01:
            row["received_at"] = row["bar_time"] + timedelta(
                days=rng.choice([7, 30]), seconds=rng.choice([0, 1])
            )
        deliveries.append(row)
        if rng.random() < 0.02:
            redelivery = {
                "received_at": row["received_at"]
                + timedelta(days=rng.choice([0, 2, 40, 900]))
            }
            deliveries.append(
                {
                    **row,
                    **redelivery,
                    **rng.choice([{}, {"close_price": 7.0}, {"volume": None}]),
                }
            )
    return deliveries


def _make_price_bars(rng: random.Random) -> list[dict]:
    bars = []
    for symbol in REGULAR_SYMBOLS:
        bars += _make_dirty_deliveries(
            rng,
            daily_bars(
                symbol,
                random_walk(rng, len(_HISTORY_DAYS) if symbol == "ALFA" else 700),
            ),
        )
    minutes = sorted(rng.sample(range(21 * 525_600 + 86_400), 3000))
    times = [datetime(2001, 12, 1) + timedelta(minutes=minute) for minute in minutes]
    bars += _make_dirty_deliveries(
        rng,
        [
            bar("BUSY", *pair)
            for pair in zip(times, random_walk(rng, 3000), strict=True)
        ],
    )

    spiked = random_walk(rng, 400)
    spiked[100], spiked[101], spiked[290], spiked[300] = 4000.0, None, 4000.0, NAN
    bars += daily_bars("SPIK", spiked)
    bars += daily_bars(
        "JUMP",
        random_walk(rng, 70)
        + [price * rng.choice([4, 16]) for price in random_walk(rng, 30)],
    )
    bars += daily_bars("FLAT", [float(np.float32(12.3))] * 300)
    bars += daily_bars("VOID", [None, NAN] * 150)
    bars += daily_bars("LEAD", [None] * 60 + random_walk(rng, 260))
    bars += daily_bars("LATE", [None] * 200 + random_walk(rng, 100))
    bars += [
        {**row, "adj_close": None} for row in daily_bars("THIN", [None, 3.0, None, 4.0])
    ]
    for symbol, length in {
        "ONE": 1,
        "": 2,
        "alfa": 3,
        "N49": 49,
        "N50": 50,
        "N51": 51,
        _NON_PORTABLE_SYMBOL: 90,
    }.items():
        bars += daily_bars(symbol, random_walk(rng, length))
    bars += [bar("COPY", WEEKDAYS[0], price) for price in random_walk(rng, 900)]
    return numbered(bars, "bar_id", rng)


def make_bar_csv(prices: list, day_offset: int = 0, header: str = HEADER) -> str:
    days = _LANDED_DAYS[day_offset:]
    lines = [
        f"{day:%Y-%m-%d},{price},{price},{price},{price},{price},1200"
        for day, price in zip(days, prices)
    ]
    return "\n".join([header, *lines]) + "\n"


def _make_landed_files(rng: random.Random) -> list[dict]:
    beta_csv = make_bar_csv(random_walk(rng, 70))
    # Synthetic CSV lines, intentionally malformed.
    malformed_lines = [
        HEADER,
        "2023-02-30,1,1,1,1,1,1",
        "0000-01-01,1,1,1,1,1,1",
        "2023-3-1,1,1,1,1,1,1",
        "2023-03-01,1,1",
        "2023-03-02,1,1,1,1,1,1,1",
        "2023-03-03,1e3,1,1,1,1,1",
        "2023-03-06,1,1,1, 1,1,x",
        "2023-03-07,1.,1,1,1,1,1",
        "2023-03-08,\u0661,1,1,1,1,1",
        "2023-03-09,1,1,1,1,1,1.5",
        f"2023-03-10,1,1,1,1,1,{'9' * 19}",
        f"2023-03-13,-0,NaN,null,,007.50,{'9' * 18}",
        " ",
        HEADER,
        "2023-03-14,1,1,1,1,1,1\r",
    ]
    files = [
        *(
            (
                f"{symbol}_stock_data_2023-01-02_2023-12-01.csv",
                make_bar_csv(random_walk(rng, 240)),
            )
            for symbol in REGULAR_SYMBOLS
        ),
        *(
            ("BUSY.csv", make_bar_csv(random_walk(rng, 80), 5 * index))
            for index in range(20)
        ),
        ("BETA.csv", beta_csv),
        ("BETA.csv", beta_csv),
        ("BETA.csv", "\ufeff\r\n\r\n" + beta_csv.replace("\n", "\r\n")),
        ("BETA.csv", ""),
        (
            "BETA.csv",
            beta_csv
            + "2023-01-02,1.0,1.0,1.0,1.0,1.0,1\n2023-01-02,50.10,50,50,50,50,1",
        ),
        ("FLAT.csv", make_bar_csv([12.25] * 70)),
        (
            "LEAD.csv",
            make_bar_csv(
                [""] * 10
                + random_walk(rng, 30)
                + ["null", 900.5]
                + random_walk(rng, 40)
            ),
        ),
        ("VOID.csv", make_bar_csv(["NaN"] * 60)),
        ("NEW.one.csv", make_bar_csv(random_walk(rng, 60))),
        ("ONE.csv", make_bar_csv([5.5])),
        ("N50.csv", make_bar_csv(["", 50.5])),
        ("N51.csv", make_bar_csv([""] * 55)),
        ("SPIK.csv", "\n".join(malformed_lines)),
        (
            "JUMP.csv",
            "Volume,Open,Note,Date,Open\n5,9000,x,2023-01-03,junk\n6,,2023-01-01,2023-01-04,1.5\n",
        ),
        ("THIN.csv", make_bar_csv([1.5], header=HEADER.lower())),
        ("N49.csv", HEADER),
        (".csv", make_bar_csv([2.5])),
        ("LATE.csv", "\n\n"),
        ("ALFA.CSV", beta_csv),
        ("notes", "zw\u00f6lf"),
    ]
    rows = [
        {
            "file_name": name,
            "landed_at": datetime(2023, 12, 1) + timedelta(hours=index // 2),
            "file_text": text,
        }
        for index, (name, text) in enumerate(files)
    ]
    return numbered(rows, "file_id")


def _make_score_uploads(rng: random.Random) -> list[dict]:
    def make_open_csv(prices: list) -> str:
        return "\n".join(map(str, ["Open", *prices])) + "\n"

    valid_csv = make_open_csv(random_walk(rng, 60))
    uploads = [
        *(
            ("BUSY", "prices.csv", make_open_csv(random_walk(rng, 55)))
            for _ in range(20)
        ),
        *(
            (symbol, "prices.csv", valid_csv)
            for symbol in ("ALFA", "ALFA", "FLAT", "busy", "UNKNOWN", None)
        ),
        *(("ALFA", name, valid_csv) for name in (None, "", "prices.CSV", "prices.txt")),
        *(
            ("BETA", "short.csv", make_open_csv(random_walk(rng, length)))
            for length in (0, 50, 51, 114, 115, 400)
        ),
        *(
            ("BETA", "odd.csv", text)
            for text in (
                None,
                "",
                "\n",
                valid_csv + "1,2\n",
                valid_csv + "n/a",
                valid_csv + "1\r",
            )
        ),
        (
            "GAMA",
            "gaps.csv",
            make_open_csv(
                [*random_walk(rng, 55), "null", *random_walk(rng, 55), "NaN"]
            ),
        ),
        (
            "GAMA",
            "wide.csv",
            "\ufeff\r\n1,2,3\r\n"
            + "".join(f"{p},{p},-{p}\r\n\r\n" for p in random_walk(rng, 20)),
        ),
    ]
    rows = [
        {
            "received_at": datetime(2023, 5, 1, 0, index),
            "symbol": symbol,
            "file_name": name,
            "file_text": text,
        }
        for index, (symbol, name, text) in enumerate(uploads)
    ]
    return numbered(rows, "upload_id")


def model(
    symbol: str, stage: str, decay: float, day: int = 1, **overrides: object
) -> dict:
    weights = decay ** np.arange(49, -1, -1.0)
    parameters = {
        "scaler_min": 20.0,
        "scaler_max": 90.0,
        "intercept": 0.002,
        "weights": weights / weights.sum(),
    }
    return {
        "symbol": symbol,
        "stage": stage,
        "stored_at": datetime(2022, 1, day),
        **parameters,
        **overrides,
    }


def _make_model_store(rng: random.Random) -> list[dict]:
    production_symbols = (
        *REGULAR_SYMBOLS[:-1],
        "BUSY",
        "SPIK",
        "VOID",
        "LEAD",
        "N49",
        "N50",
        "N51",
        "NEW",
        "ABSENT",
    )
    models = [
        *(model(symbol, "production", 0.6, day=5) for symbol in production_symbols),
        *(
            model(symbol, "trained", rng.choice([0.1, 0.9]))
            for symbol in (*REGULAR_SYMBOLS, "BUSY", "LEAD", "ONE")
        ),
        model("ALFA", "production", 0.05, day=5),
        model("ALFA", "staging", 0.8, day=9),
        model("BETA", "trained", 0.6, day=2, scaler_min=1.0),
        model("BETA", "staging", 0.2, day=3),
        model("BUSY", "staging", 0.2, day=5),
        model("BUSY", "archived", 0.2, day=20),
        model("EPSI", "staging", 0.2),
        *(
            model("FLAT", stage, 0.5, scaler_min=12.25, scaler_max=12.25)
            for stage in ("trained", "production")
        ),
    ]
    return numbered(models, "model_id")


def _make_forecast_log(
    rng: random.Random, bars: list[dict], models: list[dict]
) -> list[dict]:
    forecasts = []
    for model_row in [*models, {"model_id": 999, "symbol": "ALFA"}]:
        times = sorted(
            {row["bar_time"] for row in bars if row["symbol"] == model_row["symbol"]}
        )[-120:]
        targets = [*times, *times[:5], datetime(2030, 1, 1)]
        for target in targets + times[-1:] * (900 if model_row["model_id"] == 1 else 0):
            forecast = (
                rng.choice([None, NAN]) if rng.random() < 0.05 else rng.uniform(30, 70)
            )
            made_at = target - timedelta(hours=rng.choice([9, 9, 5, 0, -5]))
            model_key = {
                "model_id": model_row["model_id"],
                "symbol": model_row["symbol"],
            }
            forecasts.append(
                {
                    **model_key,
                    "target_time": target,
                    "made_at": made_at,
                    "forecast": forecast,
                }
            )
    rows = numbered(forecasts, "forecast_id", rng)
    return rows + rng.sample(rows, 200)


def _make_trade_ticks(rng: random.Random) -> list[dict]:
    ticks = []
    for _ in range(2000):
        # The first day includes the hour skipped by New York's daylight saving transition.
        traded_at = datetime(2023, 3, 12) + timedelta(
            days=rng.randrange(3), minutes=5 * rng.randrange(60)
        )
        delay = timedelta(
            seconds=rng.choice([1, 1, 1, 30, 600, 600.000001, 200_000, -90_000])
        )
        ticks.append(
            {
                "symbol": rng.choice(
                    ["BUSY"] * 5 + ["ALFA", "FLAT", "ONE", "VOID", "UNKNOWN"]
                ),
                "traded_at": traded_at,
                "price": (
                    rng.choice([None, NAN, 5000.0])
                    if rng.random() < 0.1
                    else random_walk(rng, 1)[0]
                ),
                "shares": rng.choice([None, 1, 100, 2**33]),
                "venue": rng.choice(
                    [
                        "MAIN",
                        "main",
                        "MAIN ",
                        "",
                        None,
                        "caf\u00e9",
                        "cafe\u0301",
                        "\U0001f4c8",
                    ]
                ),
                "trade_flags": None if traded_at.day == 12 else rng.choice(["A", "B"]),
                "received_at": traded_at + delay,
            }
        )
    ticks.append({**ticks[0], "symbol": "BETA", "price": None})
    rows = numbered(ticks, "tick_id", rng)
    return rows + rng.sample(rows, 100) + rows[:1] * 50


def _make_train_requests() -> list[dict]:
    full_range = ("2002-01-01", "2022-12-31")
    invalid_dates = (
        None,
        "",
        "2021-02-29",
        "2021-1-1",
        " 2021-01-01",
        "2021-01-01\n",
        "0000-01-01",
        "01/02/2021",
    )
    requests = [
        *(
            (symbol, *full_range)
            for symbol in (
                *REGULAR_SYMBOLS,
                "ALFA",
                "BUSY",
                "FLAT",
                "VOID",
                "LATE",
                "COPY",
                _NON_PORTABLE_SYMBOL,
            )
        ),
        *(
            (symbol, *full_range)
            for symbol in (None, "", " ALFA", "alfa", "UNKNOWN", "../x", "X" * 300)
        ),
        *(("ALFA", start, "2022-01-01") for start in invalid_dates),
        ("ALFA", "2021-01-01", None),
        ("ALFA", "2021-01-01", "2021-01-01"),
        ("ALFA", "2022-01-01", "2021-01-01"),
        ("ALFA", "1990-01-01", "1991-01-01"),
        ("ALFA", "2020-01-04", "2020-01-06"),
        ("ALFA", "2020-01-06", "2020-01-07"),
        ("ALFA", "2020-01-07", "2021-06-01"),
        ("BUSY", "0001-01-01", "9999-12-31"),
        ("BUSY", "2010-03-01", "2019-07-15"),
    ]
    fields = ("symbol", "start_date", "end_date")
    return numbered(
        [
            {"requested_at": datetime(2023, 2, 1), **dict(zip(fields, row))}
            for row in requests
        ],
        "run_id",
    )


def _make_tuning_trials(rng: random.Random) -> list[dict]:
    full_params = {
        "units": 64,
        "num_layers": 2,
        "dropout_rate": 0.25,
        "learning_rate": 0.001,
        "batch_size": 48,
    }
    trials = [
        {
            "run_id": rng.randrange(25),
            "started_at": datetime(2023, 2, 1),
            "trial_state": rng.choice(
                ["complete", "complete", "Complete", "failed", "running"]
            ),
            "val_loss": rng.choice([0.25, 0.25, 0.5, NAN, None]),
            "params": rng.choice([None, {"units": 32}, full_params]),
        }
        for _ in range(150)
    ]
    return numbered(trials, "trial_id", rng)


def _make_run_log(rng: random.Random) -> list[dict]:
    values_by_key = {
        "status": [
            "started",
            "started",
            "succeeded",
            "failed",
            "failed",
            "FAILED",
            None,
        ],
        "error": [
            "ValueError: bad\n  at step",
            "\nblank first",
            "one line\r\n",
            "",
            None,
            "x" * 25_000,
        ],
        "memory_mb": ["512", "0042", "9" * 19, "-5", "9000\n", "7e9", None],
    }
    entries = []
    for _ in range(3000):
        key = rng.choice(["status", "status", "status", "error", "memory_mb"])
        entries.append(
            {
                "run_id": rng.randrange(120),
                "step_name": rng.choice(["train", "train", "Train", "split"]),
                "attempt": rng.randint(1, 3),
                "entry_key": key,
                "entry_value": rng.choice(values_by_key[key]),
                "logged_at": datetime(2023, 3, 12, 1)
                + timedelta(seconds=1234.567 * rng.randrange(8)),
            }
        )
    entries.append(
        {**entries[0], "step_name": "never ended", "entry_key": "ticker_symbol"}
    )
    rows = numbered(entries, "entry_id", rng)
    return rows + rng.sample(rows, 100)


def _make_events(rng: random.Random) -> list[dict]:
    events = [
        {
            "ts": rng.choice(
                [None]
                + [datetime(2023, 3, 9) + timedelta(minutes=20 * rng.randrange(4000))]
                * 30
            ),
            "event_type": rng.choice(["click", "click", "Click", "", None]),
            "value": rng.choice(
                [None, NAN, math.inf, -math.inf, 9000.0]
                + [round(rng.uniform(1, 9), 2)] * 40
            ),
        }
        for _ in range(2500)
    ]
    events.append({"ts": datetime(2023, 5, 9), "event_type": "only late", "value": 1.0})
    rows = numbered(events, "event_id", rng)
    return (
        rows
        + rng.sample(rows, 50)
        + [{**row, "value": 0.5} for row in rng.sample(rows, 50)]
    )


def _make_lineitem(rng: random.Random) -> list[dict]:
    line_items = [
        {
            "l_orderkey": rng.randrange(5),
            **{
                column: rng.choice([None, 1, 2])
                for column in ("l_partkey", "l_suppkey", "l_linenumber")
            },
            "l_extendedprice": rng.choice(
                [None, NAN] + [float(rng.randrange(1000))] * 8
            ),
            "l_shipdate": rng.choice([None, *WEEKDAYS[:9]]),
        }
        for _ in range(2000)
    ]
    return (
        line_items
        + [{**line_items[0], "l_shipdate": WEEKDAYS[2], "l_extendedprice": None}] * 1000
    )


def _make_network_layers(rng: random.Random, units: int = 3) -> list[dict]:
    def make_layer(
        layer_no: int,
        input_size: int,
        width: int,
        kernel_cols: int,
        recurrent_rows: int,
    ) -> dict:
        sizes = {
            "kernel": input_size * kernel_cols,
            "recurrent_kernel": recurrent_rows * kernel_cols,
            "bias": kernel_cols,
        }
        weights = {
            name: [rng.uniform(-0.8, 0.8) for _ in range(size)]
            for name, size in sizes.items()
        }
        return {
            "layer_name": f"layer {9 - layer_no}",
            "layer_no": layer_no,
            "input_size": input_size,
            "units": width,
        } | weights

    lstm_layers = [
        make_layer(layer_no, units if layer_no > 1 else 1, units, 4 * units, units)
        for layer_no in (3, 1, 4, 2)
    ]
    return [make_layer(5, units, 1, 1, 0), *lstm_layers]


def make_edge_case_market() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    bars = _make_price_bars(rng)
    models = _make_model_store(rng)
    holidays = {date(2019, 7, 4), date(2019, 12, 25)}
    return {
        "price_bars": bars,
        "model_store": models,
        "forecast_log": _make_forecast_log(rng, bars, models),
        "trading_days": [
            {"trade_date": day.date()} for day in WEEKDAYS if day.date() not in holidays
        ],
        "landed_files": _make_landed_files(rng),
        "score_uploads": _make_score_uploads(rng),
        "trade_ticks": _make_trade_ticks(rng),
        "train_requests": _make_train_requests(),
        "tuning_trials": _make_tuning_trials(rng),
        "run_log": _make_run_log(rng),
        "events": _make_events(rng),
        "lineitem": _make_lineitem(rng),
        "network_layers": _make_network_layers(rng),
    }
