"""Small source tables full of edge cases. All data is synthetic, and much of it is deliberately malformed."""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas
from tests.support import make_pdf_page, make_pdf

TICKERS = ["ZQXA", "zqxa", "007", "A_W", "B.B", "ÉCU", "FLAT", "TWIN", "BRIEF"]
DAYS = [dt.date(2023, 9, 1) + dt.timedelta(days=offset) for offset in range(170)]
PERIODS = [
    "2023-12-31",
    "2023-09-30",
    "2023-06-30",
    "2023-03-31",
    "2022-12-31",
    "2022-09-30",
    "2017-12-31",
]
EDGE_CASE_NUMBERS = [
    "",
    "NaN",
    "0",
    "-3.5",
    "+7",
    ".5",
    "5.",
    "1.2e3",
    "1E-7",
    "0.0000005",
    "-0.0000005",
    "999999999999.4",
]
INVALID_NUMBERS = [
    "inf",
    "nan",
    " 5",
    "1d",
    "0x10",
    "$4",
    '"1,200"',
    "1e30",
    "--1",
    ".",
]
LEXICON = [
    ("good", "term", 0.5, 0.5, 1.0),
    ("superb", "term", 1.0, 1.0, 1.0),
    ("blasé", "term", -0.25, 0.25, 1.0),
    ("bad", "term", -0.75, 0.5, 1.0),
    ("very", "intensifier", 0.0, 0.0, 2.0),
    ("not", "negator", 0.0, 0.0, 1.0),
]


def tables(seed: int = 0) -> dict[schemas.Table, list[tuple]]:
    """Generate the rows of all twelve source tables."""
    rng = random.Random(seed)
    file_tables = {
        schemas.PRICE_FILES: _make_deliveries(rng, _generate_price_files(rng)),
        schemas.STATEMENT_FILES: _make_deliveries(rng, _generate_statement_files(rng)),
        schemas.TRANSCRIPT_FILES: _make_deliveries(
            rng, _generate_transcript_files(rng)
        ),
    }
    raw_tickers = [
        *TICKERS[:-1],
        " flat\t",
        "\u00a0écu",
        "#N/A",
        "",
        None,
        "TWO WORDS",
        "ZQXA",
    ]
    return {
        **file_tables,
        schemas.PRICE_LOG: _with_random_ids(rng, _generate_price_log(rng)),
        schemas.PRICE_ARCHIVE: _with_random_ids(rng, _generate_archive_lines(rng)),
        schemas.PRICE_MATRIX: list(_generate_price_matrix(rng)),
        schemas.PROFILE_FILES: list(_generate_profiles(rng)),
        schemas.PROFILE_HISTORY: _with_random_ids(rng, _generate_company_records(rng)),
        schemas.TICKER_LIST: [(ticker,) for ticker in raw_tickers],
        schemas.CALL_TRANSCRIPTS: _with_random_ids(rng, _generate_earnings_calls(rng)),
        schemas.QUEUE_MESSAGES: _with_random_ids(
            rng, _generate_messages(rng, list(file_tables.values()))
        ),
        schemas.SENTIMENT_LEXICON: LEXICON,
    }


def write_table(folder: Path, table: schemas.Table, records: list[tuple]) -> None:
    row_dicts = [dict(zip(table.columns, record, strict=True)) for record in records]
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    pq.write_table(
        pa.Table.from_pylist(row_dicts, schema), folder / f"{table.name}.parquet"
    )


def _with_random_ids(rng, records) -> list[tuple]:
    records = list(records)
    return [
        (record_id, *record)
        for record_id, record in zip(
            rng.sample(range(-99, 10**12), len(records)), records
        )
    ]


def _make_timestamp(day: dt.date, hours: int) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.UTC) + dt.timedelta(hours=hours)


def _sample_with_outliers(rng, default, outlier_rate: float, *outliers):
    return rng.choice(outliers) if rng.random() < outlier_rate else default


def _make_deliveries(rng, files) -> list[tuple]:
    return _with_random_ids(
        rng,
        (
            (path, _make_timestamp(rng.choice(DAYS[-3:]), 0), content)
            for path, content in files
        ),
    )


def _render_csv(rng, lines) -> str:
    return rng.choice(["\n", "\r\n", "\n\n"]).join(
        ",".join(cells) for cells in lines
    ) + rng.choice(["", "\n"])


def _generate_price_log(rng):
    market_returns = [rng.gauss(0, 0.02) for _ in DAYS]
    for ticker in [*TICKERS, None, ""]:
        price = rng.uniform(20, 200)
        for day, market_return in zip(
            DAYS[:3] if ticker == "BRIEF" else DAYS, market_returns
        ):
            price *= 1 if ticker == "FLAT" else 1 + market_return + rng.gauss(0, 0.012)
            num_versions = (
                700
                if (ticker, day) == ("ZQXA", DAYS[40])
                else _sample_with_outliers(rng, 1, 0.2, 0, 2, 3)
            )
            for _ in range(num_versions):
                base_price = round(Decimal(price), 2)
                bad_prices = (
                    (None,)
                    if ticker == "FLAT"
                    else (None, None, Decimal(0), -base_price, base_price + 1)
                )
                prices = [
                    _sample_with_outliers(rng, base_price, 0.08, *bad_prices)
                    for _ in schemas.PRICE_COLUMNS
                ]
                if ticker in ("B.B", "TWIN") and day < DAYS[90] and prices[-1]:
                    prices[-1] /= 2
                volume = _sample_with_outliers(rng, 1000, 0.1, None, 0, -5, 10**15)
                yield ticker, day, *prices, volume, _make_timestamp(
                    day, _sample_with_outliers(rng, 20, 0.15, -5, 0, 24, 900, 7000)
                )


def _generate_price_cells(rng, invalid_rate: float) -> dict[str, str]:
    cells = {
        "Date": str(rng.choice(DAYS[110:])),
        "Ticker": _sample_with_outliers(rng, rng.choice(TICKERS), 0.1, "", "NaN", " X"),
    }
    for name in schemas.QUOTE_COLUMNS:
        number = _sample_with_outliers(
            rng, f"{rng.uniform(1, 99):.7f}", 0.3, *EDGE_CASE_NUMBERS
        )
        cells[schemas.PRICE_HEADER[name]] = _sample_with_outliers(
            rng, number, invalid_rate, *INVALID_NUMBERS
        )
    return cells


def _generate_price_files(rng):
    for _ in range(80):
        headers = rng.sample(
            [*schemas.PRICE_HEADER.values(), "Note", "Close"], rng.randint(7, 10)
        )
        lines = [headers]
        for _ in range(rng.randint(0, 4)):
            cells = _generate_price_cells(rng, 0.01) | {
                "Note": _sample_with_outliers(
                    rng, '"a, ""b""\nc"', 0.05, '"never closed'
                )
            }
            line = [cells[header] for header in headers]
            lines.append(
                _sample_with_outliers(rng, line, 0.1, line[:3], [*line, "extra"])
            )
        filename = _sample_with_outliers(
            rng,
            f"price_{rng.choice(DAYS[-4:])}.csv",
            0.15,
            "price_.csv",
            "price_2023-02-30.csv",
            "x.csv",
        )
        yield f"prices/feed{rng.randint(1, 3)}/{filename}", _sample_with_outliers(
            rng, _render_csv(rng, lines), 0.05, "", "\n"
        )


def _generate_archive_lines(rng):
    yield ("2024-01-16,ZQXA,1,1,1,1,1,1.9",)
    for _ in range(500):
        line = ",".join(_generate_price_cells(rng, 0.02).values())
        yield (
            _sample_with_outliers(
                rng,
                line,
                0.1,
                "",
                ",".join(schemas.PRICE_HEADER.values()),
                line[:25],
                line[2:],
                f"{line},",
            ),
        )


def _generate_price_matrix(rng):
    all_columns = [
        (ticker, field)
        for ticker in TICKERS[:3]
        for field in [*schemas.PRICE_HEADER.values(), "close"]
    ]
    for download_id, day in (
        (download_id, day) for download_id in (1, 2) for day in DAYS[:4]
    ):
        columns = rng.sample(all_columns, rng.choice([0, 3, 20]))
        cells = [
            _sample_with_outliers(
                rng, rng.random(), 0.3, None, float("nan"), float("inf")
            )
            for _ in columns
        ]
        yield download_id, day, [ticker for ticker, _ in columns], [
            field for _, field in columns
        ], cells


def _generate_statement_files(rng):
    metrics = [
        "TotalRevenue",
        "NetIncome",
        "BasicEPS",
        "DilutedEPS",
        "TotalAssets",
        "NetIncome",
        "",
        '"Odd, one"',
    ]
    for _ in range(150):
        ticker = rng.choice(TICKERS[:-2])
        report = rng.choice(["income", "balance", "cash_flow", "profile"])
        freq = _sample_with_outliers(rng, "quarterly", 0.3, "annual", "metadata")
        path = rng.choice(
            [
                f"fundamentals/{ticker}/{report}_{freq}.csv",
                f"archive/{ticker}_{report}_{freq}.csv",
            ]
        )
        start = rng.randrange(len(PERIODS))
        headers = [
            _sample_with_outliers(rng, period, 0.1, "TTM", f'"{period}"', "")
            for period in PERIODS[start : start + 3]
        ]
        lines = [_sample_with_outliers(rng, ["", *headers], 0.05, ["only"])]
        for metric in rng.sample(metrics, rng.randint(0, len(metrics))):
            cells = [
                _sample_with_outliers(
                    rng,
                    str(rng.randint(-20, 99)),
                    0.2,
                    *EDGE_CASE_NUMBERS[:8],
                    *INVALID_NUMBERS,
                )
                for _ in headers
            ]
            lines.append(
                _sample_with_outliers(
                    rng,
                    [metric, *cells],
                    0.05,
                    [metric],
                    [metric, *cells, "9"],
                    [metric, '"open'],
                )
            )
        yield _sample_with_outliers(
            rng, path, 0.1, f"{path}.bak", f"old/{path}", "archive/a_b.csv"
        ), _render_csv(rng, lines)


def _generate_profiles(rng):
    for ticker in TICKERS:
        lines = [
            ["", "Value"],
            [" shortName\t", rng.choice(['"Made, Up"', "", "  "])],
            ["industry", "Chips"],
        ]
        lines += [
            ["sector", "Old"],
            [
                "sector",
                _sample_with_outliers(rng, " Computing", 0.4, "Fuel", ""),
                "spare cell",
            ],
        ]
        lines += [["summary", '"It says\nsector,Wrong\n""really"""']]
        content = _render_csv(
            rng, _sample_with_outliers(rng, lines, 0.2, lines[:3], [*lines, ['"']])
        )
        yield f"profiles/{ticker}_profile_metadata.csv", content


def _generate_company_records(rng):
    for _ in range(400):
        classification = _sample_with_outliers(
            rng, "Fuel", 0.3, "fuel", None
        ), _sample_with_outliers(rng, None, 0.1, "Wells")
        ticker = _sample_with_outliers(rng, "ZQXA", 0.5, *TICKERS)
        yield ticker, rng.choice(["Old", "New", None]), *classification, rng.choice(
            DAYS[::9]
        )


def _generate_transcript_text(rng) -> str:
    words = rng.choices(
        [*(entry[0] for entry in LEXICON), "GOOD", "BLASÉ", "goodness", "sales"],
        k=rng.randint(1, 9),
    )
    return "".join(word + rng.choice([" ", ".\n", " (7) ", "_"]) for word in words)


def _generate_earnings_calls(rng):
    for _ in range(300):
        day = rng.choice(DAYS[::2])
        date = _sample_with_outliers(
            rng, f"{day} 16:30", 0.2, str(day), None, "TBD", "2024-02-30", "2024-1-5"
        )
        text = _sample_with_outliers(
            rng,
            _generate_transcript_text(rng),
            0.2,
            None,
            "",
            " \u00a0\n",
            "42",
            "good’s € 好 🙂",
        )
        yield _sample_with_outliers(
            rng, rng.choice(TICKERS), 0.1, None, "GONE"
        ), date, text


def _generate_transcript_files(rng):
    for _ in range(40):
        stem = f"{rng.choice(TICKERS[:4])}_{_sample_with_outliers(rng, rng.choice(DAYS[120:128:2]), 0.2, 'draft', '2024-13-01')}"
        pdf_bytes = make_pdf(
            make_pdf_page(_generate_transcript_text(rng)), compress=rng.random() < 0.5
        )
        path = _sample_with_outliers(
            rng,
            f"transcripts/{stem}.pdf",
            0.1,
            f"transcripts/{stem}.PDF",
            "in_box/call.pdf",
        )
        yield path, _sample_with_outliers(rng, pdf_bytes, 0.2, b"", pdf_bytes[:-9])


def _generate_messages(rng, file_tables):
    for msg_type, files in zip(
        ["price_file", "fundamental_file", "transcript_file"], file_tables
    ):
        for _, path, *_ in files[:40] + files[:1] * 20:
            payload = json.dumps(
                {
                    "date": 5,
                    "filepath": _sample_with_outliers(
                        rng, path, 0.05, "gone.csv", "", 7, None, [path]
                    ),
                }
            )
            payload = _sample_with_outliers(
                rng,
                payload,
                0.1,
                None,
                "",
                "{}",
                payload[:-1],
                f"[{payload}]",
                f"{payload} x",
            )
            status = _sample_with_outliers(rng, "PENDING", 0.1, "DONE", "pending")
            yield "feed", _sample_with_outliers(
                rng, msg_type, 0.1, None, "PRICE_FILE"
            ), payload, status, _make_timestamp(DAYS[0], 0), None, None
