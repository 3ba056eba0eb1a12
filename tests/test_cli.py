"""Tests for the CLI commands, run against synthetic files in a temporary landing directory."""

import pytest

from quotemill import schemas
from quotemill.cli import main
from quotemill.jobs.lake import Lake
from tests.support import (
    data_dir,
    make_df,
    timestamp_at_hour,
    make_pdf_page,
    make_pdf,
    rows,
)

FILES = {
    "prices/price_2024-01-02.csv": b"Ticker,Close,Volume\nACME,100,1.0\n",
    "prices/price_2024-01-03.csv": b"Ticker,Close,Volume\nACME,110,2.0\n",
    "fundamentals/ACME/income_annual.csv": b",2023-12-31\nTotalRevenue,5\n",
    "transcripts/ACME_2024-01-02.pdf": make_pdf(make_pdf_page("An excellent year.")),
    "profiles/ACME_profile_metadata.csv": b",Value\nshortName,Acme\nsector,Tools\nindustry,Anvils\n",
    "tickers.csv": b"tickers\nACME\n",
    "history.csv": b"2023-12-29,ACME,,,,80,,\n",
}


@pytest.fixture
def landing(tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "landing")


def test_pipeline_runs_end_to_end(spark, tmp_path, landing):
    lake_path = str(tmp_path / "lake")
    output_path = str(tmp_path / "answer")
    query = """
        SELECT sector, sentiment_score, next_1d_return FROM v_sentiment_price_view JOIN dim_ticker USING (ticker)
        WHERE ticker = ?
    """
    assert main(["verify", lake_path]) == 1
    assert main(["run", lake_path, landing]) == main(["verify", lake_path]) == 0
    assert main(["sql", lake_path, query, "ACME", "--output", output_path]) == 0
    assert rows(spark.read.parquet(output_path)) == [("Tools", 0.9, 0.1)]


def test_stages_run_individually(spark, tmp_path, landing):
    lake_path = str(tmp_path / "lake")
    messages_path = str(tmp_path / "messages")
    message = {
        "id": 1,
        "msg_type": "price_file",
        "payload": '{"filepath": "prices/price_2024-01-02.csv"}',
    }
    make_df(
        spark,
        schemas.QUEUE_MESSAGES,
        [{**message, "status": "PENDING", "created_at": timestamp_at_hour(0)}],
    ).write.parquet(messages_path)
    assert (
        main(
            [
                "backfill",
                lake_path,
                landing,
                f"{landing}/history.csv",
                "2023-01-01",
                "2023-12-31",
            ]
        )
        == 0
    )
    assert (
        main(["queue", lake_path, landing, messages_path])
        == main(["ingest", lake_path, landing])
        == 0
    )
    assert (
        main(["silver", lake_path, landing, "--resource", "price"])
        == main(["gold", lake_path, landing])
        == 0
    )
    lake = Lake.at(spark, lake_path)
    assert rows(lake.bronze.read(schemas.BRONZE_PRICES), "load_no", "close") == [
        (1, 80),
        (2, 100),
        (3, 110),
    ]
    assert rows(lake.gold.read(schemas.FACT_DAILY_PRICE), "daily_return") == [
        (None,),
        (0.1,),
        (0.25,),
    ]


def test_stream_command_updates_live_table_from_bronze(spark, tmp_path, landing):
    lake_path = str(tmp_path / "lake")
    assert (
        main(["ingest", lake_path, landing])
        == main(["stream", lake_path, "market_summary"])
        == 0
    )
    assert rows(
        Lake.at(spark, lake_path).gold.read(schemas.LIVE_MARKET_SUMMARY), "avg_close"
    ) == [(100,), (110,)]


def test_run_without_data_reports_failed_stage(spark, tmp_path, capsys):
    assert main(["run", str(tmp_path / "lake"), str(tmp_path / "nothing")]) == 1
    assert "gold    FAILED" in capsys.readouterr().out


def test_query_command_runs_predefined_query(spark, capsys):
    assert main(["query", "list_tickers", data_dir("sf0.001")]) == 0
    assert "ZQXA" in capsys.readouterr().out
