import pytest

from aislewise.catalog import discover_queries
from aislewise.cli import main
from aislewise.plans.supply.refresh import current_orders
from aislewise.sinks.lake import Lake
from aislewise.sources.feeds import INVENTORY, ORDERS
from aislewise.sources.survey import EXPORT_HEADERS
from aislewise.streaming.order_files import read_delivered_orders
from tests.support.records import update
from tests.support.tables import assert_same_rows, make_raw_table, collect_rows

FILES = {
    "orders": [",".join(ORDERS.columns), "A,W,r,P,2,2024-01-01,2024-01-09,8.0,Pending"],
    "inventory": [",".join(INVENTORY.columns), "L,W,P,3.0,5,s,2024-01-01,", "cut off"],
    "survey": [
        ",".join(EXPORT_HEADERS.values()),
        "a,a,a,fee,1,No,No,2,3",
        "b,a,a,,1,No,Yes,4,3",
    ],
}


@pytest.fixture
def landed(tmp_path):
    paths = {
        feed: tmp_path / "landing" / feed / "today" / "extract.csv" for feed in FILES
    }
    for feed, path in paths.items():
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(FILES[feed]))
    return {
        "folder": str(tmp_path / "landing"),
        **{feed: str(p) for feed, p in paths.items()},
    }


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


def test_queries_command_lists_queries_with_descriptions(capsys):
    main(["queries"])

    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())


def test_query_command_writes_result(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "result")

    main(
        [
            "query",
            "recommendation_crosstab",
            "--data",
            small_tables,
            "--output",
            output_path,
        ]
    )

    assert spark.read.parquet(output_path).count() == 3


def test_conf_option_requires_value(capsys):
    with pytest.raises(SystemExit):
        main(["--conf", "spark.sql.shuffle.partitions", "queries"])

    assert "expected KEY=VALUE" in capsys.readouterr().err


def test_ingest_loads_feeds_and_quarantines_malformed_records(spark, landed, lake):
    main(["ingest", "--landing", landed["folder"], "--lake", lake.root])

    assert [spark.read.parquet(lake.processed(feed)).count() for feed in FILES] == [
        1,
        2,
        2,
    ]
    assert (
        spark.read.parquet(lake.quarantine("file_records")).first().line_text
        == "cut off"
    )


def test_supply_chain_load_and_order_upserts(spark, landed, lake, tmp_path):
    feed_args = ["--orders", landed["orders"], "--inventory", landed["inventory"]]
    update_args = ["--input", str(tmp_path / "updates"), "--lake", lake.root]

    main(["supply-chain", *feed_args, "--lake", lake.root])
    for i, order_id in enumerate("AB"):
        updates_df = make_raw_table(
            spark, "supply_order_updates", [update(i, 1, order_id)]
        )
        updates_df.write.parquet(update_args[1], mode="overwrite")
        main(["order-updates", *update_args])
    main(["follow", "status-board", *update_args])

    assert collect_rows(
        lake.serving.read("supply_chain").select("delivery_status")
    ) == [("Delayed",)]
    assert collect_rows(lake.serving.read("inventory").select("reorder_flag")) == [
        ("Yes",)
    ]
    current_df = current_orders(spark, lake).read().select("order_id", "change_kind")
    assert_same_rows(current_df, [("A", "updated"), ("B", "inserted")])
    assert collect_rows(lake.serving.read("order_status_board")) == [
        ("W", None, 1, 0, 0)
    ]


def test_catch_up_and_star_schema_populate_serving_tables(
    spark, landed, lake, tmp_path
):
    updates_path = str(tmp_path / "updates")
    make_raw_table(spark, "supply_order_updates", [update(1, 1, "B")]).write.parquet(
        updates_path
    )
    source_args = [
        "--input",
        updates_path,
        "--landing",
        landed["folder"],
        "--lake",
        lake.root,
    ]

    main(
        ["catch-up", "--extracts", landed["orders"], landed["inventory"], *source_args]
    )
    main(["star-schema", "--lake", lake.root])

    assert collect_rows(lake.serving.read("warehouse_summary")) == [
        ("W", 2, 2, 1, 1, 3, 1)
    ]
    assert lake.serving.read("fact_orders").count() == 2


def test_shopper_reports_and_incremental_responses(spark, landed, lake, tmp_path):
    new_response = {
        "personalized_recommendation_frequency": "No",
        "recommendation_helpfulness": "?",
    }
    make_raw_table(spark, "survey_responses", [new_response]).write.parquet(
        str(tmp_path / "later")
    )

    main(["shopper-reports", "--survey", landed["survey"], "--lake", lake.root])
    main(
        [
            "follow",
            "recommendations",
            "--input",
            str(tmp_path / "later"),
            "--lake",
            lake.root,
        ]
    )

    assert collect_rows(lake.serving.read("RecommendationEffectiveness")) == [
        (0, 1.0, 3.0)
    ]
    assert collect_rows(lake.serving.read("live_recommendation_effectiveness")) == [
        (0, 3, 1.0, 3.0)
    ]


def test_cart_streams_consume_published_messages(landed, lake, tmp_path):
    topic_args = ["--format", "parquet", "--option", f"path={tmp_path / 'topic'}"]

    main(["publish-survey", "--survey", landed["survey"], *topic_args])
    main(["fit-segments", "--survey", landed["survey"], "--lake", lake.root])
    for job in ("counts", "segment-counts", "distinct-counts"):
        main(["cart-stream", job, *topic_args, "--lake", lake.root])

    for table in ("CartAbandonmentAnalysis", "distinct_abandonment_counts"):
        assert_same_rows(lake.serving.read(table), [("fee", 1), (None, 1)])
    assert_same_rows(
        lake.serving.read("abandonment_by_segment"), [(0, "fee", 1), (None, None, 1)]
    )


def test_order_files_command_ingests_orders(spark, landed, lake):
    main(["order-files", "--landing", landed["folder"], "--lake", lake.root])

    assert collect_rows(
        read_delivered_orders(spark, lake).select("order_id", "region")
    ) == [("A", "R")]
