from datetime import datetime

from tests.builders import (
    list_data_files,
    make_df,
    make_legacy_row,
    make_raw_df,
    make_raw_row,
    values,
)
from tests.comparison import assert_same_rows
from tremorlake.ingest import legacy
from tremorlake.schemas import (
    LEGACY_WAREHOUSE_SCHEMA,
    LONGITUDE,
    POSITION_SCHEMA,
    WAREHOUSE_SCHEMA,
)
from tremorlake.sinks.warehouse import Warehouse, to_warehouse_rows, with_event_day


def test_append_legacy_adds_rows_without_rewriting_existing_files(spark, lake):
    warehouse = Warehouse(spark, lake.warehouse.path, LEGACY_WAREHOUSE_SCHEMA)
    warehouse.append(
        with_event_day(
            make_df(spark, [make_legacy_row("old", tz="nan")], LEGACY_WAREHOUSE_SCHEMA)
        )
    )
    initial_files = list_data_files(warehouse.path)

    new_row = make_raw_row(
        "new", latitude=0.0005, longitude=-150.5, depth=10.0, tz=-480
    )
    legacy.append_legacy(make_raw_df(spark, new_row), warehouse)

    assert values(warehouse.read(), "id", "tz", *POSITION_SCHEMA.names) == [
        ("new", "-480", "-150.5", "0.0005", "10.0"),
        ("old", "nan", "20.0", "10.0", "5.0"),
    ]
    assert initial_files < list_data_files(warehouse.path)


def test_legacy_schema_conversion_round_trips(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row(latitude=-2e-5, tz=60),
        make_raw_row(longitude=None, depth=1e8),
    )
    warehouse_df = to_warehouse_rows(raw_df).select(*WAREHOUSE_SCHEMA.names)
    assert_same_rows(
        legacy.from_legacy_layout(legacy.to_legacy_layout(warehouse_df)), warehouse_df
    )


def test_migration_keeps_latest_versions_and_reports_unconverted_values(spark, lake):
    legacy_rows = [
        make_legacy_row("doubled", tz="-480"),
        make_legacy_row("doubled", tz="-480.0"),
        make_legacy_row("revised", mag=1.0, updated=None),
        make_legacy_row("revised", mag=2.0, updated=datetime(2019, 7, 11)),
        make_legacy_row("revised", mag=3.0, updated=datetime(2019, 7, 11)),
        make_legacy_row(None, mag=4.0, updated=None, tz="5.5"),
        make_legacy_row(None, mag=5.0, stored=("20.0", "None", None), tz="5.5"),
    ]
    legacy_df = make_df(spark, legacy_rows, LEGACY_WAREHOUSE_SCHEMA)

    report = legacy.migrate(legacy_df, lake.warehouse, lake.unconverted_values_path)

    assert values(
        lake.warehouse.read(), "id", "mag", "tz", *POSITION_SCHEMA.names[:2]
    ) == [
        (None, 4.0, None, 10.0, 20.0),
        (None, 5.0, None, None, 20.0),
        ("doubled", 2.0, -480, 10.0, 20.0),
        ("revised", 2.0, None, 10.0, 20.0),
        ("revised", 3.0, None, 10.0, 20.0),
    ]
    unconverted_values = values(report.read(), "column_name", "text", "row_count")
    assert unconverted_values == [(LONGITUDE, "None", 1), ("tz", "5.5", 2)]
