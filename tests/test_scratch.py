import pytest

from fleetmart.plans.build import publish_if_valid
from fleetmart.session import run_concurrently
from fleetmart.sources.locations import (
    materialize,
    materialize_and_clean_up,
    scratch_scope,
)
from tests.builders import catalog_row, raw_status_row, star, values


def list_scratch_purposes(scratch_dir):
    return sorted(
        folder.name.split("-")[1] for folder in scratch_dir.glob("fleetmart-*")
    )


def test_scratch_scope_deletes_only_its_own_directories_even_on_failure(
    spark, scratch_dir
):
    (scratch_dir / "foreign").write_text("stays")
    existing_df = materialize(spark.range(2), "earlier")
    with pytest.raises(OSError), scratch_scope():
        run_concurrently(spark, lambda: materialize(existing_df, "threaded"))
        with scratch_scope():
            materialize(existing_df, "inner")
        assert list_scratch_purposes(scratch_dir) == ["earlier", "threaded"]
        raise OSError
    assert values(materialize(existing_df, "later"), "id") == [0, 1]
    assert list_scratch_purposes(scratch_dir) == ["earlier", "later"]
    assert (scratch_dir / "foreign").read_text() == "stays"


def test_cleanup_keeps_result_and_deletes_intermediate_data(spark, scratch_dir):
    result = materialize_and_clean_up(
        spark, lambda: materialize(spark.range(3), "step").filter("id > 0"), "outcome"
    )
    assert list_scratch_purposes(scratch_dir) == ["outcome"]
    assert values(result, "id") == [1, 2]


def test_publish_writes_marts_and_deletes_scratch_data(spark, warehouse, scratch_dir):
    sources = star(
        spark, [raw_status_row("a", hour) for hour in range(3)], [catalog_row("a", 0)]
    ).sources
    assert not publish_if_valid(sources, warehouse, "first").blocks
    assert values(warehouse.health.read(), "station_id") == ["a"]
    assert list_scratch_purposes(scratch_dir) == []
