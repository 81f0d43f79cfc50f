"""Test the Spark session configuration used by the CLI."""

import pytest

from shopstream.commands import PLANS
from shopstream.session import DEFAULTS, build_session
from tests.compare import assert_same_table, run_sql
from tests.test_plans import STATEMENTS

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture
def built(spark):
    """Yield the shared session with the CLI defaults applied, and unset them on teardown."""
    unset_keys = [key for key in DEFAULTS if spark.conf.get(key, None) is None]
    yield build_session()
    for key in unset_keys:
        spark.conf.unset(key)


def test_defaults_do_not_override_cluster_config(built):
    assert built.conf.get("spark.sql.session.timeZone") == "Australia/Adelaide"
    assert (
        built.conf.get(STATE_STORE_PROVIDER_KEY) == DEFAULTS[STATE_STORE_PROVIDER_KEY]
    )


@pytest.mark.parametrize(
    "name",
    ["stream_live_blocking", "stream_item_ratings", "stream_drop_redelivered_reviews"],
)
def test_streams_match_sql_with_disk_backed_state_store(
    built, odd_shop, together, name
):
    together(
        lambda name: assert_same_table(
            PLANS[name](built, odd_shop), run_sql(STATEMENTS[name], odd_shop)
        ),
        name,
    )
