import pytest


@pytest.fixture(autouse=True)
def compiled_stages(spark):
    """Fail on whole-stage codegen errors instead of silently falling back to slower execution."""
    config_key = "spark.sql.codegen.fallback"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
