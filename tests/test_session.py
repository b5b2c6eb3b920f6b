"""Sessions use concurrent writers to avoid sorting partitioned writes, unless the user opts out."""

from changefold.session import enable_concurrent_writers
from changefold.sources.tables import FILES_PER_TASK

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_enables_concurrent_writers_unless_already_configured(spark):
    assert spark.conf.get(MAX_WRITERS_KEY) == str(FILES_PER_TASK)
    new_session = spark.newSession()
    new_session.conf.unset(MAX_WRITERS_KEY)
    enable_concurrent_writers(new_session)
    assert new_session.conf.get(MAX_WRITERS_KEY) == str(FILES_PER_TASK)
    new_session.conf.set(MAX_WRITERS_KEY, 0)
    enable_concurrent_writers(new_session)
    assert new_session.conf.get(MAX_WRITERS_KEY) == "0"
