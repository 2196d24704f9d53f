"""The session helpers."""

from marketlens.session import PACKAGE_FILE, ship_python_package


def test_package_is_added_once_for_all_sessions_of_an_application(spark):
    ship_python_package(spark)
    # Streams run their batches in a session of their own.
    ship_python_package(spark.newSession())
    assert sum(path.endswith(PACKAGE_FILE) for path in spark.sparkContext.listFiles) == 1
