"""A temporary embedded SQL database for local testing."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tickermart.sources.database import Database

# JVM system properties that Derby reads when opening a database. They tune it for bulk loads and disable its log file.
_SETTINGS = {
    "derby.storage.pageCacheSize": "40000",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DATABASE_DROPPED_SQLSTATE = "08006"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database in the driver JVM and drop it on exit.

    It needs no server and opens no port, so executors in other processes cannot connect to it.
    """
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    system_properties = spark._jvm.System.getProperties()
    added_keys = [
        key
        for key, value in _SETTINGS.items()
        if system_properties.putIfAbsent(key, value) is None
    ]
    try:
        page_size_sql = "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.storage.pageSize', '4096')"
        Database(spark, f"{url};create=true").execute(page_size_sql)
    finally:
        for key in added_keys:
            system_properties.remove(key)
    try:
        yield Database(spark, url, connections=4)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise
