"""Run a folder of Spark SQL scripts as one job."""

import logging
from collections.abc import Mapping
from fnmatch import fnmatchcase
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from martworks.storage import files

logger = logging.getLogger(__name__)


class ScriptError(RuntimeError):
    """Raised when a statement fails. Subsequent statements are not executed."""


def read_statements(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return (file name, statement) pairs from the folder's `*.sql` files, in file name order.

    Statements are split on every semicolon, even one inside a literal or a comment.
    """
    scripts = [
        name
        for name in files.list_files(spark, folder)
        if fnmatchcase(name, "[!.]*.sql")
    ]
    if not scripts:
        raise FileNotFoundError(f"{folder} holds no SQL script")
    return [
        (script, statement.strip())
        for script in scripts
        for statement in files.read_text(spark, f"{folder}/{script}").split(";")
        if statement.strip()
    ]


def run_scripts(
    spark: SparkSession,
    folder: str,
    parameters: Mapping[str, Any] | None = None,
    restarts: int = 0,
) -> DataFrame | None:
    """Run all statements and return the lazily evaluated result of the last one.

    `parameters` are bound to the scripts' `:name` markers. A failure aborts the attempt, and the
    job restarts from the first script up to `restarts` times, so scripts should be idempotent.
    """
    statements = read_statements(spark, folder)
    for _ in range(restarts):
        try:
            return _execute_statements(spark, statements, dict(parameters or {}))
        except ScriptError as error:
            logger.warning("%s; starting again from the first script", error)
    return _execute_statements(spark, statements, dict(parameters or {}))


def _execute_statements(
    spark: SparkSession, statements: list[tuple[str, str]], parameters: dict[str, Any]
) -> DataFrame | None:
    result = None
    for number, (script, statement) in enumerate(statements, start=1):
        logger.info(
            "Running statement %d of %d, from %s", number, len(statements), script
        )
        try:
            result = spark.sql(statement, args=parameters)
            # Commands run eagerly but queries are lazy, so force evaluation to surface errors.
            if number < len(statements) and not result.isLocal():
                result.write.format("noop").mode("append").save()
        except (PySparkException, Py4JJavaError) as error:
            raise ScriptError(f"Statement {number}, in {script}, failed") from error
    return result
