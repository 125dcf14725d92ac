"""Sandboxed execution of generated SQL, restricted to the star schema.

Statements run unmodified in an isolated session whose catalog contains only the six tables. Spark's
parser verifies that a statement is a query, and the analyzed plan is checked for external code and data access.
This guards against model errors; protection against malicious users also requires storage permissions.
"""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.warehouse import STAR_TABLES, read_mart
from orderloom.session import (
    parallel_map_unordered,
    parallel_map,
    create_local_df,
    get_shared_folder,
)
from orderloom.sources import files
from orderloom.sources.tables import append_table, replace_table, table_path

SCHEMA_NAME = "analytics"
OUTCOME_SCHEMA = "safe_sql string, questions bigint, status string, row_count bigint, error string, statement_id string"
RESULT_SCHEMA = "statement_id string, position bigint, row_json string"

OUTCOMES_PER_WRITE = 256
_SANDBOX_CONF = {
    "spark.sql.runSQLOnFiles": "false",
    # Prevent ${env:NAME} in a statement from expanding to an environment variable.
    "spark.sql.variable.substitute": "false",
    "spark.sql.defaultCatalog": "spark_catalog",
    "spark.sql.catalog.spark_catalog": "builtin",
    "spark.sql.debug.maxToStringFields": str(2**31 - 1),
}
# Plan and expression classes that run external code or access a catalog plugin configured on the cluster.
_EXTERNAL_CODE_NODES = {"CallMethodViaReflection", "TryReflect", "ScriptTransformation"}
_EXTERNAL_DATA_NODES = {"DataSourceV2Relation", "StreamingRelationV2", "View"}
# Expression classes that open a file if they are given one of these options.
_FILE_ACCESS_NODES = {"XmlToStructs", "SchemaOfXml", "FromAvro", "SchemaOfAvro"}
_FILE_OPTIONS = re.compile("rowValidationXSDPath|avroSchemaUrl", re.IGNORECASE)
# These functions open a file or load a class during analysis, before the plan can be validated.
_DISABLED_FUNCTIONS = ("from_protobuf", "to_protobuf")
_NODE_CLASS = re.compile(r'\{"class":"[\w.$]*\.(\w+)\$?","num-children"')
_ORDER_BY = re.compile(r"\border\s+by\b", re.IGNORECASE)
# Distinguish statement and data errors (by SQLSTATE class) from cluster and storage failures.
_STATEMENT_ERROR_PATTERN = re.compile(r"SQLSTATE: (0A|2\w|42|54|P0)")
_INFRASTRUCTURE_ERROR_PATTERN = re.compile(
    r"FAILED_READ_FILE|ExecutorLostFailure|FetchFailed|SparkContext (was|has been) shut|stopped SparkContext"
    r"|\b(java\.(io|net|nio)|org\.apache\.hadoop)\.[\w.]*(Exception|Error)\b"
)


class SandboxViolationError(ValueError):
    """Raised when a statement is not a query, or accesses code or data outside the star schema."""


class StarSchema:
    """Query interface to the six star schema tables in a warehouse, unqualified or under the ``analytics`` schema."""

    def __init__(self, spark: SparkSession, warehouse_folder: str):
        marts = parallel_map(
            spark, lambda name: read_mart(spark, warehouse_folder, name), STAR_TABLES
        )
        self.session = _create_isolated_session(spark)
        self.session.sql(f"CREATE DATABASE {SCHEMA_NAME}")
        self.session.catalog.setCurrentDatabase(SCHEMA_NAME)
        for name, mart in zip(STAR_TABLES, marts):
            path = files.qualify_path(spark, table_path(warehouse_folder, name))
            self.session.catalog.createTable(
                name, path, "parquet", mart.schema, recursiveFileLookup="true"
            )

    def query(self, statement: str) -> DataFrame:
        """Validate the statement and return it as a lazy DataFrame.

        An invalid statement raises ``SandboxViolationError`` or a Spark error before anything executes.
        """
        # Spark executes commands eagerly, so parse first. Only a plain query is valid after DESCRIBE QUERY.
        parser = self.session._jsparkSession.sessionState().sqlParser()
        if (
            parser.parsePlan(f"DESCRIBE QUERY {statement}").nodeName()
            != "DescribeQueryCommand"
        ):
            raise SandboxViolationError("the statement is not a query")
        result_df = self.session.sql(statement)
        _validate_plan(result_df._jdf.queryExecution().analyzed())
        return result_df


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the cluster and config of ``spark``, but not its tables, views or functions."""
    static_conf = {
        "spark.sql.catalogImplementation": "in-memory",
        "spark.sql.warehouse.dir": f"{get_shared_folder(spark)}/orderloom-star-schema",
    }
    sc = spark.sparkContext
    session = SparkSession(
        sc,
        spark._jvm.org.apache.spark.sql.classic.SparkSession(sc._jsc.sc(), static_conf),
    )
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | _SANDBOX_CONF).items():
        session.conf.set(key, value)
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _DISABLED_FUNCTIONS:
        registry.dropFunction(
            spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
    return session


def run_statements(
    screened_df: DataFrame,
    warehouse_folder: str,
    output_folder: str,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Deduplicate ``safe_sql`` across questions, run each statement once and return the stored outcomes.

    A failed statement records its ``error``. Failed or slow statements do not block the others, but cluster
    and storage failures are raised. Rows from successful statements are written for ``read_results``.
    Each statement runs as a separate distributed job; the driver fetches only the SQL text, incrementally.
    """
    spark = screened_df.sparkSession
    star_schema = StarSchema(spark, warehouse_folder)
    outcomes_path = table_path(output_folder, "statements")
    results_path = table_path(output_folder, "results")
    replace_table(create_local_df(spark, [], OUTCOME_SCHEMA), outcomes_path)
    replace_table(create_local_df(spark, [], RESULT_SCHEMA), results_path)

    def execute_statement(entry: tuple[str, int]) -> tuple:
        statement, question_count = entry
        statement_id = hashlib.sha256(statement.encode()).hexdigest()
        try:
            result_df = _as_json_rows(
                star_schema.query(statement),
                statement_id,
                ordered=bool(_ORDER_BY.search(statement)),
            )
            with _job_timeout(spark, timeout_seconds):
                row_count = append_table(result_df, f"{results_path}/{statement_id}")
        except (SandboxViolationError, PySparkException, Py4JJavaError) as error:
            if _INFRASTRUCTURE_ERROR_PATTERN.search(
                str(error)
            ) and not _STATEMENT_ERROR_PATTERN.search(str(error)):
                raise
            return (
                statement,
                question_count,
                "failed",
                None,
                _first_line(error),
                statement_id,
            )
        return statement, question_count, "ok", row_count, None, statement_id

    statements_df = (
        screened_df.groupBy("safe_sql")
        .agg(F.count_distinct("question_id"))
        .filter(F.isnotnull("safe_sql"))
    )
    outcomes = parallel_map_unordered(
        spark, execute_statement, statements_df.toLocalIterator()
    )
    while batch := list(islice(outcomes, OUTCOMES_PER_WRITE)):
        append_table(create_local_df(spark, batch, OUTCOME_SCHEMA), outcomes_path)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path)


def read_results(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the result rows of all successful statements, each serialized as a JSON object.

    ``position`` increases in the statement's sort order, and is always 0 if it has no ORDER BY.
    """
    return spark.read.schema(RESULT_SCHEMA).parquet(
        table_path(output_folder, "results"), recursiveFileLookup=True
    )


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Suffix each repeated column name (case-insensitive) with its column index."""
    lower_names = [name.lower() for name in df.columns]
    names = [
        name if lower_names.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(df.columns)
    ]
    return df.toDF(*names)


def _validate_plan(plan) -> None:
    """Reject an analyzed plan that calls external code or reads data outside the star schema.

    A single ``toJSON`` call fetches all nodes, including expressions and subqueries.
    """
    node_classes = set(_NODE_CLASS.findall(plan.toJSON()))
    if external_calls := sorted(node_classes & _EXTERNAL_CODE_NODES):
        raise SandboxViolationError(
            f"the statement calls outside code ({external_calls[0]})"
        )
    if node_classes & _EXTERNAL_DATA_NODES or (
        node_classes & _FILE_ACCESS_NODES and _FILE_OPTIONS.search(plan.treeString())
    ):
        raise SandboxViolationError("the statement reads data outside the star schema")


def _as_json_rows(df: DataFrame, statement_id: str, ordered: bool) -> DataFrame:
    """Serialize each row to JSON so that results with different schemas can share one table."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    position = F.monotonically_increasing_id() if ordered else F.lit(0).cast("bigint")
    json_df = deduplicate_column_names(df).select(
        F.lit(statement_id), position, row_json
    )
    return json_df.toDF("statement_id", "position", "row_json")


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


@contextmanager
def _job_timeout(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the Spark jobs that this thread starts inside the block, once ``seconds`` have passed."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = 0.1

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)
