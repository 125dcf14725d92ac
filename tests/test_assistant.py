"""The assistant. All questions, replies and statements in this file are made up for the tests."""

import json
import re
import shutil
from functools import partial

import duckdb
import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from orderloom.assistant import (
    catalog,
    prompts,
    queries,
    retrieval,
    sandbox,
    screening,
    sql,
)
from orderloom.assistant.answers import Assistant
from orderloom.assistant.documentation import describe_star_schema, document_warehouse
from orderloom.assistant.encoding import embed
from orderloom.plans.sql import MODELS_AS_CTES
from orderloom.plans.warehouse import STAR_TABLES
from orderloom.session import create_local_df
from orderloom.sources.schemas import INPUT_SCHEMAS
from orderloom.sources.tables import read_input, read_table
from tests.support import assert_matches_sql, assert_rows, connect, rows, fetch_sql_rows

SQL_BY_QUERY = {
    queries.render_catalog_chunks: sql.CATALOG_CHUNKS_SQL,
    queries.retrieve_schema_context: sql.SCHEMA_CONTEXT_SQL,
    queries.assemble_prompts: sql.PROMPTS_SQL,
    queries.extract_sql: sql.EXTRACTED_STATEMENTS_SQL,
    queries.screen_sql: sql.SCREENED_STATEMENTS_SQL,
    queries.questions_to_sql: sql.QUESTION_STATEMENTS_SQL,
    queries.retrieve_top_k: sql.NEAREST_VECTORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)


@pytest.fixture
def index_folder(spark, shop, tmp_path):
    path = str(tmp_path / "index")
    catalog.write_catalog(
        catalog.build_catalog(describe_star_schema(spark, str(shop / "warehouse"))),
        path,
    )
    return path


def test_refresh_catalog_joins_two_multiline_json_files(spark, tmp_path):
    def make_node(name, layer="marts", **extra_fields):
        return {
            "resource_type": "model",
            "fqn": ["shop", layer, name],
            "name": name,
            "schema": "s",
            **extra_fields,
        }

    column_docs = {"b": {"description": "100% sure"}, "gone": {"description": "lost"}}
    documented_nodes = {
        "1": make_node("built", columns=column_docs),
        "2": make_node("unbuilt"),
        "3": make_node("ml_x"),
        "4": make_node("y", "Marts"),
    }
    physical_nodes = {
        "1": {"columns": {"z": {"type": "int"}, "b": {}}},
        "9": {"columns": {}},
    }
    paths = [
        str(tmp_path / name) for name in ("documented.json", "physical.json", "index")
    ]
    with pytest.raises(FileNotFoundError):
        catalog.refresh_catalog(spark, *paths)
    for path, nodes in zip(paths, (documented_nodes, physical_nodes)):
        with open(path, "w") as file:
            json.dump({"version": 1, "nodes": nodes}, file, indent=2)
    assert rows(catalog.refresh_catalog(spark, *paths).select("text_chunk")) == [
        (
            "Table: s.built\nDescription: (no description)\nColumns:\n  - z (int)\n  - b () -- 100% sure",
        ),
        ("Table: s.unbuilt\nDescription: (no description)\nColumns:",),
    ]


def test_catalog_takes_schemas_from_marts_and_only_descriptions_from_nodes(
    spark, shop, tmp_path
):
    def make_node(node_id, layer, column_docs):
        return (
            node_id,
            "model",
            [layer],
            "dim_seller",
            "s",
            f"About {node_id}",
            column_docs,
            [("ghost", "int")],
        )

    column_docs = [
        ("City", "wrong case"),
        ("city", "first"),
        ("city", "second"),
        ("state", None),
        ("gone", "lost"),
    ]
    nodes = [
        make_node("a", "staging", []),
        make_node("b", "marts", column_docs),
        make_node("c", "marts", [("state", "later node")]),
    ]
    warehouse_dir = shutil.copytree(shop / "warehouse", tmp_path / "warehouse")
    index_dir = str(tmp_path / "index")
    extended_df = spark.read.parquet(
        str(shop / "warehouse/dim_seller.parquet")
    ).withColumn("added", F.lit(1.5))
    extended_df.write.parquet(str(warehouse_dir / "dim_seller.parquet"), "overwrite")
    columns_df = document_warehouse(
        str(warehouse_dir),
        create_local_df(spark, nodes, INPUT_SCHEMAS["catalog_nodes"]),
        index_dir,
    )
    assert columns_df.count() == 92
    assert_rows(
        columns_df.filter("model = 'dim_seller' AND position > 2").drop("model"),
        [
            ("city", 3, "string", "first", 2),
            ("state", 4, "string", "", 2),
            ("added", 5, "double", "", 2),
        ],
    )
    documents = dict(
        rows(
            read_table(spark, index_dir, retrieval.VECTOR_TABLE).select(
                "table_name", "document"
            )
        )
    )
    assert set(documents) == set(STAR_TABLES)
    assert re.search(
        r"About b\n.*city \(string\) -- first\n.*added \(double\)$",
        documents["dim_seller"],
        re.S,
    )


def test_word_hashing_returns_unit_vectors_reflecting_word_overlap(spark):
    texts = [
        "Revenue by month",
        " revenue BY month\n",
        "revenue by year",
        "slowest seller states",
        "¿?",
        None,
    ]
    texts_df = create_local_df(spark, [(text,) for text in texts], "text string")
    baseline, equivalent, similar, unrelated, *null_embeddings = (
        row.embedding for row in embed(texts_df, "text").collect()
    )
    assert (len(baseline), baseline, null_embeddings) == (384, equivalent, [None, None])
    assert np.linalg.norm(baseline) == pytest.approx(1, abs=1e-6)
    assert np.dot(baseline, similar) > 0.5 > np.dot(baseline, unrelated)


def test_documents_and_questions_use_same_encoder(spark, sample_folder):
    vectors_df = queries.build_vector_store(spark, sample_folder)
    assert rows(vectors_df.select("document", "embedding")) == rows(
        embed(vectors_df.select("document"), "document")
    )
    assert vectors_df.select("embedding").distinct().count() == len(
        fetch_sql_rows(sql.CATALOG_CHUNKS_SQL, sample_folder)
    )
    dimensions_df = (
        queries.embed_questions(spark, sample_folder)
        .select("has_text", "dimensions")
        .distinct()
    )
    assert rows(dimensions_df) == [(False, None), (True, 384)]


def test_build_vector_table_respects_only_if_absent(spark, index_folder):
    def build_and_get_dimensions(embedding_dim, only_if_absent):
        vectors_df = retrieval.build_vector_table(
            spark,
            index_folder,
            lambda texts: np.ones((len(texts), embedding_dim)),
            only_if_absent,
        )
        return [len(row.embedding) for row in vectors_df.collect()]

    assert [
        build_and_get_dimensions(2, True),
        build_and_get_dimensions(3, True),
        build_and_get_dimensions(4, False),
    ] == [[2] * 6, [2] * 6, [4] * 6]


def test_retrieve_rejects_mismatched_encoder(spark, index_folder):
    vectors_df = retrieval.build_vector_table(spark, index_folder)
    questions_df = create_local_df(
        spark, [(1, "revenue")], "question_id bigint, question string"
    )
    with pytest.raises(ValueError, match="word hashing"):
        retrieval.retrieve(
            questions_df, vectors_df, lambda texts: np.ones((len(texts), 384))
        )


def test_retrieve_distinguishes_encoders_with_same_name(spark, index_folder):
    def count_letters(letters, texts):
        return [[text.count(letter) + 1 for letter in letters] for text in texts]

    vectors_df = retrieval.build_vector_table(
        spark, index_folder, partial(count_letters, "aeiou")
    )
    questions_df = create_local_df(
        spark, [(1, "revenue")], "question_id bigint, question string"
    )
    assert (
        retrieval.retrieve(
            questions_df, vectors_df, partial(count_letters, "aeiou")
        ).count()
        == 6
    )
    with pytest.raises(ValueError, match="another encoder"):
        retrieval.retrieve(questions_df, vectors_df, partial(count_letters, "rstln"))


@pytest.mark.parametrize(
    "encoder",
    [
        None,
        lambda texts: [
            [text.count(letter) + 1 for letter in "aeiourst"] for text in texts
        ],
    ],
)
def test_tiled_retrieval_matches_broadcast_retrieval(
    spark, sample_folder, tmp_path, encoder
):
    questions_df = read_input(spark, sample_folder, "chat_questions").distinct()
    catalog.write_catalog(
        catalog.build_catalog(read_input(spark, sample_folder, "catalog_nodes")),
        str(tmp_path),
    )
    vectors_df = retrieval.build_vector_table(spark, str(tmp_path), encoder)
    tiled_df = retrieval.retrieve(
        questions_df, vectors_df, encoder, broadcast_bytes=0, tile_rows=50
    )
    assert_rows(tiled_df, retrieval.retrieve(questions_df, vectors_df, encoder))


def test_strips_code_fences_only_at_line_boundaries(spark):
    cases = {
        "\xa0```sql\n SELECT 1\n```\n": "SELECT 1",
        "```SQL\nSELECT 1```": "```SQL\nSELECT 1",
        "Here:\n```sql SELECT '```' ```\r\nBye": "Here:\nSELECT '```' ```\r\nBye",
        "a\r```sql b": "a\r```sql b",
        "```sql\n```sql\n```": "",
    }
    replies = [
        ([("thinking", "SELECT 2"), None, ("text", text), ("text", "later")],)
        for text in [*cases, None]
    ]
    replies_df = create_local_df(
        spark, replies, "reply array<struct<type: string, text: string>>"
    )
    assert [row.sql_text for row in screening.extract(replies_df).collect()] == [
        *cases.values(),
        None,
    ]


def test_screening_applies_rules_in_order(spark):
    keyword_lookalike_sql = "select 'created', drop_x, ñdrop, copy² limit 1"
    cases = {
        "SELECT 1 ;;": ("SELECT 1  LIMIT 200", None, None),
        "Without": ("Without LIMIT 200", None, None),
        "SELECT shipping_LIMIT_date": ("SELECT shipping_LIMIT_date", None, None),
        keyword_lookalike_sql: (keyword_lookalike_sql, None, None),
        "DROP TABLE t; SELECT 1": (None, "not_select", None),
        "": (None, "not_select", None),
        "SELECT 1; DROP TABLE t": (None, "multiple_statements", None),
        "SELECT 'call', `Drop`": (None, "forbidden_keyword", "drop"),
        None: (None, None, None),
    }
    screened_df = screening.screen(
        create_local_df(spark, [(text,) for text in cases], "text string"), "text"
    )
    assert {row.text: row[1:] for row in screened_df.collect()} == cases


def run(spark, statements, warehouse_dir, output, **options):
    screened_df = create_local_df(
        spark, enumerate(statements), "question_id bigint, safe_sql string"
    )
    outcomes_df = sandbox.run_statements(
        screened_df, str(warehouse_dir), str(output), **options
    )
    return {row.safe_sql: row for row in outcomes_df.collect()}


def test_sandbox_runs_star_schema_queries_as_written(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(sandbox, "OUTCOMES_PER_WRITE", 4)
    expected_row_counts = {
        "SELECT * FROM fact_orders": 5,
        "SELECT analytics.dim_seller.city, dim_seller.state FROM `Analytics` . `DIM_SELLER`": 2,
        "SELECT 1 FROM dim_seller WHERE length('analytics.dim_seller') = 20 -- it's": 2,
        "WITH dim_seller AS (SELECT 1) SELECT * FROM analytics.dim_seller": 2,
        "SELECT * FROM dim_seller a JOIN dim_customer b ON a.state = b.state": 3,
        "SELECT (SELECT max(price) FROM fact_orders), NULL, INTERVAL 1 DAY, map(1, 2) AS `a.b`": 1,
        "SELECT explode(array(x, 2)) FROM VALUES (1), (3) t(x)": 4,
        "SELECT * FROM dim_date WHERE year < 0": 0,
        "SELECT 1 WHERE startswith('${env:PATH}', '$')": 1,
        "WITH RECURSIVE t(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM t WHERE n < 3) SELECT * FROM t": 3,
        "SELECT state, rank() OVER (ORDER BY count(*)) FROM dim_customer GROUP BY ROLLUP (state)": 4,
        "SELECT count(*) AS `seller's total` FROM analytics.dim_seller WHERE state = 'SP'": 1,
        "SELECT r'\\', state FROM analytics.dim_seller WHERE state = 'SP'": 1,
        "SELECT * FROM analytics./* c */fact_orders": 5,
        "SELECT * FROM IDENTIFIER('analytics.' || 'dim_seller')": 2,
        "SELECT from_xml(to_xml(named_struct('s', state)), 's string') FROM dim_seller": 2,
        """SELECT '{"class":"a.TryReflect","num-children"' AS `ScriptTransformation`""": 1,
    }
    outcomes = run(spark, expected_row_counts, shop / "warehouse", tmp_path)
    assert {
        statement: (row.row_count, row.error) for statement, row in outcomes.items()
    } == {statement: (count, None) for statement, count in expected_row_counts.items()}
    assert sandbox.read_results(spark, str(tmp_path)).count() == sum(
        expected_row_counts.values()
    )


def test_sandbox_blocks_access_outside_star_schema(spark, shop, tmp_path):
    private_path = str(shop / "sources/customers.parquet")
    spark.read.parquet(private_path).createOrReplaceTempView("private_view")
    spark.read.parquet(private_path).createOrReplaceGlobalTempView("dim_seller")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS private_table USING parquet LOCATION '{private_path}'"
    )
    expected_errors = {
        "SELECT * FROM private_view": "NOT_FOUND",
        "SELECT * FROM private_table": "NOT_FOUND",
        "SELECT * FROM global_temp.dim_seller": "NOT_FOUND",
        "SELECT * FROM analytics__fact_orders": "NOT_FOUND",
        "SELECT 1 FROM dim_date WHERE EXISTS (SELECT 1 FROM IDENTIFIER('private' || '_table'))": "NOT_FOUND",
        "WITH t AS (SELECT * FROM default.private_table) SELECT * FROM t": "NOT_FOUND",
        "SELECT from_xml(city, 's int', map('rowValidation' || 'XSDPath', '/x')) FROM dim_seller": "outside|OPTIONS",
        "SELECT from_xml(city, 's int', map('ROWvalidationXSDPath', '/x')) FROM dim_seller": "outside the star",
        "SELECT (WITH t AS (SELECT reflect('java.lang.Math', 'abs', 1) AS a) SELECT a FROM t)": "outside code",
        "FROM dim_seller INSERT INTO dim_seller SELECT *": "SYNTAX",
        "SELECT from_protobuf(X'00', 'Message', '/etc/hosts')": "UNRESOLVED_ROUTINE",
        "RESET": "not a query",
        f"SELECT * FROM parquet.`{private_path}`": "NOT_FOUND",
        "SELECT upper(reflect('java.lang.System', 'getProperty', 'user.name'))": "outside code",
        "SELECT try_reflect('java.lang.System', 'getProperty', 'user.name')": "outside code",
        "SELECT * FROM VALUES (java_method('java.lang.System', 'setProperty', 'escaped', 'yes'))": "INLINE|outside",
        "SELECT TRANSFORM(city) USING 'cat' FROM dim_seller": "outside code",
        f"WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/leak' USING csv SELECT * FROM t": "SYNTAX",
        "SELECT price / 0 FROM fact_orders": "DIVIDE_BY_ZERO",
        "SELECT discount FROM fact_orders": "UNRESOLVED_COLUMN",
    }
    outcomes = run(spark, [*expected_errors, "SELECT 1"], shop / "warehouse", tmp_path)
    assert outcomes.pop("SELECT 1").status == "ok"
    for statement, row in outcomes.items():
        assert (row.status, row.row_count) == ("failed", None), statement
        assert re.search(expected_errors[statement], row.error), row.error
    assert not (tmp_path / "leak").exists()
    assert spark._jvm.System.getProperty("escaped") is None


def test_file_read_error_is_raised_not_recorded_as_statement_failure(
    spark, shop, tmp_path, monkeypatch
):
    def open_then_corrupt_files(*args, star_schema_cls=sandbox.StarSchema):
        star_schema = star_schema_cls(*args)
        for part_file in (tmp_path / "warehouse/dim_seller.parquet").glob("*.parquet"):
            part_file.write_text("A corrupt file, made up for the test.")
        return star_schema

    shutil.copytree(shop / "warehouse", tmp_path / "warehouse")
    monkeypatch.setattr(sandbox, "StarSchema", open_then_corrupt_files)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        run(spark, ["SELECT * FROM dim_seller"], tmp_path / "warehouse", tmp_path)


def test_statement_is_cancelled_on_timeout(spark, shop, tmp_path):
    slow_sql = "SELECT max(hash(id)) FROM range(10000000000000)"
    assert (
        "cancelled"
        in run(spark, [slow_sql], shop / "warehouse", tmp_path, timeout_seconds=1)[
            slow_sql
        ].error
    )


def test_logged_statements_match_duckdb_row_counts_and_failures(
    spark, sample_folder, sample_marts
):
    outcomes = rows(queries.run_screened_sql(spark, sample_folder))
    statement_counts_sql = f"SELECT safe_sql, count(*) FROM ({sql.SCREENED_STATEMENTS_SQL}) WHERE safe_sql IS NOT NULL GROUP BY 1"
    assert [row[:2] for row in outcomes] == fetch_sql_rows(
        statement_counts_sql, sample_folder
    )
    assert {status for _, _, status, _ in outcomes} == {"ok", "failed"}
    connection = duckdb.connect(
        config={"enable_external_access": False, "python_enable_replacements": False}
    )
    for name in STAR_TABLES:
        connection.register(name, connect(sample_marts).execute(f"FROM {name}").df())
    for statement, _, status, row_count in outcomes:
        if status == "ok":
            row_count_sql = f"WITH {MODELS_AS_CTES} SELECT count(*) FROM ({statement.replace('analytics.', '')}\n)"
            assert fetch_sql_rows(row_count_sql, sample_folder) == [(row_count,)]
        else:
            with pytest.raises(duckdb.Error):
                connection.execute(statement.replace("analytics.", "")).fetchall()


def test_every_logged_question_has_answer_or_failure_reason(spark, folder):
    answers_df = queries.answer_questions(spark, folder)
    assert_rows(
        answers_df.select("question_id"),
        fetch_sql_rows("SELECT DISTINCT question_id FROM chat_questions", folder),
    )
    assert answers_df.filter(
        (F.col("status") == "answered") != F.isnotnull("answer")
    ).isEmpty()
    assert answers_df.filter(
        (F.col("status") == "failed") != F.isnotnull("error")
    ).isEmpty()


def test_answer_template_renders_every_preview_row(spark, shop, index_folder, tmp_path):
    questions_df = create_local_df(
        spark, [(5, "top 5"), (30, "top 30")], "question_id bigint, question string"
    )
    assistant = Assistant(
        index_folder,
        lambda request: f"SELECT date_day FROM dim_date LIMIT {request['question_id']}",
    )
    answers = assistant.answer_questions(
        questions_df, str(shop / "warehouse"), str(tmp_path)
    ).collect()
    assert {row.row_count: row.answer.count("date_day") for row in answers} == {
        5: 5,
        30: 20,
    }


def test_transient_model_failures_are_retried_up_to_limit(spark, monkeypatch):
    def rate_limited_model(request):
        request["refusals"] -= 1
        if request["refusals"] >= 0:
            raise ConnectionError("rate limit")
        return "done"

    monkeypatch.setattr(prompts, "RETRY_PAUSES", (0, 0))
    requests_df = create_local_df(
        spark, [("p", 2), ("p", 3)], "system_prompt string, refusals int"
    )
    assert_rows(
        prompts.ask(requests_df, rate_limited_model, ["refusals"]),
        [(2, [("text", "done")], None), (3, [], "ConnectionError: rate limit")],
    )


def test_custom_models_answer_questions_and_failures_are_isolated(
    spark, shop, index_folder, tmp_path
):
    replies = {
        "latest days": "```sql\nSELECT date_day FROM dim_date ORDER BY 1 DESC;\n```",
        "tidy up": "DELETE FROM fact_orders",
        "discounts": [{"type": "text", "text": "SELECT discount FROM fact_orders"}],
        "silence": None,
        "nonsense": [{"type": "text", "text": 7}],
    }

    def encoder(texts):
        return [[text.count(letter) + 1 for letter in "aeiou"] for text in texts]

    def sql_model(request):
        assert request["system_prompt"].count("Table: analytics.") == 6
        return replies[request["message"]]

    def answer_model(request):
        assert request["system_prompt"] == prompts.ANSWER_PROMPT
        return f"{request['message'].count('date_day')} days up to {request['result_preview'][13:23]}"

    questions_df = create_local_df(
        spark,
        enumerate([*replies, "unheard of", "?"]),
        "question_id bigint, question string",
    )
    assistant = Assistant(
        index_folder, sql_model, answer_model, encoder, calls_per_task=3
    )
    answers_df = assistant.answer_questions(
        questions_df, str(shop / "warehouse"), str(tmp_path)
    )
    error_type = F.regexp_extract("error", r"\w+", 0)
    assert rows(
        answers_df.select("question_id", "status", "row_count", "answer", error_type)
    ) == [
        (0, "answered", 33, "20 days up to 2017-02-02", None),
        (1, "not_select", None, None, None),
        (2, "failed", None, None, "UNRESOLVED_COLUMN"),
        (3, "no_text", None, None, None),
        (4, "no_text", None, None, "TypeError"),
        (5, "no_text", None, None, "KeyError"),
        (6, "no_context", None, None, None),
    ]
