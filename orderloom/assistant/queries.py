"""Run each assistant step on a folder of Parquet tables, replaying logged replies instead of calling a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.assistant import documentation, prompts, retrieval, sandbox, screening
from orderloom.assistant.answers import Assistant
from orderloom.assistant.catalog import build_catalog, write_catalog
from orderloom.assistant.encoding import embed
from orderloom.functions.text import has_words
from orderloom.jobs.build import build_warehouse, write_marts
from orderloom.operators import neighbors
from orderloom.plans.warehouse import STAR_TABLES, Warehouse
from orderloom.session import new_scratch_path
from orderloom.sources.tables import SourceFolder, read_input

STORED_DIMENSIONS = 64
NEIGHBORS = 6


def _load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return build_catalog(read_input(spark, folder, "catalog_nodes"))


def _read_questions(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_input(spark, folder, "chat_questions")
        .select("question_id", "question")
        .distinct()
    )


def _create_offline_assistant(spark: SparkSession, folder: str, root: str) -> Assistant:
    write_catalog(_load_catalog(spark, folder), f"{root}/index")
    return Assistant(f"{root}/index", prompts.recorded_reply)


def _write_star_schema(spark: SparkSession, folder: str, root: str) -> str:
    write_marts(
        spark, Warehouse.from_exports(spark, folder), f"{root}/warehouse", STAR_TABLES
    )
    return f"{root}/warehouse"


def render_catalog_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text chunk for each business table."""
    return _load_catalog(spark, folder).select("node_id", "table_name", "text_chunk")


def document_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, and list every column of its stored marts with its type and description."""
    root = new_scratch_path(spark, "assistant")
    build_warehouse(spark, SourceFolder(spark, folder), f"{root}/warehouse")
    nodes = read_input(spark, folder, "catalog_nodes")
    return documentation.document_warehouse(f"{root}/warehouse", nodes, f"{root}/index")


def build_vector_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog, then build and return its vector table."""
    assistant = _create_offline_assistant(
        spark, folder, new_scratch_path(spark, "assistant")
    )
    vector_table = retrieval.build_vector_table(spark, assistant.index_folder)
    dimensions = F.array_size("embedding").alias("dimensions")
    return vector_table.select(
        "node_id", "table_name", "schema_name", "document", dimensions, "embedding"
    )


def embed_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each distinct question. Questions without words get a null embedding."""
    return embed(_read_questions(spark, folder), "question").select(
        "question_id",
        has_words(F.col("question")).alias("has_text"),
        F.array_size("embedding").alias("dimensions"),
        "embedding",
    )


def retrieve_schema_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top six catalog tables for each question by lexical similarity."""
    entries = retrieval.build_documents(_load_catalog(spark, folder))
    hits = retrieval.retrieve(_read_questions(spark, folder), entries).join(
        entries, "node_id"
    )
    return hits.select("question_id", "rank", "node_id", "table_name", "distance")


def assemble_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SQL generation prompt for each question that has schema context."""
    questions = _read_questions(spark, folder)
    entries = retrieval.build_documents(_load_catalog(spark, folder))
    prompts_df = prompts.assemble_prompts(
        questions, retrieval.retrieve(questions, entries), entries
    )
    return prompts_df.filter(F.isnotnull("context_tables")).drop("context_tables")


def extract_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the SQL text from the reply to each distinct question."""
    replies = read_input(spark, folder, "chat_questions")
    extracted_df = (
        screening.extract(replies).select("question_id", "sql_text").distinct()
    )
    return extracted_df.select(
        "question_id", F.isnotnull("sql_text").alias("has_text"), "sql_text"
    )


def screen_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Screen each extracted statement and return its safe SQL or rejection reason."""
    screened_df = screening.screen(
        extract_sql(spark, folder).filter("has_text"), "sql_text"
    )
    return screened_df.select("question_id", "safe_sql", "reject_reason", "keyword")


def questions_to_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question's context tables and either its screened SQL or a failure reason."""
    root = new_scratch_path(spark, "assistant")
    questions = read_input(spark, folder, "chat_questions")
    screened_df = _create_offline_assistant(spark, folder, root).questions_to_sql(
        questions, root
    )
    return screened_df.select("question_id", "context_tables", "safe_sql", "reason")


def run_screened_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema, run each distinct screened statement on it, and report the outcomes."""
    root = new_scratch_path(spark, "assistant")
    outcomes = sandbox.run_statements(
        screen_sql(spark, folder), _write_star_schema(spark, folder, root), root
    )
    return outcomes.select("safe_sql", "questions", "status", "row_count")


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the assistant end to end and return each question's SQL, status, result preview and answer or error."""
    root = new_scratch_path(spark, "assistant")
    questions = read_input(spark, folder, "chat_questions")
    assistant = _create_offline_assistant(spark, folder, root)
    return assistant.answer_questions(
        questions, _write_star_schema(spark, folder, root), root
    )


def _read_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    valid_df = read_input(spark, folder, "embeddings").filter(
        neighbors.is_valid_vector(F.col("embedding"), STORED_DIMENSIONS)
    )
    return valid_df.toDF("query_id", "vector"), valid_df.toDF("entry_id", "vector")


def retrieve_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six nearest neighbors of each valid stored vector, excluding self-matches."""
    _, entries = _read_vectors(spark, folder)
    return neighbors.all_nearest_neighbors(entries, NEIGHBORS).withColumnRenamed(
        "entry_id", "vec_id"
    )


def retrieve_top_k_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return six approximate nearest neighbors of each valid stored vector, searching only a subset of the vectors."""
    hits = neighbors.nearest_approx(
        *_read_vectors(spark, folder), NEIGHBORS, exclude_own=True
    )
    return hits.withColumnRenamed("entry_id", "vec_id")
