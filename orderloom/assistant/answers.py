"""The assistant's two jobs: generating screened SQL from questions, and running it to produce results and answers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.assistant import prompts, sandbox
from orderloom.assistant.encoding import Encoder
from orderloom.assistant.prompts import LanguageModel
from orderloom.assistant.retrieval import build_vector_table, retrieve
from orderloom.assistant.screening import extract, get_first_text_block, screen
from orderloom.session import checkpoint_to_shared_folder, cap_task_count
from orderloom.sources.tables import replace_table, table_path

PREVIEW_ROWS = 20
# Spark sizes partitions by bytes, so without this target a failed task could have hours of model calls to repeat.
QUESTIONS_PER_PARTITION = 2000


@dataclass(frozen=True)
class Assistant:
    """Text-to-SQL assistant that uses the catalog and vector table in ``index_folder`` and user-supplied models.

    ``sql_model`` generates the SQL. Without an ``answer_model``, answers come from a plain template.
    ``timeout_seconds`` applies to each generated statement. ``calls_per_task`` limits concurrent model calls per task.
    """

    index_folder: str
    sql_model: LanguageModel
    answer_model: LanguageModel | None = None
    encoder: Encoder | None = None
    timeout_seconds: float | None = None
    calls_per_task: int = 1

    def questions_to_sql(self, questions: DataFrame, output_folder: str) -> DataFrame:
        """Generate and screen SQL, writing ``safe_sql`` or a failure ``reason`` for each distinct ``question_id``.

        The reason is ``no_context`` (the model is not called), ``no_text`` or the screening rejection reason.
        """
        entries = build_vector_table(
            questions.sparkSession, self.index_folder, self.encoder, only_if_absent=True
        )
        deduped_df = checkpoint_to_shared_folder(
            questions.dropDuplicates(["question_id"])
        )
        num_partitions = cap_task_count(
            questions.sparkSession, deduped_df.count() / QUESTIONS_PER_PARTITION
        )
        repartitioned_df = deduped_df.repartition(num_partitions, "question_id")
        prompts_df = prompts.assemble_prompts(
            repartitioned_df, retrieve(deduped_df, entries, self.encoder), entries
        )
        requests = prompts_df.drop("schema_context").withColumn(
            "message", F.col("question")
        )
        passthrough_columns = ["question_id", "question", "context_tables"]
        replies = prompts.ask(
            requests, self.sql_model, passthrough_columns, self.calls_per_task
        )
        reason = (
            F.when(F.isnull("context_tables"), "no_context")
            .when(F.isnull("sql_text"), "no_text")
            .otherwise(F.col("reject_reason"))
        )
        screened_df = screen(extract(replies), "sql_text").select(
            *passthrough_columns,
            "sql_text",
            "safe_sql",
            reason.alias("reason"),
            "model_error",
        )
        return replace_table(screened_df, table_path(output_folder, "screened_sql"))

    def answer_questions(
        self, questions: DataFrame, warehouse_folder: str, output_folder: str
    ) -> DataFrame:
        """Generate and run SQL, then write each question with its SQL, a result preview and a short ``answer``.

        ``status`` is ``answered``, ``failed`` with an ``error``, or the reason why there was no SQL to run.
        """
        screened_df = self.questions_to_sql(questions, output_folder)
        outcomes = sandbox.run_statements(
            screened_df, warehouse_folder, output_folder, self.timeout_seconds
        )
        previews = _build_previews(
            sandbox.read_results(questions.sparkSession, output_folder)
        )
        succeeded = F.col("status") == "ok"
        results = screened_df.join(
            outcomes.join(previews, "statement_id", "left"), "safe_sql", "left"
        ).select(
            "question_id",
            "question",
            "safe_sql",
            F.when(succeeded, "answered")
            .otherwise(F.coalesce("reason", "status"))
            .alias("status"),
            "row_count",
            F.when(succeeded, F.coalesce("result_preview", F.lit(""))).alias(
                "result_preview"
            ),
            F.coalesce("error", "model_error").alias("error"),
        )
        return replace_table(
            self._worded(results), table_path(output_folder, "answers")
        )

    def _worded(self, results: DataFrame) -> DataFrame:
        if self.answer_model is None:
            return results.withColumn("answer", _build_template_answer())
        message = F.format_string(
            "%s\n\nRows in all: %s. The first:\n%s",
            "question",
            "row_count",
            "result_preview",
        )
        requests = results.withColumns(
            {
                "system_prompt": F.when(
                    F.col("status") == "answered", prompts.ANSWER_PROMPT
                ),
                "message": message,
            }
        )
        answer = get_first_text_block(F.col("reply"))
        is_answer_missing = (F.col("status") == "answered") & answer.isNull()
        replies = prompts.ask(
            requests, self.answer_model, results.columns, self.calls_per_task
        ).withColumns(
            {
                "status": F.when(is_answer_missing, "failed").otherwise(
                    F.col("status")
                ),
                "error": F.coalesce(
                    "error",
                    "model_error",
                    F.when(is_answer_missing, "the reply held no text"),
                ),
                "answer": answer,
            }
        )
        return replies.select(*results.columns, "answer")


def _build_previews(results: DataFrame) -> DataFrame:
    """Return each statement's first ``PREVIEW_ROWS`` rows, one per line. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("statement_id").orderBy("position", "row_json")
    )
    first_rows = results.withColumn("number", row_number).filter(
        F.col("number") <= PREVIEW_ROWS
    )
    lines = F.sort_array(F.collect_list(F.struct("number", "row_json")))["row_json"]
    return first_rows.groupBy("statement_id").agg(
        F.array_join(lines, "\n").alias("result_preview")
    )


def _build_template_answer() -> Column:
    """Build a sentence listing the preview rows, with the total row count if the preview is truncated."""

    def format_row(row_json: Column) -> Column:
        cells = F.map_entries(F.from_json(row_json, "map<string,string>"))
        pairs = F.transform(
            cells,
            lambda cell: F.concat_ws(
                " ", cell["key"], F.coalesce(cell["value"], F.lit("none"))
            ),
        )
        return F.array_join(pairs, ", ")

    row_count = F.col("row_count")
    preview_text = F.array_join(
        F.transform(F.split("result_preview", "\n"), format_row), "; "
    )
    return (
        F.when(row_count == 0, "Nothing matches the question.")
        .when(row_count <= PREVIEW_ROWS, F.format_string("Found %s.", preview_text))
        .when(
            row_count.isNotNull(),
            F.format_string(
                "Found %s rows, starting with %s.", row_count, preview_text
            ),
        )
    )
