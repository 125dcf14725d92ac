"""The assistant's steps restated in DuckDB SQL, by brute force where they search. The tests compare the two."""

from orderloom.assistant.prompts import CONTEXT_PLACEHOLDER, SQL_PROMPT
from orderloom.assistant.screening import FORBIDDEN_KEYWORDS

SCHEMA_CATALOG_SQL = """
SELECT *, concat_ws(chr(10), 'Table: ' || schema_name || '.' || table_name,
                    'Description: ' || if(description = '', '(no description)', description), 'Columns:')
          || coalesce(array_to_string(
                 [chr(10) || '  - ' || c.name || ' (' || c.type || ')'
                  || if(c.description = '', '', ' -- ' || c.description) FOR c IN "columns"], ''), '') AS text_chunk
FROM (
    SELECT node_id, node_name AS table_name, schema_name, coalesce(description, '') AS description,
           [{'name': p.name, 'type': coalesce(p.type, ''),
             'description': coalesce(documented_columns[list_position([d.name FOR d IN documented_columns], p.name)]
                                         .description, '')}
            FOR p IN coalesce(physical_columns, []) IF p.name IS NOT NULL] AS "columns"
    FROM catalog_nodes WHERE resource_type = 'model' AND 'marts' IN fqn AND left(node_name, 3) <> 'ml_')
"""

CATALOG_CHUNKS_SQL = (
    f"SELECT node_id, table_name, text_chunk FROM ({SCHEMA_CATALOG_SQL})"
)

_QUESTIONS = "SELECT DISTINCT * FROM chat_questions"


def _word_counts_sql(identifier: str, text: str, rows: str) -> str:
    return f"""
    SELECT {identifier}, lower(word) AS word, count(*) AS n,
           sqrt(sum(count(*) ** 2) OVER (PARTITION BY {identifier})) AS norm
    FROM (SELECT {identifier}, unnest(regexp_extract_all({text}, '[A-Za-z0-9]+')) AS word FROM ({rows}))
    GROUP BY 1, 2
    """


SCHEMA_CONTEXT_SQL = f"""
WITH asked AS ({_word_counts_sql("question_id", "question", _QUESTIONS)}),
stored AS ({_word_counts_sql("node_id", "text_chunk", CATALOG_CHUNKS_SQL)}),
overlap AS (
    SELECT question_id, node_id, sum(asked.n * stored.n) / any_value(asked.norm * stored.norm) AS cosine
    FROM asked JOIN stored USING (word) GROUP BY ALL),
pairs AS (
    SELECT question_id, node_id, table_name, round(abs(2 - 2 * coalesce(cosine, 0)), 9) AS distance
    FROM (FROM (SELECT DISTINCT question_id FROM asked), ({CATALOG_CHUNKS_SQL}))
    LEFT JOIN overlap USING (question_id, node_id))
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, node_id)::INT AS rank,
       node_id, table_name, distance
FROM pairs QUALIFY rank <= 6
"""

_CONTEXTS = f"""
SELECT question_id, string_agg(table_name, ',' ORDER BY rank) AS context_tables,
       string_agg(text_chunk, chr(10) || chr(10) ORDER BY rank) AS schema_context
FROM ({SCHEMA_CONTEXT_SQL}) JOIN ({CATALOG_CHUNKS_SQL}) USING (node_id, table_name) GROUP BY question_id
"""

PROMPTS_SQL = f"""
SELECT question_id, question, schema_context,
       replace($prompt${SQL_PROMPT}$prompt$, '{CONTEXT_PLACEHOLDER}', schema_context) AS system_prompt
FROM ({_QUESTIONS}) JOIN ({_CONTEXTS}) USING (question_id)
"""

_SPACE = r"[\t-\r\x1c-\x1f\x85\pZ]"


def _strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


_FIRST_TEXT = _strip_sql("[block FOR block IN reply IF block.type = 'text'][1].text")
_UNFENCED = _strip_sql(
    f"regexp_replace({_FIRST_TEXT}, '(?m)^```sql{_SPACE}*|```$', '', 'g')"
)

EXTRACTED_STATEMENTS_SQL = f"""
SELECT question_id, sql_text IS NOT NULL AS has_text, sql_text
FROM (SELECT question_id, {_UNFENCED} AS sql_text FROM ({_QUESTIONS}))
"""

SCREENED_STATEMENTS_SQL = rf"""
SELECT question_id, if(reject_reason IS NULL, body || if(plain LIKE '%limit%', '', ' LIMIT 200'), NULL) AS safe_sql,
       reject_reason, if(reject_reason = 'forbidden_keyword', word, NULL) AS keyword
FROM (
    SELECT question_id, rtrim(sql_text, ';') AS body, lower(body) AS plain,
           regexp_extract_all(plain, '[\pL\pN_]+') AS used,
           [w FOR w IN {list(FORBIDDEN_KEYWORDS)} IF list_contains(used, w)][1] AS word,
           CASE WHEN NOT regexp_matches(plain, '^(select|with)') THEN 'not_select'
                WHEN plain LIKE '%;%' THEN 'multiple_statements'
                WHEN word IS NOT NULL THEN 'forbidden_keyword' END AS reject_reason
    FROM ({EXTRACTED_STATEMENTS_SQL}) WHERE has_text)
"""

QUESTION_STATEMENTS_SQL = f"""
SELECT question_id, context_tables, if(context_tables IS NULL, NULL, safe_sql) AS safe_sql,
       CASE WHEN context_tables IS NULL THEN 'no_context' WHEN screened.question_id IS NULL THEN 'no_text'
            ELSE reject_reason END AS reason
FROM ({_QUESTIONS}) LEFT JOIN ({_CONTEXTS}) USING (question_id)
LEFT JOIN ({SCREENED_STATEMENTS_SQL}) screened USING (question_id)
"""

NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank, vec_id, distance
FROM (SELECT q.vec_id AS query_id, e.vec_id,
             list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(q.v, e.v)]) AS distance
      FROM usable q JOIN usable e ON q.vec_id <> e.vec_id)
QUALIFY rank <= 6
"""
