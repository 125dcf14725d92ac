"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD = r"'[^\x20\x09-\x0D]+'"

BASE_LICENSE_POSITIONS_SQL = f"""
WITH split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
labelled AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text]
            = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN word IN ('apache', 'mit') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'cc' AND lead(word) OVER text = 'by' THEN 'cc-by' END AS label
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_ASCII_LOWER}, {_WORD}), '')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, any_value(total) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (total + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out"""

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, len(rule_host || rule_path)) AS rule,
    coalesce(arg_max(verdict, len(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path"""

TEXT_SIGNALS_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS run
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeated AS (SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS repeats FROM repeated, range(8) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(len(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""
