"""Naive reference implementations of the corpus queries that can be expressed in DuckDB SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

REPETITION_QUALITY = f"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words
        FROM documents),
    numbered AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    repeated AS (
        SELECT doc_id, n, place
        FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                         ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
              FROM numbered), (VALUES (3), (5), (7), (10)) sizes(n)
        WHERE len(ahead) >= n
        QUALIFY count(*) OVER (PARTITION BY doc_id, n, ahead[1:n]) > 1),
    covered AS (
        SELECT doc_id, count(*) FILTER (n = 3) AS in_3, sum(length(word)) FILTER (n = 5) AS in_5,
               sum(length(word)) FILTER (n = 7) AS in_7, sum(length(word)) FILTER (n = 10) AS in_10
        FROM (SELECT DISTINCT doc_id, n, unnest(range(place, place + n)) AS place FROM repeated)
        JOIN numbered USING (doc_id, place) GROUP BY 1),
    lines AS (
        SELECT doc_id, sum(uses - 1) AS extra_lines, sum((uses - 1) * chars) AS extra_chars
        FROM (SELECT doc_id, count(*) AS uses,
                     length(array_to_string(regexp_extract_all(line, {_WORD_PATTERN}), '')) AS chars
              FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
              GROUP BY doc_id, line)
        WHERE chars > 0 GROUP BY 1),
    measured AS (
        SELECT doc_id, len(words) AS n_words,
               coalesce(length(array_to_string(words, '')), 0) AS word_chars,
               len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
               coalesce(extra_lines, 0)::BIGINT AS n_dup_lines, coalesce(in_3, 0) AS n_repeat_words,
               coalesce(extra_chars, 0)::BIGINT AS dup_line_chars,
               coalesce(in_5, 0)::BIGINT AS dup_5gram_chars,
               coalesce(in_7, 0)::BIGINT AS dup_7gram_chars,
               coalesce(in_10, 0)::BIGINT AS dup_10gram_chars
        FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id))
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           NOT (base_failed OR 4 * n_symbols > n_words OR dup_line_chars > 0.3e0 * word_chars
                OR dup_5gram_chars > 0.5e0 * word_chars OR dup_7gram_chars > 0.45e0 * word_chars
                OR dup_10gram_chars > 0.4e0 * word_chars) AS kept,
           dup_line_chars, dup_5gram_chars, dup_7gram_chars, dup_10gram_chars
    FROM measured"""

MINHASH_NEAR_DUPLICATES = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                    'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS next_word
              FROM texts)
        WHERE next_word IS NOT NULL OR n = 1),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2"""

INNER_PRODUCT_TOP_K = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
           vec_id, score
    FROM (SELECT q.vec_id AS query_id, v.vec_id,
                 list_inner_product(q.vector, v.vector)::BIGINT AS score
          FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
    QUALIFY rank <= 5"""
