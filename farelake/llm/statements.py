"""Independent DuckDB reference queries for the results expressible in SQL. They read views such as `documents`."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXT_STATISTICS = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, place, words[place:place + 4] AS content FROM texts, unnest(range(1, len(words) - 3)) t(place)
    ), repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(5) t(step)
        GROUP BY ALL
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
           n_words < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * n_words AS base_failed
    FROM texts LEFT JOIN repeats USING (doc_id)
"""

SOURCE_SIZES = f"""
    SELECT doc_id, len({_WORDS_SQL.format("text")}) AS size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
    FROM documents
"""

JACCARD_GROUPS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
        FROM texts, unnest(range(1, greatest(len(words) - 3, 1) + 1)) t(place)
        WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), sized AS (
        FROM shingles JOIN sizes USING (doc_id)
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS origin FROM texts
        UNION
        SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
    )
    SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_NEIGHBOURS = """
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
    FROM embeddings q JOIN embeddings c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, c.vec_id) <= 20
"""
